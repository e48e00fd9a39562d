"""Exact copies, common lines and near copies against brute force and plain SQL."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from ordertide.llm import chunk_recipes, line_dedup
from ordertide.llm.common import documents


def as_sql_states(docs, sql):
    table = pa.Table.from_pylist([r.asDict() for r in docs.select("doc_id", "text").collect()], pa.schema([("doc_id", pa.int64()), ("text", pa.string())]))
    con = duckdb.connect()
    con.register("documents", table)
    return sorted(con.execute(sql).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_duplicates_match_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = sorted(map(tuple, chunk_recipes.exact_duplicates(spark, path).collect()))
    assert got == as_sql_states(documents(spark, path), chunk_recipes.EXACT_DUPLICATES_SQL)


def test_exact_copies_of_odd_documents(spark, odd_documents):
    got = sorted(map(tuple, chunk_recipes.exact_copies(odd_documents).collect()))
    assert got == as_sql_states(odd_documents, chunk_recipes.EXACT_DUPLICATES_SQL)
    repeated = odd_documents.union(odd_documents)
    rows = chunk_recipes.exact_copies(repeated).collect()
    assert len(rows) == repeated.count()
    assert sum(r.kept for r in rows) == len({r.text_sha256 for r in rows})
    assert chunk_recipes.exact_copies(odd_documents.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_common_lines_match_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = sorted(map(tuple, line_dedup.documents_without_common_lines(spark, path).collect()))
    assert got == as_sql_states(documents(spark, path), line_dedup.COMMON_LINES_SQL)


def test_common_lines_of_odd_documents(spark, odd_documents):
    for least in (1, 2, 3):
        got = line_dedup.drop_common_lines(odd_documents.withColumnRenamed("source", "n_lines"), least=least)
        assert got.count() == odd_documents.count()
        for row in got.collect():
            # Every odd text occurs twice, so only lines without a key remain.
            if least <= 2:
                assert not row.text.strip(" \t\n\x0b\x0c\r")
    assert line_dedup.drop_common_lines(odd_documents.limit(0)).count() == 0


def test_first_occurrences_of_common_lines_stay(spark):
    # Made-up texts: twelve exact copies, twelve copies with a line of their own, and a line repeated within texts.
    copies = [(100 - i, "The first line\nand the second") for i in range(12)]
    edited = [(200 - i, f"A shared line\nown line {i}\n a SHARED line ") for i in range(12)]
    docs = spark.createDataFrame(copies + edited, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.text for r in line_dedup.drop_common_lines(docs, keep_first=True).collect()}
    assert got == {i: "" for i, _ in copies} | {200 - i: f"own line {i}" for i in range(12)} | {
        89: "The first line\nand the second",
        189: "A shared line\nown line 11",
    }
    whole = docs.selectExpr("doc_id", "text", "'en' AS lang", "'s' AS source", "length(text) AS n_chars")
    left = {r.doc_id: r.text for r in corpus_pipeline.without_common_lines(spark, whole, "").collect()}
    assert left == {i: t for i, t in got.items() if t}


def test_streamed_verdicts_do_not_depend_on_batches_or_partitions():
    draw = random.Random(5)
    for _ in range(400):
        rows = sorted((draw.choice([1, 1, 1, 2, 3, 4, 5]), 0, draw.randrange(12), draw.randrange(3)) for _ in range(draw.randrange(1, 60)))
        docs = {}
        for h, _, row, _ in rows:
            docs.setdefault(h, set()).add(row)
        want = sorted((row, at) for h, _, row, at in rows if len(docs[h]) >= 4)
        # Partitions never split the rows of one document and hash.
        edges = [i for i in range(1, len(rows)) if rows[i][:3] != rows[i - 1][:3]]
        cuts = sorted(draw.sample(edges, min(len(edges), draw.randrange(4))))
        out = []
        for a, b in zip([0, *cuts], [*cuts, len(rows)]):
            stream = line_dedup.Stream(4)
            while a < b:
                n = min(b - a, draw.randrange(1, 9))
                out += stream.take([np.array(c) for c in zip(*rows[a : a + n])], False)
                a += n
            out += stream.close()
        flat = [tuple(int(x) for x in r) for part in out for r in zip(*part)]
        seen = {}
        for kind, _, _, h, _, n in flat:
            if kind == line_dedup.SEEN:
                seen[h] = seen.get(h, 0) + n
        got = sorted((row, at) for kind, row, at, h, _, _ in flat if kind == line_dedup.DROP or kind == line_dedup.OPEN and seen[h] >= 4)
        assert got == want

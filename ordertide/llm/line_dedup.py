"""Removal of lines that many documents share, decided on sorted line hashes.

Line hashes are range-partitioned and sorted by (hash, document, position). A
task then streams over them and knows, after a few rows of a hash, whether
enough documents hold the line; it never keeps more than those few. One very
common line may span many partitions: only the first and last hash of each
partition can, and those are settled by adding up what each partition saw.
The result is one compressed bitmap per document, one bit for each line.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.llm.common import ASCII_SPACE, documents, lower_ascii, reread

# What a row of the streamed verdicts says.
DROP, OPEN, SEEN = 0, 1, 2
VERDICTS = "kind int, row long, at int, hash long, check int, docs long"


def line_hashes(rows: DataFrame) -> DataFrame:
    """(hash, check, row, at) for every line with a key; ``check`` guards against equal hashes.

    Further columns of ``rows`` follow.
    """
    others = [c for c in rows.columns if c not in ("row", "text")]
    lines = rows.select("row", *others, F.posexplode(F.split(lower_ascii(F.col("text")), "\n")).alias("at", "line"))
    key = lines.select("row", "at", *others, F.btrim("line", F.lit(ASCII_SPACE)).alias("key")).where("key <> ''")
    return key.select(F.xxhash64("key").alias("hash"), F.hash("key").alias("check"), "row", "at", *others)


class Stream:
    """Follows one partition of sorted line hashes and emits verdicts.

    ``others`` further columns of integers are passed on with their rows.
    """

    def __init__(self, least: int, others: int = 0):
        self.least = least
        self.others = others
        self.held = [np.empty(0, t) for t in (np.int64, np.int32, np.int64, np.int32, *[np.int64] * others)]
        self.common = None  # the hash that the last rows had, once it is known to be common
        self.docs = 0  # documents of that hash so far
        self.last_row = None
        self.first = True

    def take(self, columns: list[np.ndarray], last: bool) -> Iterator[tuple[np.ndarray, ...]]:
        hashes, checks, rows, at, *others = [np.concatenate(x) for x in zip(self.held, columns)]
        if not len(hashes):
            return
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])]
        begins = np.flatnonzero(new)
        ends = np.r_[begins[1:], len(hashes)]
        doc = new | np.r_[True, rows[1:] != rows[:-1]]
        goes_on = self.common == (hashes[0], checks[0])
        if goes_on and rows[0] == self.last_row:
            doc[0] = False
        if self.common and not goes_on and self.first:
            yield self._seen_common()
            self.first = False
        counts = np.add.reduceat(doc.astype(np.int64), begins)
        if goes_on:
            counts[0] += self.docs
        verdict = np.where(counts >= self.least, DROP, OPEN)
        # A hash can go on in a neighbouring partition only at either end.
        edge = np.zeros(len(begins), bool)
        edge[0] |= self.first
        edge[-1] |= last
        whole = len(begins) if last else len(begins) - 1
        for i in np.flatnonzero(edge[:whole]):
            b = begins[i]
            yield np.array([SEEN]), rows[b : b + 1], at[b : b + 1], hashes[b : b + 1], checks[b : b + 1], counts[i : i + 1], *[x[b : b + 1] for x in others]
        decided = (verdict == DROP) | edge
        decided[whole:] &= verdict[whole:] == DROP
        pick = np.repeat(decided, ends - begins)
        kinds = np.repeat(verdict, ends - begins)
        yield kinds[pick], rows[pick], at[pick], hashes[pick], checks[pick], np.zeros(int(pick.sum()), np.int64), *[x[pick] for x in others]
        if last:
            return
        # The last hash may go on in the next batch.
        b = begins[-1]
        self.first = self.first and len(begins) == 1
        if verdict[-1] == DROP:
            self.common, self.docs, self.last_row = (hashes[b], checks[b]), int(counts[-1]), rows[-1]
            self.held = [x[:0] for x in self.held]
        else:
            self.common = None
            self.held = [x[b:] for x in (hashes, checks, rows, at, *others)]

    def close(self) -> Iterator[tuple[np.ndarray, ...]]:
        if len(self.held[0]):
            yield from self.take([x[:0] for x in self.held], True)
        elif self.common:
            yield self._seen_common()

    def _seen_common(self) -> tuple[np.ndarray, ...]:
        return tuple(np.array([x]) for x in (SEEN, self.last_row, 0, *self.common, self.docs, *[0] * self.others))


def common_lines(hashes: DataFrame, least: int) -> DataFrame:
    """(row, at) of every line whose key at least ``least`` documents hold.

    If ``hashes`` has a column ``place``, ``hash``, ``check`` and ``place`` follow.
    """
    placed = "place" in hashes.columns
    wanted = ["row", "at", *(["hash", "check", "place"] if placed else [])]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), *[pa.int64()] * placed]
        names = ["kind", "row", "at", "hash", "check", "docs", *["place"] * placed]
        stream = Stream(least, int(placed))

        def packed(parts):
            for part in parts:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(part, types)], names=names)

        for batch in batches:
            if batch.num_rows:
                columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                yield from packed(stream.take(columns, False))
        yield from packed(stream.close())

    # The document is part of the range, so a line that a third of all
    # documents hold is spread over as many partitions as it needs.
    ordered = hashes.repartitionByRange("hash", "check", "row").sortWithinPartitions("hash", "check", "row", "at")
    verdicts = reread(ordered.mapInArrow(follow, VERDICTS + ", place long" * placed), "line-verdicts")
    # At most two hashes per partition, and fewer than ``least`` documents of each.
    totals = verdicts.where(F.col("kind") == SEEN).groupBy("hash", "check").agg(F.sum("docs").alias("docs"))
    settled = verdicts.where(F.col("kind") == OPEN).drop("docs").join(totals.where(F.col("docs") >= least), ["hash", "check"])
    return verdicts.where(F.col("kind") == DROP).select(*wanted).union(settled.select(*wanted))


def keep_bitmaps(docs: DataFrame, *, key: str = "doc_id", text: str = "text", least: int = 10, keep_first: bool = False) -> DataFrame:
    """(row, dropped): a compressed bitmap for each text that loses a line.

    ``row`` is ``row_of`` the document. Bit i of the zlib-compressed bitmap is
    set if line i goes. Texts without a common line have no row.
    """
    # Documents without a number come after all others.
    place = F.coalesce(F.col(key).try_cast("long"), F.lit((1 << 63) - 1)).alias("place")
    hashes = line_hashes(docs.select(row_of(key, text).alias("row"), F.col(text).cast("string").alias("text"), *[place] * keep_first))

    def pack(places: list[int], spared: list[int]) -> bytes:
        bits = np.zeros(max(places) + 1, np.uint8)
        bits[places] = 1
        bits[spared] = 0
        return zlib.compress(np.packbits(bits, bitorder="little").tobytes())

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [pack(p, s) for p, s in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["row", "dropped"])

    common = common_lines(hashes, least)
    places = common.select("row", "at", F.lit(False).alias("first"))
    if keep_first:
        first = common.groupBy("hash", "check").agg(F.min(F.struct("place", "row", "at")).alias("f"))
        places = places.union(first.select("f.row", "f.at", F.lit(True)))
    spared = F.collect_list(F.when(F.col("first"), F.col("at")))
    places = places.groupBy("row").agg(F.collect_list("at").alias("places"), spared.alias("spared"))
    return places.mapInArrow(bitmaps, "row long, dropped binary")


def row_of(key: str, text: str) -> Column:
    """Tells documents apart by key and text, so keys may repeat or be null."""
    return F.xxhash64(F.col(key), F.col(text))


def kept_lines(text: str, dropped: bytes | None) -> tuple[str, int, int]:
    """The text without its dropped lines, its lines and how many are dropped."""
    if dropped is None:
        return text, text.count("\n") + 1, 0
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(dropped), np.uint8), bitorder="little")[: len(lines)].tolist()
    kept = [line for line, bit in zip(lines, bits) if not bit] + lines[len(bits) :]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def drop_common_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text", least: int = 10, keep_first: bool = False) -> DataFrame:
    """``docs`` without the lines that ``least`` or more documents hold.

    A line's key is the line without white space at its ends and with A-Z
    lower-cased. A common key loses all its lines in every document; lines
    without a key stay. The others are joined again by a line feed. Adds
    ``n_lines`` (before) and ``n_dropped``. A null text becomes an empty one,
    which is one line. Rows that are equal in key and text count as one
    document; each of them is returned.

    With ``keep_first`` a common line stays where it occurs first: in the
    document with the smallest number as its key, at its first place there.
    """
    rows = docs.drop(*[c for c in docs.columns if c.lower() in ("n_lines", "n_dropped", "_row", "_dropped")])
    bitmaps = keep_bitmaps(rows, key=key, text=text, least=least, keep_first=keep_first).toDF("_row", "_dropped")
    # Only bitmaps of one partition are held at a time; the texts stream past them.
    marked = rows.withColumn("_row", row_of(key, text)).join(bitmaps.hint("shuffle_hash"), "_row", "left").drop("_row")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            done = [kept_lines(t or "", d) for t, d in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist())]
            columns = batch.columns[:-1]
            columns[at] = pa.array([t for t, _, _ in done], pa.string())
            counts = [pa.array([d[i] for d in done], pa.int64()) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([*columns, *counts], names=[*batch.schema.names[:-1], "n_lines", "n_dropped"])

    added = [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
    return marked.mapInArrow(apply, T.StructType([*rows.schema.fields, *added]))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many many documents share, and a digest of the rest."""
    kept = drop_common_lines(documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


# What ``documents_without_common_lines`` returns, stated over all lines.
COMMON_LINES_SQL = """
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), common AS (
  SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE common.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""

"""Ranked lexical search over hashed max-sketches.

A document's sketch has a fixed number of coordinates. Each of its terms falls
into one by a hash, and the coordinate keeps the largest count among its terms.
What a term adds to a score rises with its count, so a query that looks up its
terms' coordinates gets an upper bound of the document's score. A batch of
queries looks up a block of documents at once, as a product of two matrices.

Documents are then scored exactly from their texts, in descending order of their
bounds, until the next bound is below the lowest score among the best so far.
Every document left out scores less than that, so the ranking is exact.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.common import documents, reread, spread

WIDTH = 4096

# Everything in ASCII but letters and digits separates terms.
_SEPARATED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))

INDEX_SCHEMA = "doc_id long, text string, n_terms long, places binary, counts binary, term binary, held_by long"
INDEX_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()), ("text", pa.string()), ("n_terms", pa.int64()), ("places", pa.binary()),
        ("counts", pa.binary()), ("term", pa.binary()), ("held_by", pa.int64()),
    ]
)


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased, in UTF-8."""
    return text.encode().lower().translate(_SEPARATED).split() if text else []


def place_of(term: bytes) -> int:
    """The coordinate of a term, the same in every process."""
    return zlib.crc32(term) % WIDTH


def sketch(counts: Counter[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The coordinates that a document's terms fall into, ascending, and the largest count in each."""
    places = np.fromiter(map(zlib.crc32, counts), np.int64, len(counts)) % WIDTH
    times = np.fromiter(counts.values(), np.int64, len(counts))
    order = np.argsort(places, kind="stable")
    used, begins = np.unique(places[order], return_index=True)
    return used, np.maximum.reduceat(times[order], begins) if len(used) else times


def build_index(docs: DataFrame, *, key: str = "doc_id", text: str = "text", memory_terms: int = 500_000) -> DataFrame:
    """Sketch every text and count the documents that hold each term.

    The index is a table in the shared working folder with two kinds of rows.
    Those with ``n_terms`` carry a document, its number of terms and its sketch.
    Those with a ``term`` say how many documents of one part of the corpus hold
    it; their sums are the document frequencies.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def frequencies() -> pa.RecordBatch:
            n = len(held)
            columns = [pa.nulls(n, f.type) for f in INDEX_ARROW][:5]
            return pa.RecordBatch.from_arrays(
                [*columns, pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], schema=INDEX_ARROW
            )

        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                lengths, places, counts = [], [], []
                for t in part.column(1).to_pylist():
                    terms = terms_of(t)
                    found = Counter(terms)
                    held.update(found.keys())
                    used, most = sketch(found)
                    lengths.append(len(terms))
                    places.append(used.astype("<u2").tobytes())
                    counts.append(most.astype("<u4").tobytes())
                n = part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), part.column(1), pa.array(lengths, pa.int64()), pa.array(places, pa.binary()),
                        pa.array(counts, pa.binary()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.int64()),
                    ],
                    schema=INDEX_ARROW,
                )
                if len(held) > memory_terms:
                    yield frequencies()
                    held.clear()
        if held:
            yield frequencies()

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return reread(spread(rows).mapInArrow(index, INDEX_SCHEMA), "search-index")


class Queries:
    """A batch of queries over a corpus of ``n_docs`` texts with ``n_terms`` terms in all."""

    def __init__(self, texts: list[str | None], held_by: dict[bytes, int], n_docs: int, n_terms: int):
        self.n_docs, self.n_terms = n_docs, max(n_terms, 1)
        # A term that no document holds adds nothing to any score.
        self.terms = [{t: n for t, n in Counter(terms_of(text)).items() if t in held_by} for text in texts]
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in held_by.items()}
        self.weighted = [[(t, n * weight[t]) for t, n in found.items()] for found in self.terms]
        used = sorted({place_of(t) for found in self.terms for t in found})
        self.column = np.full(WIDTH, len(used))
        self.column[used] = np.arange(len(used))
        self.weights = np.zeros((len(used) + 1, len(texts)), np.float32)
        for q, found in enumerate(self.weighted):
            for term, w in found:
                self.weights[self.column[place_of(term)], q] += w

    def length_part(self, n: np.ndarray | int) -> np.ndarray | int:
        """How much a text's length weighs against its counts."""
        return 75 + 25 * n * self.n_docs // self.n_terms

    def bounds(self, lengths: np.ndarray, places: list[bytes], counts: list[bytes]) -> np.ndarray:
        """For each document of a block and each query, a score that the document does not exceed."""
        place = np.frombuffer(b"".join(places), "<u2")
        count = np.frombuffer(b"".join(counts), "<u4").astype(np.int64)
        row = np.repeat(np.arange(len(lengths)), [len(p) // 2 for p in places])
        added = np.zeros((len(lengths), len(self.weights)), np.float32)
        # At most 1,000,000, which 32-bit floats hold exactly.
        added[row, self.column[place]] = 1_000_000_000 * count // (1000 * count + 12 * self.length_part(lengths)[row])
        added[:, -1] = 0
        # Room for what the sum of rounded products may lack.
        return (added @ self.weights).astype(np.float64) * (1 + 1e-4)

    def score(self, q: int, counts: Counter[bytes], n: int) -> int:
        """The exact score of a document with these counts and ``n`` terms."""
        m = 12 * self.length_part(n)
        return sum(w * (1_000_000_000 * tf // (1000 * tf + m)) for t, w in self.weighted[q] if (tf := counts.get(t, 0)))


class Best:
    """The ``k`` best documents of one query: the highest scores, equal ones by the smallest id."""

    def __init__(self, k: int):
        self.k = k
        self.found: list[tuple[int, int]] = []  # (-score, id), best first once trimmed

    @property
    def threshold(self) -> int:
        """The score that a document must reach to be among them."""
        return -self.found[self.k - 1][0] if len(self.found) >= self.k else 1

    def trim(self) -> None:
        # As in Spark, a null id comes first.
        self.found.sort(key=lambda f: (f[0], f[1] is not None, f[1] or 0))
        del self.found[self.k :]

    def take(self, order: np.ndarray, bounds: np.ndarray, score: Callable[[int], tuple]) -> None:
        """Score documents in ``order``, of descending bounds, until none can be among the best."""
        for d in order.tolist():
            if bounds[d] < self.threshold:
                break
            doc_id, exact = score(d)
            if exact >= self.threshold:
                self.found.append((-exact, doc_id))
                self.trim()


def search_index(
    index: DataFrame, items: DataFrame, *, item: str = "item_id", text: str = "text", k: int = 20, batch: int = 2000,
    block: int = 1024,
) -> DataFrame:
    """The ``k`` highest-scoring documents for every row of ``items``: ``item_id, rank, doc_id, score``.

    Only scores above 0 count, and equal scores rank by ascending ``doc_id``.
    Items may share an id if their texts differ; rows that are repeated whole are
    one item. An item without terms, or an index without any, gives no rows.
    Queries are handed to the tasks in batches of about ``batch`` items.
    """
    spark = index.sparkSession
    docs = index.where("n_terms is not null").select("doc_id", "text", "n_terms", "places", "counts")
    n_docs, n_terms = docs.select(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    asked = items.select(F.col(item).cast("long").alias("item_id"), F.col(text).cast("string").alias("text")).distinct()
    batches = asked.count() // batch + 1
    found = []
    for number in range(batches):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(batches)) == number).collect()
        frequencies = _held_by(index, {t for r in part for t in terms_of(r.text)})
        queries = Queries([r.text for r in part], frequencies, n_docs, n_terms)
        found.append(_best_documents(docs, [r.item_id for r in part], queries, k, block))
    return reduce(DataFrame.union, found)


def _held_by(index: DataFrame, terms: set[bytes]) -> dict[bytes, int]:
    """How many documents hold each of the terms of a batch of queries, where any does."""
    wanted = index.sparkSession.createDataFrame(pa.table({"term": pa.array(terms, pa.binary())}))
    parts = index.where("term is not null").join(F.broadcast(wanted), "term")
    return {bytes(t): n for t, n in parts.groupBy("term").agg(F.sum("held_by")).collect()}


def _best_documents(docs: DataFrame, item_ids: list[int | None], queries: Queries, k: int, block: int) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = sent.value
        best = [Best(k) for _ in asked.terms]
        for table in batches:
            for part in (table.slice(at, block) for at in range(0, table.num_rows, block)):
                ids, texts = part.column(0).to_pylist(), part.column(1)
                lengths = part.column(2).to_numpy(zero_copy_only=False)
                bounds = asked.bounds(lengths, part.column(3).to_pylist(), part.column(4).to_pylist())
                counted: dict[int, Counter[bytes]] = {}
                for q, top in enumerate(best):
                    column = bounds[:, q]
                    able = np.flatnonzero(column >= top.threshold)

                    def score(d: int) -> tuple[int, int]:
                        if d not in counted:
                            counted[d] = Counter(terms_of(texts[d].as_py()))
                        return ids[d], asked.score(q, counted[d], int(lengths[d]))

                    top.take(able[np.argsort(-column[able], kind="stable")], column, score)
        rows = [(q, item_ids[q], doc_id, -score) for q, top in enumerate(best) for score, doc_id in top.found]
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)]
        yield pa.RecordBatch.from_arrays(columns, names=["item", "item_id", "doc_id", "score"])

    found = docs.where("n_terms > 0").mapInArrow(search, "item long, item_id long, doc_id long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return search_index(build_index(documents(spark, data_dir)), items)

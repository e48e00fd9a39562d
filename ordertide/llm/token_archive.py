"""Token archives: the ids of all documents in one sequence, with compact boundaries.

An archive is a Parquet folder with one row per block of documents, in
ascending order of their ids:

======== =========== =====================================================
shard    int         output partition; shards follow each other by number
block    int         number of the block within its shard
before   long        ids in earlier blocks of the shard
doc_ids  array<long> the documents of the block
n_ids    long        ids in the block
low_bits int         bits of each boundary stored as they are
lower    binary      those bits, packed
upper    binary      the rest of each boundary in unary, packed
marks    binary      where every 256th boundary lies in ``upper`` (32 bits)
ids      binary      the ids, little-endian, 2 or 4 bytes each (``width``)
width    int         bytes of an id
======== =========== =====================================================

``lower`` and ``upper`` are the Elias-Fano form of the documents' ends. They
take about 2 + log2(ids per document) bits for each document, and ``marks``
lets a reader find any one of them without decoding the others.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.config import work_dir
from ordertide.llm.common import documents
from ordertide.llm.text_pieces import piece_encoder, read_definition

MARK_EVERY = 256
BLOCK_SCHEMA = (
    "shard int, block int, before long, doc_ids array<long>, n_ids long, low_bits int,"
    " lower binary, upper binary, marks binary, ids binary, width int"
)


class Boundaries:
    """A non-decreasing sequence of integers in Elias-Fano form."""

    def __init__(self, low_bits: int, lower: bytes, upper: bytes, marks: bytes):
        self.low_bits, self.lower, self.upper, self.marks = low_bits, lower, upper, marks

    @classmethod
    def of(cls, values: np.ndarray) -> Boundaries:
        """The form of ``values``, which has one entry at least."""
        values = values.astype(np.int64)
        low_bits = max(0, int(values[-1] // len(values)).bit_length() - 1)
        lows = (values[:, None] >> np.arange(low_bits)) & 1
        places = (values >> low_bits) + np.arange(len(values))
        unary = np.zeros(int(places[-1]) + 1, np.uint8)
        unary[places] = 1
        return cls(
            low_bits,
            np.packbits(lows.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(unary, bitorder="little").tobytes(),
            places[::MARK_EVERY].astype("<u4").tobytes(),
        )

    def _low(self, first: int, n: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(n, np.int64)
        begin = first * self.low_bits
        raw = np.frombuffer(self.lower, np.uint8)[begin // 8 : (begin + n * self.low_bits + 7) // 8]
        bits = np.unpackbits(raw, bitorder="little")[begin % 8 :][: n * self.low_bits]
        return bits.reshape(n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))

    def all(self, n: int) -> np.ndarray:
        """All ``n`` values."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.upper, np.uint8), bitorder="little"))
        return ((places - np.arange(n)) << self.low_bits) + self._low(0, n)

    def select(self, i: int) -> int:
        """Value number ``i``, from the nearest mark before it."""
        place = int(np.frombuffer(self.marks, "<u4")[i // MARK_EVERY])
        rest, byte = i % MARK_EVERY, place // 8
        window = 64
        while True:
            bits = np.unpackbits(np.frombuffer(self.upper[byte : byte + window], np.uint8), bitorder="little")
            bits[: place % 8] = 0
            ones = np.flatnonzero(bits)
            if len(ones) > rest:
                return ((byte * 8 + int(ones[rest]) - i) << self.low_bits) + int(self._low(i, 1)[0])
            window *= 2


def document_ids(block: dict, i: int) -> np.ndarray:
    """The ids of document number ``i`` of a block, found by two selections."""
    ends = Boundaries(block["low_bits"], block["lower"], block["upper"], block["marks"])
    start = ends.select(i - 1) if i else 0
    ids = np.frombuffer(block["ids"], f"<u{block['width']}")
    return ids[start : ends.select(i)]


def write_archive(
    docs: DataFrame,
    tokenizer: str,
    path: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = 0,
    block_ids: int = 1 << 20,
) -> None:
    """Encode every text, append ``end_id`` and write an archive to ``path``.

    Documents are stored in ascending order of ``key`` (nulls first, equal keys
    by text). A null text counts as empty, so its document holds ``end_id``
    alone. No documents give an archive without blocks. A block is closed once
    it holds ``block_ids`` ids; a longer document has a block of its own size.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition.value)
        end = end_id.to_bytes(encoder.width, "little")
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        parts: list[bytes] = []
        held = 0

        def block() -> pa.RecordBatch:
            ends = Boundaries.of(np.cumsum([len(p) for p in parts]) // encoder.width)
            row = {
                "shard": shard, "block": number, "before": before, "doc_ids": keys, "n_ids": held,
                "low_bits": ends.low_bits, "lower": ends.lower, "upper": ends.upper, "marks": ends.marks,
                "ids": b"".join(parts), "width": encoder.width,
            }
            return pa.RecordBatch.from_pylist([row], BLOCK_ARROW)

        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(t or "") + end
                keys.append(k)
                parts.append(ids)
                held += len(ids) // encoder.width
                if held >= block_ids:
                    yield block()
                    number, before, keys, parts, held = number + 1, before + held, [], [], 0
        if keys:
            yield block()

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


BLOCK_ARROW = pa.schema(
    [
        ("shard", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("n_ids", pa.int64()), ("low_bits", pa.int32()), ("lower", pa.binary()), ("upper", pa.binary()),
        ("marks", pa.binary()), ("ids", pa.binary()), ("width", pa.int32()),
    ]
)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: its key, where it starts, its length and a checksum.

    ``start`` counts the ids of all documents before it in the archive.
    ``ids_crc32`` is taken over its ids as little-endian 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per shard, so at most as many as the writing job had partitions.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = len(row["doc_ids"])
                ends = Boundaries(row["low_bits"], row["lower"], row["upper"], row["marks"]).all(n)
                starts = np.concatenate(([0], ends[:-1]))
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["before"] + row["base"]),
                        pa.array(ends - starts),
                        pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    placed = blocks.join(F.broadcast(bases), "shard")
    return placed.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")


def archived_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to a token archive and list them from its files."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = work_dir(spark, "token-archive")
    write_archive(documents(spark, data_dir), tokenizer, path)
    return read_archive(spark, path)

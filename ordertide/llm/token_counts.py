"""Token counts of documents of any length by overlapping, resynchronised chunks."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.common import documents, spread
from ordertide.llm.text_pieces import PieceEncoder, piece_encoder, read_definition

SCHEMA = "doc_id long, n_bytes long, n_tokens long, chunks int"


def count_in_chunks(encoder: PieceEncoder, text: str, chunk: int, overlap: int) -> tuple[int, int]:
    """Tokens of ``text`` and the number of chunks they were counted in.

    A chunk starts ``overlap`` characters before the end of the one before it,
    wherever that is, so its first tokens may be wrong, as may be the last ones
    of the chunk before. The two are spliced where both encodings start a piece
    at the same place with the same ids, far enough from the end. What precedes
    that place is right in the earlier chunk, and a piece depends only on what
    follows it, so the later chunk is right from there on. If there is no such
    place (a long run without a break), the overlap doubles until it holds all
    that is left of the earlier chunk, which the later one then replaces.
    """
    known = list(encoder.located(text[:chunk], 0))
    total, chunks, start, end = 0, 1, 0, chunk
    while end < len(text):
        reach, final = overlap, end - encoder.ahead
        while True:
            begin = max(start, end - reach)
            later = list(encoder.located(text[begin : end + chunk], begin))
            ids = dict(later)
            common = [at for at, piece in known if at <= final and ids.get(at) == piece]
            if common or begin == start:
                break
            reach *= 2
        cut = common[-1] if common else start
        total += sum(len(piece) for at, piece in known if at < cut)
        known = [(at, piece) for at, piece in later if at >= cut]
        end = min(len(text), end + chunk)
        if cut == start:
            chunk *= 2
        start, chunks = cut, chunks + 1
    return (total + sum(len(piece) for _, piece in known)) // encoder.width, chunks


def count_tokens(
    docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text", chunk: int = 1 << 16, overlap: int = 256
) -> DataFrame:
    """Bytes and tokens of every text by a byte-level ``tokenizers`` file.

    One row per row of ``docs``: the key, ``n_bytes``, ``n_tokens`` and the
    number of ``chunks`` the text was encoded in. A null text counts as empty:
    0 bytes and 0 tokens. Keys may repeat or be null. Special strings inside a
    text are handled as the library does by default.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            counted = [
                (len(encoder.encode(t)) // encoder.width, 1) if len(t) <= chunk else count_in_chunks(encoder, t, chunk, overlap)
                for t in texts
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array([n for n, _ in counted], pa.int64()),
                    pa.array([c for _, c in counted], pa.int32()),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "chunks"],
            )

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return spread(rows).mapInArrow(count, SCHEMA)


def token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds ``limit`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(documents(spark, data_dir), tokenizer)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "chunks")

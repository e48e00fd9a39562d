"""Byte-level BPE of texts of any length by joining encoded halves.

A long text is halved down to pieces that the library encodes at once. Two
neighbours are joined by encoding a window around their border again. The
window grows until its outer tokens provably agree with the neighbours':

* A token starts wherever a letter, digit or white space run begins after a
  visible character (except after an apostrophe), whatever lies around it. So
  nothing before such a place depends on what follows, and the reverse.
* Within one long run, tokens are the result of merges, and a sequence of
  tokens is the encoding of its bytes exactly if each adjacent pair is. Where
  the window and a neighbour share a whole token, both sequences can be spliced
  at it: every adjacent pair then comes from a valid encoding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.llm.common import documents, spread

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The second character of each match starts a token in any context.
_BORDER = regex.compile(
    r"[^\s\x1c-\x1f][ \t-\r]|\p{L}[^\s\p{L}]|\p{N}[^\s\p{N}]|[^\s\p{L}\p{N}'][\p{L}\p{N}]"
)

# The last character of a white space run may belong to the next match, so a
# window must not stop between the two.
_LAST_SPACE = regex.compile(r"(?![\x1c-\x1f])\s(?:\S|[\x1c-\x1f])")


class BpeTree:
    """Encodes and decodes as ``tiktoken`` does with the same ranks."""

    def __init__(self, ranks: bytes, leaf: int = 1 << 15, window: int = 64):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self._library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self._bytes = {i: t for t, i in table.items()}
        self.leaf, self.window = leaf, window

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self._library.encode_ordinary(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, middle: int, left: list[int], right: list[int]) -> list[int]:
        reach = self.window
        while True:
            begin, end = max(0, middle - reach), min(len(text), middle + reach)
            # One character more on each side shows whether a token starts at the edge.
            before = [m.start() + 1 for m in _BORDER.finditer(text, max(0, begin - 1), middle + 1, overlapped=True)]
            after = [m.start() + 1 for m in _BORDER.finditer(text, middle, min(len(text), end + 1), overlapped=True)]
            begin_known, end_known = begin == 0 or bool(before), end == len(text) or bool(after)
            if before:
                begin = before[0]
            if after:
                end = after[-1]
            elif _LAST_SPACE.match(text, end - 1):
                end += 1
            inner = self._library.encode_ordinary(text[begin:end])
            kept_left = self._cut_left(text, begin, middle, left, inner, begin_known)
            kept_right = kept_left and self._cut_right(text, middle, end, right, inner, end_known)
            if kept_right:
                (n_left, skip), (n_right, stop) = kept_left, kept_right
                if skip <= stop:
                    return left[:n_left] + inner[skip:stop] + right[n_right:]
            reach *= 2

    def _cut_left(self, text, begin, middle, left, inner, known) -> tuple[int, int] | None:
        """How many tokens of ``left`` stay, and how many of ``inner`` they replace."""
        size, n = len(text[begin:middle].encode()), len(left)
        starts = {}  # bytes from the window's start to a token's start: number of the token
        while n and size > 0:
            n -= 1
            size -= len(self._bytes[left[n]])
            starts[size] = n
        if known:
            return (n, 0) if size == 0 else None
        # White space at the very end of ``left`` was encoded as the end of a text.
        sure = len(text[begin : middle - 1].encode())
        at = 0
        for i, token in enumerate(inner):
            k = starts.get(at)
            at += len(self._bytes[token])
            if at > sure:
                break
            if k is not None and left[k] == token:
                return k + 1, i + 1
        return None

    def _cut_right(self, text, middle, end, right, inner, known) -> tuple[int, int] | None:
        """Where ``right`` goes on, and how many tokens of ``inner`` come before."""
        size, n = len(text[middle:end].encode()), 0
        ends = {}  # bytes from a token's end to the window's end: number of the token
        while n < len(right) and size > 0:
            size -= len(self._bytes[right[n]])
            ends[size] = n
            n += 1
        if known:
            return (n, len(inner)) if size == 0 else None
        at = 0
        for i in range(len(inner) - 1, 0, -1):
            k = ends.get(at)
            if k is not None and right[k] == inner[i]:
                return k, i
            at += len(self._bytes[inner[i]])
        return None

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf:
            return b"".join(map(self._bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def bpe_tree(ranks: bytes) -> BpeTree:
    """One encoder for each rank file in a Python worker, kept between its tasks."""
    return BpeTree(ranks)


def encode_texts(docs: DataFrame, ranks_path: str, *, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``ids`` (array of int) and ``decoded`` (binary).

    ``ids`` encodes the whole text without special tokens, ``decoded`` is what
    these ids stand for. A null text counts as empty. Columns of ``docs`` with
    one of the two names are replaced.
    """
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = bpe_tree(ranks.value)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [tree.encode(t or "") for t in part.column(text).to_pylist()]
                decoded = pa.array([tree.decode(i) for i in ids], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.list_(pa.int32())), decoded],
                    names=[*part.schema.names, "ids", "decoded"],
                )

    rows = spread(docs.drop(*[c for c in docs.columns if c.lower() in ("ids", "decoded")]))
    added = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())]
    out = T.StructType([*rows.schema.fields, *added])
    return rows.mapInArrow(encode, out)


def encoded_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode each document, decode its ids, and return digests of both."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(documents(spark, data_dir).select("doc_id", "text"), ranks_path)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

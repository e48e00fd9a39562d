"""Aligning two tokenizers' tokens of the same texts.

Two encodings of a text cut the same bytes at different places. A token of one
and a token of the other are linked where their bytes overlap, and the places
where both end a token cut the text into groups that stand for each other.

The ends of both encodings are two sorted sequences, joined by a merge path:
the merge of ``a`` and ``b`` is a path through a grid, and its crossing with a
diagonal is found by binary search. Diagonals at equal distances therefore cut
the merge into pieces of equal work, whatever the lengths of the documents. A
piece finds its overlaps without the others; a group that a cut goes through is
put together from its parts afterwards.

Documents are dealt into lots of bounded size. How many documents hold a linked
pair of ids is counted per lot, added up over all lots, and sent back to the
lots that hold the pair, so no task needs the counts of the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.common import documents, reread, spread
from ordertide.llm.text_pieces import PieceEncoder, read_definition

LOT_SCHEMA = (
    "lot long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,"
    " groups_sha256 array<string>, pairs array<long>, held_by array<long>, n_pairs array<long>, steps binary, times binary"
)


def crossing(a: np.ndarray, b: np.ndarray, diagonal: int) -> int:
    """How many of the first ``diagonal`` entries of the merge of ``a`` and ``b`` come from ``a``.

    Of equal entries, that of ``a`` comes first.
    """
    low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
    while low < high:
        middle = (low + high) // 2
        if a[middle] <= b[diagonal - middle - 1]:
            low = middle + 1
        else:
            high = middle
    return low


def merge_ends(a: np.ndarray, b: np.ndarray, work: int = 1 << 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The overlaps of two sequences of tokens over the same bytes, given where each token ends.

    Returns for each overlap the number of its token in ``a`` and in ``b``, and
    whether both end there, which closes a group. Both sequences rise and have
    the same last end. ``work`` is the number of ends that a piece merges.
    """
    diagonals = [*range(0, len(a) + len(b), work), len(a) + len(b)]
    taken = [crossing(a, b, d) for d in diagonals]
    cuts = [(i, d - i) for i, d in zip(taken, diagonals)]
    pieces = []
    for (i, j), (i_end, j_end) in zip(cuts, cuts[1:]):
        part_a, part_b = a[i:i_end], b[j:j_end]
        ends = np.union1d(part_a, part_b)
        # Of two equal ends, the cut may have left one to this piece.
        if i and len(ends) and ends[0] == a[i - 1]:
            ends = ends[1:]
        in_a = i + np.searchsorted(part_a, ends)
        in_b = j + np.searchsorted(part_b, ends)
        pieces.append((in_a, in_b, a[in_a] == b[in_b]))
    if not pieces:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(np.concatenate(parts) for parts in zip(*pieces))


class TokenPair:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece

        self.first = PieceEncoder(definition, plain=True)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = json.loads(definition)
        vocabulary = {**spec["model"]["vocab"], **{t["content"]: t["id"] for t in spec["added_tokens"]}}
        self.first_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            # One character stands for one byte.
            self.first_sizes[i] = len(token)
        self.second_bytes = [self._second_bytes(i) for i in range(self.second.get_piece_size())]
        self.second_sizes = np.array([len(t) for t in self.second_bytes], np.int64)
        # An id with what may follow it in a list of groups.
        n, m = len(self.first_sizes), len(self.second_bytes)
        self.written = [f"{i}{mark}".encode() for mark in ",|" for i in range(n)]
        self.written += [f"{i}{mark}".encode() for mark in ",;" for i in range(m)]

    def _second_bytes(self, i: int) -> bytes:
        if self.second.is_control(i) or self.second.is_unknown(i) or self.second.is_unused(i):
            return b""
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of both for each text; none where the second doesn't give back the text."""
        none = np.zeros(0, np.int64)
        for text, second in zip(texts, self.second.encode([t or "" for t in texts], num_threads=1)):
            whole = f" {text}"
            if text and b"".join(map(self.second_bytes.__getitem__, second)) == whole.encode():
                yield np.frombuffer(self.first.encode(whole), self.first.type).astype(np.int64), np.array(second, np.int64)
            else:
                yield none, none


@lru_cache(maxsize=1)
def token_pair(definition: str, model: bytes) -> TokenPair:
    """One pair of tokenizers in a Python worker, kept between its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenPair(definition, model)


def align_lot(pair: TokenPair, encoded: list[tuple[np.ndarray, np.ndarray]]) -> dict:
    """The columns of a lot but for its number and document ids.

    ``pairs`` are the distinct linked ids, the first's in the upper 32 bits, and
    ``held_by`` the documents that hold each. ``n_pairs`` counts the distinct
    pairs of each document; ``steps`` and ``times`` list them document by
    document: how far each lies after the one before, and how often it occurs.
    """
    n = len(encoded)
    sizes_a, sizes_b = (np.array([len(e[k]) for e in encoded]) for k in (0, 1))
    a, b = (np.concatenate([e[k] for e in encoded]) for k in (0, 1))
    # Both encodings of a document have the same bytes, so the ends of all
    # documents of the lot rise together and are merged as one.
    in_a, in_b, closes = merge_ends(np.cumsum(pair.first_sizes[a]), np.cumsum(pair.second_sizes[b]))
    doc = np.repeat(np.arange(n), sizes_a)[in_a]

    # The groups as text: ids of ``a`` and of ``b`` take turns, group by group.
    closing_a, closing_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    closing_a[in_a[closes]] = closing_b[in_b[closes]] = 1
    group_a, group_b = np.cumsum(closing_a) - closing_a, np.cumsum(closing_b) - closing_b
    before_a = np.concatenate(([0], np.cumsum(np.bincount(group_a)))) if len(a) else np.zeros(1, np.int64)
    before_b = np.concatenate(([0], np.cumsum(np.bincount(group_b)))) if len(b) else np.zeros(1, np.int64)
    codes = np.zeros(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + before_b[group_a]] = a + closing_a * len(pair.first_sizes)
    codes[np.arange(len(b)) + before_a[group_b + 1]] = 2 * len(pair.first_sizes) + b + closing_b * len(pair.second_sizes)
    digests, at = [], 0
    for size in (sizes_a + sizes_b).tolist():
        text = b"".join(map(pair.written.__getitem__, codes[at : at + size].tolist()))
        digests.append(hashlib.sha256(text[:-1]).hexdigest() if size else "")
        at += size

    pairs, which = np.unique((a[in_a] << 32) | b[in_b], return_inverse=True)
    held, times = np.unique(doc * max(len(pairs), 1) + which, return_counts=True)
    place = held % max(len(pairs), 1)
    n_pairs = np.bincount(held // max(len(pairs), 1), minlength=n)
    return {
        "n_a": sizes_a, "n_b": sizes_b, "n_groups": np.bincount(doc[closes], minlength=n),
        "n_links": np.bincount(doc, minlength=n), "groups_sha256": digests, "pairs": pairs,
        "held_by": np.bincount(place, minlength=len(pairs)), "n_pairs": n_pairs,
        "steps": np.diff(place, prepend=0).astype("<i4").tobytes(), "times": times.astype("<u4").tobytes(),
    }


def align_tokens(
    docs: DataFrame, first: str, second: str, *, key: str = "doc_id", text: str = "text", lot_tokens: int = 1 << 21
) -> DataFrame:
    """Align each text's tokens by a byte-level ``tokenizers`` file and a ``sentencepiece`` model.

    Returns one row per row of ``docs``: ``doc_id``, the tokens of each (``n_a``,
    ``n_b``), ``n_groups``, ``n_links``, ``n_best`` (links whose pair of ids is the
    one that most documents hold among all pairs with that first id, ties
    included), ``count_sum`` (over the links, how many documents hold the pair)
    and ``groups_sha256``, a digest of the groups of ids. Texts that are null,
    empty, or changed by the second tokenizer have no tokens. Keys may repeat.
    """
    context = docs.sparkSession.sparkContext
    with open(second, "rb") as f:
        given = context.broadcast((read_definition(first), f.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(*given.value)
        lot = TaskContext.get().partitionId() << 32
        keys: list[int | None] = []
        encoded: list[tuple[np.ndarray, np.ndarray]] = []
        held = 0

        def aligned() -> pa.RecordBatch:
            columns = {"lot": [lot], "doc_ids": [keys], **{k: [v] for k, v in align_lot(pair, encoded).items()}}
            return pa.RecordBatch.from_pydict(columns, LOT_ARROW)

        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                for k, ids in zip(part.column(0).to_pylist(), pair.encode(part.column(1).to_pylist())):
                    keys.append(k)
                    encoded.append(ids)
                    held += len(ids[0]) + len(ids[1])
                    if held >= lot_tokens or len(keys) >= lot_tokens:
                        yield aligned()
                        lot, keys, encoded, held = lot + 1, [], [], 0
        if keys:
            yield aligned()

    rows = spread(docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")))
    lots = reread(rows.mapInArrow(encode, LOT_SCHEMA), "token-lots")

    counted = lots.select(F.explode(F.arrays_zip("pairs", "held_by")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
    counts = reread(counted.agg(F.sum("p.held_by").alias("n")), "token-pairs")
    # One row for each id of the first tokenizer at most.
    most = counts.groupBy(F.shiftright("pair", 32).alias("first")).agg(F.max("n").alias("most"))
    rated = counts.join(F.broadcast(most), F.shiftright("pair", 32) == F.col("first"))
    rated = rated.select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    back = lots.select(F.col("lot").alias("of_lot"), F.posexplode("pairs").alias("place", "pair")).join(rated, "pair")

    def rate(lot: pa.Table, known: pa.Table) -> pa.Table:
        row = lot.to_pylist()[0]
        n = np.zeros(len(known), np.int64)
        best = np.zeros(len(known), np.int64)
        place = known.column("place").to_numpy()
        n[place] = known.column("n").to_numpy()
        best[place] = known.column("best").to_numpy(zero_copy_only=False)
        pair = np.cumsum(np.frombuffer(row["steps"], "<i4"), dtype=np.int64)
        times = np.frombuffer(row["times"], "<u4").astype(np.int64)
        sums = [np.concatenate(([0], np.cumsum(v[pair] * times))) for v in (best, n)]
        ends = np.cumsum(row["n_pairs"])
        begins = ends - row["n_pairs"]
        columns = [row[c] for c in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")]
        columns += [s[ends] - s[begins] for s in sums]
        return pa.table([*(pa.array(c, pa.int64()) for c in columns), pa.array(row["groups_sha256"], pa.string())], names=NAMES)

    parts = lots.drop("pairs", "held_by").groupBy("lot").cogroup(back.select("of_lot", "place", "n", "best").groupBy("of_lot"))
    return parts.applyInArrow(rate, ", ".join(f"{c} {'string' if c == NAMES[-1] else 'long'}" for c in NAMES))


NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
_LONGS = pa.list_(pa.int64())
LOT_ARROW = pa.schema(
    [
        ("lot", pa.int64()), ("doc_ids", _LONGS), ("n_a", _LONGS), ("n_b", _LONGS), ("n_groups", _LONGS),
        ("n_links", _LONGS), ("groups_sha256", pa.list_(pa.string())), ("pairs", _LONGS), ("held_by", _LONGS),
        ("n_pairs", _LONGS), ("steps", pa.binary()), ("times", pa.binary()),
    ]
)


def aligned_documents(spark: SparkSession, data_dir: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """Align the tokens of all documents by two public tokenizers."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    first = first or os.path.join(folder, "byte_bpe_50k.json")
    second = second or os.path.join(folder, "piece_bpe_32k.model")
    return align_tokens(documents(spark, data_dir), first, second)

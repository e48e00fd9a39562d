"""Scoring texts with a probabilistic suffix tree over bytes.

A context is the last few bytes before a position. It belongs to the tree if the
bytes after it are distributed otherwise than after the next shorter context: if
predicting them from it saves enough over the whole corpus. Each byte of a text is
predicted from the longest of its contexts in the tree, smoothed with the shorter
ones. The bytes of a word, with the space or end after it, thus give the word a
probability, and how often it occurs as a whole is added to that by the same rule. All
words that training lacks are one event, "a new word", which is as probable as in the
plain unigram score beside it.

The first bytes of a word have contexts that reach into the word before it. How much
more probable these make the bytes than contexts that begin at the space do, that much
more probable the word is here than elsewhere. This factor applies to every word, seen or
new, however often it occurs. Over all words that may follow, the probabilities still add
up to 1, but for the smoothing (within 0.3 % where tried).

Documents are dealt into blocks of bounded size. A block reports the words and runs
of bytes that it holds. Spark adds them up, grows the tree level by level, and sends
each block the counts and probabilities of its own words and runs, so no task needs
the whole vocabulary or tree, and both grow with the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.common import documents, reread, words_of
from ordertide.llm.language_codes import remainder

DEPTH = 4  # the longest context, in bytes
END = b"\n"  # no word holds a line feed
_BEFORE = b"\xff" * DEPTH  # not in any UTF-8 text: what stands before a text


def byte_streams(texts: Iterable[list[bytes]], size: int = 1 << 20) -> Iterable[tuple[np.ndarray, list[list[bytes]]]]:
    """Some texts at a time, as one array of bytes and as their tokens.

    In the array a space follows every word, and a line feed ends the text.
    """
    parts: list[bytes] = []
    tokens, held = [], 0
    for words in texts:
        tokens.append([*words, END])
        parts += [_BEFORE, b" ".join([*words, END])]
        held += len(parts[-1])
        if held >= size:
            yield np.frombuffer(b"".join(parts), np.uint8), tokens
            parts, tokens, held = [], [], 0
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), tokens


def runs_of(data: np.ndarray) -> np.ndarray:
    """For each byte after the first ``DEPTH``, itself and the ``DEPTH`` bytes before it, as an integer."""
    runs = np.zeros(len(data) - DEPTH, np.int64)
    for i in range(DEPTH + 1):
        runs = (runs << 8) | data[i : len(data) - DEPTH + i]
    return runs


def count_runs(texts: Iterable[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs in some texts, ascending, and how often each occurs."""
    counted = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for data, _ in byte_streams(texts, 1 << 23):
        counted.append(np.unique(runs_of(data)[data[DEPTH:] != 0xFF], return_counts=True))
    keys, at = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in counted]), len(keys)).astype(np.int64)


def _last_bytes(run: str, n: int) -> Column:
    return F.col(run).bitwiseAND(F.lit((1 << 8 * n) - 1))


def grow_tree(runs: DataFrame, least_gain: float) -> DataFrame:
    """The probability ``p`` of the last byte of each run, from the longest of its contexts in the tree.

    ``lift`` is ``p`` divided by the probability from the contexts that end before the
    last space is passed: what the words before add. It is 1 for runs without such bytes.

    ``runs`` has distinct runs and how often each occurs (``run``, ``n``; 0 for those
    that are only asked for). Level by level, a byte that followed a context ``n``
    times in ``total``, with ``kinds`` different bytes after it, gets
    ``(n + kinds * p) / (total + kinds)``, where ``p`` is its probability after
    the next shorter context. The context joins the tree if that saves
    ``least_gain`` nats on all the bytes after it; else ``p`` stays.
    """
    tree = None
    for depth in range(DEPTH + 1):
        suffix = _last_bytes("run", depth + 1).alias("suffix")
        after = runs.groupBy(suffix).agg(F.sum("n").alias("n"))
        if tree is None:
            after = after.withColumns({"p": F.lit(1 / 256), "lift": F.lit(1.0)})
        else:
            shorter = tree.withColumnRenamed("suffix", "shorter")
            # One and two bytes have 65,792 values in all.
            shorter = F.broadcast(shorter) if depth <= 2 else shorter
            after = after.join(shorter, _last_bytes("suffix", depth) == F.col("shorter")).drop("shorter")
        # At most 256 rows each.
        context = Window.partitionBy(F.shiftright("suffix", 8))
        total, kinds = F.sum("n").over(context), F.count_if(F.col("n") > 0).over(context)
        mixed = after.withColumn("mixed", F.when(total > 0, (F.col("n") + kinds * F.col("p")) / (total + kinds)).otherwise(F.col("p")))
        gain = F.sum(F.col("n") * F.log(F.col("mixed") / F.col("p"))).over(context)
        chosen = mixed.withColumn("chosen", F.when(gain >= least_gain, F.col("mixed")).otherwise(F.col("p")))
        # The context's first byte lies before a space that the next shorter context holds.
        beyond = F.lit(False)
        for i in range(1, depth):
            beyond |= F.shiftright("suffix", 8 * i).bitwiseAND(F.lit(0xFF)) == 0x20
        lift = F.when(beyond, F.col("lift") * F.col("chosen") / F.col("p")).otherwise(1.0)
        tree = chosen.select("suffix", F.col("chosen").alias("p"), lift.alias("lift"))
    return tree.withColumnRenamed("suffix", "run")


def score_texts(
    docs: DataFrame,
    learn: Column,
    *,
    key: str = "doc_id",
    text: str = "text",
    least_gain: float = 10.0,
    block_bytes: int = 1 << 24,
) -> DataFrame:
    """Score every text by what the rows with ``learn`` hold.

    Tokens are a text's words with A-Z lower-cased and one end; a null or blank
    text is an end alone. Returns one row per row of ``docs``: ``doc_id``,
    ``learned``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (unigrams with one added to each count) and
    ``score`` (the suffix tree), both log10 probabilities. See ``grow_tree`` for
    ``least_gain``. Without rows to learn from, all bytes are equally probable.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learned"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))

    def report(table: pa.Table) -> pa.Table:
        split: dict[bool, list[str | None]] = {True: [], False: []}
        for t, learned in zip(table.column("text").to_pylist(), table.column("learned").to_pylist()):
            split[learned].append(t)
        words: Counter[bytes] = Counter({END: len(split[True])})
        for t in split[True]:
            words.update(words_of(t))
        runs, times = count_runs(map(words_of, split[True]))
        # What only other texts hold is asked for with a count of 0.
        others = {w for t in split[False] for w in words_of(t)} - words.keys()
        asked = np.setdiff1d(count_runs(map(words_of, split[False]))[0], runs, assume_unique=True)
        n_words, n_runs = len(words) + len(others), len(runs) + len(asked)
        return pa.table(
            {
                "block": pa.repeat(table.column("block")[0], n_words + n_runs),
                "word": pa.chunked_array([pa.array([*words, *others], pa.binary()), pa.nulls(n_runs, pa.binary())]),
                "run": pa.chunked_array([pa.nulls(n_words, pa.int64()), runs, asked]),
                "n": pa.chunked_array([pa.array([*words.values(), *[0] * len(others)], pa.int64()), times, np.zeros(len(asked), np.int64)]),
            }
        )

    reported = reread(rows.groupBy("block").applyInArrow(report, "block int, word binary, run long, n long"), "block-counts")
    words, runs = (reported.where(f"{c} is not null").select("block", c, "n") for c in ("word", "run"))
    totals = reread(words.groupBy("word").agg(F.sum("n").alias("total")), "word-counts")
    tree = reread(grow_tree(reread(runs.groupBy("run").agg(F.sum("n").alias("n")), "run-counts"), least_gain), "suffix-tree")
    n, distinct = totals.select(F.coalesce(F.sum("total"), F.lit(0)), F.count_if(F.col("total") > 0)).first()
    new = 1 / (n + distinct + 1)

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        is_word = known.column("word").is_valid()
        of_words, of_runs = known.filter(is_word), known.filter(known.column("run").is_valid())
        counts = of_words.column("total").to_numpy()
        place = dict(zip(of_words.column("word").to_pylist(), range(len(counts))))
        keys = of_runs.column("run").to_numpy()
        order = np.argsort(keys)
        keys, logs = keys[order], np.log10([of_runs.column(c).to_numpy()[order] for c in ("p", "lift")])
        lengths, in_training, base, scores = [], [], [], []
        for data, texts in byte_streams(map(words_of, table.column("text").to_pylist())):
            sizes = [len(t) for t in texts]
            seen = counts[np.fromiter((place[w] for t in texts for w in t), np.int64, sum(sizes))]
            begins = np.cumsum([0, *sizes[:-1]])
            spelt, lift = spelling(data, keys, logs)
            lengths += sizes
            in_training += np.add.reduceat((seen > 0).astype(np.int64), begins).tolist()
            base += np.add.reduceat(np.log10((seen + 1) / (n + distinct + 1)), begins).tolist()
            # A word's count is smoothed with its spelling, as a context is with the next shorter one.
            known_word = (seen + distinct * 10 ** (spelt - lift)) / max(n + distinct, 1)
            each = np.where(seen > 0, np.log10(np.maximum(known_word, 1e-300)) + np.log10(1 - new or 1), np.log10(new) if n else spelt)
            scores += np.add.reduceat(each + lift, begins).tolist()
        return pa.table(
            {
                "doc_id": table.column("doc_id"), "learned": table.column("learned"),
                "n_tokens": pa.array(lengths, pa.int64()), "n_known": pa.array(in_training, pa.int64()),
                "train_tokens": pa.array([n] * len(lengths), pa.int64()),
                "base_score": pa.array(base, pa.float64()), "score": pa.array(scores, pa.float64()),
            }
        )

    none = F.lit(None)
    back = words.select("block", "word").join(totals, "word").select(
        "block", "word", "total", none.cast("long").alias("run"), none.cast("double").alias("p"), none.cast("double").alias("lift")
    )
    back = back.unionByName(
        runs.select("block", "run").join(tree, "run").select(
            "block", none.cast("binary").alias("word"), none.cast("long").alias("total"), "run", "p", "lift"
        )
    )
    schema = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.groupBy("block").cogroup(back.groupBy("block")).applyInArrow(score, schema)


def spelling(data: np.ndarray, runs: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Each row of ``logs``, which has a value per run (``runs`` ascending), added up over the bytes of each token of a byte stream."""
    symbols, before = data[DEPTH:], data[DEPTH - 1 : -1]
    real = symbols != 0xFF
    each = np.zeros((len(logs), len(symbols)))
    each[:, real] = logs[:, np.searchsorted(runs, runs_of(data)[real])]
    return np.add.reduceat(each, np.flatnonzero(real & ((before == 0x20) | (before == 0xFF))), axis=1)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a seventh of them is held out of what the model learns."""
    held_out = remainder("doc_id", 7) == 2
    scored = score_texts(documents(spark, data_dir), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), *scored.columns[2:])

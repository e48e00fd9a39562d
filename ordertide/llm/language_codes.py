"""Language identification with error-correcting output codes.

Every language has a codeword. One binary classifier per bit reads hashed byte
n-grams of the whole text and predicts that bit. The language whose codeword
loses least over all bits wins, so a few wrong bits don't change the answer.
Where the runner-up loses hardly more, the text is marked as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.llm.common import documents, spread
from ordertide.llm.source_mixing import drawn

BINS = 1 << 12
UNKNOWN = "und"


def ngram_profile(text: str) -> np.ndarray:
    """The text's byte n-grams of one to three bytes as a vector of length 1."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    total = np.bincount(data, minlength=BINS)
    gram = data
    for width in (1, 2):
        gram = gram[:-1] * np.uint32(0x9E3779B1) + data[width:]
        total = total + np.bincount((gram * np.uint32(0x85EBCA6B)) >> np.uint32(20), minlength=BINS)
    # Square roots keep frequent n-grams from drowning the telling ones.
    profile = np.sqrt(total.astype(np.float32))
    return profile / np.linalg.norm(profile)


def codewords(n: int, bits: int) -> np.ndarray:
    """``n`` different rows of +1 and -1 that lie far apart, the best of many draws."""
    draw = np.random.default_rng(7)
    best, apart = None, -1
    for _ in range(300):
        code = draw.choice([-1.0, 1.0], (n, bits))
        same = (code @ code.T)[~np.eye(n, dtype=bool)]
        distance = (bits - same.max()) / 2
        if distance > apart and (abs(code.sum(0)) < n).all():
            best, apart = code, distance
    if best is None or apart <= 0:
        return codewords(n, bits + 4)
    return best


@dataclass
class LanguageModel:
    """``weights`` has one column per bit, ``code`` one row per language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, score from 0 to 1 and whether the answer is ambiguous."""
        readable = [i for i, t in enumerate(texts) if t and self.languages and any(map(str.isalpha, t))]
        out = [(UNKNOWN, 0.0, False)] * len(texts)
        for begin in range(0, len(readable), 256):
            part = readable[begin : begin + 256]
            votes = np.stack([ngram_profile(texts[i]) for i in part]) @ self.weights
            losses = (np.exp(-2 * votes[:, None, :] * self.code[None]) * self.bit_weights).sum(2)
            share = np.exp(-4 * (losses - losses.min(1, keepdims=True)))
            share /= share.sum(1, keepdims=True)
            first = losses.argmin(1)
            top = share[np.arange(len(part)), first]
            for i, language, score in zip(part, first.tolist(), top.tolist()):
                out[i] = (self.languages[language], min(1.0, score), score < 0.5)
        return out


def train(docs: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id", sample_rows: int = 1600, bits: int = 15) -> LanguageModel:
    """Fit a model on a bounded sample of labelled texts.

    About ``sample_rows`` rows are drawn by a hash of their key, the same
    number for each language or all it has, and never more than twice as many
    in total. Their whole texts are read on the executors; the driver gets one
    profile of ``BINS`` numbers for each. Rows without text or label are
    ignored; without any the model answers ``und`` to every text.
    """
    labelled = docs.where(F.col(lang).isNotNull() & (F.char_length(F.col(text)) > 0))
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    if not sizes:
        return LanguageModel([], np.empty((0, 0)), np.empty((BINS, 0)), np.empty(0))
    chances = F.create_map(*[F.lit(x) for l, n in sizes.items() for x in (l, sample_rows / len(sizes) / n)])
    sample = labelled.where(drawn(F.coalesce(F.col(key).cast("string"), F.lit("")), 3) < F.element_at(chances, F.col(lang)))

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [ngram_profile(t).astype(np.float16).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["lang", "profile"])

    rows = sample.select(F.col(lang).alias("lang"), F.col(text).alias("text")).limit(2 * sample_rows)
    got = sorted(map(tuple, rows.mapInArrow(profiles, "lang string, profile binary").collect()))
    languages = sorted({l for l, _ in got})
    if len(languages) < 2:
        only = languages or sorted(sizes)[:1]
        return LanguageModel(only, np.ones((1, 1)), np.zeros((BINS, 1)), np.ones(1))
    x = np.stack([np.frombuffer(p, np.float16) for _, p in got]).astype(np.float32)
    code = codewords(len(languages), bits)
    y = code[[languages.index(l) for l, _ in got]]
    # Ridge regression on the signs, solved over the rows, which are fewer than the bins.
    gram = x @ x.T
    solved = np.linalg.solve(gram + 0.01 * np.eye(len(x), dtype=np.float32), y)
    weights = (x.T @ solved).astype(np.float32)
    # A bit that the sample itself gets wrong counts less.
    right = ((x @ weights) * y > 0).mean(0)
    return LanguageModel(languages, code, weights, right / right.sum())


def identify(docs: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous``.

    Null texts and texts without a letter get ``und``, the score 0 and are not
    ambiguous. Columns of ``docs`` with these names are replaced.
    """
    rows = spread(docs.drop(*[c for c in docs.columns if c.lower() in ("lang_pred", "score", "ambiguous")]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.predict(batch.column(batch.schema.get_field_index(text)).to_pylist())
            kinds = (pa.string(), pa.float64(), pa.bool_())
            added = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "lang_pred", "score", "ambiguous"])

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())]
    return rows.mapInArrow(predict, T.StructType([*rows.schema.fields, *added]))


def remainder(key: str, parts: int) -> Column:
    """The crc32 of a key's text modulo ``parts``, which splits documents into folds."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(parts)), F.lit(0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text; a quarter of them is held out of training."""
    docs = documents(spark, data_dir)
    held_out = remainder("doc_id", 4) == 2
    model = train(docs.where(~held_out))
    found = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")

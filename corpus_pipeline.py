"""Prepare a table of documents for training: filter, clean, deduplicate, mix, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All stages but
the last return the columns of ``docs``. Of rows repeated whole one stays. When
sources are mixed, rows with the same ``doc_id`` share a verdict and rows without
one are kept. An empty table passes through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.bpe_tree import encode_texts
from ordertide.llm.common import WORD, documents, reread
from ordertide.llm.language_codes import UNKNOWN, identify, train
from ordertide.llm.line_dedup import drop_common_lines
from ordertide.llm.near_dedup import near_copies
from ordertide.llm.source_mixing import form, mix


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters and ambiguous ones go."""
    found = identify(docs, train(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous")).select(*docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which a line that ten or more of them share stays only where it occurs first.

    A document that has no words left goes: all its lines stand in earlier ones.
    """
    kept = drop_common_lines(docs, keep_first=True)
    kept = kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(WORD))
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return kept.withColumn("n_chars", length).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies, also where ids are missing or repeated."""
    # Written once, so that every read sees the same numbers.
    numbered = reread(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    dropped = near_copies(numbered, key="_row").where("not kept").select(F.col("doc_id").alias("_row"))
    return numbered.join(dropped, "_row", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that large sources and languages don't crowd out the others."""
    categories = {"source": F.col("source"), "lang": F.col("lang"), "topic": form(F.col("text"))}
    dropped = mix(docs, categories).where("not sampled").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    out = encode_texts(docs.select("doc_id", "source", "lang", "text"), ranks)
    whole = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return out.select("doc_id", "source", "lang", "ids", F.size("ids").alias("n_tokens"), whole.alias("decodes"))


STAGES = [
    ("language", known_language),
    ("common lines", without_common_lines),
    ("near copies", one_of_near_copies),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = reread(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

"""Reading documents, staging results and text rules shared by the operators."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.config import work_dir
from ordertide.sources.topics import spread_for_parsing as spread

__all__ = ["documents", "lower_ascii", "reread", "spread", "token_counted", "words_of", "ASCII_SPACE", "SPACES"]

# Words are what lies between these characters: space, tab and the line breaks.
ASCII_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def reread(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    This cuts the lineage: later jobs start from the files, which survive the
    loss of any executor, and the work before them is done once.
    """
    path = work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is.

    ``lower`` does the same to pure ASCII, and much faster than ``translate``.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def token_counted(text: Column) -> Column:
    """The number of words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8 with A-Z lower-cased.

    ``bytes`` methods know ASCII only, so they split and lower-case by exactly
    the characters named above.
    """
    return text.encode().lower().split() if text else []


# Every character that some tokenizer's pattern may take for white space.
SPACES = r"\t-\r\x1c-\x20\x85\xa0\u1680\u180e\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WIDE_GAP = re.compile(f"[{SPACES}] ")
_GAP = re.compile(f"(?<=[^{SPACES}]) ")


def cut_at_gaps(text: str) -> list[str]:
    """Cut ``text`` at every single space that follows a visible character.

    Byte-level BPE splits text by a pattern before it merges bytes. No match of
    that pattern has white space after a visible character, and none looks
    back, so a token always starts at such a space and what stands before it
    has no influence on what follows. The space itself is dropped: all parts
    but the first began with one.
    """
    return _GAP.split(text) if _WIDE_GAP.search(text) else text.split(" ")

"""Exact deduplication of texts by recipes of content-defined chunks.

Every text is cut where its own content says so, so equal texts give equal
chunks. Chunks are reduced to short identifiers, which are verified: where two
different chunks share a 64-bit hash, each gets a number of its own beside it.
Texts are equal exactly if their ordered lists of identifiers are. Only hashes
and identifiers are moved between machines, never the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.common import documents, lower_ascii, reread

# A chunk has 1,000 characters at least and ends after the next "e" that a
# space follows, or after 4,000.
CHUNK = r"(?s).{1000}(?:.{0,2999}?e(?= )|.{0,3000})|.+"


def exact_copies(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group equal texts and name the row that stays.

    Texts are equal if they are identical after lower-casing A-Z; null counts
    as empty. Of equal texts the row with the largest key stays (of equal keys,
    one of them). Returns one row per row of ``docs``: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text.
    """
    plain = F.coalesce(lower_ascii(F.col(text).cast("string")), F.lit(""))
    cut = docs.select(F.col(key).cast("long").alias("doc_id"), plain.alias("text")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(
            F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)),
            lambda c: F.struct(F.xxhash64(c).alias("hash"), F.unhex(F.sha2(c, 256)).alias("digest")),
        ).alias("chunks"),
    )
    rows = reread(cut, "chunk-recipes")

    chunks = rows.select("row", F.posexplode("chunks").alias("at", "chunk")).select("row", "at", "chunk.*")
    # Chunks per hash that are not the same: none, but for hash collisions.
    collided = (
        chunks.groupBy("hash")
        .agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
        .where("low <> high")
        .select("hash")
        .join(chunks.select("hash", "digest").distinct(), "hash")
        .groupBy("hash")
        .agg(F.sort_array(F.collect_set("digest")).alias("digests"))
    )
    verified = chunks.join(collided, "hash", "left").select(
        "row",
        F.struct("at", "hash", F.coalesce(F.array_position("digests", F.col("digest")), F.lit(0)).alias("number")).alias("id"),
    )
    recipes = verified.groupBy("row").agg(F.sort_array(F.collect_list("id")).alias("recipe"))
    listed = rows.select("row", "doc_id", "text_sha256").join(recipes, "row", "left")
    listed = reread(listed.withColumn("recipe", F.coalesce("recipe", F.array().cast(recipes.schema["recipe"].dataType))), "recipes")

    groups = listed.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row")).alias("stays"), F.count("*").alias("group_size")
    )
    return listed.join(groups, "recipe").select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, and which copy of each stays."""
    return exact_copies(documents(spark, data_dir))


# What ``exact_duplicates`` returns, stated over the texts themselves.
EXACT_DUPLICATES_SQL = """
WITH plain AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM plain WINDOW same AS (PARTITION BY text)
"""

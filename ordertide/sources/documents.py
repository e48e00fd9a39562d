"""Reading an order-document collection.

A collection is a Parquet folder of ``_id STRING, doc STRING`` rows (doc is
compact JSON text), or a MongoDB collection through the ``mongodb``
connector where it is installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(
    spark: SparkSession,
    path: str | None = None,
    *,
    mongo: dict[str, str] | None = None,
) -> DataFrame:
    """The stored documents as ``_id, doc`` (doc as JSON text)."""
    if mongo is not None:
        df = spark.read.format("mongodb").options(**mongo).load()
        others = [c for c in df.columns if c != "_id"]
        return df.select(
            F.col("_id").cast("string").alias("_id"),
            F.to_json(F.struct(*others)).alias("doc"),
        )
    if path is None:
        raise ValueError("read_documents needs a path or MongoDB options")
    return spark.read.parquet(path).select("_id", "doc")

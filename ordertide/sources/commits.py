"""Reading consumer-group offset commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.schemas import COMMIT_SCHEMA


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """The commit log: one row per offset commit of a consumer group."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)

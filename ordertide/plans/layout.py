"""Where the project's tables live inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.config import prepare_session
from ordertide.sources.commits import read_commits
from ordertide.sources.documents import read_documents
from ordertide.sources.tables import read_order_table
from ordertide.sources.topics import TopicLog, spread_for_parsing


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def topic_log(data_dir: str) -> TopicLog:
    return TopicLog(path=table_path(data_dir, "topic_messages"))


def topic_records(
    spark: SparkSession, data_dir: str, topic: str | None = None, *, parse: bool = False
) -> DataFrame:
    """The log's records (of one topic if given); ``parse`` when the job parses payloads."""
    prepare_session(spark)
    records = topic_log(data_dir).read(spark, [topic] if topic else None)
    return spread_for_parsing(records) if parse else records


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_order_table(spark, table_path(data_dir, "order_rows"))


def order_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, table_path(data_dir, "order_docs"))


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_commits(spark, table_path(data_dir, "group_offsets"))


def site_log(data_dir: str) -> TopicLog:
    """The log of the second site, which keeps its own order table."""
    return TopicLog(path=table_path(data_dir, "site_messages"))


def site_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_order_table(spark, table_path(data_dir, "site_rows"))

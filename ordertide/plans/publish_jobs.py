"""Producer jobs: publishing orders, heartbeats and raw payloads to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.config import work_dir
from ordertide.functions.orders import encode_order_json
from ordertide.plans.layout import order_rows, topic_records
from ordertide.schemas import DEFAULT_TOPIC, ORDER_FIELDS
from ordertide.sinks.topics import publish
from ordertide.sources.topics import TopicLog

# The health-check payload, byte for byte.
HEARTBEAT = b'{"healthcheck":"ok"}'


def _target(spark: SparkSession, label: str) -> TopicLog:
    return TopicLog(path=f"{work_dir(spark, label)}/log")


def publish_orders(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Publish every stored order (non-null order_id) as keyless JSON, continuing the topic's offsets.

    The new records go to a new log folder; the topic's existing records
    fix where each partition continues.
    """
    rows = order_rows(spark, data_dir).where(F.col("order_id").isNotNull())
    messages = rows.select(
        F.lit(None).cast("binary").alias("key"),
        encode_order_json(F.struct(*[F.col(c) for c in ORDER_FIELDS])).alias("value"),
    )
    existing = topic_records(spark, data_dir, topic)
    return publish(spark, messages, _target(spark, "publish-orders"), topic, existing=existing)


def publish_heartbeat(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Send one health-check message to the topic; the appended record."""
    existing = topic_records(spark, data_dir, topic)
    beat = spark.createDataFrame([(None, HEARTBEAT)], "key binary, value binary")
    return publish(spark, beat, _target(spark, "heartbeat"), topic, existing=existing)


def topic_publish(
    spark: SparkSession,
    data_dir: str,
    source_topic: str = DEFAULT_TOPIC,
    target_topic: str = "orders.mirror",
    partitions: int = 6,
) -> DataFrame:
    """Copy every payload of one topic, keyless and byte-identical, to an empty topic."""
    values = topic_records(spark, data_dir, source_topic).select(
        F.lit(None).cast("binary").alias("key"), "value"
    )
    target = _target(spark, "mirror")
    return publish(spark, values, target, target_topic, partitions=list(range(partitions)),
                   existing=spark.createDataFrame([], "topic string, partition int, offset long"))


TOPIC_PUBLISH_COUNT_SQL = "SELECT count(*) AS records FROM topic_messages WHERE topic = 'orders.events'"

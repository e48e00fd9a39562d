"""Republishing a live topic: orders to a clean topic, everything else to a dead-letter topic.

Each micro-batch is appended to both topics as it arrives. On a file-backed log
a record's partition and offset follow from its place in the source and from how
many records were relayed before its batch. A batch that is repeated after a
crash therefore gets the same offsets and replaces what it had written.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.operators.offsets import number_records
from ordertide.operators.routing import classify_messages
from ordertide.schemas import DEFAULT_TOPIC, ENVELOPE_SCHEMA
from ordertide.sources.tables import read_stored
from ordertide.sources.topics import TopicLog
from ordertide.streaming.runs import trigger_for

CLEAN_TOPIC = "orders.clean"
REJECTED_TOPIC = "orders.rejected"

PROGRESS = "topic string, relayed long, after_batch long"


class RelayWriter:
    """``foreachBatch`` body: deal a batch's records to the partitions of their target topics."""

    def __init__(self, target: TopicLog, progress_path: str, clean: str, rejected: str, partitions: int):
        self.target = target
        self.progress_path = progress_path
        self.topics = sorted((clean, rejected))
        self.clean, self.rejected = clean, rejected
        self.partitions = partitions
        self._relayed: dict[str, int] | None = None

    def _before(self, spark: SparkSession, batch_id: int) -> dict[str, int]:
        """Records relayed to each topic by earlier batches: read once after a (re)start."""
        if self._relayed is None:
            earlier = read_stored(spark, self.progress_path, PROGRESS).where(F.col("after_batch") < batch_id)
            rows = earlier.groupBy("topic").agg(F.max("relayed").alias("relayed")).collect()
            self._relayed = dict.fromkeys(self.topics, 0) | {r["topic"]: r["relayed"] for r in rows}
        return self._relayed

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        to = F.when(F.col("route") == "order", self.clean).otherwise(self.rejected)
        routed = batch.select("value", to.alias("topic"), "partition", "offset")
        if self.target.is_kafka:
            routed.select("topic", "value").write.format("kafka").options(**self.target.kafka).save()
            return
        routed = routed.persist()
        try:
            before = self._before(spark, batch_id)
            counts = dict(routed.groupBy("topic").count().collect())
            # Numbers run over both topics, in the order of their names.
            first, second = self.topics
            start = F.when(F.col("topic") == first, before[first]).otherwise(before[second] - counts.get(first, 0))
            place = F.col("n") - 1 + start
            published = number_records(routed).select(
                F.lit(None).cast("binary").alias("key"),
                "value",
                "topic",
                (place % self.partitions).cast("int").alias("partition"),
                F.floor(place / self.partitions).cast("long").alias("offset"),
                F.lit(datetime.now(timezone.utc)).cast("timestamp").alias("timestamp"),
                F.lit(0).alias("timestampType"),
                F.lit(batch_id).cast("long").alias("batch_id"),
            )
            _replace_batch(published, self.target.path)
            after = {t: before[t] + counts.get(t, 0) for t in self.topics}
            rows = [(t, n, batch_id) for t, n in after.items()]
            progress = spark.createDataFrame(rows, PROGRESS).coalesce(1)
            _replace_batch(progress.withColumn("batch_id", F.col("after_batch")), self.progress_path)
            self._relayed = after
        finally:
            routed.unpersist()


def _replace_batch(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def start_relay(
    spark: SparkSession,
    source: TopicLog,
    target: TopicLog,
    progress_path: str,
    checkpoint: str,
    *,
    topic: str = DEFAULT_TOPIC,
    clean: str = CLEAN_TOPIC,
    rejected: str = REJECTED_TOPIC,
    partitions: int = 4,
    once: bool = False,
    max_per_trigger: int | None = None,
    parallelism: int | None = None,
) -> StreamingQuery:
    """Relay ``topic`` to the ``clean`` and ``rejected`` topics of ``target``, without keys, bytes unchanged.

    On a file-backed target both topics belong to the relay alone, have
    ``partitions`` partitions, and get offsets from 0 without gaps; a restart
    with the same checkpoint and ``progress_path`` neither loses nor repeats a
    record. On Kafka the broker assigns offsets, and a batch repeated after a
    crash may be sent twice.
    """
    stream = source.stream(spark, [topic], max_per_trigger=max_per_trigger, parallelism=parallelism)
    writer = RelayWriter(target, progress_path, clean, rejected, partitions)
    return (
        classify_messages(stream)
        .writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_for(once))
        .start()
    )


def read_relayed(spark: SparkSession, target: TopicLog) -> DataFrame:
    """The records of both topics, as appended; none before the first batch."""
    return read_stored(spark, target.path, ENVELOPE_SCHEMA)

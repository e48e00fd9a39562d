"""Publishing records to a topic.

On Kafka the broker assigns partitions and offsets.  A file-backed topic
log has no broker, so offsets are assigned here, the way a broker would:
each target partition continues from its previous end without gaps.

Messages are dealt round-robin.  They are first staged as Parquet in the
shared folder, each row stored with its input split ``s`` and its index
``i`` within the split (from ``monotonically_increasing_id``), so that every
later read, and every task retry, sees the same numbering.  The row's
global number is ``g = before(s) + i``, where ``before`` is a running sum of
per-split row counts (one small row per split; the counts read only the
split column).  Row ``g`` goes to partition ``g mod P`` at offset
``end(p) + g div P``, so every partition continues without gaps.  No
shuffle of the messages is needed, and the stage is removed afterwards.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.config import remove_own_folder, work_dir
from ordertide.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from ordertide.sources.topics import TopicLog

_LOCAL_BITS = 33

# A per-split table (two longs a row) below this many rows is broadcast;
# a larger one is joined by shuffle instead.
BROADCAST_SPLIT_ROWS = 1_000_000


def partition_ends(existing: DataFrame, topic: str) -> DataFrame:
    """``partition, next_offset`` of each partition of ``topic`` in ``existing``."""
    return (
        existing.where(F.col("topic") == topic)
        .groupBy("partition")
        .agg((F.max("offset") + 1).alias("next_offset"))
    )


def stage_messages(messages: DataFrame, stage_path: str) -> DataFrame:
    """Write ``key, value`` with a stable split and in-split index; read them back."""
    mid = F.monotonically_increasing_id()
    staged = messages.select(
        "key",
        "value",
        F.shiftright(mid, _LOCAL_BITS).alias("_split"),
        mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
    )
    staged.write.parquet(stage_path)
    return messages.sparkSession.read.parquet(stage_path)


def assign_offsets(
    spark: SparkSession,
    staged: DataFrame,
    topic: str,
    ends: DataFrame,
    partitions: list[int],
    published_at: datetime,
    n_splits: int,
) -> DataFrame:
    """Envelope rows for staged messages (see ``stage_messages``) appended to ``topic``.

    ``ends`` gives each partition's next offset (missing partitions start
    at 0); ``partitions`` lists the topic's partitions; ``n_splits`` bounds
    the number of distinct splits.
    """
    if not partitions:
        raise ValueError(f"topic {topic!r} has no partitions to publish to")
    n_parts = len(partitions)
    sizes = staged.groupBy("_split").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_split", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    if n_splits <= BROADCAST_SPLIT_ROWS:
        before = F.broadcast(before)
    slots = spark.createDataFrame(
        [(slot, p) for slot, p in enumerate(partitions)], "_slot int, partition int"
    ).join(F.broadcast(ends), "partition", "left")
    numbered = staged.join(before, "_split").withColumn("_g", F.col("_before") + F.col("_local"))
    dealt = numbered.withColumn("_slot", (F.col("_g") % n_parts).cast("int")).join(F.broadcast(slots), "_slot")
    out = dealt.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        (F.coalesce("next_offset", F.lit(0)) + F.floor(F.col("_g") / n_parts)).cast("long").alias("offset"),
        F.lit(published_at).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    return out.select(*ENVELOPE_COLUMNS)


def publish(
    spark: SparkSession,
    messages: DataFrame,
    target: TopicLog,
    topic: str,
    *,
    existing: DataFrame | None = None,
    partitions: list[int] | None = None,
    published_at: datetime | None = None,
) -> DataFrame | None:
    """Append keyless or keyed messages (``key``, ``value`` columns) to a topic.

    Kafka: the connector writes and the broker assigns offsets; returns None.
    File log: offsets continue each partition's end in ``existing`` (the
    log's current records, read from ``target`` when None); ``partitions``
    defaults to the partitions seen in ``existing``.  The new records are
    appended to ``target.path`` in one write job and returned, read back
    from the log (they share one publish time).
    """
    if "key" not in messages.columns:
        messages = messages.withColumn("key", F.lit(None).cast("binary"))
    if target.is_kafka:
        # Acknowledged by all replicas, and an idempotent producer, so a
        # send retried inside a task is not stored twice.
        (
            messages.select("key", "value")
            .write.format("kafka")
            .options(**target.kafka)
            .option("kafka.acks", "all")
            .option("kafka.enable.idempotence", "true")
            .option("topic", topic)
            .save()
        )
        return None
    if existing is None:
        existing = _read_or_empty(spark, target, topic)
    # Partition ends are one row per partition: small, and frozen here so
    # that re-reading the log after the append cannot shift the offsets.
    end_rows = partition_ends(existing, topic).collect()
    ends = spark.createDataFrame(
        [(r["partition"], r["next_offset"]) for r in end_rows], "partition int, next_offset long"
    )
    if partitions is None:
        partitions = sorted(r["partition"] for r in end_rows)
    at = published_at or datetime.now(timezone.utc)
    n_splits = messages.rdd.getNumPartitions()
    stage = work_dir(spark, "publish-stage")
    staged = stage_messages(messages.select("key", "value"), stage)
    records = assign_offsets(spark, staged, topic, ends, partitions, at, n_splits)
    records.write.mode("append").parquet(target.path)
    remove_own_folder(spark, stage)
    written = spark.read.schema(ENVELOPE_SCHEMA).parquet(target.path)
    return written.where((F.col("topic") == topic) & (F.col("timestamp") == F.lit(at).cast("timestamp")))


def _read_or_empty(spark: SparkSession, target: TopicLog, topic: str) -> DataFrame:
    try:
        return target.read(spark, [topic])
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], ENVELOPE_SCHEMA)
        raise

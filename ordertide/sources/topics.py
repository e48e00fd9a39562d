"""Reading broker topics, as a stream or as a bounded replay.

A ``TopicLog`` is either a Kafka cluster (Spark's ``kafka`` source, which
must be on the classpath) or a folder of Parquet files holding broker
records with the envelope schema ``key, value, topic, partition, offset,
timestamp, timestampType``.  The file form lets every job run without a
broker and is what the publishing jobs append to.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA


def kafka_options(
    bootstrap: str | None,
    api_key: str | None,
    api_secret: str | None,
    *,
    fail_on_data_loss: bool = False,
    login_module: str = "org.apache.kafka.common.security.plain.PlainLoginModule",
) -> dict[str, str]:
    """Connection options for a SASL_SSL / PLAIN protected Kafka cluster.

    Raises ``ValueError`` when the broker address or a credential is
    missing, before any query starts.  ``fail_on_data_loss=False`` lets a
    stream carry on when records it has not read yet have expired.
    Runtimes that shade the Kafka client need the shaded ``login_module``.
    """
    missing = [
        name
        for name, value in (
            ("bootstrap", bootstrap),
            ("api_key", api_key),
            ("api_secret", api_secret),
        )
        if not value
    ]
    if missing:
        raise ValueError(f"missing Kafka settings: {', '.join(missing)}")

    def quoted(s: str) -> str:
        return s.replace("\\", "\\\\").replace('"', '\\"')

    return {
        "kafka.bootstrap.servers": bootstrap,
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": (
            f'{login_module} required username="{quoted(api_key)}" '
            f'password="{quoted(api_secret)}";'
        ),
        "failOnDataLoss": "true" if fail_on_data_loss else "false",
    }


@dataclass(frozen=True)
class TopicLog:
    """A topic log: a Parquet path of envelope rows, or Kafka options.

    ``path`` may be a folder or a single Parquet file.  ``kafka`` holds the
    options of ``kafka_options`` (plus any others the connector accepts).
    ``batch_bytes`` bounds the stored size of the files that one micro-batch
    of a stream takes, unless their number is bounded.
    """

    path: str | None = None
    kafka: dict[str, str] | None = field(default=None)
    batch_bytes: int | None = None

    def __post_init__(self) -> None:
        if (self.path is None) == (self.kafka is None):
            raise ValueError("a TopicLog needs exactly one of path or kafka")

    @property
    def is_kafka(self) -> bool:
        return self.kafka is not None

    # -- bounded reads -------------------------------------------------
    def read(
        self,
        spark: SparkSession,
        topics: Sequence[str] | None = None,
        *,
        tolerate_missing: bool = False,
    ) -> DataFrame:
        """Every retained record of ``topics`` (all topics when None), as a batch.

        The read is bounded by the offsets present when it starts and
        stores no consumer position, so it can be repeated.
        ``tolerate_missing`` skips records that expire (Kafka) or files that
        are removed between planning and reading.
        """
        if self.is_kafka:
            if not topics:
                raise ValueError("a Kafka replay needs the topic names")
            df = (
                spark.read.format("kafka")
                .options(**self.kafka)
                .option("subscribe", ",".join(topics))
                .option("startingOffsets", "earliest")
                .option("endingOffsets", "latest")
                .option("failOnDataLoss", "false" if tolerate_missing else "true")
                .load()
            )
            return df.select(*ENVELOPE_COLUMNS)
        df = (
            spark.read.schema(ENVELOPE_SCHEMA)
            .option("ignoreMissingFiles", "true" if tolerate_missing else "false")
            .parquet(self.path)
        )
        if topics:
            df = df.where(F.col("topic").isin(list(topics)))
        return df.select(*ENVELOPE_COLUMNS)

    # -- unbounded reads -----------------------------------------------
    def stream(
        self,
        spark: SparkSession,
        topics: Sequence[str] | None = None,
        *,
        starting_offsets: str = "earliest",
        max_per_trigger: int | None = None,
        tolerate_missing: bool = True,
        parallelism: int | None = None,
    ) -> DataFrame:
        """The topics as an unbounded stream of records, oldest first.

        With Kafka, ``starting_offsets`` is ``earliest``, ``latest`` or a
        JSON offset map, and ``max_per_trigger`` caps offsets per batch.
        With files, new files in the folder are new records, and
        ``max_per_trigger`` caps files per batch.  ``tolerate_missing``
        skips data that expired (Kafka) or files removed after listing.
        ``parallelism`` asks for at least that many tasks per micro-batch:
        Kafka splits partitions by offset range (``minPartitions``), without
        a shuffle; a file log spreads each batch round-robin over that many
        tasks (a shuffle), so leave it unset when batches span many files.
        """
        if self.is_kafka:
            if not topics:
                raise ValueError("a Kafka stream needs the topic names")
            reader = (
                spark.readStream.format("kafka")
                .options(**self.kafka)
                .option("subscribe", ",".join(topics))
                .option("startingOffsets", starting_offsets)
                .option("failOnDataLoss", "false" if tolerate_missing else "true")
            )
            if max_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
            if parallelism:
                reader = reader.option("minPartitions", str(parallelism))
            return reader.load().select(*ENVELOPE_COLUMNS)
        df = stream_parquet(
            spark, self.path, ENVELOPE_SCHEMA, max_files=max_per_trigger, max_bytes=self.batch_bytes,
            tolerate_missing=tolerate_missing,
        )
        if topics:
            df = df.where(F.col("topic").isin(list(topics)))
        if parallelism:
            df = df.repartition(parallelism)
        return df.select(*ENVELOPE_COLUMNS)


def live_tail(spark: SparkSession, log: TopicLog, topics: Sequence[str]) -> DataFrame:
    """A stream of only the records that arrive after this call.

    Kafka starts at the latest offsets.  A file log has no such option, so
    each partition's current end is frozen now (one row per partition,
    collected) and the stream keeps records at or beyond it.  No consumer
    position is stored either way.
    """
    if log.is_kafka:
        return log.stream(spark, topics, starting_offsets="latest")
    ends = (
        log.read(spark, topics)
        .groupBy("topic", "partition")
        .agg((F.max("offset") + 1).alias("_end"))
        .collect()
    )
    frozen = spark.createDataFrame(
        [(r["topic"], r["partition"], r["_end"]) for r in ends], "topic string, partition int, _end long"
    )
    stream = log.stream(spark, topics)
    tailed = stream.join(F.broadcast(frozen), ["topic", "partition"], "left").where(
        F.col("_end").isNull() | (F.col("offset") >= F.col("_end"))
    )
    return tailed.select(*ENVELOPE_COLUMNS)


def log_at(path: str) -> TopicLog:
    """A file-backed topic log at ``path``."""
    return TopicLog(path=path)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, *, max_files: int | None = None, max_bytes: int | None = None,
    tolerate_missing: bool = True,
) -> DataFrame:
    """New Parquet files at ``path`` as a stream, whether it is one file or a folder of them.

    A streaming file source watches a folder, so a single file is watched
    through its folder with a filter on its name.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).format("parquet")
    if files.exists(place) and files.getFileStatus(place).isFile():
        reader = reader.option("pathGlobFilter", place.getName())
        path = place.getParent().toString()
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    return reader.option("ignoreMissingFiles", "true" if tolerate_missing else "false").load(path)


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread rows over every core before CPU-heavy parsing, if the scan is coarser.

    A large log already scans as far more splits than cores, so this only
    adds a (round-robin) shuffle for small inputs such as a single-row-group
    file, where it keeps the parse from running in one or two tasks.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def require_records(df: DataFrame, topic: str) -> DataFrame:
    """Fail when ``df`` holds no record: the topic or its partitions are missing."""
    if not df.select("partition").limit(1).collect():
        raise LookupError(f"topic {topic!r} has no partitions with records")
    return df


def replay_partitions(spark: SparkSession, log: TopicLog, topic: str, partitions: Sequence[int]) -> DataFrame:
    """Every retained record of the listed partitions; fails if any of them is missing.

    On Kafka the partitions are assigned explicitly (the source fails for a
    partition the topic does not have); on a file log each listed partition
    must hold a record (one small aggregate, collected).
    """
    if log.is_kafka:
        df = (
            spark.read.format("kafka")
            .options(**log.kafka)
            .option("assign", json.dumps({topic: [int(p) for p in partitions]}))
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
        return df.select(*ENVELOPE_COLUMNS)
    records = log.read(spark, [topic]).where(F.col("partition").isin([int(p) for p in partitions]))
    present = {r["partition"] for r in records.select("partition").distinct().collect()}
    missing = sorted(set(int(p) for p in partitions) - present)
    if missing:
        raise LookupError(f"topic {topic!r} has no records in partitions {missing}")
    return records

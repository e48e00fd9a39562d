"""Streaming jobs over the broker log and the order table.

Each job runs its streaming query in one-shot mode (``availableNow``) over
everything in the log, into fresh folders under the shared checkpoint
folder, and returns what the sinks hold afterwards.  In production the same
``start_*`` functions run with the 10-second trigger until stopped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.config import work_dir
from ordertide.operators.positions import State, group_state
from ordertide.plans.layout import commits, table_path, topic_log, topic_records
from ordertide.schemas import (
    BACKFILL_TOPIC,
    COMMIT_SCHEMA,
    DEFAULT_TOPIC,
    DOCUMENT_GROUP,
    ENVELOPE_SCHEMA,
    INGESTED_COLUMNS,
    ORDER_TABLE_COLUMNS,
    ORDER_TABLE_SCHEMA,
    TABLE_GROUP,
)
from ordertide.sinks.tables import start_stream_append
from ordertide.sources.tables import read_order_table, read_stored
from ordertide.sources.topics import TopicLog, stream_parquet
from ordertide.streaming import ingest, live, relay, resume
from ordertide.streaming.runs import await_query, records_read, trigger_for

STORED_DOCUMENTS = "topic string, partition int, offset long, _id string, doc string"
LEDGER = "topic string, partition int, offset long, route string, table_order_id string, stored_as_document boolean"
# Stored bytes of the log that one micro-batch takes at most for each core: a batch is cached
# while its sinks are written, as several times what its files take.
BATCH_BYTES_PER_CORE = 32 << 20

PAYLOADS = "topic string, partition int, offset long, value binary, timestamp timestamp"


def _cores(spark: SparkSession, data_dir: str) -> int | None:
    """Tasks to spread each micro-batch over, when the log scans coarser than the cores.

    A large log already reads as many splits per batch, so no spread (and
    no per-batch shuffle) is asked for then.
    """
    cores = spark.sparkContext.defaultParallelism
    splits = topic_log(data_dir).read(spark).rdd.getNumPartitions()
    return cores if splits < cores else None


def _in_batches(spark: SparkSession, data_dir: str) -> tuple[TopicLog, int]:
    """The log, read in micro-batches of bounded size, and the tasks to spread each of them over.

    Every batch is spread, since it may consist of fewer files or row groups than there
    are cores. A file is never divided between batches, so a large one gets more tasks.
    A task's share thus stays the same however large the log is.
    """
    log = topic_log(data_dir)
    cores = spark.sparkContext.defaultParallelism
    largest = spark.read.format("binaryFile").load(log.path).agg(F.max("length")).first()[0] or 0
    return replace(log, batch_bytes=cores * BATCH_BYTES_PER_CORE), max(cores, -(-largest // BATCH_BYTES_PER_CORE))


def _folders(spark: SparkSession, label: str, *names: str) -> list[str]:
    root = work_dir(spark, label)
    return [f"{root}/{n}" for n in names]


def ingest_to_table(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Stream the topic into a new order table; the table's rows once the log is read."""
    table, checkpoint = _folders(spark, "ingest-table", "table", "checkpoint")
    await_query(
        ingest.start_table_ingest(
            spark, topic_log(data_dir), table, checkpoint, topic=topic, once=True, parallelism=_cores(spark, data_dir)
        )
    )
    return read_order_table(spark, table, missing_ok=True).select(*INGESTED_COLUMNS)


def stream_trigger(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, once: bool = True,
                   timeout_seconds: float | None = None) -> DataFrame:
    """Run the table ingest (one-shot, or every 10 s until the timeout) and count what it stored."""
    table, checkpoint = _folders(spark, "trigger", "table", "checkpoint")
    q = ingest.start_table_ingest(
        spark, topic_log(data_dir), table, checkpoint, topic=topic, once=once, parallelism=_cores(spark, data_dir)
    )
    await_query(q, timeout_seconds)
    stored = read_order_table(spark, table, missing_ok=True).count()
    return spark.createDataFrame([(stored, records_read(q))], "rows_stored long, records_read long")


STREAM_TRIGGER_SQL = """
SELECT count(*) AS rows_stored, count(*) AS records_read FROM topic_messages WHERE topic = 'orders.events'
"""


def ingest_to_documents(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Stream the topic into a new document collection (orders only) and quarantine."""
    docs, quarantine, checkpoint = _folders(spark, "ingest-docs", "documents", "quarantine", "checkpoint")
    log, tasks = _in_batches(spark, data_dir)
    await_query(
        ingest.start_document_ingest(
            spark, log, docs, quarantine, checkpoint, topic=topic, once=True, parallelism=tasks,
        )
    )
    return read_stored(spark, docs, STORED_DOCUMENTS)


def ingest_both_paths(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One read of the topic feeding table, documents and quarantine; the per-record ledger."""
    table, docs, quarantine, ledger, checkpoint = _folders(
        spark, "ingest-both", "table", "documents", "quarantine", "ledger", "checkpoint"
    )
    log, tasks = _in_batches(spark, data_dir)
    await_query(
        ingest.start_both_paths(
            spark, log, table, docs, quarantine, ledger, checkpoint, topic=topic, once=True, parallelism=tasks,
        )
    )
    return read_stored(spark, ledger, LEDGER)


def stream_progress(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The ingest query's id and what each of its micro-batches took in, per route."""
    table, docs, quarantine, ledger, checkpoint = _folders(
        spark, "progress", "table", "documents", "quarantine", "ledger", "checkpoint"
    )
    log, tasks = _in_batches(spark, data_dir)
    q = ingest.start_both_paths(
        spark, log, table, docs, quarantine, ledger, checkpoint, topic=topic, once=True,
        parallelism=tasks,
    )
    await_query(q)
    return ingest.batch_reports(spark, ledger).select(F.lit(str(q.id)).alias("query_id"), "*")


def order_counts_per_minute_stream(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages, orders and order value per minute of record time, kept by a streaming aggregate."""
    out, checkpoint = _folders(spark, "per-minute", "counts", "checkpoint")
    await_query(
        live.start_minute_counts(
            spark, topic_log(data_dir), out, checkpoint, topic=topic, once=True, parallelism=_cores(spark, data_dir)
        )
    )
    return live.read_minute_counts(spark, out)


def customer_sessions_stream(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, pause_minutes: int = 30
) -> DataFrame:
    """Each customer's bursts of orders on the live topic, up to a pause of more than ``pause_minutes``."""
    out, checkpoint = _folders(spark, "sessions", "bursts", "checkpoint")
    await_query(
        live.start_customer_sessions(
            spark, topic_log(data_dir), out, checkpoint, topic=topic, pause_minutes=pause_minutes, once=True,
            parallelism=_cores(spark, data_dir),
        )
    )
    return live.read_customer_sessions(spark, out, pause_minutes)


def dedup_messages_stream(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The topic with repeated payloads dropped, streamed into a table."""
    out, checkpoint = _folders(spark, "dedup", "payloads", "checkpoint")
    await_query(live.start_distinct_payloads(spark, topic_log(data_dir), out, checkpoint, topic=topic, once=True))
    return read_stored(spark, out, PAYLOADS)


def topic_stream_read(spark: SparkSession, data_dir: str, topics: tuple[str, ...] = (DEFAULT_TOPIC,)) -> DataFrame:
    """The topics read as an unbounded stream from the earliest offsets, as stored."""
    out, checkpoint = _folders(spark, "topic-stream", "records", "checkpoint")
    stream = topic_log(data_dir).stream(spark, list(topics))
    await_query(start_stream_append(stream, out, checkpoint, trigger=trigger_for(True)))
    return read_stored(spark, out, ENVELOPE_SCHEMA)


TOPIC_STREAM_READ_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_messages WHERE topic IN ('orders.events')
"""


def table_stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table read as a stream and appended, unfiltered, to a new table."""
    out, checkpoint = _folders(spark, "table-append", "table", "checkpoint")
    stream = stream_parquet(spark, table_path(data_dir, "order_rows"), ORDER_TABLE_SCHEMA)
    await_query(start_stream_append(stream, out, checkpoint, trigger=trigger_for(True)))
    return read_order_table(spark, out).select(*ORDER_TABLE_COLUMNS)


def resume_table_ingest(
    spark: SparkSession, data_dir: str, group: str = TABLE_GROUP, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Restart the table ingest from the group's committed positions; the rows it appended."""
    log, tasks = _in_batches(spark, data_dir)
    positions = group_state(commits(spark, data_dir), group, [topic])
    table, new_commits, checkpoint = _folders(spark, "resume-table", "table", "commits", "checkpoint")
    await_query(
        resume.start_resumed_table_ingest(
            spark, log, positions, table, new_commits, checkpoint, group=group, topic=topic, once=True, parallelism=tasks,
        )
    )
    return read_order_table(spark, table, missing_ok=True).select(*INGESTED_COLUMNS)


RESUME_TABLE_INGEST_COUNT_SQL = """
WITH firsts AS (SELECT "partition", min("offset") AS first_offset FROM topic_messages
                WHERE topic = 'orders.events' GROUP BY ALL),
pos AS (SELECT "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS c
        FROM group_offsets WHERE group_id = 'orders-table-stream' AND topic = 'orders.events' GROUP BY ALL)
SELECT count(*) AS rows FROM topic_messages m JOIN firsts f USING ("partition") LEFT JOIN pos p USING ("partition")
WHERE m.topic = 'orders.events'
  AND m."offset" >= CASE WHEN p.c IS NULL OR p.c < f.first_offset THEN f.first_offset ELSE p.c END
"""


def resume_document_ingest(
    spark: SparkSession, data_dir: str, group: str = DOCUMENT_GROUP, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Restart the document consumer from its group's positions; the documents it stored."""
    docs, _, _, _ = _consume(spark, data_dir, group, [topic])
    return read_stored(spark, docs, STORED_DOCUMENTS)


def _consume(spark: SparkSession, data_dir: str, group: str, topics: Sequence[str]) -> tuple[str, str, str, State]:
    """Run the document consumer over everything its group has not read.

    Returns the folders of documents, rejects and commits, and where it started.
    """
    positions = group_state(commits(spark, data_dir), group, topics)
    docs, quarantine, new_commits, checkpoint = _folders(
        spark, "resume-docs", "documents", "quarantine", "commits", "checkpoint"
    )
    log, tasks = _in_batches(spark, data_dir)
    await_query(
        resume.start_resumed_document_ingest(
            spark, log, positions, docs, quarantine, new_commits, checkpoint, group=group, topic=topics,
            once=True, parallelism=tasks,
        )
    )
    return docs, quarantine, new_commits, positions


def consume_subscribed_topics(
    spark: SparkSession, data_dir: str, group: str = DOCUMENT_GROUP, topics: tuple[str, ...] = (DEFAULT_TOPIC, BACKFILL_TOPIC)
) -> DataFrame:
    """Run the document consumer over all its topics at once: what it read, stored and committed per partition.

    The orders of all topics go to one collection, everything else to the
    quarantine, and the group's positions are committed afterwards.
    """
    docs, quarantine, new_commits, before = _consume(spark, data_dir, group, topics)
    part = ["topic", "partition"]
    schema = "topic string, partition int, {} long"
    position = spark.createDataFrame([(*p, o) for p, (o, _) in before.items()], schema.format("_position"))
    reached = group_state(read_stored(spark, new_commits, COMMIT_SCHEMA), group, topics)
    end = spark.createDataFrame([(*p, o) for p, (o, _) in reached.items()], schema.format("_end"))
    firsts = topic_log(data_dir).read(spark, topics).groupBy(*part).agg(F.min("offset").alias("_first"))
    stored = read_stored(spark, docs, STORED_DOCUMENTS).groupBy(*part).agg(F.count(F.lit(1)).alias("_documents"))
    refused = read_stored(spark, quarantine, "topic string, partition int").groupBy(*part).agg(F.count(F.lit(1)).alias("_rejected"))
    report = firsts
    for side in (position, end, stored, refused):
        # Every side has one row per partition.
        report = report.join(F.broadcast(side), part, "left")
    start = F.greatest("_position", "_first")
    documents, rejected = (F.coalesce(c, F.lit(0)) for c in ("_documents", "_rejected"))
    return report.select(
        *part,
        start.alias("start_offset"),
        F.coalesce("_end", start).alias("end_offset"),
        (documents + rejected).alias("messages"),
        documents.alias("documents"),
        rejected.alias("rejected"),
    )


def relay_orders_stream(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Republish the topic while it is read: orders to a clean topic, everything else to a dead-letter topic."""
    target, progress, checkpoint = _folders(spark, "relay", "topics", "progress", "checkpoint")
    source, tasks = _in_batches(spark, data_dir)
    log = TopicLog(path=target)
    await_query(
        relay.start_relay(
            spark, source, log, progress, checkpoint, topic=topic, once=True, parallelism=tasks,
        )
    )
    return relay.read_relayed(spark, log)

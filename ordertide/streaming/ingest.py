"""The two ingest paths from a topic.

Table path: every message becomes one typed row (lenient parse, nothing
filtered), appended to the order table through Spark's file or Delta sink,
whose commit log together with the query checkpoint stores each record
exactly once across restarts.

Document path: messages are routed; orders are stored whole as documents
and everything else goes to a quarantine table partitioned by route.  Both
writes happen in ``foreachBatch`` and are keyed by batch id, so a retried
batch replaces its own output instead of adding to it, and a failed write
fails the batch instead of dropping documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordertide.config import prepare_session
from ordertide.functions.parsing import lenient_record, parse_order_json
from ordertide.functions.text import decode_utf8, payload_preview
from ordertide.operators.routing import ROUTES, classify_messages, document_id
from ordertide.schemas import DEFAULT_TOPIC, ORDER_SCHEMA
from ordertide.sinks.documents import write_documents
from ordertide.sinks.tables import start_stream_append, write_batch, writer_tag
from ordertide.sources.topics import TopicLog
from ordertide.streaming.runs import INGEST_METRIC, trigger_for


def table_rows(records: DataFrame, declared: StructType = ORDER_SCHEMA, keep: Sequence[str] = ()) -> DataFrame:
    """One typed row per record: the declared order fields, the record time, then the columns ``keep``.

    Growing ``declared`` (say, with ``coupon``) grows the table: the sink
    merges the new column in and older rows read it as null.
    """
    parsed = records.select(
        lenient_record(decode_utf8("value"), declared).alias("_o"), "timestamp", *keep
    )
    return parsed.select(*[F.col(f"_o.{f.name}").alias(f.name) for f in declared.fields], "timestamp", *keep)


def start_table_ingest(
    spark: SparkSession,
    log: TopicLog,
    table_path: str,
    checkpoint: str,
    *,
    topic: str = DEFAULT_TOPIC,
    fmt: str = "parquet",
    once: bool = False,
    declared: StructType = ORDER_SCHEMA,
    max_per_trigger: int | None = None,
    parallelism: int | None = None,
) -> StreamingQuery:
    """Start streaming ``topic`` from its earliest offsets into the order table."""
    stream = log.stream(spark, [topic], max_per_trigger=max_per_trigger, parallelism=parallelism)
    counted = stream.observe(INGEST_METRIC, F.count(F.lit(1)).alias("records"))
    return start_stream_append(
        table_rows(counted, declared), table_path, checkpoint, fmt=fmt, trigger=trigger_for(once)
    )


def prepare_batch(classified: DataFrame) -> DataFrame:
    """What the document-path sinks need from a classified batch, and no more.

    Orders keep their document as JSON text and rejects a 100-character
    preview; neither keeps the raw payload or the parsed VARIANT, so the
    cached batch is small and each document is serialised once.
    """
    is_order = F.col("route") == "order"
    extra = ["_typed"] if "_typed" in classified.columns else []
    return classified.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "route",
        F.when(~is_order, payload_preview("value", 100)).alias("preview"),
        F.when(is_order, F.to_json("doc")).alias("doc_json"),
        *extra,
    )


def _rejects(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("route") != "order").select(
        "topic", "partition", "offset", "route", "preview", "timestamp"
    )


def _documents(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("route") == "order").select(
        "topic", "partition", "offset", document_id().alias("_id"), F.col("doc_json").alias("doc")
    )


def write_quarantine(rejects: DataFrame, path: str, batch_id: int) -> None:
    """Store rejected records of one batch, partitioned by route (replacing a retry)."""
    (
        rejects.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("route", "batch_id")
        .parquet(path)
    )


def route_observer(classified: DataFrame, name: str = "routes") -> DataFrame:
    """Attach per-route counts to the query's progress reports."""
    return classified.observe(
        name,
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col("route") == r).alias(r) for r in ROUTES],
    )


class DocumentBatchWriter:
    """``foreachBatch`` body of the document path (optionally feeding the table too)."""

    def __init__(
        self,
        documents_path: str | None,
        quarantine_path: str,
        *,
        table_path: str | None = None,
        ledger_path: str | None = None,
        mongo: dict[str, str] | None = None,
        table_format: str = "parquet",
        writer_id: str = "ordertide-documents",
    ) -> None:
        self.documents_path = documents_path
        self.quarantine_path = quarantine_path
        self.table_path = table_path
        self.ledger_path = ledger_path
        self.mongo = mongo
        self.table_format = table_format
        self.writer_id = writer_id

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is read once, reduced to what the sinks need, and
        # cached while every sink is written.
        prepared = prepare_batch(batch).persist()
        try:
            self.write(prepared, batch_id)
        finally:
            prepared.unpersist()

    def write(self, classified: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch (see ``prepare_batch``) to every sink, keyed by ``batch_id``."""
        write_documents(_documents(classified), self.documents_path, batch_id, mongo=self.mongo)
        write_quarantine(_rejects(classified), self.quarantine_path, batch_id)
        if self.table_path is not None:
            rows = classified.select(
                *[F.col(f"_typed.{f.name}").alias(f.name) for f in ORDER_SCHEMA.fields], "timestamp"
            )
            write_batch(rows, self.table_path, self.writer_id, batch_id, fmt=self.table_format)
        if self.ledger_path is not None:
            ledger = classified.select(
                "topic",
                "partition",
                "offset",
                "route",
                F.col("_typed.order_id").alias("table_order_id"),
                (F.col("route") == "order").alias("stored_as_document"),
            )
            _write_batch_partition(ledger, self.ledger_path, batch_id)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def batch_reports(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Messages of every micro-batch in the ledger, in all and per route.

    Spark keeps only the latest progress reports of a running query; the ledger
    outlives it and has all batches.
    """
    routes = [F.count_if(F.col("route") == r).alias(r) for r in ROUTES]
    # The batch is the name of the folder that its rows are stored in.
    batch = F.regexp_extract("_metadata.file_path", r"batch_id=(\d+)", 1).cast("long")
    stored = spark.read.schema("route string").option("recursiveFileLookup", "true").parquet(ledger_path)
    return stored.groupBy(batch.alias("batch_id")).agg(F.count(F.lit(1)).alias("messages"), *routes)


def classify_stream(stream: DataFrame, with_typed: bool = False) -> DataFrame:
    """Route every streamed record; optionally add the table path's typed parse."""
    c = classify_messages(stream)
    if with_typed:
        c = c.withColumn("_typed", parse_order_json("text"))
    return c


def start_document_ingest(
    spark: SparkSession,
    log: TopicLog,
    documents_path: str | None,
    quarantine_path: str,
    checkpoint: str,
    *,
    topic: str = DEFAULT_TOPIC,
    once: bool = False,
    mongo: dict[str, str] | None = None,
    observe: bool = False,
    starts: DataFrame | None = None,
    parallelism: int | None = None,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start streaming ``topic`` into the document collection and quarantine.

    ``starts`` (``partition, start_offset``) skips records before a resume
    point on file-backed logs.  ``max_per_trigger`` bounds a micro-batch
    (offsets on Kafka, files on a file log), which matters when catching up
    on a backlog because each batch is cached while its sinks are written.
    """
    prepare_session(spark)
    if mongo is not None and not mongo.get("connection.uri"):
        raise ValueError("missing MongoDB connection URI (see sinks.documents.mongo_options)")
    if mongo is None and not documents_path:
        raise ValueError("the document path needs a collection folder or MongoDB options")
    stream = log.stream(spark, [topic], parallelism=parallelism, max_per_trigger=max_per_trigger)
    if starts is not None:
        stream = _from_starts(stream, starts)
    classified = classify_stream(stream)
    if observe:
        classified = route_observer(classified)
    writer = DocumentBatchWriter(documents_path, quarantine_path, mongo=mongo)
    return (
        classified.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_for(once))
        .start()
    )


def start_both_paths(
    spark: SparkSession,
    log: TopicLog,
    table_path: str,
    documents_path: str,
    quarantine_path: str,
    ledger_path: str,
    checkpoint: str,
    *,
    topic: str = DEFAULT_TOPIC,
    once: bool = False,
    observe: bool = True,
    parallelism: int | None = None,
    table_format: str = "parquet",
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """One read of ``topic`` feeding the order table, documents, quarantine and a route ledger.

    Each micro-batch is parsed once and cached while the sinks are written.
    The table is written as by the plain table ingest.
    """
    prepare_session(spark)
    stream = log.stream(spark, [topic], parallelism=parallelism, max_per_trigger=max_per_trigger)
    classified = classify_stream(stream, with_typed=True)
    if observe:
        classified = route_observer(classified)
    writer = DocumentBatchWriter(
        documents_path,
        quarantine_path,
        table_path=table_path,
        ledger_path=ledger_path,
        table_format=table_format,
        writer_id=writer_tag(checkpoint),
    )
    return (
        classified.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_for(once))
        .start()
    )


def _from_starts(stream: DataFrame, starts: DataFrame) -> DataFrame:
    # A stream-static join against one row per partition (broadcast: its
    # size is the topic's partition count).
    return (
        stream.join(F.broadcast(starts), "partition")
        .where(F.col("offset") >= F.col("start_offset"))
        .drop("start_offset")
    )

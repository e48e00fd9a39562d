"""Live reports on the topic: per-minute counts, customer sessions and payload deduplication."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.parsing import parse_order_json
from ordertide.functions.text import decode_utf8
from ordertide.schemas import DEFAULT_TOPIC
from ordertide.sources.topics import TopicLog
from ordertide.streaming.runs import trigger_for


def minute_counts(records: DataFrame) -> DataFrame:
    """Messages, orders and order value per one-minute window of record time.

    There is no watermark: a late record still updates its own window, so
    nothing is dropped, and the state holds one row per minute seen.
    """
    typed = records.select(
        "timestamp", parse_order_json(decode_utf8("value")).alias("o")
    )
    agg = typed.groupBy(F.window("timestamp", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("o.order_id").alias("orders"),
        F.sum(F.when(F.col("o.order_id").isNotNull(), F.col("o.amount"))).alias("amount_sum"),
    )
    return agg.select(F.col("w.start").alias("window_start"), "messages", "orders", "amount_sum")


def start_minute_counts(
    spark: SparkSession,
    log: TopicLog,
    out_path: str,
    checkpoint: str,
    *,
    topic: str = DEFAULT_TOPIC,
    once: bool = False,
    parallelism: int | None = None,
) -> StreamingQuery:
    """Keep per-minute counts up to date; each batch appends the windows it changed.

    Window state lives in the checkpoint, so it survives restarts.  Each
    batch's updates are stored under its batch id (a retry replaces them);
    ``read_minute_counts`` takes the latest version of every window.
    """

    return _start_versions(minute_counts(log.stream(spark, [topic], parallelism=parallelism)), out_path, checkpoint, once)


def _start_versions(aggregated: DataFrame, out_path: str, checkpoint: str, once: bool) -> StreamingQuery:
    """Store each batch's changed rows of a streaming aggregate under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out_path)
        )

    return (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_for(once))
        .start()
    )


def read_minute_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The current per-minute counts: the latest stored version of each window.

    The latest version is the one with the largest batch id, picked by an
    aggregate that combines map-side rather than by sorting every version.
    """
    versions = spark.read.parquet(out_path)
    latest = F.max(F.struct("batch_id", "messages", "orders", "amount_sum")).alias("_v")
    return versions.groupBy("window_start").agg(latest).select(
        "window_start", "_v.messages", "_v.orders", "_v.amount_sum"
    )


def distinct_payloads(records: DataFrame) -> DataFrame:
    """Drop repeated sends: equal value bytes pass once; null values always pass.

    The state holds a digest of each payload. A payload sent very often is
    first reduced in 16 slices, so no single task gets all of its copies.
    """
    own = F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
    keyed = records.withColumns(
        {"_digest": F.coalesce(F.sha2("value", 256), own), "_slice": F.pmod("offset", F.lit(16))}
    )
    deduped = keyed.dropDuplicates(["_digest", "_slice"]).dropDuplicates(["_digest"])
    return deduped.select("topic", "partition", "offset", "value", "timestamp")


def start_distinct_payloads(
    spark: SparkSession,
    log: TopicLog,
    out_path: str,
    checkpoint: str,
    *,
    topic: str = DEFAULT_TOPIC,
    once: bool = False,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream ``topic`` into a table holding each distinct payload once."""
    return (
        distinct_payloads(log.stream(spark, [topic], max_per_trigger=max_per_trigger))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_for(once))
        .start(out_path)
    )


def order_bursts(records: DataFrame, pause_minutes: int) -> DataFrame:
    """Each customer's orders per stretch of ``pause_minutes``: first, last, number and value.

    Orders within one stretch are never a longer pause apart, so they belong to
    one session. The state thus has a row per customer and stretch, however many
    orders a customer sends, and late records update theirs.
    """
    typed = records.select("timestamp", parse_order_json(decode_utf8("value")).alias("o"))
    orders = typed.where(F.col("o.order_id").isNotNull() & F.col("o.customer_id").isNotNull())
    stretch = F.window("timestamp", f"{pause_minutes} minutes")
    bursts = orders.groupBy(F.col("o.customer_id").alias("customer_id"), stretch.alias("w")).agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("o.amount").alias("amount_sum"),
    )
    return bursts.select("customer_id", F.col("w.start").alias("stretch"), "first", "last", "orders", "amount_sum")


def start_customer_sessions(
    spark: SparkSession,
    log: TopicLog,
    out_path: str,
    checkpoint: str,
    *,
    topic: str = DEFAULT_TOPIC,
    pause_minutes: int = 30,
    once: bool = False,
    parallelism: int | None = None,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Follow each customer's orders; ``read_customer_sessions`` gives the sessions so far.

    What belongs to open sessions is kept in the checkpoint, across restarts.
    """
    stream = log.stream(spark, [topic], parallelism=parallelism, max_per_trigger=max_per_trigger)
    return _start_versions(order_bursts(stream, pause_minutes), out_path, checkpoint, once)


BURSTS = "batch_id long, customer_id string, stretch timestamp, first timestamp, last timestamp, orders long, amount_sum double"


def read_customer_sessions(spark: SparkSession, out_path: str, pause_minutes: int = 30) -> DataFrame:
    """Each customer's runs of orders without a pause longer than ``pause_minutes``."""
    try:
        versions = spark.read.schema(BURSTS).parquet(out_path)
    except AnalysisException:
        # No batch has been stored yet.
        versions = spark.createDataFrame([], BURSTS)
    latest = F.max_by(F.struct("first", "last", "orders", "amount_sum"), "batch_id").alias("_v")
    bursts = versions.groupBy("customer_id", "stretch").agg(latest).select("customer_id", "_v.*")
    # A customer has one row per stretch of time here, not per order.
    in_order = Window.partitionBy("customer_id").orderBy("first")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opens = F.when(pause <= pause_minutes * 60_000_000, 0).otherwise(1)
    numbered = bursts.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(in_order))
    sessions = numbered.groupBy("customer_id", "_session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("last_order"),
        F.sum("orders").alias("orders"),
        F.sum("amount_sum").alias("amount_sum"),
    )
    return sessions.drop("_session")

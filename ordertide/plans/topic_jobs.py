"""Jobs over the broker log: counts, offsets, numbering, decoding and parsing."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.instants import format_event_time as _format_event_time
from ordertide.functions.parsing import parse_document_json as _parse_document
from ordertide.functions.parsing import parse_order_json as _parse_order
from ordertide.functions.text import decode_utf8, payload_preview as _preview
from ordertide.operators import offsets, quality, routing
from ordertide.config import work_dir
from ordertide.plans.layout import topic_records
from ordertide.sinks.tables import store_by_route
from ordertide.schemas import DEFAULT_TOPIC, ENVELOPE_COLUMNS, ORDER_FIELDS
from ordertide.sources.topics import require_records

# Instant at which the tail listing subscribes unless told otherwise.
DEFAULT_SUBSCRIBED_AT = datetime(2026, 3, 8, tzinfo=timezone.utc)

_ID = ["topic", "partition", "offset"]


def message_count(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, subscribed_at: datetime | None = None
) -> DataFrame:
    """Messages in a replay of the topic, every kind of payload included.

    With ``subscribed_at``, only the messages of a tail subscribed at that
    instant are counted.  Zero is a valid answer either way.
    """
    records = topic_records(spark, data_dir, topic)
    if subscribed_at is not None:
        records = offsets.tail_records(records, F.lit(subscribed_at))
    return records.agg(F.count(F.lit(1)).alias("messages"))


MESSAGE_COUNT_SQL = """
SELECT count(*) AS messages FROM topic_messages WHERE topic = 'orders.events'
"""


def partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """First offset, end offset and records of every topic partition."""
    return offsets.partition_offsets(topic_records(spark, data_dir))


PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset,
       count(*) AS records
FROM topic_messages GROUP BY topic, "partition"
"""


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics with their partition count, records and first and last record time."""
    return offsets.topic_summary(topic_records(spark, data_dir))


TOPIC_SUMMARY_SQL = """
SELECT topic, count(DISTINCT "partition") AS partitions, count(*) AS records,
       min("timestamp") AS first_record_time, max("timestamp") AS last_record_time
FROM topic_messages GROUP BY topic
"""


def number_messages(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each record of the topic numbered from 1 by partition, then offset."""
    numbered = offsets.number_records(topic_records(spark, data_dir, topic))
    return numbered.select("topic", "partition", "offset", "n")


NUMBER_MESSAGES_SQL = """
SELECT topic, "partition", "offset", row_number() OVER (ORDER BY "partition", "offset") AS n
FROM topic_messages WHERE topic = 'orders.events'
"""


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's timestamp as producer-style ISO-8601 UTC text."""
    return topic_records(spark, data_dir).select(
        *_ID, _format_event_time("timestamp").alias("event_time")
    )


FORMAT_EVENT_TIME_SQL = """
SELECT topic, "partition", "offset",
       replace(strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
         || '+00:00' AS event_time
FROM topic_messages
"""


def decode_value(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each record's value as UTF-8 text (invalid bytes become U+FFFD) and its timestamp."""
    return topic_records(spark, data_dir, topic).select(
        *_ID, decode_utf8("value").alias("json_str"), "timestamp"
    )


def parse_order_json(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each record's value parsed leniently into the fixed order record."""
    return topic_records(spark, data_dir, topic, parse=True).select(
        *_ID, _parse_order(decode_utf8("value")).alias("order")
    )


def flatten_order(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The parsed order record lifted to eight columns plus the record timestamp."""
    parsed = topic_records(spark, data_dir, topic, parse=True).select(
        *_ID, _parse_order(decode_utf8("value")).alias("o"), "timestamp"
    )
    return parsed.select(*_ID, *[F.col(f"o.{f}").alias(f) for f in ORDER_FIELDS], "timestamp")


def parse_document_json(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records whose text is exactly one strict JSON value, as that value's JSON text."""
    records = topic_records(spark, data_dir, topic, parse=True)
    with_doc = routing.computed_once(records, doc=_parse_document(decode_utf8("value")))
    # Text with invalid UTF-8 is not JSON, even where the repaired text would parse.
    valid = with_doc.where(F.col("doc").isNotNull() & F.is_valid_utf8(F.col("value").cast("string")))
    return valid.select(*_ID, F.to_json("doc").alias("doc"))


def filter_order_events(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records the document path keeps as orders."""
    return routing.filter_order_events(topic_records(spark, data_dir, topic, parse=True)).select(*_ID)


def route_messages(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every record with its single route, stored in a table partitioned by route.

    The rejects are the table's partitions other than ``route=order``.
    """
    routed = routing.routed_records(topic_records(spark, data_dir, topic, parse=True))
    stored = store_by_route(routed, f"{work_dir(spark, 'routes')}/routed")
    return stored.select("topic", "partition", "offset", "route")


def route_counts(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages per route."""
    return routing.route_counts(topic_records(spark, data_dir, topic, parse=True))


def reject_quarantine(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every record the document path rejects, with its reason and a preview, stored by route."""
    rejects = routing.rejected_messages(topic_records(spark, data_dir, topic, parse=True))
    return store_by_route(rejects, f"{work_dir(spark, 'quarantine')}/rejects")


def path_reconciliation(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per route: messages, what the table path keeps and what the document path keeps."""
    c = routing.classify_messages(topic_records(spark, data_dir, topic, parse=True))
    typed = c.withColumn("_oid", _parse_order("text")["order_id"])
    return typed.groupBy("route").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.lit(1)).alias("table_rows"),
        F.count("_oid").alias("table_rows_with_order"),
        F.count_if(F.col("route") == "order").alias("documents"),
    )


def payload_preview(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, n: int = 100
) -> DataFrame:
    """The first n code points of each record's text, or a placeholder for no value."""
    return topic_records(spark, data_dir, topic).select(*_ID, _preview("value", n).alias("preview"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets missing inside each partition's retained range."""
    return offsets.offset_gaps(topic_records(spark, data_dir))


OFFSET_GAPS_SQL = """
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM topic_messages)
WHERE "offset" - prev > 1
"""


def key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How records and keys spread over partitions, with each partition's hottest key."""
    return quality.key_skew(topic_records(spark, data_dir))


KEY_SKEW_SQL = """
WITH per_key AS (
  SELECT topic, "partition", key, count(*) AS c FROM topic_messages
  WHERE key IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY c DESC, key ASC) AS rk,
         count(*) OVER (PARTITION BY topic, "partition") AS dk FROM per_key),
totals AS (
  SELECT topic, "partition", count(*) AS records, count(key) AS keyed_records
  FROM topic_messages GROUP BY ALL)
SELECT t.topic, t."partition", t.records, t.keyed_records, coalesce(r.dk, 0) AS distinct_keys,
       r.key AS top_key, r.c AS top_key_records
FROM totals t LEFT JOIN ranked r ON t.topic = r.topic AND t."partition" = r."partition" AND r.rk = 1
"""


def unknown_field_census(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Undeclared top-level fields in order messages and how often they carry a value."""
    return quality.unknown_field_census(topic_records(spark, data_dir, topic, parse=True))


def type_mismatch_report(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per declared field: order messages whose value the typed table stores as null."""
    return quality.type_mismatch_report(topic_records(spark, data_dir, topic, parse=True))


def duplicate_payloads(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Payloads sent more than once, with copies, partitions and the first copy."""
    return quality.duplicate_payloads(topic_records(spark, data_dir, topic))


DUPLICATE_PAYLOADS_SQL = """
SELECT value, count(*) AS copies, count(DISTINCT "partition") AS partitions,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset
FROM topic_messages WHERE topic = 'orders.events' AND value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
"""


def late_messages(spark: SparkSession, data_dir: str, threshold_seconds: float = 300.0) -> DataFrame:
    """Order messages on any topic whose record time lags event time by more than the threshold."""
    return quality.late_messages(topic_records(spark, data_dir, parse=True), threshold_seconds)


def event_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: median, 90th and 99th percentile and maximum of record time minus event time."""
    return quality.event_delay_quantiles(topic_records(spark, data_dir, parse=True))


def last_heartbeat(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Heartbeats per partition and when the last one arrived."""
    return quality.last_heartbeat(topic_records(spark, data_dir, topic, parse=True))


def topic_replay(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every retained record of the topic as a bounded batch; fails for a topic without records."""
    return require_records(topic_records(spark, data_dir, topic), topic).select(*ENVELOPE_COLUMNS)


TOPIC_REPLAY_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_messages WHERE topic = 'orders.events'
"""


def replay_topic_listing(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """A numbered listing of the whole topic with each message's text."""
    records = require_records(topic_records(spark, data_dir, topic), topic)
    numbered = offsets.number_records(records)
    return numbered.select("n", "partition", "offset", decode_utf8("value").alias("text"))


def topic_tail(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, subscribed_at: datetime = DEFAULT_SUBSCRIBED_AT
) -> DataFrame:
    """Records that arrived after subscribing at ``subscribed_at``."""
    records = topic_records(spark, data_dir, topic)
    return offsets.tail_records(records, F.lit(subscribed_at)).select(*ENVELOPE_COLUMNS)


TOPIC_TAIL_SQL = """
WITH points AS (
  SELECT topic, "partition",
         coalesce(max(CASE WHEN "timestamp" <= TIMESTAMPTZ '2026-03-08 00:00:00+00' THEN "offset" END) + 1,
                  min("offset")) AS start_offset
  FROM topic_messages WHERE topic = 'orders.events' GROUP BY ALL)
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp", m.timestampType
FROM topic_messages m JOIN points p ON m.topic = p.topic AND m."partition" = p."partition"
WHERE m."offset" >= p.start_offset
"""


def tail_topic_listing(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, subscribed_at: datetime = DEFAULT_SUBSCRIBED_AT
) -> DataFrame:
    """The tail of the topic with a 100-character preview of each message."""
    tail = offsets.tail_records(topic_records(spark, data_dir, topic), F.lit(subscribed_at))
    return tail.select(*_ID, _preview("value", 100).alias("preview"))


def partition_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and payload bytes per topic partition and hour: the producers' pace."""
    return quality.partition_throughput(topic_records(spark, data_dir))


PARTITION_THROUGHPUT_SQL = """
SELECT topic, "partition", to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS hour_start,
       count(*) AS records, coalesce(sum(octet_length(value)), 0) AS payload_bytes
FROM topic_messages GROUP BY ALL
"""


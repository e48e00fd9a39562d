"""Data-quality reports over topic records and stored documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.instants import event_time_instant
from ordertide.functions.parsing import json_field, parse_order_json, truthy
from ordertide.operators.routing import classify_messages, computed_once
from ordertide.schemas import ITEM_SCHEMA, ORDER_FIELDS


def _json_present(v: F.Column) -> F.Column:
    # The name is there with a value other than JSON null.
    return v.isNotNull() & ~F.is_variant_null(v)


def unknown_field_census(records: DataFrame, declared=tuple(ORDER_FIELDS)) -> DataFrame:
    """Undeclared top-level names in order messages, with how often they carry a value."""
    orders = classify_messages(records).where(F.col("route") == "order")
    fields = orders.select(
        F.explode(F.try_variant_get("doc", "$", "map<string,variant>")).alias("field", "v")
    )
    return (
        fields.where(~F.col("field").isin(list(declared)))
        .groupBy("field")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(~F.is_variant_null("v")).alias("non_null_records"),
        )
    )


def _element_mismatch(key: str):
    # Sent element has the key with a value; the typed element at the same
    # position lacks it.
    def mismatch(sent, typed):
        return _json_present(F.try_variant_get(sent, f"$.{key}", "variant")) & typed[key].isNull()

    return mismatch


def type_mismatch_report(records: DataFrame) -> DataFrame:
    """Per declared field: order messages whose sent value the typed parse nulled.

    All flags are counted in one aggregation; the single result row is then
    turned into one row per field.
    """
    orders = classify_messages(records).where(F.col("route") == "order")
    typed = orders.withColumn("_typed", parse_order_json("text"))
    flags = {}
    for name in ORDER_FIELDS:
        flags[name] = _json_present(json_field("doc", name)) & F.col(f"_typed.{name}").isNull()
    sent_items = F.try_variant_get("doc", "$.items", "array<variant>")
    typed_items = F.coalesce(F.col("_typed.items"), F.array())
    for item in ITEM_SCHEMA.fields:
        flags[f"items.{item.name}"] = F.coalesce(
            F.exists(
                F.zip_with(sent_items, typed_items, _element_mismatch(item.name)),
                lambda m: F.coalesce(m, F.lit(False)),
            ),
            F.lit(False),
        )
    counts = typed.agg(*[F.count_if(flag).alias(name) for name, flag in flags.items()])
    per_field = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"`{name}`").alias("records")) for name in flags])
        ).alias("r")
    )
    return per_field.select("r.field", "r.records").where(F.col("records") > 0)


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Non-null payloads whose exact bytes occur in two or more records.

    ``first_*`` is the copy with the earliest record time (ties: smaller
    partition, then smaller offset).  Aggregation combines map-side, so a
    payload sent very often (a heartbeat) costs one partial row per task.
    """
    first = F.struct("timestamp", "partition", "offset")
    agg = records.where(F.col("value").isNotNull()).groupBy(F.sha2("value", 256).alias("_digest")).agg(
        F.count(F.lit(1)).alias("copies"),
        # At most one entry per partition of the topic.
        F.size(F.collect_set("partition")).cast("long").alias("partitions"),
        F.min(first).alias("_first"),
        # All values of a group are the same, so each task sends a payload once.
        F.first("value").alias("value"),
    )
    return agg.where(F.col("copies") >= 2).select(
        "value",
        "copies",
        "partitions",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
    )


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """Document texts stored two or more times, with their smallest and largest ids."""
    agg = docs.groupBy(F.sha2("doc", 256).alias("_digest")).agg(
        F.first("doc").alias("doc"),
        F.count(F.lit(1)).alias("copies"),
        F.min("_id").alias("first_id"),
        F.max("_id").alias("last_id"),
    )
    return agg.where((F.col("copies") >= 2) & F.col("doc").isNotNull()).drop("_digest")


def key_skew(records: DataFrame) -> DataFrame:
    """Records, keyed records, distinct keys and the hottest key per partition.

    One pass: records are counted per (partition, key), the null key
    included, combined map-side so a hot key never gathers its records into
    one task; the per-partition figures then come from that small table.
    """
    part = ["topic", "partition"]
    per_key = records.groupBy(*part, "key").agg(F.count(F.lit(1)).alias("_c"))
    keyed = F.col("key").isNotNull()
    # The most records first, then the smallest key (binary compares unsigned).
    ranked = F.when(keyed, F.struct((-F.col("_c")).alias("neg"), F.col("key").alias("key")))
    out = per_key.groupBy(*part).agg(
        F.sum("_c").alias("records"),
        F.coalesce(F.sum(F.when(keyed, F.col("_c"))), F.lit(0)).alias("keyed_records"),
        F.count_if(keyed).alias("distinct_keys"),
        F.min(ranked).alias("_top"),
    )
    return out.select(
        *part,
        F.col("records").cast("long").alias("records"),
        F.col("keyed_records").cast("long").alias("keyed_records"),
        F.col("distinct_keys").cast("long").alias("distinct_keys"),
        F.col("_top.key").alias("top_key"),
        (-F.col("_top.neg")).alias("top_key_records"),
    )


def late_messages(records: DataFrame, threshold_seconds: float = 300.0) -> DataFrame:
    """Order messages whose record time exceeds their event time by more than the threshold."""
    typed = computed_once(
        records.select("topic", "partition", "offset", "timestamp", "value"),
        o=parse_order_json(F.make_valid_utf8(F.col("value").cast("string"))),
    )
    parsed = typed.where(F.col("o.order_id").isNotNull())
    with_instant = parsed.withColumn("event_instant", event_time_instant("o.event_time"))
    delay_us = F.unix_micros("timestamp") - F.unix_micros("event_instant")
    late = with_instant.where(delay_us > F.lit(int(round(threshold_seconds * 1_000_000))))
    return late.select(
        "topic",
        "partition",
        "offset",
        "event_instant",
        "timestamp",
        (delay_us / F.lit(1_000_000.0)).alias("delay_seconds"),
    )


_HOUR_MICROS = 3_600_000_000


def partition_throughput(records: DataFrame) -> DataFrame:
    """Records and payload bytes per partition and UTC hour of record time."""
    micros = F.unix_micros("timestamp")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_MICROS)))
    return records.groupBy("topic", "partition", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("payload_bytes"),
    )


def json_type(v: F.Column) -> F.Column:
    """The JSON type of a VARIANT value: null, boolean, string, number, array or object."""
    kind = F.schema_of_variant(v)
    return (
        F.when(kind == "VOID", F.lit("null"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def document_field_types(docs: DataFrame) -> DataFrame:
    """Stored documents per top-level field and JSON type of its value.

    A field held with more than one type (an amount stored as text, a
    numeric order_id) shows up as several rows.
    """
    parsed = computed_once(docs, _v=F.try_parse_json("doc"))
    fields = parsed.select(F.explode(F.try_variant_get("_v", "$", "map<string,variant>")).alias("field", "value"))
    return fields.groupBy("field", json_type(F.col("value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("documents")
    )


def event_delay_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How far record time trails event time in order messages, per topic.

    Median, 90th and 99th percentile (one pass, rank error n/accuracy) and
    the maximum, in seconds, over orders whose event_time reads as an
    instant.  Negative delays (clock skew) are kept.
    """
    typed = computed_once(
        records.select("topic", "timestamp", "value"),
        o=parse_order_json(F.make_valid_utf8(F.col("value").cast("string"))),
    )
    orders = typed.where(F.col("o.order_id").isNotNull()).withColumn(
        "_instant", event_time_instant("o.event_time")
    ).where(F.col("_instant").isNotNull())
    delay = (F.unix_micros("timestamp") - F.unix_micros("_instant")) / F.lit(1_000_000.0)
    qs = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    agg = orders.groupBy("topic").agg(
        F.count(F.lit(1)).alias("orders"), qs.alias("_q"), F.max(delay).alias("max_seconds")
    )
    return agg.select(
        "topic",
        "orders",
        F.col("_q")[0].alias("p50_seconds"),
        F.col("_q")[1].alias("p90_seconds"),
        F.col("_q")[2].alias("p99_seconds"),
        "max_seconds",
    )


def last_heartbeat(records: DataFrame) -> DataFrame:
    """Heartbeats per partition and the record time of the last one."""
    c = classify_messages(records).where(F.col("route").isin("not_order", "order"))
    beats = c.where(truthy(json_field("doc", "healthcheck")) & ~truthy(json_field("doc", "order_id")))
    return beats.groupBy("partition").agg(
        F.count(F.lit(1)).alias("heartbeats"), F.max("timestamp").alias("last_heartbeat")
    )

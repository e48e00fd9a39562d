"""The document path's reading of a message: one route per record.

Routes, tested in this order, the first match winning:

* ``tombstone`` - the value is null;
* ``invalid_utf8`` - the value is not well-formed UTF-8;
* ``invalid_json`` - the text is not exactly one strict JSON value;
* ``non_object`` - valid JSON that is not an object;
* ``not_order`` - an object whose ``order_id`` is falsy or whose
  ``healthcheck`` is truthy (heartbeats land here);
* ``order`` - every other object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.config import prepare_session
from ordertide.functions.parsing import (
    is_json_object_text,
    json_field,
    parse_document_json,
    truthy,
)
from ordertide.functions.text import decode_utf8, is_valid_utf8, payload_preview

ROUTES = ("tombstone", "invalid_utf8", "invalid_json", "non_object", "not_order", "order")


def computed_once(df: DataFrame, **columns: F.Column) -> DataFrame:
    """Add costly columns, each computed once per row.

    Spark would otherwise copy a column's expression into every filter and
    projection that uses it (and push such filters below a repartition).
    A one-element ``inline`` is a generator, which filters above it cannot
    pass, so each parse runs once, where it is written.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def classify_messages(records: DataFrame) -> DataFrame:
    """Add ``text`` (decoded value), ``doc`` (strict VARIANT parse) and ``route``.

    ``doc`` is null unless the text is exactly one strict JSON value.
    """
    prepare_session(records.sparkSession)
    with_text = computed_once(records, text=decode_utf8("value"))
    with_doc = computed_once(with_text, doc=parse_document_json("text"))
    with_fields = computed_once(
        with_doc, _order_id=json_field("doc", "order_id"), _healthcheck=json_field("doc", "healthcheck")
    )
    order_id, healthcheck = F.col("_order_id"), F.col("_healthcheck")
    route = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~is_valid_utf8("value"), F.lit("invalid_utf8"))
        .when(F.col("doc").isNull(), F.lit("invalid_json"))
        .when(~is_json_object_text("text"), F.lit("non_object"))
        .when(~truthy(order_id) | truthy(healthcheck), F.lit("not_order"))
        .otherwise(F.lit("order"))
    )
    return computed_once(with_fields, route=route).drop("_order_id", "_healthcheck")


def route_messages(records: DataFrame) -> DataFrame:
    """One row per record with its route."""
    return classify_messages(records).select("topic", "partition", "offset", "route")


def filter_order_events(records: DataFrame) -> DataFrame:
    """Records the document path stores: a truthy order_id and no truthy healthcheck."""
    return classify_messages(records).where(F.col("route") == "order")


def routed_records(records: DataFrame, preview_chars: int = 100) -> DataFrame:
    """Every record with its route, a readable preview and its record time."""
    return classify_messages(records).select(
        "topic",
        "partition",
        "offset",
        "route",
        payload_preview("value", preview_chars).alias("preview"),
        "timestamp",
    )


def rejected_messages(records: DataFrame, preview_chars: int = 100) -> DataFrame:
    """Every record the document path does not store, with its route and a preview."""
    c = classify_messages(records).where(F.col("route") != "order")
    return c.select(
        "topic",
        "partition",
        "offset",
        "route",
        payload_preview("value", preview_chars).alias("preview"),
        "timestamp",
    )


def route_counts(records: DataFrame) -> DataFrame:
    """Records per route taken by at least one record."""
    return route_messages(records).groupBy("route").agg(F.count(F.lit(1)).alias("messages"))


def document_id(topic: str = "topic", partition: str = "partition", offset: str = "offset"):
    """A document id fixed by the source record: the same on every rerun.

    Two sends of the same payload sit at different offsets and so get two
    ids; a retried batch re-derives the ids it wrote before.
    """
    return F.sha2(
        F.concat_ws(":", F.col(topic), F.col(partition).cast("string"), F.col(offset).cast("string")),
        256,
    )


def order_documents(records: DataFrame) -> DataFrame:
    """The documents the document path stores: one per order record.

    ``doc`` is the parsed object as JSON text with every field and type as
    sent (key order and spacing are Spark's).
    """
    return filter_order_events(records).select(
        "topic",
        "partition",
        "offset",
        document_id().alias("_id"),
        F.to_json("doc").alias("doc"),
    )

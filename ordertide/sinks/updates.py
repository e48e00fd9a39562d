"""Updating stored orders from the log: re-sent orders, and fields added later.

Only the parts of the table that hold a changed row are rewritten, and readers
see the table before or after the update, never a mixture. Stop the ingest first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordertide.schemas import BACKFILL_TOPIC, DEFAULT_TOPIC, INGESTED_COLUMNS, ORDER_SCHEMA, ORDER_TABLE_SCHEMA
from ordertide.sinks.replacing import entry_of_row, replace_entries
from ordertide.sources.tables import read_entries, table_entries
from ordertide.sources.topics import TopicLog, spread_for_parsing
from ordertide.streaming.ingest import table_rows

ORDER_KEY = ["order_id", "customer_id", "event_time"]

# Rows of one key are looked up in so many tasks, since a table may hold one order very often.
SLICES = 16


def looked_up(rows: DataFrame, found: DataFrame, on: Sequence[str], value: str) -> DataFrame:
    """``rows`` with the column ``value`` of ``found``, which has one row per key; null equals null."""
    keys = [F.col(c).alias(f"_{c}") for c in on]
    slices = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("_in")
    spread = rows.withColumn("_slice", F.pmod(F.monotonically_increasing_id(), F.lit(SLICES)).cast("int"))
    same = F.col("_slice") == F.col("_in")
    for c in on:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return spread.join(found.select(*keys, value, slices), same, "left").select(*rows.columns, value)


def _update(
    spark: SparkSession, path: str, schema: StructType, look_up: Callable[[DataFrame], DataFrame], changes: Column,
    values: dict[str, Column], added: DataFrame | None = None,
) -> None:
    """Set ``values`` in the rows for which ``changes`` holds after ``look_up``, and add the rows ``added``."""
    entries = table_entries(spark, path)
    rows = read_entries(spark, path, entries, schema)
    touched = []
    if entries:
        named = look_up(rows.withColumn("_entry", entry_of_row(spark, path)))
        touched = [r[0] for r in named.where(changes).select("_entry").distinct().collect()]
    updated = look_up(read_entries(spark, path, touched, schema)).select(
        *[F.when(changes, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in rows.columns]
    )
    if added is not None and not added.isEmpty():
        updated = updated.unionByName(added, allowMissingColumns=True)
    elif not touched:
        return
    replace_entries(spark, path, touched, updated)


def latest_backfills(backfills: DataFrame) -> DataFrame:
    """(order key, ``_new``): the latest of the re-sent records of each order, as a typed row."""
    typed = F.struct(*INGESTED_COLUMNS)
    return backfills.dropna(subset=ORDER_KEY).groupBy(*ORDER_KEY).agg(
        F.max_by(typed, F.struct("timestamp", "partition", "offset")).alias("_new")
    )


def apply_backfill(spark: SparkSession, path: str, log: TopicLog, set_aside: str, *, topic: str = BACKFILL_TOPIC) -> None:
    """Update the order table at ``path`` from the orders re-sent on ``topic``.

    An order is known by its id, customer and event time, as exact text. Stored
    rows of an order take all values of its latest backfill if that is newer, each
    of several equal rows alike. Orders that the table lacks are added once.
    Backfills without a complete key go to a new table at ``set_aside``. Applying
    the same backfills again changes nothing.
    """
    records = spread_for_parsing(log.read(spark, [topic]))
    typed = table_rows(records, keep=["partition", "offset"])
    incomplete = F.greatest(*[F.col(c).isNull() for c in ORDER_KEY])
    typed.where(incomplete).write.mode("overwrite").parquet(set_aside)
    latest = latest_backfills(typed)
    stored = read_entries(spark, path, table_entries(spark, path)).select(*ORDER_KEY).dropna().distinct()
    missing = latest.join(stored, ORDER_KEY, "left_anti").select("_new.*")
    _update(
        spark,
        path,
        ORDER_TABLE_SCHEMA,
        lambda rows: looked_up(rows, latest, ORDER_KEY, "_new"),
        F.coalesce(F.col("_new.timestamp") > F.col("timestamp"), F.lit(False)),
        {c: F.col(f"_new.{c}") for c in INGESTED_COLUMNS},
        missing,
    )


def add_order_field(spark: SparkSession, path: str, log: TopicLog, field: str = "coupon", *, topic: str = DEFAULT_TOPIC) -> None:
    """Fill the text column ``field`` of the order table at ``path`` from the records its rows came from.

    For a field that messages carried before the table had it. A record belongs to
    a row if record time and order key are equal, null with null; other fields may
    have been corrected since. Of several records the first with a value counts.
    Values that the table has stay, and rows older than the log keep null.
    """
    declared = StructType([*ORDER_SCHEMA.fields, StructField(field, StringType(), True)])
    records = table_rows(spread_for_parsing(log.read(spark, [topic])), declared, keep=["partition", "offset"])
    on = ["timestamp", *ORDER_KEY]
    found = records.where(F.col(field).isNotNull()).groupBy(*on).agg(
        F.min_by(field, F.struct("partition", "offset")).alias("_value")
    )
    known = ORDER_TABLE_SCHEMA if field in ORDER_TABLE_SCHEMA.names else StructType([*ORDER_TABLE_SCHEMA.fields, declared[field]])
    lacking = F.col(field).isNull() & F.col("_value").isNotNull()
    _update(spark, path, known, lambda rows: looked_up(rows, found, on, "_value"), lacking, {field: F.col("_value")})

"""Matching stored orders with each other and with the log they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.instants import event_time_instant, utc_day
from ordertide.functions.parsing import parse_order_json
from ordertide.functions.text import decode_utf8
from ordertide.schemas import INGESTED_COLUMNS, ORDER_FIELDS


def reconcile_with_log(table: DataFrame, logged: DataFrame) -> DataFrame:
    """Per UTC day, the rows that the order table and the log agree on and those that only one has.

    ``logged`` holds the rows that the log's records give (``table_rows``). Rows
    agree if all ingested columns are equal, null with null and NaN with NaN.
    They are matched one to one: of m equal rows on one side and n on the other,
    the smaller number counts as matched. Only days from the later first day to
    the earlier last day of the two sides are listed.

    Equal rows are counted before the shuffle, so a row repeated very often costs
    one partial row per task.
    """
    one, none = F.lit(1), F.lit(0)
    sides = table.select(*INGESTED_COLUMNS, one.alias("_t"), none.alias("_l")).unionAll(
        logged.select(*INGESTED_COLUMNS, none.alias("_t"), one.alias("_l"))
    )
    rows = sides.groupBy(*INGESTED_COLUMNS).agg(F.sum("_t").alias("_t"), F.sum("_l").alias("_l"))
    days = rows.groupBy(utc_day("timestamp").alias("day")).agg(
        F.sum("_t").alias("table_rows"), F.sum("_l").alias("log_rows"), F.sum(F.least("_t", "_l")).alias("matched")
    )
    # One row per day.
    all_days = Window.partitionBy()
    has = [F.when(F.col(c) > 0, F.col("day")) for c in ("table_rows", "log_rows")]
    bounded = days.select(
        "*",
        F.greatest(*[F.min(d).over(all_days) for d in has]).alias("_from"),
        F.least(*[F.max(d).over(all_days) for d in has]).alias("_to"),
        # A side without any rows leaves no overlap.
        *[F.count(d).over(all_days).alias(f"_n{i}") for i, d in enumerate(has)],
    )
    overlap = F.col("day").between(F.col("_from"), F.col("_to")) & (F.col("_n0") > 0) & (F.col("_n1") > 0)
    return bounded.where(overlap).select(
        "day",
        "table_rows",
        "log_rows",
        "matched",
        (F.col("table_rows") - F.col("matched")).alias("only_table"),
        (F.col("log_rows") - F.col("matched")).alias("only_log"),
    )


_COMPARED = [*ORDER_FIELDS, "coupon"]


def merge_repeats(rows: DataFrame) -> DataFrame:
    """Each order once, with the time it was first stored and its number of ``copies``.

    Rows without an order id are no orders. Rows that differ only in their record
    time are copies of one order. ``rows`` may have ``copies`` already: merging a
    merged table with new rows gives the same as merging all rows at once.
    """
    copies = F.col("copies") if "copies" in rows.columns else F.lit(1).cast("long")
    orders = rows.where(F.col("order_id") != "").select(*_COMPARED, "timestamp", copies.alias("copies"))
    merged = orders.groupBy(*_COMPARED).agg(F.min("timestamp").alias("timestamp"), F.sum("copies").alias("copies"))
    return merged.select(*_COMPARED, "timestamp", event_time_instant("event_time").alias("event_instant"), "copies")


_ORDER_KEY = ["order_id", "customer_id", "event_time"]


def orders_sent_before(backfills: DataFrame, live: DataFrame, stored: DataFrame) -> DataFrame:
    """Backfilled records whose order had been sent live or stored earlier, with the delay since.

    ``backfills`` and ``live`` are broker records, ``stored`` is an order table. An
    order is known by its id, customer and event time, as exact text; an order
    that lacks one of them matches nothing. Earlier sends are reduced to one row
    per order before they are joined, so repeats add none.
    """
    typed = parse_order_json(decode_utf8("value")).alias("o")
    sent = live.select(typed, "timestamp").select(*[f"o.{c}" for c in _ORDER_KEY], "timestamp")
    earlier = sent.withColumn("_live", F.lit(True)).unionByName(stored.select(*_ORDER_KEY, "timestamp", F.lit(False).alias("_live")))
    firsts = earlier.dropna(subset=_ORDER_KEY).groupBy(*_ORDER_KEY).agg(
        F.min(F.when(F.col("_live"), F.col("timestamp"))).alias("_first_live"),
        F.min(F.when(~F.col("_live"), F.col("timestamp"))).alias("_first_stored"),
    )
    again = backfills.select("partition", "offset", typed, "timestamp").select(
        "partition", "offset", *[f"o.{c}" for c in _ORDER_KEY], "timestamp"
    )
    joined = again.join(firsts, _ORDER_KEY).select(
        "*",
        F.coalesce(F.col("_first_live") < F.col("timestamp"), F.lit(False)).alias("sent_live"),
        F.coalesce(F.col("_first_stored") < F.col("timestamp"), F.lit(False)).alias("stored"),
    )
    first = F.least(F.when(F.col("sent_live"), F.col("_first_live")), F.when(F.col("stored"), F.col("_first_stored")))
    found = joined.where(F.col("sent_live") | F.col("stored")).withColumn("first_sent", first)
    delay = (F.unix_micros("timestamp") - F.unix_micros("first_sent")) / F.lit(1_000_000.0)
    return found.select(
        "partition", "offset", *_ORDER_KEY, "timestamp", "sent_live", "stored", "first_sent", delay.alias("delay_seconds")
    )

"""Distributed order generation: the producer's random orders, at any scale.

Each order's draws come from a hash of (seed, field, counter), so a table or
stream of generated orders is the same whatever the partitioning and on
every task retry.  The value ranges are the producer's: unit price 20-500
with two decimals, quantity 1-3, customers cust_001-cust_020, one line.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.instants import format_event_time
from ordertide.functions.orders import (
    SKUS,
    SOURCES,
    STATUSES,
    build_order_event,
    format_customer_id,
    format_order_id,
    seeded_choice,
    seeded_int,
    seeded_price,
)
from ordertide.schemas import ORDER_FIELDS

# The producer's draw ranges.
PRICE_RANGE = (20.0, 500.0)
QTY_RANGE = (1, 3)
CUSTOMER_RANGE = (1, 20)


def orders_from_counter(counter: F.Column, seed: int, event_time: F.Column) -> F.Column:
    """The order record the producer would build for ``counter``."""
    return build_order_event(
        format_order_id(counter),
        format_customer_id(seeded_int(seed, "customer", counter, *CUSTOMER_RANGE)),
        seeded_choice(seed, "sku", counter, SKUS),
        seeded_int(seed, "qty", counter, *QTY_RANGE),
        seeded_price(seed, "unit_price", counter, *PRICE_RANGE),
        seeded_choice(seed, "status", counter, STATUSES),
        seeded_choice(seed, "source", counter, SOURCES),
        event_time,
    )


def generate_orders(
    spark: SparkSession,
    n: int,
    *,
    seed: int = 0,
    start: int = 1,
    at: datetime | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """``n`` orders with counters ``start .. start + n - 1`` as a table of order fields.

    ``at`` stamps every event_time (default: the time of the query).
    """
    ids = spark.range(start, start + n, numPartitions=num_partitions)
    stamp = format_event_time(F.lit(at) if at is not None else None)
    order = orders_from_counter(F.col("id"), seed, stamp).alias("o")
    return ids.select(order).select(*[F.col(f"o.{f}").alias(f) for f in ORDER_FIELDS])


def generate_order_stream(spark: SparkSession, rows_per_batch: int = 1, *, seed: int = 0) -> DataFrame:
    """An unbounded stream of generated orders, counters from 1.

    Uses the ``rate-micro-batch`` source, so the pace is set by the trigger
    (one row per 2-second trigger is the producer's pace); event_time is
    the source's row time.
    """
    rate = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", str(rows_per_batch))
        .load()
    )
    order = orders_from_counter(F.col("value") + 1, seed, format_event_time("timestamp")).alias("o")
    return rate.select(order).select(*[F.col(f"o.{f}").alias(f) for f in ORDER_FIELDS])

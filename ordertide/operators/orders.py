"""Reports over the typed order table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.instants import event_time_instant, utc_day
from ordertide.functions.orders import format_customer_id, format_order_id, order_amount

# Valid ids as the producer writes them: ord_ and 5+ ASCII digits,
# cust_ and 3+ ASCII digits, nothing around them.
ORDER_ID_PATTERN = r"\Aord_[0-9]{5,}\z"
CUSTOMER_ID_PATTERN = r"\Acust_[0-9]{3,}\z"


def _latest_order(by: F.Column) -> list:
    return [
        by.desc_nulls_last(),
        F.col("order_id").desc_nulls_last(),
        F.col("timestamp").desc_nulls_last(),
    ]


def latest_orders(rows: DataFrame, k: int = 20) -> DataFrame:
    """The k latest rows by event_time compared as text, nulls last.

    Text order equals time order only while every row uses the same UTC
    offset; see ``latest_orders_by_instant``.  Ties go to the greater
    order_id, then the later record timestamp.  Spark plans sort-and-limit
    as a distributed top-k (``TakeOrderedAndProject``): each task keeps k rows.
    """
    return rows.orderBy(*_latest_order(F.col("event_time"))).limit(k)


def latest_orders_by_instant(rows: DataFrame, k: int = 20) -> DataFrame:
    """The k latest rows by the true instant of event_time, nulls last."""
    ranked = rows.withColumn("_instant", event_time_instant("event_time"))
    return ranked.orderBy(*_latest_order(F.col("_instant"))).limit(k).drop("_instant")


def preview_rows(rows: DataFrame, n: int = 20) -> DataFrame:
    """Any n rows, unchanged, for a quick look."""
    return rows.limit(n)


def order_lines(rows: DataFrame) -> DataFrame:
    """One row per order line with its amount (price times quantity, 2 decimals)."""
    lines = rows.select("order_id", "timestamp", F.posexplode("items").alias("pos", "item"))
    return lines.select(
        "order_id",
        "timestamp",
        F.col("pos").cast("int").alias("pos"),
        F.col("item.sku").alias("sku"),
        F.col("item.qty").alias("qty"),
        F.col("item.unit_price").alias("unit_price"),
        order_amount("item.unit_price", "item.qty").alias("line_amount"),
    )


def _stored_orders(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("order_id").isNotNull())


def orders_per_customer(rows: DataFrame) -> DataFrame:
    """Orders, their value and first/last record time per customer id as stored.

    The aggregate is combined map-side, so a customer holding a large share
    of the orders sends one partial row per task through the shuffle.
    """
    return _stored_orders(rows).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("amount_sum"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def orders_by_status_source(rows: DataFrame) -> DataFrame:
    """Orders and their value per (status, source) as stored."""
    return _stored_orders(rows).groupBy("status", "source").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount_sum")
    )


def approx_distinct_customers(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per UTC day (HyperLogLog++, ``rsd`` error)."""
    base = rows.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
    return base.groupBy(utc_day("timestamp").alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_amount_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated quantiles of order amounts in one pass (rank error n/accuracy)."""
    amounts = rows.where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = amounts.agg(F.percentile_approx("amount", qs, accuracy).alias("_a"))
    zipped = est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("_a").alias("amount"))).alias("z"))
    return zipped.where(F.col("z.amount").isNotNull()).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.amount").cast("double").alias("amount")
    )


def amount_mismatch(rows: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Orders whose amount differs from the sum of their lines' amounts."""
    complete = F.forall("items", lambda x: x["qty"].isNotNull() & x["unit_price"].isNotNull())
    cand = rows.where(
        F.col("amount").isNotNull() & (F.size("items") > 0) & complete
    )
    total = F.aggregate(
        "items", F.lit(0.0).cast("double"), lambda acc, x: acc + order_amount(x["unit_price"], x["qty"])
    )
    with_total = cand.withColumn("items_amount", F.round(total, 2))
    return with_total.where(F.abs(F.col("amount") - F.col("items_amount")) > tolerance).select(
        "order_id", "customer_id", "timestamp", "amount", "items_amount"
    )


def malformed_ids(rows: DataFrame) -> DataFrame:
    """Orders whose order or customer id does not follow the producer's format."""
    bad_order = ~F.col("order_id").rlike(ORDER_ID_PATTERN)
    bad_customer = F.col("customer_id").isNull() | ~F.col("customer_id").rlike(CUSTOMER_ID_PATTERN)
    flagged = _stored_orders(rows).select(
        "order_id",
        "customer_id",
        "timestamp",
        bad_order.alias("bad_order_id"),
        F.coalesce(bad_customer, F.lit(True)).alias("bad_customer_id"),
    )
    return flagged.where(F.col("bad_order_id") | F.col("bad_customer_id"))


def event_time_instants(rows: DataFrame) -> DataFrame:
    """Each row's event_time as a true UTC instant."""
    return rows.select(
        "order_id", "timestamp", "event_time", event_time_instant("event_time").alias("event_instant")
    )


def sku_sales(rows: DataFrame) -> DataFrame:
    """Lines, units and revenue per SKU over stored orders (non-null order_id).

    Revenue sums each line's rounded amount; lines missing a price or a
    quantity count as lines but add no units or revenue where unknown.
    """
    lines = order_lines(_stored_orders(rows))
    return lines.groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").alias("units"),
        F.sum("line_amount").alias("revenue"),
    )


# A stored id that still carries a producer counter: optional prefix in any
# case, then digits, with surrounding spaces.
ORDER_COUNTER_PATTERN = r"\A(?i:ord_)?[0-9]+\z"
CUSTOMER_COUNTER_PATTERN = r"\A(?i:cust_)?[0-9]+\z"


def _canonical(ids: F.Column, pattern: str, formatter) -> F.Column:
    trimmed = F.trim(ids)
    counter = F.regexp_extract(trimmed, r"([0-9]+)\z", 1).try_cast("long")
    return F.when(trimmed.rlike(pattern), formatter(counter))


def canonical_ids(rows: DataFrame) -> DataFrame:
    """Stored orders with their ids rewritten in the producer's format.

    ``" CUST_7 "`` becomes ``cust_007`` and a numeric order id ``78787``
    becomes ``ord_78787``; ids that carry no counter (or one too large for
    a long) give null.  Lets orders be matched across sources that mangled
    the ids differently.
    """
    return _stored_orders(rows).select(
        "order_id",
        "customer_id",
        "timestamp",
        _canonical(F.col("order_id"), ORDER_COUNTER_PATTERN, format_order_id).alias("canonical_order_id"),
        _canonical(F.col("customer_id"), CUSTOMER_COUNTER_PATTERN, format_customer_id).alias("canonical_customer_id"),
    )


def order_status_by_day(rows: DataFrame) -> DataFrame:
    """Stored orders and their value per UTC day of record time and status as stored."""
    return _stored_orders(rows).groupBy(utc_day("timestamp").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount_sum")
    )

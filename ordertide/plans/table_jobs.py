"""Jobs over the typed order table: reads, top-k, line amounts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.config import work_dir
from ordertide.functions.orders import build_order_event as _build
from ordertide.functions.orders import encode_order_json as _encode
from ordertide.operators import matching
from ordertide.operators import orders as ops
from ordertide.plans.layout import order_rows, site_log, site_rows, table_path
from ordertide.schemas import BACKFILL_TOPIC, DEFAULT_TABLE_NAME, DEFAULT_TOPIC, ORDER_FIELDS
from ordertide.sinks.tables import register_external_table
from ordertide.sources.tables import read_order_table, resolve_order_table, table_exists_at
from ordertide.sources.topics import spread_for_parsing
from ordertide.streaming.ingest import table_rows


def latest_orders(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k latest orders by event_time compared as text."""
    return ops.latest_orders(order_rows(spark, data_dir), k)


LATEST_ORDERS_SQL = """
SELECT * FROM order_rows
ORDER BY event_time DESC NULLS LAST, order_id DESC NULLS LAST, "timestamp" DESC NULLS LAST
LIMIT 20
"""


def latest_orders_by_instant(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k latest orders by the true instant of event_time."""
    return ops.latest_orders_by_instant(order_rows(spark, data_dir), k)


LATEST_ORDERS_BY_INSTANT_SQL = """
SELECT * EXCLUDE (event_instant) FROM (
  SELECT *, CASE WHEN regexp_full_match(event_time,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
            THEN try_cast(event_time AS TIMESTAMPTZ) END AS event_instant
  FROM order_rows)
ORDER BY event_instant DESC NULLS LAST, order_id DESC NULLS LAST, "timestamp" DESC NULLS LAST
LIMIT 20
"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A handful of order-table rows, in no set order."""
    return ops.preview_rows(order_rows(spark, data_dir), n)


def order_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its amount."""
    return ops.order_lines(order_rows(spark, data_dir))


ORDER_AMOUNT_SQL = """
SELECT order_id, "timestamp", CAST(pos - 1 AS INTEGER) AS pos, item.sku AS sku, item.qty AS qty,
       item.unit_price AS unit_price, round(item.unit_price * item.qty, 2) AS line_amount
FROM (SELECT order_id, "timestamp", unnest(items) AS item, generate_subscripts(items, 1) AS pos
      FROM order_rows)
"""


def build_order_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-line stored orders reassembled as producer order records."""
    rows = order_rows(spark, data_dir).where(
        F.col("order_id").isNotNull() & (F.size("items") == 1)
    )
    first = F.col("items")[0]
    return rows.select(
        "timestamp",
        _build(
            "order_id",
            "customer_id",
            first["sku"],
            first["qty"],
            first["unit_price"],
            "status",
            "source",
            "event_time",
        ).alias("order"),
    )


BUILD_ORDER_EVENT_SQL = """
SELECT "timestamp",
       struct_pack(order_id := order_id, customer_id := customer_id,
                   amount := round(items[1].unit_price * items[1].qty, 2), currency := 'BRL',
                   status := status, source := source, event_time := event_time,
                   items := [struct_pack(sku := items[1].sku, qty := items[1].qty,
                                         unit_price := items[1].unit_price)]) AS "order"
FROM order_rows WHERE order_id IS NOT NULL AND len(items) = 1
"""


def encode_order_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row encoded as UTF-8 JSON message bytes."""
    rows = order_rows(spark, data_dir)
    order = F.struct(*[F.col(c) for c in ORDER_FIELDS])
    return rows.select("order_id", "timestamp", _encode(order).alias("value"))


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and their value per customer id."""
    return ops.orders_per_customer(order_rows(spark, data_dir))


ORDERS_PER_CUSTOMER_SQL = """
SELECT customer_id, count(*) AS orders, sum(amount) AS amount_sum,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM order_rows WHERE order_id IS NOT NULL GROUP BY customer_id
"""


def orders_by_status_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and their value per status and sales channel."""
    return ops.orders_by_status_source(order_rows(spark, data_dir))


ORDERS_BY_STATUS_SOURCE_SQL = """
SELECT status, source, count(*) AS orders, sum(amount) AS amount_sum
FROM order_rows WHERE order_id IS NOT NULL GROUP BY status, source
"""


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per UTC day."""
    return ops.approx_distinct_customers(order_rows(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order amounts."""
    return ops.approx_amount_quantiles(order_rows(spark, data_dir))


def amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose amount disagrees with their lines."""
    return ops.amount_mismatch(order_rows(spark, data_dir))


AMOUNT_MISMATCH_SQL = """
SELECT order_id, customer_id, "timestamp", amount, items_amount FROM (
  SELECT *, round(list_sum(list_transform(items, lambda x: round(x.unit_price * x.qty, 2))), 2) AS items_amount
  FROM order_rows
  WHERE amount IS NOT NULL AND len(items) > 0
    AND list_bool_and(list_transform(items, lambda x: x.qty IS NOT NULL AND x.unit_price IS NOT NULL)))
WHERE abs(amount - items_amount) > 0.005
"""


def malformed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose ids do not follow the producer's format."""
    return ops.malformed_ids(order_rows(spark, data_dir))


MALFORMED_IDS_SQL = """
SELECT order_id, customer_id, "timestamp",
       NOT regexp_full_match(order_id, 'ord_[0-9]{5,}') AS bad_order_id,
       coalesce(NOT regexp_full_match(customer_id, 'cust_[0-9]{3,}'), true) AS bad_customer_id
FROM order_rows
WHERE order_id IS NOT NULL
  AND (NOT regexp_full_match(order_id, 'ord_[0-9]{5,}')
       OR coalesce(NOT regexp_full_match(customer_id, 'cust_[0-9]{3,}'), true))
"""


def event_time_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's event_time read as a true instant."""
    return ops.event_time_instants(order_rows(spark, data_dir))


EVENT_TIME_INSTANT_SQL = """
SELECT order_id, "timestamp", event_time,
       CASE WHEN regexp_full_match(event_time,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
            THEN try_cast(event_time AS TIMESTAMPTZ) END AS event_instant
FROM order_rows
"""


def table_scan(spark: SparkSession, data_dir: str, missing_ok: bool = False) -> DataFrame:
    """Every row of the order table at its path."""
    return read_order_table(spark, table_path(data_dir, "order_rows"), missing_ok=missing_ok)


ORDER_TABLE_SQL = "SELECT * FROM order_rows"


def table_resolve(spark: SparkSession, data_dir: str, name: str = DEFAULT_TABLE_NAME) -> DataFrame:
    """The order table by catalog name when registered, else by path."""
    return resolve_order_table(spark, name, table_path(data_dir, "order_rows"))


def order_table_exists(spark: SparkSession, data_dir: str) -> bool:
    """Whether the order table exists at its path."""
    return table_exists_at(spark, table_path(data_dir, "order_rows"))


def table_register(spark: SparkSession, data_dir: str, name: str = DEFAULT_TABLE_NAME) -> DataFrame:
    """Register the order table's path under a catalog name (if absent), then read it by name."""
    path = table_path(data_dir, "order_rows")
    register_external_table(spark, name, path)
    return resolve_order_table(spark, name, path)


def inspect_order_table(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_TABLE_NAME, k: int = 20
) -> DataFrame:
    """Open the table by name or path, take its k latest orders, then register the name.

    The top-k is computed before registering, as an operator would look at
    the table first; a missing table gives an empty result.
    """
    path = table_path(data_dir, "order_rows")
    rows = resolve_order_table(spark, name, path, missing_ok=True)
    latest = ops.latest_orders(rows, k)
    if table_exists_at(spark, path):
        register_external_table(spark, name, path)
    return latest


def sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines, units and revenue per SKU."""
    return ops.sku_sales(order_rows(spark, data_dir))


SKU_SALES_SQL = """
SELECT item.sku AS sku, count(*) AS lines, sum(item.qty) AS units,
       sum(round(item.unit_price * item.qty, 2)) AS revenue
FROM (SELECT unnest(items) AS item FROM order_rows WHERE order_id IS NOT NULL)
GROUP BY item.sku
"""


def format_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders with order and customer ids rewritten in the producer's format."""
    return ops.canonical_ids(order_rows(spark, data_dir))


FORMAT_IDS_SQL = """
SELECT order_id, customer_id, "timestamp",
       CASE WHEN regexp_full_match(trim(order_id), '(?i:ord_)?[0-9]+')
                 AND try_cast(regexp_extract(trim(order_id), '([0-9]+)$', 1) AS BIGINT) IS NOT NULL
            THEN printf('ord_%05d', CAST(regexp_extract(trim(order_id), '([0-9]+)$', 1) AS BIGINT)) END
         AS canonical_order_id,
       CASE WHEN regexp_full_match(trim(customer_id), '(?i:cust_)?[0-9]+')
                 AND try_cast(regexp_extract(trim(customer_id), '([0-9]+)$', 1) AS BIGINT) IS NOT NULL
            THEN printf('cust_%03d', CAST(regexp_extract(trim(customer_id), '([0-9]+)$', 1) AS BIGINT)) END
         AS canonical_customer_id
FROM order_rows WHERE order_id IS NOT NULL
"""


def order_status_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders and their value per UTC day and status."""
    return ops.order_status_by_day(order_rows(spark, data_dir))


ORDER_STATUS_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, status, count(*) AS orders, sum(amount) AS amount_sum
FROM order_rows WHERE order_id IS NOT NULL GROUP BY ALL
"""


def table_topic_reconciliation(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per day, the rows that the second site's order table and its log agree on, and those only one of them has."""
    records = spread_for_parsing(site_log(data_dir).read(spark, [topic]))
    return matching.reconcile_with_log(site_rows(spark, data_dir), table_rows(records))


def backfill_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfilled orders of the second site that it had sent live or stored before."""
    log = site_log(data_dir)
    backfills, live = (spread_for_parsing(log.read(spark, [t])) for t in (BACKFILL_TOPIC, DEFAULT_TOPIC))
    return matching.orders_sent_before(backfills, live, site_rows(spark, data_dir))


def clean_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of the stored orders, each once, ready for analysis; the raw table stays as it is."""
    path = f"{work_dir(spark, 'clean-orders')}/table"
    matching.merge_repeats(order_rows(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


CLEAN_ORDER_TABLE_SQL = """
WITH orders AS (
  SELECT order_id, customer_id, amount, currency, status, source, event_time, items, coupon,
         min("timestamp") AS "timestamp", count(*) AS copies
  FROM order_rows WHERE order_id <> '' GROUP BY ALL)
SELECT * EXCLUDE (copies),
       CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
            THEN TRY_CAST(event_time AS TIMESTAMPTZ) END AS event_instant, copies
FROM orders
"""

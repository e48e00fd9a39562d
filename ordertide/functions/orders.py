"""Building, encoding and generating order records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.schemas import ITEM_SCHEMA, ORDER_SCHEMA, WIRE_FIELDS

# Constant currency of every order the producer builds.
ORDER_CURRENCY = "BRL"

# The producer's value lists: order statuses, sales channels and product SKUs.
STATUSES = ["created", "paid", "shipped"]
SOURCES = ["web", "mobile", "api"]
SKUS = ["helmet_red", "cap_black", "jacket_team", "gloves_pro"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_order_id(counter: Column | str) -> Column:
    """``ord_`` and the counter zero-padded to at least five digits."""
    return F.format_string("ord_%05d", _col(counter))


def format_customer_id(number: Column | str) -> Column:
    """``cust_`` and the number zero-padded to at least three digits."""
    return F.format_string("cust_%03d", _col(number))


def order_amount(unit_price: Column | str, qty: Column | str) -> Column:
    """Unit price times quantity, rounded to 2 decimals half away from zero."""
    return F.round(_col(unit_price) * _col(qty), 2)


def build_order_event(
    order_id: Column | str,
    customer_id: Column | str,
    sku: Column | str,
    qty: Column | str,
    unit_price: Column | str,
    status: Column | str,
    source: Column | str,
    event_time: Column | str,
    currency: str = ORDER_CURRENCY,
) -> Column:
    """Assemble an order record: constant currency, one line, computed amount.

    The result has the fields and types of ``ORDER_SCHEMA``.
    """
    item = F.struct(
        _col(sku).cast("string").alias("sku"),
        _col(qty).cast("int").alias("qty"),
        _col(unit_price).cast("double").alias("unit_price"),
    )
    return F.struct(
        _col(order_id).cast("string").alias("order_id"),
        _col(customer_id).cast("string").alias("customer_id"),
        order_amount(unit_price, qty).cast("double").alias("amount"),
        F.lit(currency).alias("currency"),
        _col(status).cast("string").alias("status"),
        _col(source).cast("string").alias("source"),
        _col(event_time).cast("string").alias("event_time"),
        F.array(item).alias("items"),
    )


def encode_order_json(order: Column | str) -> Column:
    """An order record as UTF-8 JSON bytes, keys in the producer's wire order.

    Null fields are written as ``null`` rather than dropped, so parsing the
    bytes with ``ORDER_SCHEMA`` returns the record's fields exactly.
    """
    o = _col(order)
    items = F.transform(
        o["items"],
        lambda x: F.struct(*[x[f.name].alias(f.name) for f in ITEM_SCHEMA.fields]),
    )
    wire = F.struct(
        *[
            (items if name == "items" else o[name]).alias(name)
            for name in WIRE_FIELDS
        ]
    )
    return F.encode(F.to_json(wire, {"ignoreNullFields": "false"}), "UTF-8")


def _draw(seed: int, field: str, row_id: Column) -> Column:
    # A stable 32-bit draw from (seed, field, row id): the same on every
    # retry and whatever the partitioning, unlike rand(seed).
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def seeded_int(seed: int, field: str, row_id: Column | str, lo: int, hi: int) -> Column:
    """A uniform integer in [lo, hi], fixed by seed, field and row id."""
    return F.lit(lo) + F.pmod(_draw(seed, field, _col(row_id)), F.lit(hi - lo + 1))


def seeded_price(seed: int, field: str, row_id: Column | str, lo: float, hi: float) -> Column:
    """A price in [lo, hi] with two decimals, fixed by seed, field and row id."""
    cents = seeded_int(seed, field, row_id, int(round(lo * 100)), int(round(hi * 100)))
    return (cents / F.lit(100.0)).cast("double")


def seeded_choice(seed: int, field: str, row_id: Column | str, values: Sequence[str]) -> Column:
    """A uniform pick from ``values``, fixed by seed, field and row id."""
    idx = seeded_int(seed, field, row_id, 1, len(values))
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx.cast("int"))


def order_schema_ddl() -> str:
    """The order record as a DDL string (for SQL and documentation)."""
    return ORDER_SCHEMA.simpleString()

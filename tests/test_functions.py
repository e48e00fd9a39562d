"""Column functions: time text, ids, amounts, encoding and seeded draws."""

from datetime import datetime, timezone
import json

import pytest
from helpers import event_instant, iso_utc
from pyspark.sql import functions as F

from ordertide.functions.instants import event_time_instant, format_event_time, utc_day
from ordertide.functions.orders import (
    SKUS,
    build_order_event,
    encode_order_json,
    format_customer_id,
    format_order_id,
    order_amount,
    seeded_choice,
    seeded_int,
    seeded_price,
)
from ordertide.functions.parsing import parse_order_json
from ordertide.functions.text import decode_utf8, payload_preview
from ordertide.schemas import ORDER_SCHEMA

INSTANTS = [
    datetime(2024, 1, 1, 0, 0, 7, 179575, tzinfo=timezone.utc),
    datetime(2024, 1, 1, 0, 0, 8, tzinfo=timezone.utc),
    datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=timezone.utc),
    datetime(2026, 3, 8, 23, 58, 29, 698098, tzinfo=timezone.utc),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Kolkata"])
def test_format_event_time_is_utc_iso(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in INSTANTS], "ts timestamp")
        got = [r[0] for r in df.select(format_event_time("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [iso_utc(t) for t in INSTANTS]


EVENT_TIMES = [
    "2026-03-01T21:00:00-03:00",
    "2026-03-02T00:00:00Z",
    "2026-03-02T00:00:00.5+00:00",
    "2026-03-02T00:00:00.123456+05:30",
    "2026-03-02T00:00:00.1234567+00:00",
    "2026-03-02 00:00:00+00:00",
    "2026-03-02T00:00:00",
    "2026-02-30T00:00:00Z",
    "2026-03-02T24:00:00Z",
    "2026-03-02T00:00:00Z\n",
    "not a time",
    None,
]


def test_event_time_instant_matches_iso_reading(spark):
    df = spark.createDataFrame([(t,) for t in EVENT_TIMES], "t string")
    got = [r[0] for r in df.select(event_time_instant("t")).collect()]
    expected = [event_instant(t) for t in EVENT_TIMES]
    assert [g.replace(tzinfo=timezone.utc) if g else None for g in got] == expected
    assert got[0] == got[1]


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(datetime(2026, 3, 2, 1, 0, tzinfo=timezone.utc),)], "ts timestamp")
        day = df.select(utc_day("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(day) == "2026-03-02"


def test_ids_are_padded_not_cut(spark):
    df = spark.createDataFrame([(1,), (123456,)], "n long")
    got = df.select(format_order_id("n"), format_customer_id("n")).collect()
    assert [tuple(r) for r in got] == [("ord_00001", "cust_001"), ("ord_123456", "cust_123456")]


def test_order_amount_rounds_like_python(spark):
    pairs = [(49.9, 2), (134.43, 4), (20.01, 3), (499.99, 3), (None, 2), (10.0, None)]
    df = spark.createDataFrame(pairs, "p double, q int")
    got = [r[0] for r in df.select(order_amount("p", "q")).collect()]
    assert got == [None if p is None or q is None else round(p * q, 2) for p, q in pairs]


def test_build_then_encode_then_parse_round_trip(spark):
    # Made-up order values for the test, with quotes, accents and emoji.
    rows = [
        ("ord_00001", "cust_004", "cap_black", 2, 49.9, "paid", "web", "2024-01-01T00:00:07+00:00"),
        ('ord_"q"', "cust_é😀", "s\\k", 1, 1e-7, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "o string, c string, sku string, qty int, price double, st string, src string, et string"
    )
    built = df.select(build_order_event("o", "c", "sku", "qty", "price", "st", "src", "et").alias("order"))
    assert built.schema["order"].dataType.simpleString() == ORDER_SCHEMA.simpleString()
    encoded = built.select("order", encode_order_json("order").alias("value"))
    back = encoded.select("order", "value", parse_order_json(decode_utf8("value")).alias("again")).collect()
    for r in back:
        assert r["again"] == r["order"]
        keys = list(json.loads(bytes(r["value"]).decode("utf-8")).keys())
        assert keys == ["order_id", "customer_id", "amount", "currency", "status", "items", "source", "event_time"]
    assert back[0]["order"]["amount"] == 99.8 and back[0]["order"]["currency"] == "BRL"


def test_encode_writes_nulls(spark):
    df = spark.createDataFrame([(None,)], "x string").select(
        F.lit(None).cast(ORDER_SCHEMA).alias("o")
    ).select(F.struct(*[F.col(f"o.{f.name}").alias(f.name) for f in ORDER_SCHEMA.fields]).alias("o"))
    value = bytes(df.select(encode_order_json("o")).first()[0])
    assert json.loads(value) == {k: None for k in ["order_id", "customer_id", "amount", "currency", "status", "items", "source", "event_time"]}


def test_seeded_draws_do_not_depend_on_partitioning(spark):
    def draws(n_parts):
        df = spark.range(1, 2001).repartition(n_parts)
        return sorted(
            tuple(r)
            for r in df.select(
                "id",
                seeded_int(42, "qty", "id", 1, 3),
                seeded_price(42, "price", "id", 20, 500),
                seeded_choice(42, "sku", "id", SKUS),
            ).collect()
        )

    a, b = draws(1), draws(7)
    assert a == b
    assert {r[1] for r in a} == {1, 2, 3}
    assert all(20 <= r[2] <= 500 and round(r[2], 2) == r[2] for r in a)
    assert {r[3] for r in a} == set(SKUS)


def test_preview_counts_code_points(spark):
    emoji = "👍🏽"  # two code points
    values = [(None,), ((emoji * 60).encode(),), (b"  short  ",), (b"\xffabc",)]
    df = spark.createDataFrame(values, "value binary")
    got = [r[0] for r in df.select(payload_preview("value", 100)).collect()]
    assert got[0] == "<valor nulo>"
    assert got[1] == (emoji * 60)[:100]
    assert got[2] == "  short  "
    assert got[3] == "�abc"


def test_latest_orders_compare_text_not_instants(spark):
    from ordertide.operators.orders import latest_orders, latest_orders_by_instant
    from ordertide.schemas import ORDER_TABLE_SCHEMA

    times = ["2024-01-01T00:00:07+00:00", None, "2023-12-31T23:00:00-03:00", "2024-01-01T00:00:07.000001+00:00"]
    rows = [
        (f"ord_{i:05d}", "cust_001", 1.0, "BRL", "paid", "web", t, None, datetime(2024, 1, 2, tzinfo=timezone.utc), None)
        for i, t in enumerate(times)
    ]
    df = spark.createDataFrame(rows, ORDER_TABLE_SCHEMA)
    by_text = [r["event_time"] for r in latest_orders(df).collect()]
    assert by_text == [times[3], times[0], times[2], None]
    by_instant = [r["event_time"] for r in latest_orders_by_instant(df).collect()]
    # 2023-12-31T23:00-03:00 is 2024-01-01T02:00Z, the latest instant.
    assert by_instant == [times[2], times[3], times[0], None]


def test_id_format_is_exact(spark):
    from ordertide.operators.orders import malformed_ids
    from ordertide.schemas import ORDER_TABLE_SCHEMA

    # Made-up ids: a trailing newline, spaces, case and too few digits are all invalid.
    ids = [("ord_12345", "cust_007"), ("ord_12345\n", "cust_007"), ("ord_1234", "cust_07"), (" ord_12345", "CUST_007"), ("ord_123456", None)]
    rows = [(o, c, 1.0, None, None, None, None, None, datetime(2024, 1, 1, tzinfo=timezone.utc), None) for o, c in ids]
    got = {(r["order_id"], r["customer_id"]): (r["bad_order_id"], r["bad_customer_id"]) for r in malformed_ids(spark.createDataFrame(rows, ORDER_TABLE_SCHEMA)).collect()}
    assert got == {
        ("ord_12345\n", "cust_007"): (True, False),
        ("ord_1234", "cust_07"): (True, True),
        (" ord_12345", "CUST_007"): (True, True),
        ("ord_123456", None): (False, True),
    }


def test_amount_mismatch_candidates_and_tolerance(spark):
    from ordertide.operators.orders import amount_mismatch
    from ordertide.schemas import ORDER_TABLE_SCHEMA

    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    # Made-up orders: (order_id, amount, items).
    cases = [
        ("exact", 20.0, [("a", 2, 10.0)]),
        ("off_by_half_cent", 20.005, [("a", 2, 10.0)]),
        ("off", 20.02, [("a", 2, 10.0)]),
        ("two_lines", 31.5, [("a", 1, 10.25), ("b", 2, 10.62)]),
        ("null_qty", 99.0, [("a", None, 10.0)]),
        ("no_items", 5.0, []),
        ("no_amount", None, [("a", 1, 1.0)]),
    ]
    rows = [(o, "cust_001", amt, None, None, None, None, items, at, None) for o, amt, items in cases]
    got = {r["order_id"]: r["items_amount"] for r in amount_mismatch(spark.createDataFrame(rows, ORDER_TABLE_SCHEMA)).collect()}
    assert got == {"off": 20.0, "two_lines": 31.49}

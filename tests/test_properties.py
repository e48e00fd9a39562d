"""Property tests: strict JSON, truthiness, event-time text and instants, encoding round trip."""

import json
from datetime import datetime, timezone

from helpers import same_json, strict_json
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordertide.config import prepare_session
from ordertide.functions.parsing import parse_document_json

scalars = (
    st.none()
    | st.booleans()
    | st.integers(min_value=-(10**20), max_value=10**20)
    | st.floats(allow_nan=False, allow_infinity=False, width=64)
    | st.text(st.characters(blacklist_categories=("Cs",)), max_size=8)
)
values = st.recursive(
    scalars,
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(max_size=4), inner, max_size=4),
    max_leaves=12,
)
# Made-up text that may follow a value: the pieces a wrapper trick could be fooled by.
junk = st.lists(
    st.sampled_from(["", " ", "\n", "]", "}", ",", ',"k":', ':', "1", "x", "[", "{", "null", '"s"', "] x [1", "} {"]),
    max_size=3,
).map("".join)
texts = st.builds(lambda v, j, ws: ws + json.dumps(v) + j, values, junk, st.sampled_from(["", " ", "\t"]))


@settings(max_examples=25, deadline=None, derandomize=True)
@given(st.lists(texts, min_size=40, max_size=40))
def test_strict_reading_matches_python(spark, batch):
    prepare_session(spark)
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = df.select("t", F.to_json(parse_document_json("t")).alias("doc")).collect()
    for row in got:
        ok, expected = strict_json(row["t"].encode("utf-8"))
        assert (row["doc"] is not None) == ok, row["t"]
        if ok:
            assert same_json(json.loads(row["doc"]), _as_spark_reads(expected)), row["t"]


def _as_spark_reads(v):
    # Numbers too large for a decimal are read as doubles.
    if isinstance(v, int) and not isinstance(v, bool) and abs(v) >= 10**38:
        return float(v)
    if isinstance(v, list):
        return [_as_spark_reads(x) for x in v]
    if isinstance(v, dict):
        return {k: _as_spark_reads(x) for k, x in v.items()}
    return v


@settings(max_examples=15, deadline=None, derandomize=True)
@given(st.lists(st.tuples(values, values, st.booleans()), min_size=40, max_size=40))
def test_routing_truthiness_matches_python(spark, batch):
    from helpers import route

    from ordertide.operators.routing import classify_messages

    rows = []
    for i, (order_id, healthcheck, with_beat) in enumerate(batch):
        obj = {"order_id": order_id, "healthcheck": healthcheck} if with_beat else {"order_id": order_id}
        rows.append(("t", 0, i, json.dumps(obj).encode("utf-8")))
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = {r["offset"]: r["route"] for r in classify_messages(df).select("offset", "route").collect()}
    assert got == {i: route(v) for _, _, i, v in rows}


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.datetimes(
            min_value=datetime(1900, 1, 1),
            max_value=datetime(2200, 1, 1),
            timezones=st.just(timezone.utc),
        ).map(lambda d: d.replace(microsecond=0) if d.microsecond % 3 == 0 else d),
        min_size=30,
        max_size=30,
    ),
    st.sampled_from(["UTC", "America/Sao_Paulo", "Asia/Kolkata", "Pacific/Chatham"]),
)
def test_event_time_text_matches_isoformat(spark, instants, zone):
    from ordertide.functions.instants import format_event_time

    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
        got = [r[0] for r in df.select(format_event_time("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [t.isoformat() for t in instants]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.datetimes(min_value=datetime(1970, 1, 2), max_value=datetime(2100, 1, 1)),
            st.integers(min_value=-12 * 60, max_value=14 * 60),
            st.integers(min_value=0, max_value=6),
            st.booleans(),
        ),
        min_size=30,
        max_size=30,
    )
)
def test_event_time_instant_reads_any_offset(spark, cases):
    from datetime import timedelta

    from ordertide.functions.instants import event_time_instant

    texts, expected = [], []
    for local, minutes, digits, zulu in cases:
        local = local.replace(microsecond=(local.microsecond // 10 ** (6 - digits)) * 10 ** (6 - digits) if digits else 0)
        if zulu:
            minutes = 0
        sign = "+" if minutes >= 0 else "-"
        zone = "Z" if zulu else f"{sign}{abs(minutes) // 60:02d}:{abs(minutes) % 60:02d}"
        frac = f".{local.microsecond:06d}"[: digits + 1] if digits else ""
        texts.append(local.strftime("%Y-%m-%dT%H:%M:%S") + frac + zone)
        expected.append((local - timedelta(minutes=minutes)).replace(tzinfo=timezone.utc))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0].replace(tzinfo=timezone.utc) for r in df.select(event_time_instant("t")).collect()]
    assert got == expected


text = st.one_of(st.none(), st.text(st.characters(blacklist_categories=("Cs",)), max_size=12))
doubles = st.one_of(st.none(), st.floats(width=64))
items = st.one_of(
    st.none(),
    st.lists(
        st.tuples(text, st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)), doubles),
        max_size=3,
    ),
)
orders = st.tuples(text, text, doubles, text, text, text, text, items)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(orders, min_size=25, max_size=25))
def test_encode_then_parse_returns_the_record(spark, batch):
    import math

    from ordertide.functions.orders import encode_order_json
    from ordertide.functions.parsing import parse_order_json
    from ordertide.functions.text import decode_utf8
    from ordertide.schemas import ORDER_SCHEMA

    # Made-up order records, with odd text and non-finite amounts on purpose.
    df = spark.createDataFrame([(o,) for o in batch], f"o {ORDER_SCHEMA.simpleString()}")
    back = df.select("o", parse_order_json(decode_utf8(encode_order_json("o"))).alias("p")).collect()

    def same(a, b):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
            return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
        return a == b

    for r in back:
        assert same(r["o"], r["p"]), r["o"]

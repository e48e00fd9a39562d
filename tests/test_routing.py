"""The two readings of a message: typed (table path) and routed (document path)."""

import pytest
from helpers import data_dirs, load_rows, route, same_json, strict_json
import json

from pyspark.sql import functions as F

from ordertide.config import prepare_session
from ordertide.functions.parsing import parse_order_json
from ordertide.functions.text import decode_utf8
from ordertide.operators.routing import classify_messages, order_documents, route_counts

# Edge payloads, made up for the test and many malformed on purpose:
# (bytes, typed fields that are not null, route).
EDGE_PAYLOADS = [
    (b'{"order_id":"a","amount":1}', {"order_id": "a", "amount": 1.0}, "order"),
    (b'{"order_id":"a","coupon":"z"}', {"order_id": "a"}, "order"),
    (b'{"order_id":"a","amount":"1.5"}', {"order_id": "a"}, "order"),
    (b'{"order_id":"a","amount":"x","status":"paid"}', {"order_id": "a", "status": "paid"}, "order"),
    (b'{"order_id":"a","items":[{"sku":"s","qty":1.5}]}', {"order_id": "a", "items": [{"sku": "s", "qty": None, "unit_price": None}]}, "order"),
    (b'{"order_id":"a","order_id":"b"}', {"order_id": "b"}, "order"),
    (b'{"order_id":7}', {"order_id": "7"}, "order"),
    (b'{"order_id":"0"}', {"order_id": "0"}, "order"),
    (b'{"order_id":"false"}', {"order_id": "false"}, "order"),
    (b'{"order_id":" "}', {"order_id": " "}, "order"),
    (b'{"order_id":[0]}', {"order_id": "[0]"}, "order"),
    (b'{"order_id":"a","healthcheck":false}', {"order_id": "a"}, "order"),
    (b'{"order_id":"a","healthcheck":0}', {"order_id": "a"}, "order"),
    (b'{"order_id":"a","healthcheck":"false"}', {"order_id": "a"}, "not_order"),
    (b'{"order_id":0}', {"order_id": "0"}, "not_order"),
    (b'{"order_id":false}', {"order_id": "false"}, "not_order"),
    (b'{"order_id":""}', {"order_id": ""}, "not_order"),
    (b'{"order_id":[]}', {"order_id": "[]"}, "not_order"),
    (b'{"order_id":{}}', {"order_id": "{}"}, "not_order"),
    (b'{"order_id":0.0}', {"order_id": "0.0"}, "not_order"),
    (b'{"order_id":null}', {}, "not_order"),
    (b'{"ORDER_ID":"a"}', {}, "not_order"),
    (b'{"healthcheck":"ok"}', {}, "not_order"),
    (b"{}", {}, "not_order"),
    (b"null", {}, "non_object"),
    (b"42", {}, "non_object"),
    (b'"ok"', {}, "non_object"),
    (b'[{"order_id":"a"}]', {}, "non_object"),
    (b'{"order_id":"a","amount":', {}, "invalid_json"),
    (b"{'order_id':'a'}", {"order_id": "a"}, "invalid_json"),
    (b'{"order_id":"a"} x', {"order_id": "a"}, "invalid_json"),
    (b'{"order_id":"a"}{"order_id":"b"}', {"order_id": "a"}, "invalid_json"),
    (b'{"order_id":"a"}, "k": 1', {"order_id": "a"}, "invalid_json"),
    (b'{"order_id":"a"}] x [1', {"order_id": "a"}, "invalid_json"),
    (b'{"order_id":"a","amount":NaN}', {"order_id": "a", "amount": float("nan")}, "invalid_json"),
    (b"", {}, "invalid_json"),
    (b"   ", {}, "invalid_json"),
    (b' \t{"order_id":"a"}\n', {"order_id": "a"}, "order"),
    (b'{"order_id":"\\ud83d\\ude00"}', {"order_id": "\U0001f600"}, "order"),
    (b'{"order_id":"caf\xc3\xa9 \xf0\x9f\x98\x80"}', {"order_id": "caf\u00e9 \U0001f600"}, "order"),
    (b'{"order_id":"\xff"}', {"order_id": "�"}, "invalid_utf8"),
    (None, {}, "tombstone"),
]


@pytest.fixture(scope="module")
def edge_results(spark):
    prepare_session(spark)
    rows = [("t", 0, i, v) for i, (v, _, _) in enumerate(EDGE_PAYLOADS)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    df = df.withColumn("timestamp", F.current_timestamp())
    out = classify_messages(df).withColumn("typed", parse_order_json(decode_utf8("value")))
    return {r["offset"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(EDGE_PAYLOADS)))
def test_edge_payload_route(edge_results, i):
    value, _, expected = EDGE_PAYLOADS[i]
    assert edge_results[i]["route"] == expected
    assert route(value) == expected or value == b'{"order_id":"a","amount":NaN}'


@pytest.mark.parametrize("i", range(len(EDGE_PAYLOADS)))
def test_edge_payload_typed(edge_results, i):
    _, fields, _ = EDGE_PAYLOADS[i]
    typed = edge_results[i]["typed"]
    got = {} if typed is None else {k: v for k, v in typed.asDict(recursive=True).items() if v is not None}
    assert set(got) == set(fields)
    for k, v in fields.items():
        if isinstance(v, float) and v != v:
            assert got[k] != got[k]
        else:
            assert got[k] == v


@pytest.mark.parametrize("data_dir", data_dirs())
def test_routes_match_python_json(spark, data_dir):
    prepare_session(spark)
    records = spark.read.parquet(f"{data_dir}/topic_messages.parquet")
    got = {
        (r["topic"], r["partition"], r["offset"]): r["route"]
        for r in classify_messages(records).select("topic", "partition", "offset", "route").collect()
    }
    rows = load_rows(data_dir, "topic_messages")
    expected = {(r["topic"], r["partition"], r["offset"]): route(r["value"]) for r in rows}
    assert got == expected
    counts = {r["route"]: r["messages"] for r in route_counts(records).collect()}
    assert sum(counts.values()) == len(rows)


@pytest.mark.parametrize("data_dir", data_dirs())
def test_documents_are_the_sent_objects(spark, data_dir):
    prepare_session(spark)
    records = spark.read.parquet(f"{data_dir}/topic_messages.parquet")
    docs = {(r["topic"], r["partition"], r["offset"]): r for r in order_documents(records).collect()}
    rows = load_rows(data_dir, "topic_messages")
    orders = [r for r in rows if route(r["value"]) == "order"]
    assert set(docs) == {(r["topic"], r["partition"], r["offset"]) for r in orders}
    for r in orders:
        got = docs[(r["topic"], r["partition"], r["offset"])]
        assert same_json(json.loads(got["doc"]), strict_json(r["value"])[1])
    assert len({d["_id"] for d in docs.values()}) == len(docs)


# Typed parse of values that do not fit, made up for the test:
# (text, expected order_id, amount, items).
TYPED_EDGES = [
    ('{"order_id":"a","items":[1]}', "a", None, None),
    ('{"order_id":"a","items":[{"sku":"x"},5]}', "a", None, None),
    ('{"order_id":"a","items":{"sku":"x"}}', "a", None, None),
    ('{"order_id":"a","items":[[1]]}', "a", None, None),
    ('{"order_id":"a","items":[{"sku":"x","qty":1e2}]}', "a", None, [("x", None, None)]),
    ('{"order_id":"a","items":[{"qty":3000000000}]}', "a", None, [(None, None, None)]),
    ('{"order_id":"a","items":[{"sku":5}]}', "a", None, [("5", None, None)]),
    ('{"order_id":"a","amount":"+INF"}', "a", float("inf"), None),
    ('{"order_id":"a","amount":"-Infinity"}', "a", float("-inf"), None),
    ('{"order_id":"a","amount":"1e3"}', "a", None, None),
    ('{"order_id":"a","amount":1E3}', "a", 1000.0, None),
    ('{"order_id":"a","amount":true}', "a", None, None),
    ('{"order_id":true}', "true", None, None),
    ('{"order_id":{"b": [1, 2]}}', '{"b":[1,2]}', None, None),
    ('{"order_id":"a","x":[1,2}', None, None, None),
    ('{"order_id":"a","amount":"INF"}', "a", None, None),
    ('{"order_id":"a","amount":"nan"}', "a", None, None),
    ('{"order_id":"a","amount":"+Infinity"}', "a", float("inf"), None),
    ('{"order_id":"a","amount":" 1"}', "a", None, None),
    ('{"order_id":"a","items":[{"qty":"3"}]}', "a", None, [(None, None, None)]),
    ('{"order_id":"a","items":[{"qty":2147483648}]}', "a", None, [(None, None, None)]),
    ('{"order_id":"a","items":[{"qty":-2147483648}]}', "a", None, [(None, -2147483648, None)]),
]


@pytest.mark.parametrize("text,order_id,amount,items", TYPED_EDGES)
def test_typed_parse_nulls_what_does_not_fit(spark, text, order_id, amount, items):
    o = spark.createDataFrame([(text,)], "t string").select(parse_order_json("t").alias("o")).select("o.*").first()
    assert o["order_id"] == order_id
    assert o["amount"] == amount
    got_items = None if o["items"] is None else [tuple(i) for i in o["items"]]
    assert got_items == items

"""Generated orders: producer ranges, independence from partitioning, publish round trip."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from ordertide.sources.tables import read_order_table
from ordertide.config import work_dir
from ordertide.functions.orders import SKUS, SOURCES, STATUSES, encode_order_json
from ordertide.operators.generate import generate_order_stream, generate_orders
from ordertide.schemas import ORDER_FIELDS
from ordertide.sinks.topics import publish
from ordertide.sources.topics import TopicLog
from ordertide.streaming.ingest import start_table_ingest
from ordertide.streaming.runs import await_query

AT = datetime(2024, 1, 1, 0, 0, 7, 179575, tzinfo=timezone.utc)


def test_generated_orders_follow_the_producer(spark):
    rows = generate_orders(spark, 3000, seed=5, at=AT).collect()
    assert [r["order_id"] for r in rows[:2]] == ["ord_00001", "ord_00002"]
    assert {r["customer_id"] for r in rows} == {f"cust_{i:03d}" for i in range(1, 21)}
    assert {r["status"] for r in rows} == set(STATUSES) and {r["source"] for r in rows} == set(SOURCES)
    for r in rows:
        (item,) = r["items"]
        assert item["sku"] in SKUS and 1 <= item["qty"] <= 3 and 20 <= item["unit_price"] <= 500
        assert r["amount"] == round(item["unit_price"] * item["qty"], 2)
        assert r["currency"] == "BRL" and r["event_time"] == "2024-01-01T00:00:07.179575+00:00"


def test_generation_ignores_partitioning(spark):
    a = generate_orders(spark, 500, seed=1, at=AT, num_partitions=1).collect()
    b = generate_orders(spark, 500, seed=1, at=AT, num_partitions=9).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_publish_then_ingest_returns_the_orders(spark):
    root = work_dir(spark, "generate-round-trip")
    orders = generate_orders(spark, 200, seed=3, at=AT)
    messages = orders.select(encode_order_json(F.struct(*ORDER_FIELDS)).alias("value"))
    log = TopicLog(path=f"{root}/log")
    publish(spark, messages, log, "orders.events", existing=spark.createDataFrame([], "topic string, partition int, offset long"), partitions=[0, 1, 2])
    await_query(start_table_ingest(spark, log, f"{root}/table", f"{root}/ckpt", once=True))
    stored = read_order_table(spark, f"{root}/table").select(*ORDER_FIELDS)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, orders.collect()))


def test_order_stream(spark):
    # The generated stream never runs dry: run it for a few triggers, then stop it.
    q = (
        generate_order_stream(spark, rows_per_batch=5)
        .writeStream.format("memory")
        .queryName("generated_orders")
        .trigger(processingTime="1 second")
        .start()
    )
    await_query(q, timeout_seconds=6)
    rows = spark.table("generated_orders").collect()
    assert len(rows) >= 5 and len(rows) % 5 == 0
    ids = sorted(int(r["order_id"][4:]) for r in rows)
    assert ids == list(range(1, len(rows) + 1))

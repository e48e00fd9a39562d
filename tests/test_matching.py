"""Order tables against logs, collections and each other, checked against plain Python."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from helpers import data_dirs, event_instant, load_rows, route, utc
from pyspark.sql import functions as F

from ordertide.config import work_dir
from ordertide.operators.matching import merge_repeats
from ordertide.plans import stream_jobs, table_jobs
from ordertide.plans.layout import order_docs, order_rows, site_log
from ordertide.schemas import ORDER_FIELDS
from ordertide.sinks.document_table import load_documents, read_loaded
from ordertide.streaming.ingest import table_rows

DIRS = data_dirs()


def plain(value):
    """A value that equals itself also where it is NaN, and can be counted."""
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, list):
        return tuple(plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(plain(v) for v in value.values())
    if hasattr(value, "asDict"):
        return plain(value.asDict())
    return utc(value) if isinstance(value, datetime) else value


def logged_rows(spark, path, topic):
    return table_rows(site_log(path).read(spark, [topic])).collect()


@pytest.mark.parametrize("path", DIRS)
def test_reconciliation_counts_rows_one_to_one(spark, path):
    sides = [Counter(), Counter()]
    for side, rows in zip(sides, (load_rows(path, "site_rows"), [r.asDict() for r in logged_rows(spark, path, "orders.events")])):
        side.update(tuple(plain(r[c]) for c in (*ORDER_FIELDS, "timestamp")) for r in rows)
    days = [Counter(), Counter(), Counter()]
    for i, side in enumerate((*sides, sides[0] & sides[1])):
        for row, n in side.items():
            days[i][row[-1].date()] += n
    first, last = max(min(d) for d in days[:2]), min(max(d) for d in days[:2])
    want = {d: tuple(day[d] for day in days) for d in {*days[0], *days[1]} if first <= d <= last}
    got = {r["day"]: tuple(r)[1:4] for r in table_jobs.table_topic_reconciliation(spark, path).collect()}
    assert got == want and len(want) > 2
    assert sum(m for _, _, m in want.values()) > 100


@pytest.mark.parametrize("path", DIRS)
def test_earlier_sends_of_backfilled_orders(spark, path):
    key = ("order_id", "customer_id", "event_time")
    sends = {"live": defaultdict(list), "stored": defaultdict(list)}
    for name, rows in (("live", [r.asDict() for r in logged_rows(spark, path, "orders.events")]), ("stored", load_rows(path, "site_rows"))):
        for r in rows:
            sends[name][tuple(r[c] for c in key)].append(utc(r["timestamp"]))
    want = []
    records = [r for r in load_rows(path, "site_messages") if r["topic"] == "orders.backfill"]
    parsed = {(r["partition"], r["offset"]): r for r in site_log(path).read(spark, ["orders.backfill"]).select(
        "partition", "offset", F.from_json(F.col("value").cast("string"), "order_id string, customer_id string, event_time string").alias("o")).collect()}
    for r in records:
        o = parsed[r["partition"], r["offset"]]["o"]
        k = tuple(o) if o else (None,)
        if None in k:
            continue
        at = utc(r["timestamp"])
        live, stored = ([t for t in sends[s][k] if t < at] for s in ("live", "stored"))
        if live or stored:
            first = min([*live, *stored])
            want.append((r["partition"], r["offset"], bool(live), bool(stored), first, (at - first).total_seconds()))
    got = [
        (r["partition"], r["offset"], r["sent_live"], r["stored"], utc(r["first_sent"]), r["delay_seconds"])
        for r in table_jobs.backfill_overlap(spark, path).collect()
    ]
    assert sorted(got) == sorted(want) and len(want) > 20
    assert {(a, b) for _, _, a, b, _, _ in want} >= {(True, False), (False, True)}


@pytest.mark.parametrize("path", DIRS)
def test_clean_table_holds_each_order_once(spark, path):
    compared = (*ORDER_FIELDS, "coupon")
    found = defaultdict(list)
    for r in load_rows(path, "order_rows"):
        if r["order_id"]:
            found[tuple(plain(r[c]) for c in compared)].append(utc(r["timestamp"]))
    got = table_jobs.clean_order_table(spark, path).collect()
    assert len(got) == len(found)
    for r in got:
        times = found[tuple(plain(r[c]) for c in compared)]
        assert (utc(r["timestamp"]), r["copies"]) == (min(times), len(times))
        assert utc(r["event_instant"]) == event_instant(r["event_time"])


def test_merging_a_batch_again_changes_only_copies(spark, sf_tiny):
    rows = order_rows(spark, sf_tiny)
    batch = rows.where(F.pmod(F.xxhash64("order_id"), F.lit(3)) == 0)
    once = merge_repeats(rows)
    again = merge_repeats(once.drop("event_instant").unionByName(batch.withColumn("copies", F.lit(1).cast("long"))))
    assert again.drop("copies").exceptAll(once.drop("copies")).count() == 0 == once.drop("copies").exceptAll(again.drop("copies")).count()
    assert again.agg(F.sum("copies")).first()[0] == once.agg(F.sum("copies")).first()[0] + batch.where("order_id != ''").count()


def test_document_table_grows_with_the_collection(spark, sf_small):
    path = f"{work_dir(spark, 'document-table-test')}/table"
    docs = order_docs(spark, sf_small)
    load_documents(spark, docs.where(F.col("_id") < "69"), path)
    first = read_loaded(spark, path).count()
    load_documents(spark, docs, path)
    load_documents(spark, docs, path)
    rows = read_loaded(spark, path).collect()
    assert 0 <= first <= len(rows) == docs.count() == len({r["_id"] for r in rows})


def test_typed_documents(spark):
    # Made-up documents: whole, mistyped, unreadable and without a proper id.
    docs = [
        ("65E0A1B2" + "0" * 16, '{"order_id": "a", "amount": 2.5, "extra": 1}'),
        ("65e0a1b2" + "f" * 16, '{"order_id": 7, "amount": "x"}'),
        ("65e0a1b2", "[1]"),
        ("g" * 24, "not json"),
    ]
    path = f"{work_dir(spark, 'typed-documents')}/table"
    load_documents(spark, spark.createDataFrame(docs, "_id string, doc string"), path)
    got = {r["_id"]: (r["order_id"], r["amount"], utc(r["inserted_at"])) for r in read_loaded(spark, path).collect()}
    at = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=0x65E0A1B2)
    assert list(map(got.get, [d[0] for d in docs])) == [("a", 2.5, at), ("7", None, at), (None, None, None), (None, None, None)]


@pytest.mark.parametrize("path", DIRS)
def test_consumer_reads_all_its_topics(spark, path):
    group = "orders-docs-consumer"
    position = {}
    for c in sorted(load_rows(path, "group_offsets"), key=lambda c: (c["commit_time"], c["committed_offset"])):
        if c["group_id"] == group:
            position[c["topic"], c["partition"]] = c["committed_offset"]
    parts = defaultdict(list)
    for r in load_rows(path, "topic_messages"):
        parts[r["topic"], r["partition"]].append(r)
    want = []
    for part, records in parts.items():
        start = max(position.get(part, 0), min(r["offset"] for r in records))
        read = [r for r in records if r["offset"] >= start]
        orders = sum(route(r["value"]) == "order" for r in read)
        want.append((*part, start, max((r["offset"] + 1 for r in read), default=start), len(read), orders, len(read) - orders))
    assert sorted(map(tuple, stream_jobs.consume_subscribed_topics(spark, path).collect())) == sorted(want)
    assert len({t for t, *_ in want}) == 2

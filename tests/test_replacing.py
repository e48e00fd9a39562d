"""Merging and repairing a stored order table, and relaying a topic, also when a run fails."""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from helpers import data_dirs, load_rows, route, utc
from pyspark.sql import functions as F

from ordertide.config import work_dir
from ordertide.plans import stream_jobs
from ordertide.plans.layout import site_log, site_rows
from ordertide.schemas import INGESTED_COLUMNS, ORDER_TABLE_SCHEMA
from ordertide.sinks import replacing
from ordertide.sinks.tables import append_rows, write_batch
from ordertide.sources.tables import read_order_table, table_entries
from ordertide.sources.topics import TopicLog
from ordertide.streaming import relay
from ordertide.streaming.ingest import table_rows
from ordertide.streaming.runs import await_query

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _orders(spark, first, n, at=T0):
    # Made-up orders, one a minute.
    rows = [(f"ord_{first + i:05d}", *[None] * 7, at + timedelta(minutes=i), None) for i in range(n)]
    return spark.createDataFrame(rows, ORDER_TABLE_SCHEMA)


def _ids(spark, path):
    return sorted(r["order_id"] for r in read_order_table(spark, path).collect())


def _table(spark, batches=6):
    path = f"{work_dir(spark, 'table of batches')}/a table"
    for i in range(batches):
        write_batch(_orders(spark, 10 * i, 10, T0 + timedelta(days=i)), path, "query", i)
    append_rows(_orders(spark, 0, 5), path)  # ingested twice
    return path, sorted([f"ord_{i:05d}" for i in [*range(10 * batches), *range(5)]])


def test_compaction_keeps_every_row_and_later_appends(spark):
    path, want = _table(spark)
    before = len(read_order_table(spark, path).inputFiles())
    assert replacing.compact_order_table(spark, path) > 6
    assert _ids(spark, path) == want
    assert len(read_order_table(spark, path).inputFiles()) == 1 < before
    # Merging again finds nothing to merge, until more batches come in.
    assert replacing.compact_order_table(spark, path) == 0
    write_batch(_orders(spark, 900, 3), path, "query", 6)
    assert _ids(spark, path) == sorted([*want, "ord_00900", "ord_00901", "ord_00902"])
    assert replacing.compact_order_table(spark, path) == 2
    assert len(_ids(spark, path)) == len(want) + 3


def test_rows_appended_during_a_compaction_stay(spark, monkeypatch):
    path, want = _table(spark)
    whole = replacing.read_entries

    def appends(*args):
        write_batch(_orders(spark, 900, 1), path, "other", 0)
        return whole(*args)

    monkeypatch.setattr(replacing, "read_entries", appends)
    replacing.compact_order_table(spark, path)
    assert _ids(spark, path) == sorted([*want, "ord_00900"])


def test_a_failed_compaction_changes_nothing(spark, monkeypatch):
    path, want = _table(spark)
    entries = table_entries(spark, path)
    with monkeypatch.context() as m:
        # Stops after the merged rows are written and before readers are told.
        m.setattr(replacing, "state_folder", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            replacing.compact_order_table(spark, path)
    assert table_entries(spark, path) == entries and _ids(spark, path) == want
    replacing.compact_order_table(spark, path)
    assert _ids(spark, path) == want


def test_of_two_replacements_from_one_state_only_one_counts(spark, monkeypatch):
    path, want = _table(spark)
    state = replacing.read_state(spark, path)
    replacing.compact_order_table(spark, path)
    monkeypatch.setattr(replacing, "read_state", lambda *a: state)
    with pytest.raises(Exception, match="[Ee]xist"):
        replacing.replace_entries(spark, path, table_entries(spark, path), _orders(spark, 0, 1))
    assert _ids(spark, path) == want


@pytest.mark.parametrize("folder", data_dirs())
def test_repair_takes_the_log_from_its_first_whole_day(spark, folder):
    path = f"{work_dir(spark, 'repair-test')}/table"
    rows, log = site_rows(spark, folder), site_log(folder)
    # One entry per day, so that those before the log are left alone.
    for day in [r[0] for r in rows.select(F.to_date("timestamp")).distinct().collect()]:
        append_rows(rows.where(F.to_date("timestamp") == F.lit(day)), f"{path}/{day}")
    records = log.read(spark, ["orders.events"])
    first = min(utc(r["timestamp"]) for r in load_rows(folder, "site_messages") if r["topic"] == "orders.events")
    since = first.replace(hour=0, minute=0, second=0, microsecond=0)
    since += timedelta(days=since < first)
    want = Counter(repr(r) for r in rows.select(*INGESTED_COLUMNS).collect() if utc(r["timestamp"]) < since)
    want += Counter(repr(r) for r in table_rows(records).collect() if utc(r["timestamp"]) >= since)
    for _ in range(2):
        replacing.repair_order_table(spark, path, log)
        assert Counter(map(repr, read_order_table(spark, path).select(*INGESTED_COLUMNS).collect())) == want
    assert sum(e[0] != "_" for e in table_entries(spark, path)) > 1
    replacing.repair_order_table(spark, path, log, topic="no such topic")
    assert read_order_table(spark, path).count() == sum(want.values())


def _check_relayed(rows, values):
    clean = Counter(v for v in values if route(v) == "order")
    assert Counter(bytes(r["value"]) for r in rows if r["topic"] == "orders.clean") == clean
    others = Counter(None if r["value"] is None else bytes(r["value"]) for r in rows if r["topic"] == "orders.rejected")
    assert others == Counter(values) - clean
    offsets = {}
    for r in rows:
        assert r["key"] is None and r["timestampType"] == 0
        offsets.setdefault((r["topic"], r["partition"]), []).append(r["offset"])
    assert all(sorted(o) == list(range(len(o))) for o in offsets.values())


@pytest.mark.parametrize("folder", data_dirs())
def test_relay_splits_the_topic(spark, folder):
    values = [r["value"] for r in load_rows(folder, "topic_messages") if r["topic"] == "orders.events"]
    _check_relayed(stream_jobs.relay_orders_stream(spark, folder).collect(), values)


def test_relay_survives_crashes_between_and_within_batches(spark, monkeypatch):
    root = work_dir(spark, "relay-crash")
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    values = []
    for i in range(4):
        # Made-up orders and rejects, some of them repeated.
        part = [json.dumps({"order_id": f"o{k % 5}"}).encode() for k in range(7 * i, 7 * i + 7)] + [b"oops", None]
        rows = [(None, v, "orders.events", k % 2, len(values) + k, T0, 0) for k, v in enumerate(part)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/log")
        values += part
    source, target = TopicLog(path=f"{root}/log"), TopicLog(path=f"{root}/topics")
    whole, calls = relay._replace_batch, []

    def crashes(rows, path):
        calls.append(path)
        if len(calls) in (4, 7):
            # Once before the progress of a batch is written, and once before its records are.
            raise RuntimeError("simulated crash")
        whole(rows, path)

    monkeypatch.setattr(relay, "_replace_batch", crashes)
    args = (spark, source, target, f"{root}/progress", f"{root}/ckpt")
    for _ in range(2):
        with pytest.raises(Exception):
            await_query(relay.start_relay(*args, partitions=3, once=True, max_per_trigger=1))
    await_query(relay.start_relay(*args, partitions=3, once=True, max_per_trigger=1))
    _check_relayed(relay.read_relayed(spark, target).collect(), values)

"""Streaming ingest: restarts, both paths, live counts, dedup and resumes."""

from collections import Counter
from datetime import datetime, timedelta, timezone
import json
import time

import pytest
from helpers import load_rows, route, same_json, strict_json
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordertide.schemas import ORDER_TABLE_SCHEMA
from ordertide.sinks.tables import append_rows
from ordertide.config import prepare_session, work_dir
from ordertide.operators.offsets import resume_starts
from ordertide.operators.positions import advance, group_state, unread_records
from ordertide.plans import stream_jobs, topic_jobs
from ordertide.plans.layout import topic_records
from ordertide.schemas import COMMIT_SCHEMA, INGESTED_COLUMNS, ORDER_SCHEMA, ORDER_TABLE_SCHEMA
from ordertide.sources.tables import read_order_table, read_stored
from ordertide.sources.topics import TopicLog
from ordertide.streaming import ingest, live, resume
from ordertide.streaming.runs import await_query, records_read

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _rows(values, start=0, partition=0, topic="orders.events"):
    return [(None, v, topic, partition, start + i, T0 + timedelta(seconds=start + i), 0) for i, v in enumerate(values)]


def _order(i, amount=10.0):
    # A made-up order payload for the test.
    return json.dumps({"order_id": f"ord_{i:05d}", "customer_id": "cust_001", "amount": amount}).encode()


def test_table_ingest_equals_batch_parse(spark, sf_small):
    got = sorted(map(repr, stream_jobs.ingest_to_table(spark, sf_small).collect()))
    batch = topic_jobs.flatten_order(spark, sf_small).select(*INGESTED_COLUMNS)
    assert got == sorted(map(repr, batch.collect()))


def test_restart_reads_each_record_once(spark):
    root = work_dir(spark, "restart-test")
    log_dir, table, ckpt = f"{root}/log", f"{root}/table", f"{root}/ckpt"
    log = TopicLog(path=log_dir)
    spark.createDataFrame(_rows([_order(i) for i in range(40)]), SCHEMA).write.parquet(log_dir)
    reads = []
    for step in range(3):
        if step == 1:
            # Sixty more made-up orders, a tombstone and a malformed payload.
            spark.createDataFrame(_rows([_order(i) for i in range(40, 100)] + [None, b"oops"], 40), SCHEMA).write.mode(
                "append"
            ).parquet(log_dir)
        q = await_query(ingest.start_table_ingest(spark, log, table, ckpt, once=True))
        reads.append(records_read(q))
    stored = read_order_table(spark, table).drop("coupon")
    assert reads == [40, 62, 0]
    assert stored.count() == 102
    assert stored.where(F.col("order_id").isNull()).count() == 2


def test_declared_schema_growth_adds_a_column(spark):
    root = work_dir(spark, "growth-test")
    log_dir, table, ckpt = f"{root}/log", f"{root}/table", f"{root}/ckpt"
    log = TopicLog(path=log_dir)
    coupon = json.dumps({"order_id": "ord_00001", "coupon": "promo"}).encode()
    spark.createDataFrame(_rows([coupon]), SCHEMA).write.parquet(log_dir)
    await_query(ingest.start_table_ingest(spark, log, table, ckpt, once=True))
    spark.createDataFrame(_rows([coupon], 1), SCHEMA).write.mode("append").parquet(log_dir)
    # A new schema: StructType.add would grow the shared one in place.
    grown = StructType(ORDER_SCHEMA.fields + [StructField("coupon", StringType(), True)])
    await_query(ingest.start_table_ingest(spark, log, table, ckpt, once=True, declared=grown))
    rows = read_order_table(spark, table).collect()
    assert sorted((r["coupon"] or "") for r in rows) == ["", "promo"]
    assert [f.name for f in read_order_table(spark, table).schema.fields] == ORDER_TABLE_SCHEMA.fieldNames()


def test_document_ingest_is_idempotent_per_batch(spark, sf_small):
    docs = stream_jobs.ingest_to_documents(spark, sf_small).collect()
    rows = [r for r in load_rows(sf_small, "topic_messages") if r["topic"] == "orders.events"]
    orders = {(r["partition"], r["offset"]): r for r in rows if route(r["value"]) == "order"}
    assert {(d["partition"], d["offset"]) for d in docs} == set(orders)
    for d in docs:
        assert same_json(json.loads(d["doc"]), strict_json(orders[(d["partition"], d["offset"])]["value"])[1])
    # A retried batch writes the same ids again and replaces its own output.
    root = work_dir(spark, "retry-test")
    records = topic_records(spark, sf_small, "orders.events")
    writer = ingest.DocumentBatchWriter(f"{root}/docs", f"{root}/quarantine")
    for _ in range(2):
        writer(ingest.classify_stream(records), 3)
    stored = spark.read.parquet(f"{root}/docs")
    assert stored.count() == len(orders) == stored.select("_id").distinct().count()
    quarantine = spark.read.parquet(f"{root}/quarantine")
    assert quarantine.count() == len(rows) - len(orders)
    assert dict(Counter(route(r["value"]) for r in rows if route(r["value"]) != "order")) == {
        r["route"]: r["count"] for r in quarantine.groupBy("route").count().collect()
    }


def test_both_paths_from_one_read(spark, sf_small):
    ledger = stream_jobs.ingest_both_paths(spark, sf_small).collect()
    rows = {(r["partition"], r["offset"]): r for r in load_rows(sf_small, "topic_messages") if r["topic"] == "orders.events"}
    assert len(ledger) == len(rows)
    typed = {(r["partition"], r["offset"]): r["order_id"] for r in topic_jobs.flatten_order(spark, sf_small).collect()}
    for r in ledger:
        key = (r["partition"], r["offset"])
        assert r["route"] == route(rows[key]["value"])
        assert r["stored_as_document"] == (r["route"] == "order")
        assert r["table_order_id"] == typed[key]


def test_stream_progress_reports_route_counts(spark, sf_small):
    report = stream_jobs.stream_progress(spark, sf_small).collect()
    assert report and len({r["query_id"] for r in report}) == 1
    total = sum(r["messages"] for r in report)
    assert total == topic_jobs.message_count(spark, sf_small).first()["messages"]
    assert sum(r["order"] + r["not_order"] + r["tombstone"] + r["invalid_utf8"] + r["invalid_json"] + r["non_object"] for r in report) == total


def test_micro_batches_of_a_large_log_stay_small(spark, tmp_path, monkeypatch):
    log = str(tmp_path / "topic_messages.parquet")
    for i in range(4):
        rows = _rows([_order(i * 50 + k) for k in range(50)], i * 50)
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(log)
    size = max(f.stat().st_size for f in (tmp_path / "topic_messages.parquet").glob("*.parquet"))
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(stream_jobs, "BATCH_BYTES_PER_CORE", size // cores + 1)
    assert [r["messages"] for r in stream_jobs.stream_progress(spark, str(tmp_path)).collect()] == [50] * 4
    ledger = stream_jobs.ingest_both_paths(spark, str(tmp_path))
    assert sorted(r["offset"] for r in ledger.collect()) == list(range(200))
    # A file too large for one batch's tasks is spread over more of them.
    monkeypatch.setattr(stream_jobs, "BATCH_BYTES_PER_CORE", size // (3 * cores))
    assert stream_jobs._in_batches(spark, str(tmp_path))[1] >= 3 * cores


def test_interval_trigger_stops_on_timeout(spark, sf_tiny):
    out = stream_jobs.stream_trigger(spark, sf_tiny, once=False, timeout_seconds=25).first()
    assert out["rows_stored"] == out["records_read"] == topic_jobs.message_count(spark, sf_tiny).first()["messages"]


def test_minute_counts_match_batch(spark, sf_small):
    got = {r[0]: tuple(r)[1:] for r in stream_jobs.order_counts_per_minute_stream(spark, sf_small).collect()}
    flat = topic_jobs.flatten_order(spark, sf_small)
    expected = (
        flat.groupBy(F.window("timestamp", "1 minute").start.alias("w"))
        .agg(
            F.count(F.lit(1)),
            F.count("order_id"),
            F.sum(F.when(F.col("order_id").isNotNull(), F.col("amount"))),
        )
        .collect()
    )
    exp = {r[0]: tuple(r)[1:] for r in expected}
    assert got.keys() == exp.keys()
    for k in got:
        assert got[k][:2] == exp[k][:2]
        a, b = got[k][2], exp[k][2]
        assert (a is None) == (b is None)
        if a is not None:
            assert (a != a and b != b) or abs(a - b) < 1e-6


def test_minute_counts_keep_state_across_restarts(spark):
    root = work_dir(spark, "minute-restart")
    log_dir, out, ckpt = f"{root}/log", f"{root}/out", f"{root}/ckpt"
    log = TopicLog(path=log_dir)
    spark.createDataFrame(_rows([_order(1, 5.0), b"{}"]), SCHEMA).write.parquet(log_dir)
    await_query(live.start_minute_counts(spark, log, out, ckpt, once=True))
    # A late record for the same minute arrives after the restart.
    spark.createDataFrame(_rows([_order(2, 7.0)], 3), SCHEMA).write.mode("append").parquet(log_dir)
    await_query(live.start_minute_counts(spark, log, out, ckpt, once=True))
    rows = live.read_minute_counts(spark, out).collect()
    assert [(r["messages"], r["orders"], r["amount_sum"]) for r in rows] == [(3, 2, 12.0)]


def test_dedup_passes_each_payload_once(spark, sf_small):
    got = stream_jobs.dedup_messages_stream(spark, sf_small).collect()
    rows = [r for r in load_rows(sf_small, "topic_messages") if r["topic"] == "orders.events"]
    distinct = {r["value"] for r in rows if r["value"] is not None}
    nulls = sum(r["value"] is None for r in rows)
    assert len(got) == len(distinct) + nulls
    assert {bytes(r["value"]) for r in got if r["value"] is not None} == distinct


def test_resume_table_ingest_starts_at_positions(spark, sf_small):
    got = stream_jobs.resume_table_ingest(spark, sf_small).count()
    records = topic_records(spark, sf_small, "orders.events")
    commits = spark.read.parquet(f"{sf_small}/group_offsets.parquet")
    starts = {r[0]: r[1] for r in resume_starts(records, commits, "orders-table-stream", "orders.events").collect()}
    rows = [r for r in load_rows(sf_small, "topic_messages") if r["topic"] == "orders.events"]
    assert got == sum(r["offset"] >= starts[r["partition"]] for r in rows)


def test_resume_commits_positions_after_each_batch(spark):
    prepare_session(spark)
    root = work_dir(spark, "resume-commits")
    log_dir = f"{root}/log"
    spark.createDataFrame(_rows([_order(i) for i in range(10)], 100), SCHEMA).write.parquet(log_dir)
    log = TopicLog(path=log_dir)
    commits = spark.createDataFrame(
        [("g", "orders.events", 0, 104, T0, None)],
        "group_id string, topic string, partition int, committed_offset long, commit_time timestamp, metadata string",
    )
    positions = resume.frozen_positions(spark, commits, "g", "orders.events")
    q = resume.start_resumed_document_ingest(
        spark, log, positions, f"{root}/docs", f"{root}/q", f"{root}/commits", f"{root}/ckpt", group="g", once=True
    )
    await_query(q)
    assert spark.read.parquet(f"{root}/docs").count() == 6
    new = spark.read.parquet(f"{root}/commits").collect()
    assert [(r["partition"], r["committed_offset"]) for r in new] == [(0, 110)]


def test_resume_document_ingest(spark, sf_small):
    got = {(r["partition"], r["offset"]) for r in stream_jobs.resume_document_ingest(spark, sf_small).collect()}
    records = topic_records(spark, sf_small, "orders.events")
    commits = spark.read.parquet(f"{sf_small}/group_offsets.parquet")
    starts = {r[0]: r[1] for r in resume_starts(records, commits, "orders-docs-consumer", "orders.events").collect()}
    rows = [r for r in load_rows(sf_small, "topic_messages") if r["topic"] == "orders.events"]
    assert got == {(r["partition"], r["offset"]) for r in rows if r["offset"] >= starts[r["partition"]] and route(r["value"]) == "order"}


def test_lost_input_is_skipped_when_tolerant(spark, tmp_path):
    log_dir = tmp_path / "log"
    for part in range(3):
        spark.createDataFrame(_rows([_order(i) for i in range(100)], 1000 * part, part), SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(str(log_dir))
    log = TopicLog(path=str(log_dir))
    tolerant = log.read(spark, ["orders.events"], tolerate_missing=True)
    strict = log.read(spark, ["orders.events"], tolerate_missing=False)
    # The files are listed when the reads are planned; one expires before they run.
    next(log_dir.glob("part-*.parquet")).unlink()
    assert tolerant.count() == 200
    with pytest.raises(Exception):
        strict.count()


def test_live_tail_skips_what_is_already_there(spark):
    from ordertide.sources.topics import live_tail

    root = work_dir(spark, "live-tail")
    log_dir, out, ckpt = f"{root}/log", f"{root}/out", f"{root}/ckpt"
    log = TopicLog(path=log_dir)
    spark.createDataFrame(_rows([_order(i) for i in range(100)]), SCHEMA).write.parquet(log_dir)
    tail = live_tail(spark, log, ["orders.events"])
    # Forty records arrive after subscribing, one on a new partition.
    spark.createDataFrame(_rows([_order(i) for i in range(100, 139)], 100) + _rows([_order(0)], 0, 1), SCHEMA).write.mode(
        "append"
    ).parquet(log_dir)
    await_query(tail.writeStream.format("parquet").option("checkpointLocation", ckpt).trigger(availableNow=True).start(out))
    got = spark.read.parquet(out).collect()
    assert len(got) == 40
    assert min(r["offset"] for r in got if r["partition"] == 0) == 100


def test_dedup_state_survives_a_restart(spark):
    root = work_dir(spark, "dedup-restart")
    log_dir, out, ckpt = f"{root}/log", f"{root}/out", f"{root}/ckpt"
    log = TopicLog(path=log_dir)
    spark.createDataFrame(_rows([_order(1), _order(2), None]), SCHEMA).write.parquet(log_dir)
    await_query(live.start_distinct_payloads(spark, log, out, ckpt, once=True))
    spark.createDataFrame(_rows([_order(1), _order(3), None], 3, 1), SCHEMA).write.mode("append").parquet(log_dir)
    await_query(live.start_distinct_payloads(spark, log, out, ckpt, once=True))
    got = spark.read.parquet(out).collect()
    assert sorted(bytes(r["value"]) if r["value"] is not None else b"" for r in got) == sorted(
        [b"", b"", _order(1), _order(2), _order(3)]
    )


class _CrashAfterDocuments(ingest.DocumentBatchWriter):
    """A writer whose first attempt dies between the document and quarantine writes."""

    crashed = False

    def write(self, classified, batch_id):
        ingest.write_documents(ingest._documents(classified), self.documents_path, batch_id)
        if not _CrashAfterDocuments.crashed:
            _CrashAfterDocuments.crashed = True
            raise RuntimeError("simulated crash after the document write")
        super().write(classified, batch_id)


def test_failed_batch_is_rerun_without_duplicates(spark):
    prepare_session(spark)
    root = work_dir(spark, "crash-rerun")
    log_dir, docs, quarantine, ckpt = f"{root}/log", f"{root}/docs", f"{root}/q", f"{root}/ckpt"
    # Made-up orders plus a malformed payload, a tombstone and a heartbeat.
    values = [_order(i) for i in range(30)] + [b"not json", None, b'{"healthcheck":"ok"}']
    spark.createDataFrame(_rows(values), SCHEMA).write.parquet(log_dir)
    log = TopicLog(path=log_dir)

    def start(writer):
        classified = ingest.classify_stream(log.stream(spark, ["orders.events"]))
        return (
            classified.writeStream.foreachBatch(writer)
            .option("checkpointLocation", ckpt)
            .trigger(availableNow=True)
            .start()
        )

    with pytest.raises(Exception):
        await_query(start(_CrashAfterDocuments(docs, quarantine)))
    await_query(start(ingest.DocumentBatchWriter(docs, quarantine)))
    stored = spark.read.parquet(docs)
    assert stored.count() == 30 == stored.select("_id").distinct().count()
    assert spark.read.parquet(quarantine).count() == 3


def test_backlog_is_taken_in_bounded_batches(spark):
    root = work_dir(spark, "bounded-batches")
    log_dir = f"{root}/log"
    for i in range(4):
        spark.createDataFrame(_rows([_order(10 * i + j) for j in range(10)], 10 * i), SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(log_dir)
    q = ingest.start_document_ingest(
        spark, TopicLog(path=log_dir), f"{root}/docs", f"{root}/q", f"{root}/ckpt", once=True, max_per_trigger=1
    )
    await_query(q)
    assert len(q.recentProgress) == 4
    assert spark.read.parquet(f"{root}/docs").count() == 40


def test_null_payloads_are_never_repeats(spark):
    root = work_dir(spark, "dedup-within")
    log_dir, out, ckpt = f"{root}/log", f"{root}/out", f"{root}/ckpt"
    spark.createDataFrame(_rows([_order(1), _order(1), _order(2), None, None]), SCHEMA).write.parquet(log_dir)
    q = live.start_distinct_payloads(spark, TopicLog(path=log_dir), out, ckpt, once=True)
    await_query(q)
    got = spark.read.parquet(out).collect()
    assert sorted(bytes(r["value"]) if r["value"] is not None else b"" for r in got) == sorted([b"", b"", _order(1), _order(2)])


def test_resumed_table_ingest_skips_a_batch_it_already_committed(spark):
    root = work_dir(spark, "resume-skip")
    table, commits_path = f"{root}/table", f"{root}/commits"
    records = spark.createDataFrame(_rows([_order(i) for i in range(5)]), SCHEMA)
    first = resume.CommittingTableWriter(table, commits_path, "g", "tag")
    first(records, 0)
    # A restart re-runs batch 0: its commit is in the log, so nothing is added.
    again = resume.CommittingTableWriter(table, commits_path, "g", "tag")
    again(records, 0)
    again(records, 1)
    assert read_order_table(spark, table).count() == 10
    assert sorted(r["metadata"] for r in spark.read.parquet(commits_path).collect()) == ["tag:batch=0", "tag:batch=1"]


def _log_of_files(spark, root, files, each=10):
    for i in range(files):
        rows = _rows([_order(each * i + j) for j in range(each)], each * i)
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log.parquet")
    return TopicLog(path=f"{root}/log.parquet")


def test_every_batch_is_counted_when_few_reports_are_kept(spark):
    root = work_dir(spark, "few-reports")
    log = _log_of_files(spark, root, 5)
    key = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        q = await_query(ingest.start_table_ingest(spark, log, f"{root}/table", f"{root}/ckpt", once=True, max_per_trigger=1))
        assert len(q.recentProgress) <= 2
        assert records_read(q) == 50 == read_order_table(spark, f"{root}/table").count()
    finally:
        spark.conf.set(key, before)


def test_ingest_resume_and_plain_appends_share_one_table(spark):
    root = work_dir(spark, "shared-table")
    log, table = _log_of_files(spark, root, 1), f"{root}/table"
    append_rows(read_order_table(spark, table, missing_ok=True).union(spark.createDataFrame([("old",) + (None,) * 9], ORDER_TABLE_SCHEMA)), table)
    await_query(ingest.start_table_ingest(spark, log, table, f"{root}/ckpt", once=True))
    assert read_order_table(spark, table).count() == 11
    _log_of_files(spark, root, 2)
    positions = spark.createDataFrame([(0, 10)], "partition int, committed_offset long")
    args = (spark, log, positions, table, f"{root}/commits", f"{root}/ckpt2")
    await_query(resume.start_resumed_table_ingest(*args, group="g", once=True, max_per_trigger=1))
    assert read_order_table(spark, table).count() == 21


def test_a_crash_before_the_commit_adds_nothing_twice(spark, monkeypatch):
    root = work_dir(spark, "crash")
    table, commits_path = f"{root}/table", f"{root}/commits"
    records = spark.createDataFrame(_rows([_order(i) for i in range(5)]), SCHEMA)
    with monkeypatch.context() as m:
        m.setattr(resume, "commit_rows", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            resume.CommittingTableWriter(table, commits_path, "g", "tag")(records, 0)
    resume.CommittingTableWriter(table, commits_path, "g", "tag")(records, 0)
    assert read_order_table(spark, table).count() == 5


def test_streams_read_logs_and_tables_stored_as_folders(spark, sf_tiny):
    root = work_dir(spark, "folders")
    for name in ("topic_messages", "order_rows", "group_offsets"):
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    for job in (stream_jobs.ingest_to_table, stream_jobs.table_stream_append, stream_jobs.resume_document_ingest):
        assert job(spark, root).count() == job(spark, sf_tiny).count() > 0


def test_cut_off_text_gives_no_order_fields(spark):
    # Made up: a payload that ends inside its items.
    cut = b'{"order_id":"a","amount":1.5,"items":[{"sku": '
    row = ingest.table_rows(spark.createDataFrame(_rows([cut]), SCHEMA)).drop("timestamp").first()
    assert all(v is None for v in row)


def _two_files_out_of_order(spark, root):
    """A log whose first file holds offsets 10-19 and whose second, later one holds 0-9."""
    for first in (10, 0):
        rows = _rows([_order(first + i) for i in range(10)], first)
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log")
        time.sleep(1.1)  # files are read in the order of their times, which have whole seconds
    return TopicLog(path=f"{root}/log")


def _resumed_once(spark, log, root, run, **options):
    state = group_state(read_stored(spark, f"{root}/commits", COMMIT_SCHEMA), "g", ["orders.events"])
    q = resume.start_resumed_table_ingest(
        spark, log, state, f"{root}/table", f"{root}/commits", f"{root}/ckpt{run}", group="g", once=True, **options
    )
    await_query(q)
    return q


def test_files_read_out_of_order_are_stored_once(spark):
    root = work_dir(spark, "out-of-order")
    log = _two_files_out_of_order(spark, root)
    _resumed_once(spark, log, root, 1, max_per_trigger=1)
    commits = [r["committed_offset"] for r in spark.read.parquet(f"{root}/commits").orderBy("commit_time").collect()]
    assert commits == [0, 20]
    _resumed_once(spark, log, root, 2, max_per_trigger=1)
    assert read_order_table(spark, f"{root}/table").select("order_id").distinct().count() == 20
    assert read_order_table(spark, f"{root}/table").count() == 20


def test_a_stop_after_the_first_file_neither_loses_nor_repeats_records(spark, monkeypatch):
    root = work_dir(spark, "out-of-order-stop")
    log = _two_files_out_of_order(spark, root)
    whole = resume.write_batch

    def stops(rows, path, tag, batch_id, **kw):
        if batch_id == 1:
            raise RuntimeError("simulated stop before the second batch")
        whole(rows, path, tag, batch_id, **kw)

    with monkeypatch.context() as m:
        m.setattr(resume, "write_batch", stops)
        with pytest.raises(Exception):
            _resumed_once(spark, log, root, 1, max_per_trigger=1)
    # The second resume has a checkpoint of its own and starts from the commits alone.
    _resumed_once(spark, log, root, 2)
    rows = read_order_table(spark, f"{root}/table")
    assert rows.count() == 20 == rows.select("order_id").distinct().count()
    state = group_state(spark.read.parquet(f"{root}/commits"), "g", ["orders.events"])
    assert state == {("orders.events", 0): (20, [])}


def test_positions_stop_at_the_first_unread_record(spark):
    # Offsets 3 and 7 were never used; 0-9 lie in three parts that arrive in any order.
    used = [o for o in range(10) if o not in (3, 7)]
    log = spark.createDataFrame(_rows([b"x"] * 10), SCHEMA).where(F.col("offset").isin(used))
    parts = ([4, 5, 8], [0, 2, 9], [1, 6])
    state, seen = {}, set()
    for part in parts:
        state |= advance(state, log.where(F.col("offset").isin(part)), log)
        seen |= set(part)
        position, ranges = state["orders.events", 0]
        assert position == min([o for o in used if o not in seen], default=10)
        beyond = {o for o in used if any(a <= o < b for a, b in ranges)}
        assert beyond == {o for o in seen if o > position}
        assert {r["offset"] for r in unread_records(log, state).collect()} == set(used) - seen


def test_batches_are_counted_in_a_second_session(spark):
    other = spark.newSession()
    root = work_dir(spark, "second-session")
    log = _log_of_files(other, root, 2)
    q = await_query(ingest.start_table_ingest(other, log, f"{root}/table", f"{root}/ckpt", once=True))
    started = time.monotonic()
    assert records_read(q) == 20
    q = await_query(ingest.start_table_ingest(other, log, f"{root}/table", f"{root}/ckpt", once=True))
    assert records_read(q) == 0
    assert time.monotonic() - started < 20


def test_progress_of_every_batch_is_kept(spark):
    root = work_dir(spark, "all-reports")
    log = _log_of_files(spark, root, 5)
    key = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        folders = [f"{root}/{n}" for n in ("table", "docs", "quarantine", "ledger", "ckpt")]
        q = await_query(ingest.start_both_paths(spark, log, *folders, once=True, max_per_trigger=1))
        assert len(q.recentProgress) <= 2
    finally:
        spark.conf.set(key, before)
    rows = ingest.batch_reports(spark, f"{root}/ledger").orderBy("batch_id").collect()
    assert [(r["batch_id"], r["messages"], r["order"]) for r in rows] == [(i, 10, 10) for i in range(5)]

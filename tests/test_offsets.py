"""Numbering, gaps, positions and resume points, checked against brute force."""

from datetime import datetime, timedelta, timezone
import random

import pytest
from pyspark.sql import functions as F

from ordertide.operators import offsets

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _log(spark, rows):
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )


@pytest.fixture(scope="module")
def skewed(spark):
    # One hot partition with most records, sparse offsets and repeated copies.
    rng = random.Random(7)
    rows = []
    for part, n in [(0, 3000), (1, 40), (2, 1)]:
        off = 1000 * part + 17
        for _ in range(n):
            off += 1 if rng.random() < 0.9 else rng.randint(2, 9)
            ts = T0 + timedelta(seconds=rng.randint(0, 10_000))
            rows.append((None, b"v", "t", part, off, ts, 0))
    rows.append(rows[5])
    rows += [(None, b"x", "u", 0, 5, T0, 0), (None, b"x", "u", 0, 9, T0, 0)]
    return rows


@pytest.mark.parametrize("width", [4, 64, 1 << 20])
def test_number_records_is_a_gapless_rank(spark, skewed, width):
    t_rows = [r for r in skewed if r[2] == "t"]
    got = offsets.number_records(_log(spark, t_rows), width).select("partition", "offset", "n").collect()
    assert sorted(r["n"] for r in got) == list(range(1, len(t_rows) + 1))
    order = sorted((r[3], r[4]) for r in t_rows)
    for r in got:
        first = order.index((r["partition"], r["offset"])) + 1
        assert first <= r["n"] <= first + 1


@pytest.mark.parametrize("width", [4, 64, 1 << 20])
def test_offset_gaps_match_brute_force(spark, skewed, width):
    got = sorted(tuple(r) for r in offsets.offset_gaps(_log(spark, skewed), width).collect())
    expected = []
    for topic, part in sorted({(r[2], r[3]) for r in skewed}):
        offs = sorted({r[4] for r in skewed if (r[2], r[3]) == (topic, part)})
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                expected.append((topic, part, a + 1, b - 1, b - a - 1))
    assert got == sorted(expected)


def test_partition_offsets(spark, skewed):
    got = {(r[0], r[1]): tuple(r)[2:] for r in offsets.partition_offsets(_log(spark, skewed)).collect()}
    for (topic, part), (first, end, n) in got.items():
        offs = [r[4] for r in skewed if (r[2], r[3]) == (topic, part)]
        assert (first, end, n) == (min(offs), max(offs) + 1, len(offs))
        assert n <= end - first + 1


def _commits(spark, rows):
    return spark.createDataFrame(
        rows, "group_id string, topic string, partition int, committed_offset long, commit_time timestamp, metadata string"
    )


def test_current_position_is_latest_commit_even_after_rewind(spark):
    c = _commits(
        spark,
        [
            ("g", "t", 0, 50, T0, None),
            ("g", "t", 0, 90, T0 + timedelta(1), None),
            ("g", "t", 0, 30, T0 + timedelta(2), "reset"),
            ("g", "t", 1, 10, T0, None),
            ("g", "t", 1, 12, T0, None),
            ("G", "t", 1, 99, T0, None),
        ],
    )
    got = {(r[0], r[2]): (r["committed_offset"], r["commits"]) for r in offsets.current_positions(c).collect()}
    assert got == {("g", 0): (30, 3), ("g", 1): (12, 2), ("G", 1): (99, 1)}


def test_resume_starts_and_expired_resume(spark):
    log = _log(spark, [(None, b"v", "t", p, o, T0, 0) for p in (0, 1, 2) for o in range(100 * p + 10, 100 * p + 20)])
    c = _commits(spark, [("g", "t", 0, 15, T0, None), ("g", "t", 1, 3, T0, None), ("g", "t", 7, 4, T0, None)])
    starts = {r[0]: r[1] for r in offsets.resume_starts(log, c, "g", "t").collect()}
    assert starts == {0: 15, 1: 110, 2: 210}
    resumed = offsets.records_from(log, offsets.resume_starts(log, c, "g", "t"))
    assert resumed.count() == 5 + 10 + 10
    after = offsets.records_after_positions(log, offsets.group_positions(c, "g", "t"))
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, resumed.collect()))
    plan = {r["partition"]: tuple(r)[1:] for r in offsets.expired_resume(log, c, "g", "t").collect()}
    assert plan[0] == (15, 10, 15, 0, 5)
    assert plan[1] == (3, 110, 110, 107, 10)
    assert plan[7] == (4, None, 4, 0, 0)


def test_tail_starts_after_subscription_point(spark):
    rows = [(None, b"v", "t", 0, o, T0 + timedelta(minutes=o if o != 5 else 100), 0) for o in range(10)]
    rows += [(None, b"v", "t", 1, o, T0 + timedelta(days=1), 0) for o in range(3)]
    got = sorted((r["partition"], r["offset"]) for r in offsets.tail_records(_log(spark, rows), F.lit(T0 + timedelta(minutes=7))).collect())
    assert got == [(0, 8), (0, 9), (1, 0), (1, 1), (1, 2)]


def test_consumer_lag(spark):
    log = _log(spark, [(None, b"v", "t", 0, o, T0, 0) for o in range(100, 110)])
    c = _commits(spark, [("g", "t", 0, 90, T0, None), ("g", "t", 3, 5, T0, None)])
    got = {r["partition"]: (r["lag"], r["lost_offsets"]) for r in offsets.consumer_lag(c, log).collect()}
    assert got == {0: (20, 10), 3: (None, None)}


def test_strict_resume_fails_on_expired_positions(spark, sf_small):
    from ordertide.plans import consumer_jobs

    plan = consumer_jobs.tolerate_data_loss(spark, sf_small).collect()
    assert plan and all(r["start_offset"] == max(r["committed_offset"], r["first_offset"] or 0) for r in plan)
    # The legacy group sits below the oldest retained records.
    assert any(r["lost_offsets"] > 0 for r in plan)
    with pytest.raises(RuntimeError):
        consumer_jobs.tolerate_data_loss(spark, sf_small, strict=True)
    current = consumer_jobs.tolerate_data_loss(spark, sf_small, group="orders-docs-consumer").collect()
    if all(r["lost_offsets"] == 0 for r in current):
        consumer_jobs.tolerate_data_loss(spark, sf_small, group="orders-docs-consumer", strict=True).collect()


def test_resume_points_as_kafka_starting_offsets(spark):
    import json

    from ordertide.streaming.resume import kafka_starting_offsets

    positions = spark.createDataFrame([(0, 15), (3, 7)], "partition int, committed_offset long")
    assert json.loads(kafka_starting_offsets(positions, "orders.events", 5)) == {
        "orders.events": {"0": 15, "1": -2, "2": -2, "3": 7, "4": -2}
    }


def test_rewinds_and_gaps_across_day_boundaries(spark):
    day = timedelta(days=1)
    c = _commits(
        spark,
        [
            ("g", "t", 0, 100, T0 + timedelta(hours=23), None),
            ("g", "t", 0, 90, T0 + day + timedelta(minutes=5), "reset"),
            ("g", "t", 0, 95, T0 + day + timedelta(minutes=5), None),
            ("g", "t", 0, 120, T0 + 3 * day, None),
            ("g", "t", 0, 110, T0 + 3 * day + timedelta(seconds=1), None),
        ],
    )
    rewinds = [(r["committed_offset"], r["previous_offset"]) for r in offsets.commit_rewinds(c).orderBy("commit_time", "committed_offset").collect()]
    assert rewinds == [(90, 100), (110, 120)]
    (cad,) = offsets.commit_cadence(c).collect()
    assert cad["commits"] == 5
    assert cad["longest_gap_seconds"] == (2 * day - timedelta(minutes=5)).total_seconds()
    assert cad["mean_gap_seconds"] == pytest.approx((3 * day + timedelta(seconds=1) - timedelta(hours=23)).total_seconds() / 4)


def test_key_skew_hot_key_and_unsigned_tie_break(spark):
    from ordertide.operators.quality import key_skew

    rows = []
    # Made-up keyed records: on partition 0 one key holds a third of them.
    for i in range(30):
        key = b"hot" if i % 3 == 0 else bytes([65 + i % 7])
        rows.append((key, b"v", "t", 0, i, T0, 0))
    # On partition 1 two keys tie; 0x7f sorts before 0x80 as unsigned bytes.
    rows += [(b"\x80", b"v", "t", 1, 0, T0, 0), (b"\x7f", b"v", "t", 1, 1, T0, 0), (None, b"v", "t", 1, 2, T0, 0)]
    got = {r["partition"]: r for r in key_skew(_log(spark, rows)).collect()}
    assert (bytes(got[0]["top_key"]), got[0]["top_key_records"], got[0]["records"]) == (b"hot", 10, 30)
    assert (bytes(got[1]["top_key"]), got[1]["top_key_records"]) == (b"\x7f", 1)
    assert (got[1]["records"], got[1]["keyed_records"], got[1]["distinct_keys"]) == (3, 2, 2)


def test_group_report_covers_partitions_with_records_or_commits(spark):
    log = _log(spark, [(None, b"v", "t", 0, o, T0, 0) for o in (5, 6, 9)] + [(None, b"v", "t", 1, 3, T0, 0)])
    c = _commits(spark, [("g", "t", 0, 7, T0, None), ("g", "t", 2, 40, T0, None), ("h", "t", 1, 1, T0, None)])
    got = {r["partition"]: tuple(r)[1:] for r in offsets.consumer_group_report(log, c, "g", "t").collect()}
    assert got == {0: (5, 10, 3, 7), 1: (3, 4, 1, None), 2: (None, None, 0, 40)}

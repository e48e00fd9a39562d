"""Bucketed numbering and gap finding agree with brute force on generated logs."""

from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.operators import offsets

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"

# Made-up logs: per partition a sorted set of offsets, some records copied.
partitions = st.dictionaries(
    st.integers(min_value=0, max_value=3),
    st.tuples(st.sets(st.integers(min_value=0, max_value=300), min_size=1, max_size=40), st.integers(0, 2)),
    min_size=1,
    max_size=4,
)


@settings(max_examples=12, deadline=None, derandomize=True)
@given(partitions, st.sampled_from([1, 3, 8, 64, 1 << 20]))
def test_bucketed_numbering_and_gaps(spark, parts, width):
    rows = []
    for p, (offs, copies) in parts.items():
        for o in sorted(offs):
            rows.append((None, b"v", "t", p, o, T0, 0))
        for o in sorted(offs)[:copies]:
            rows.append((None, b"v", "t", p, o, T0, 0))
    log = spark.createDataFrame(rows, SCHEMA)
    numbered = offsets.number_records(log, width).select("partition", "offset", "n").collect()
    assert sorted(r["n"] for r in numbered) == list(range(1, len(rows) + 1))
    order = sorted((r[3], r[4]) for r in rows)
    for r in numbered:
        first = order.index((r["partition"], r["offset"])) + 1
        assert first <= r["n"] < first + order.count((r["partition"], r["offset"]))
    gaps = sorted(tuple(r) for r in offsets.offset_gaps(log, width).collect())
    expected = []
    for p, (offs, _) in sorted(parts.items()):
        s = sorted(offs)
        expected += [("t", p, a + 1, b - 1, b - a - 1) for a, b in zip(s, s[1:]) if b - a > 1]
    assert gaps == sorted(expected)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.integers(min_value=0, max_value=120),
    st.integers(min_value=1, max_value=7),
    st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=5),
)
def test_publish_offsets_continue_without_gaps(spark, n, splits, prior_ends):
    from collections import Counter

    from ordertide.config import work_dir
    from ordertide.sinks.topics import publish
    from ordertide.sources.topics import TopicLog

    log = TopicLog(path=f"{work_dir(spark, 'publish-property')}/log")
    # Made-up prior records: partition p currently ends at prior_ends[p].
    prior = [(None, b"old", "t", p, o, T0, 0) for p, end in enumerate(prior_ends) for o in range(end)]
    existing = spark.createDataFrame(prior, SCHEMA) if prior else spark.createDataFrame([], SCHEMA)
    values = spark.createDataFrame([(None, f"m{i}".encode()) for i in range(n)], "key binary, value binary")
    out = publish(spark, values.repartition(splits), log, "t", existing=existing, partitions=list(range(len(prior_ends))))
    rows = out.collect()
    assert Counter(bytes(r["value"]) for r in rows) == Counter(f"m{i}".encode() for i in range(n))
    per = {}
    for r in rows:
        per.setdefault(r["partition"], []).append(r["offset"])
    for p, offs in per.items():
        assert sorted(offs) == list(range(prior_ends[p], prior_ends[p] + len(offs)))
    sizes = [len(per.get(p, [])) for p in range(len(prior_ends))]
    assert max(sizes) - min(sizes) <= 1

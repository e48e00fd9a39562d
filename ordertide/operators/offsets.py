"""Offsets, numbering and consumer positions over topic records.

Per-partition sequential work (numbering records, finding offset gaps) is
split into fixed-width offset buckets.  Offsets are unique within a
partition, so a bucket holds at most ``OFFSET_BUCKET`` records however hot
its partition is; a small per-bucket table carries what crosses bucket
boundaries.  No task ever holds a whole partition.  Consumer commit
histories are walked the same way in UTC-day buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of an offset bucket: the most records one window task sorts.
OFFSET_BUCKET = 1 << 20

_PART = ["topic", "partition"]


def _bucketed(records: DataFrame, width: int) -> DataFrame:
    return records.withColumn("_bucket", F.floor(F.col("offset") / F.lit(width)).cast("long"))


def partition_offsets(records: DataFrame) -> DataFrame:
    """Offset range and record count of each (topic, partition) with records.

    ``end_offset`` is one more than the largest offset; offsets may skip
    values, so ``records`` can be below ``end_offset - first_offset``.
    """
    return records.groupBy(*_PART).agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("records"),
    )


def topic_summary(records: DataFrame) -> DataFrame:
    """Each topic with its partitions that hold records, its records and its time span."""
    per_partition = records.groupBy(*_PART).agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    return per_partition.groupBy("topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("_n").alias("records"),
        F.min("_first").alias("first_record_time"),
        F.max("_last").alias("last_record_time"),
    )


def number_records(records: DataFrame, width: int = OFFSET_BUCKET) -> DataFrame:
    """Add ``n``: the position from 1 in (topic, partition, offset) order.

    Each record's number is the count of records in earlier buckets (a
    running sum over the small per-bucket table) plus its rank in its own
    bucket.  Copies of one record get consecutive numbers.
    """
    b = _bucketed(records, width)
    keys = _PART + ["_bucket"]
    counts = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(*keys, F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_base"))
    local = F.row_number().over(Window.partitionBy(*keys).orderBy("offset"))
    numbered = b.withColumn("_local", local).join(bases, keys)
    return numbered.withColumn("n", (F.col("_base") + F.col("_local")).cast("long")).drop(
        "_bucket", "_base", "_local"
    )


def offset_gaps(records: DataFrame, width: int = OFFSET_BUCKET) -> DataFrame:
    """Maximal runs of offsets missing between a partition's first and last offset."""
    b = _bucketed(records.select(*_PART, "offset"), width)
    keys = _PART + ["_bucket"]
    stats = b.groupBy(*keys).agg(F.min("offset").alias("_bmin"), F.max("offset").alias("_bmax"))
    prev_bucket = stats.withColumn(
        "_prev", F.lag("_bmax").over(Window.partitionBy(*_PART).orderBy("_bucket"))
    )
    across = prev_bucket.where(F.col("_bmin") - F.col("_prev") > 1).select(
        *_PART,
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("_bmin") - 1).alias("gap_end"),
    )
    prev = F.lag("offset").over(Window.partitionBy(*keys).orderBy("offset"))
    within = (
        b.withColumn("_prev", prev)
        .where(F.col("offset") - F.col("_prev") > 1)
        .select(*_PART, (F.col("_prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
    )
    gaps = across.unionByName(within)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def current_positions(commits: DataFrame) -> DataFrame:
    """Each (group, topic, partition)'s current commit and its number of commits.

    The current commit is the latest by ``commit_time``, ties going to the
    larger offset, even when an earlier commit had a larger offset.
    """
    latest = F.max(F.struct("commit_time", "committed_offset"))
    agg = commits.groupBy("group_id", "topic", "partition").agg(
        latest.alias("_cur"), F.count(F.lit(1)).alias("commits")
    )
    return agg.select(
        "group_id",
        "topic",
        "partition",
        F.col("_cur.committed_offset").alias("committed_offset"),
        F.col("_cur.commit_time").alias("commit_time"),
        "commits",
    )


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """How far each group is behind each partition's end, and how much expired."""
    pos = current_positions(commits)
    stats = partition_offsets(records).drop("records")
    joined = pos.join(stats, _PART, "left")
    lag = F.col("end_offset") - F.col("committed_offset")
    lost = F.when(
        F.col("first_offset").isNotNull(),
        F.greatest(F.col("first_offset") - F.col("committed_offset"), F.lit(0)),
    )
    return joined.select(
        "group_id",
        "topic",
        "partition",
        "committed_offset",
        "first_offset",
        "end_offset",
        lag.alias("lag"),
        lost.alias("lost_offsets"),
    )


def group_positions(commits: DataFrame, group: str, topic: str) -> DataFrame:
    """``partition, committed_offset`` of one group on one topic."""
    return (
        current_positions(commits.where((F.col("group_id") == group) & (F.col("topic") == topic)))
        .select("partition", "committed_offset")
    )


def consumer_group_report(records: DataFrame, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Per partition of ``topic``: its retained range and ``group``'s position."""
    stats = partition_offsets(records.where(F.col("topic") == topic)).drop("topic")
    pos = group_positions(commits, group, topic)
    out = stats.join(pos, "partition", "full_outer")
    return out.select(
        "partition",
        "first_offset",
        "end_offset",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        "committed_offset",
    )


def resume_starts(records: DataFrame, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Where ``group`` resumes on each partition of ``topic`` that has records.

    The start is the group's position, or the partition's first retained
    offset when there is no commit or the position points at expired records.
    """
    firsts = records.where(F.col("topic") == topic).groupBy("partition").agg(
        F.min("offset").alias("first_offset")
    )
    pos = group_positions(commits, group, topic)
    joined = firsts.join(pos, "partition", "left")
    start = F.when(
        F.col("committed_offset").isNull() | (F.col("committed_offset") < F.col("first_offset")),
        F.col("first_offset"),
    ).otherwise(F.col("committed_offset"))
    return joined.select("partition", start.alias("start_offset"))


def records_from(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's start offset.

    ``starts`` has one row per partition of a topic, so it is broadcast:
    its size is bounded by the topic's partition count, not by the data.
    """
    return records.join(F.broadcast(starts), "partition").where(
        F.col("offset") >= F.col("start_offset")
    ).drop("start_offset")


def records_after_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records a resumed consumer reads: at or after its position, all where it has none.

    The start of a partition is the larger of the position and the first
    retained offset, so "offset >= start" is the same as "offset >=
    position" (or no position): the positions alone decide, with no pass
    over the log to find first offsets.  ``positions`` (``partition,
    committed_offset``) is one row per partition and is broadcast.
    """
    joined = records.join(F.broadcast(positions), "partition", "left")
    keep = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return joined.where(keep).drop("committed_offset")


def expired_resume(records: DataFrame, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """For each partition ``group`` committed on: what a tolerant resume skips and reads.

    One pass over the topic's records gives both the first retained offset
    and the records at or after the position (the same records as at or
    after the start, see ``records_after_positions``).
    """
    pos = group_positions(commits, group, topic)
    seen = (
        records.where(F.col("topic") == topic)
        .select("partition", "offset")
        .join(F.broadcast(pos), "partition")
        .groupBy("partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.count_if(F.col("offset") >= F.col("committed_offset")).alias("rows_read"),
        )
    )
    plan = pos.join(seen, "partition", "left")
    return plan.select(
        "partition",
        "committed_offset",
        "first_offset",
        F.greatest("committed_offset", "first_offset").alias("start_offset"),
        F.coalesce(
            F.greatest(F.col("first_offset") - F.col("committed_offset"), F.lit(0)), F.lit(0)
        ).alias("lost_offsets"),
        F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
    )


def subscription_points(records: DataFrame, instant) -> DataFrame:
    """Per partition: the first offset a subscriber at ``instant`` would read.

    One more than the largest offset whose record time is at or before the
    instant; a partition with no such record starts at its first offset.
    """
    return records.groupBy(*_PART).agg(
        F.coalesce(
            F.max(F.when(F.col("timestamp") <= instant, F.col("offset"))) + 1,
            F.min("offset"),
        ).alias("start_offset")
    )


def tail_records(records: DataFrame, instant) -> DataFrame:
    """Records that arrive after subscribing at ``instant``, per partition."""
    points = subscription_points(records, instant)
    return (
        records.join(F.broadcast(points), _PART)
        .where(F.col("offset") >= F.col("start_offset"))
        .drop("start_offset")
    )


_GROUP_KEY = ["group_id", "topic", "partition"]
_MICROS_PER_DAY = 86_400_000_000


def _previous_commit(commits: DataFrame) -> DataFrame:
    """Add ``_prev_offset`` and ``_prev_time``: the commit before each commit.

    Commits are ordered by time (ties: smaller offset first) within each
    (group, topic, partition).  The order is followed within UTC-day
    buckets; the first commit of a day takes the last commit of the
    previous day with commits from a small per-day table, so no task holds
    a group's whole commit history.
    """
    day = F.floor(F.unix_micros("commit_time") / F.lit(_MICROS_PER_DAY)).cast("long")
    b = commits.withColumn("_day", day)
    in_day = Window.partitionBy(*_GROUP_KEY, "_day").orderBy("commit_time", "committed_offset")
    last = (
        b.groupBy(*_GROUP_KEY, "_day")
        .agg(F.max(F.struct("commit_time", "committed_offset")).alias("_last"))
        .withColumn("_prior", F.lag("_last").over(Window.partitionBy(*_GROUP_KEY).orderBy("_day")))
        .select(*_GROUP_KEY, "_day", "_prior")
    )
    within = b.withColumn("_lag", F.lag(F.struct("commit_time", "committed_offset")).over(in_day))
    joined = within.join(last, [*_GROUP_KEY, "_day"])
    prev = F.coalesce("_lag", "_prior")
    return joined.select(
        *commits.columns,
        prev["committed_offset"].alias("_prev_offset"),
        prev["commit_time"].alias("_prev_time"),
    )


def commit_rewinds(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position backwards on a partition.

    A commit below the one before it (in commit-time order, ties by offset)
    is a rewind, as after a consumer reset.
    """
    with_prev = _previous_commit(commits)
    return with_prev.where(F.col("committed_offset") < F.col("_prev_offset")).select(
        *_GROUP_KEY,
        "commit_time",
        "committed_offset",
        F.col("_prev_offset").alias("previous_offset"),
        (F.col("_prev_offset") - F.col("committed_offset")).alias("rewound_by"),
    )


def commit_cadence(commits: DataFrame) -> DataFrame:
    """How often each group commits on each partition, and its longest silence.

    The mean gap is (last - first) / (commits - 1); the longest gap needs
    consecutive pairs, found as in ``commit_rewinds``.
    """
    gap = (F.unix_micros("commit_time") - F.unix_micros("_prev_time")) / F.lit(1_000_000.0)
    gaps = _previous_commit(commits).withColumn("_gap", gap)
    return gaps.groupBy(*_GROUP_KEY).agg(
        F.count(F.lit(1)).alias("commits"),
        F.min("commit_time").alias("first_commit"),
        F.max("commit_time").alias("last_commit"),
        F.max("_gap").alias("longest_gap_seconds"),
        F.avg("_gap").alias("mean_gap_seconds"),
    )

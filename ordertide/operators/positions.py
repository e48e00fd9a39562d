"""How far a consumer group has read each partition, also when batches came out of order.

A group's position on a partition is its smallest unread offset. The files of a
log may be read in any order, so records beyond the position may have been read
as well; those ranges are kept with the commit, as ``;read=[[first, end], ...]``
at the end of its metadata, and a restart leaves them out.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PART = ["topic", "partition"]
_BUCKET_BITS = 20

# For each (topic, partition): the position and the ranges read beyond it.
Ranges = list[tuple[int, int]]
State = dict[tuple[str, int], tuple[int, Ranges]]

STATE_SCHEMA = "topic string, partition int, committed_offset long, read array<array<long>>"


def group_state(commits: DataFrame, group: str, topics: Sequence[str]) -> State:
    """The group's latest commit on each partition of ``topics``: one row per partition, collected."""
    latest = F.max_by(F.struct("committed_offset", "metadata"), F.struct("commit_time", "committed_offset"))
    rows = (
        commits.where((F.col("group_id") == group) & F.col("topic").isin(list(topics)))
        .groupBy(*_PART)
        .agg(latest.alias("c"))
        .select(*_PART, "c.*")
        .collect()
    )
    return {(r["topic"], r["partition"]): (r["committed_offset"], _ranges(r["metadata"])) for r in rows}


def _ranges(metadata: str | None) -> Ranges:
    _, found, text = (metadata or "").rpartition(";read=")
    return [(first, end) for first, end in json.loads(text)] if found else []


def with_ranges(tag: str, ranges: Ranges) -> str:
    """Commit metadata that holds the ranges read beyond the position."""
    return f"{tag};read={json.dumps(ranges)}" if ranges else tag


def _state_rows(spark: SparkSession, state: State) -> DataFrame:
    # One row per partition of the topics, so it may be broadcast.
    rows = [(*part, position, [list(r) for r in read]) for part, (position, read) in state.items()]
    return spark.createDataFrame(rows, STATE_SCHEMA)


def unread_records(records: DataFrame, state: State) -> DataFrame:
    """The records that a group in ``state`` has not read; all those of partitions it never committed on."""
    known = _state_rows(records.sparkSession, state)
    joined = records.join(F.broadcast(known), _PART, "left")
    offset = F.col("offset")
    read = (offset < F.col("committed_offset")) | F.exists("read", lambda r: (offset >= r[0]) & (offset < r[1]))
    return joined.where(~F.coalesce(read, F.lit(False))).select(*records.columns)


def advance(state: State, batch: DataFrame, log: DataFrame | None) -> State:
    """The partitions that ``batch`` holds records of, as they stand once it has been stored.

    ``log`` holds every retained record. It tells a record that is still to be
    read from an offset that was never used. Without it (a broker hands out each
    partition in order) the position is one past the last offset. Only
    one row per partition and one per change between read and unread stretches
    reach the driver.
    """
    batch = batch.select(*_PART, "offset")
    taken = batch.groupBy(*_PART).agg(F.min("offset"), F.max("offset") + 1, F.count(F.lit(1))).collect()
    ends = {(topic, part): (first, end, n) for topic, part, first, end, n in taken}
    if log is None or not ends:
        return {part: (max(end, state.get(part, (0, []))[0]), []) for part, (_, end, _) in ends.items()}

    spark = batch.sparkSession
    last = {p: max([ends[p][1], *(e for _, e in state.get(p, (0, []))[1])]) for p in ends}
    bounds = spark.createDataFrame([(*p, end) for p, end in last.items()], "topic string, partition int, _last long")
    lowest = min(state[p][0] if p in state else 0 for p in ends)
    waiting = log.select(*_PART, "offset").where((F.col("offset") >= lowest) & (F.col("offset") < max(last.values())))
    waiting = unread_records(waiting, state).join(F.broadcast(bounds), _PART).where("offset < _last").drop("_last")
    counts = {(r[0], r[1]): r[2] for r in waiting.groupBy(*_PART).count().collect()}
    new: State = {p: (last[p], []) for p in ends if counts.get(p, 0) <= ends[p][2]}
    behind = [p for p in ends if p not in new]
    if behind:
        part = spark.createDataFrame(behind, "topic string, partition int")
        new |= _stretches(waiting.join(F.broadcast(part), _PART), batch, {p: (state.get(p, (0, []))[1], last[p]) for p in behind})
    return new


def _stretches(waiting: DataFrame, batch: DataFrame, known: dict[tuple[str, int], tuple[Ranges, int]]) -> State:
    """Positions of partitions in which ``batch`` leaves records unread."""
    read = waiting.join(batch.distinct().withColumn("_read", F.lit(True)), [*_PART, "offset"], "left")
    # Within buckets of offsets, so that no task holds a whole partition.
    order = Window.partitionBy(*_PART, F.shiftright("offset", _BUCKET_BITS)).orderBy("offset")
    flag = F.coalesce("_read", F.lit(False))
    changes = read.select(*_PART, "offset", flag.alias("read")).withColumn("before", F.lag("read").over(order))
    rows = changes.where("before is null or before != read").select(*_PART, "offset", "read").collect()
    new: State = {}
    for part, (ranges, last) in known.items():
        marks = sorted([(r["offset"], r["read"]) for r in rows if (r["topic"], r["partition"]) == part])
        runs = [(a, b) for (a, done), (b, _) in zip(marks, [*marks[1:], (last, True)]) if done]
        position = next(offset for offset, done in marks if not done)
        unread = [(a, b) for (a, done), (b, _) in zip(marks, [*marks[1:], (last, True)]) if not done]
        new[part] = (position, _merged([r for r in [*runs, *ranges] if r[1] > position], unread))
    return new


def _merged(ranges: Ranges, unread: Ranges) -> Ranges:
    """The ranges in order, joined where no unread record lies between two of them."""
    out: Ranges = []
    for first, end in sorted(ranges):
        if out and not any(out[-1][1] <= a < first for a, _ in unread):
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out

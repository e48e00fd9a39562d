"""Resuming ingest from a consumer group's committed positions.

A restarted consumer reads each partition from its group's position, or
from the oldest retained record when there is no position or the position
points at expired records.  After each micro-batch is stored, the group's
new positions (the smallest unread offset per partition) are appended to
the commit log, so the next restart continues from there.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.config import prepare_session
from ordertide.operators.offsets import group_positions
from ordertide.operators.positions import State, advance, group_state, unread_records, with_ranges
from ordertide.schemas import COMMIT_SCHEMA, DEFAULT_TOPIC
from ordertide.sinks.tables import write_batch
from ordertide.sources.tables import read_stored
from ordertide.sources.topics import TopicLog
from ordertide.streaming.ingest import DocumentBatchWriter, classify_stream, table_rows
from ordertide.streaming.runs import trigger_for


def frozen_positions(spark: SparkSession, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """The group's positions on the topic, read once before the stream starts.

    One row per partition, so it is collected: a stream-static join would
    otherwise re-read the commit log, which the resumed stream appends to,
    on every micro-batch.  The log itself is not read: a position below
    the oldest retained record simply keeps every retained record.
    """
    rows = group_positions(commits, group, topic).collect()
    return spark.createDataFrame(
        [(r["partition"], r["committed_offset"]) for r in rows], "partition int, committed_offset long"
    )


def kafka_starting_offsets(positions: DataFrame, topic: str, partitions: int) -> str:
    """The positions as Kafka's ``startingOffsets`` JSON, which has to name every partition.

    ``partitions`` is the topic's number of partitions. Those without a
    position start at the earliest offset (-2); a position whose records expired starts at the earliest
    retained one, since the stream tolerates data loss.
    """
    known = {r["partition"]: int(r["committed_offset"]) for r in positions.collect()}
    return json.dumps({topic: _starting_offsets(known, partitions)})


def _starting_offsets(known: dict[int, int], partitions: int) -> dict[str, int]:
    return {str(p): known.get(p, -2) for p in range(max([partitions, *(k + 1 for k in known)]))}


def commit_rows(spark: SparkSession, state: State, group: str, batch_tag: str) -> DataFrame:
    """Commits of ``group`` at the positions in ``state``."""
    now = datetime.now(timezone.utc)
    rows = [
        (group, topic, partition, position, now, with_ranges(batch_tag, read))
        for (topic, partition), (position, read) in state.items()
    ]
    return spark.createDataFrame(rows, COMMIT_SCHEMA)


class PositionKeeper:
    """Commits how far a group has read after each micro-batch, and knows which batches it has committed.

    Only the first batch after a (re)start can repeat a committed one, so the
    commit log is read once per start. It then also replaces the positions the
    query was started with, which may be older.
    """

    def __init__(self, commits_path: str, group: str, query_tag: str, log: TopicLog | None = None, state: State | None = None):
        self.commits_path = commits_path
        self.group = group
        self.query_tag = query_tag
        self.log = log
        self.state = dict(state or {})
        self._started = False

    def _batch_tag(self, batch_id: int) -> str:
        return f"{self.query_tag}:batch={batch_id}"

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether this batch was stored and committed before a restart."""
        if self._started:
            return False
        self._started = True
        commits = read_stored(spark, self.commits_path, COMMIT_SCHEMA).where(F.col("group_id") == self.group)
        own = commits.where(F.startswith("metadata", F.lit(f"{self.query_tag}:")))
        topics = [r["topic"] for r in own.select("topic").distinct().collect()]
        if topics:
            self.state |= group_state(own, self.group, topics)
        tags = own.where(F.split_part("metadata", F.lit(";"), F.lit(1)) == self._batch_tag(batch_id))
        return bool(tags.limit(1).collect())

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        """Append the positions reached with ``batch``, which has been stored."""
        spark = batch.sparkSession
        log = None if self.log is None or self.log.is_kafka else self.log.read(spark)
        reached = advance(self.state, batch, log)
        if reached:
            self.state |= reached
            commit_rows(spark, reached, self.group, self._batch_tag(batch_id)).coalesce(1).write.mode("append").parquet(
                self.commits_path
            )


class CommittingTableWriter:
    """``foreachBatch`` body: append typed rows to the table, then commit positions.

    A batch whose commit is already in the log (a retry after a crash
    following the commit) is skipped. A retry after a crash before the commit
    replaces the rows it had written (``write_batch``).
    """

    def __init__(
        self, table_path: str, commits_path: str, group: str, query_tag: str, fmt: str = "parquet",
        log: TopicLog | None = None, state: State | None = None,
    ):
        self.table_path = table_path
        self.query_tag = query_tag
        self.fmt = fmt
        self.positions = PositionKeeper(commits_path, group, query_tag, log, state)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.positions.committed(batch.sparkSession, batch_id):
            return
        b = batch.persist()
        try:
            write_batch(table_rows(b), self.table_path, self.query_tag, batch_id, fmt=self.fmt)
            self.positions.commit(b, batch_id)
        finally:
            b.unpersist()


class CommittingDocumentWriter(DocumentBatchWriter):
    """The document path's batch writer that commits positions after the documents."""

    def __init__(self, documents_path, quarantine_path, positions: PositionKeeper, **kw):
        super().__init__(documents_path, quarantine_path, **kw)
        self.positions = positions

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self.positions.committed(batch.sparkSession, batch_id):
            super().__call__(batch, batch_id)

    def write(self, classified: DataFrame, batch_id: int) -> None:
        super().write(classified, batch_id)
        self.positions.commit(classified, batch_id)


def _tag(kind: str, checkpoint: str) -> str:
    return f"{kind}-{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}"


def _topics(topic: str | Sequence[str]) -> list[str]:
    return [topic] if isinstance(topic, str) else list(topic)


def _as_state(positions: DataFrame | State, topics: list[str]) -> State:
    if isinstance(positions, dict):
        return positions
    return {(topics[0], r["partition"]): (r["committed_offset"], []) for r in positions.collect()}


def _resumed_stream(
    spark, log: TopicLog, state: State, topics: list[str], parallelism: int | None, max_per_trigger: int | None,
    partitions: int | dict[str, int] | None,
) -> DataFrame:
    bounds = {"parallelism": parallelism, "max_per_trigger": max_per_trigger}
    if log.is_kafka:
        if not partitions:
            raise ValueError("a resume from Kafka needs each topic's number of partitions")
        sizes = partitions if isinstance(partitions, dict) else dict.fromkeys(topics, partitions)
        starts = {
            t: _starting_offsets({p: position for (topic, p), (position, _) in state.items() if topic == t}, sizes[t])
            for t in topics
        }
        return log.stream(spark, topics, starting_offsets=json.dumps(starts), **bounds)
    return unread_records(log.stream(spark, topics, **bounds), state)


def start_resumed_table_ingest(
    spark: SparkSession,
    log: TopicLog,
    positions: DataFrame | State,
    table_path: str,
    commits_path: str,
    checkpoint: str,
    *,
    group: str,
    topic: str | Sequence[str] = DEFAULT_TOPIC,
    query_tag: str | None = None,
    once: bool = False,
    fmt: str = "parquet",
    parallelism: int | None = None,
    max_per_trigger: int | None = None,
    partitions: int | dict[str, int] | None = None,
) -> StreamingQuery:
    """Restart the table ingest from ``positions``, committing new ones after each batch.

    ``query_tag`` marks this query's commits (default: derived from the
    checkpoint, so it is stable across restarts and distinct per query).
    """
    topics = _topics(topic)
    state = _as_state(positions, topics)
    stream = _resumed_stream(spark, log, state, topics, parallelism, max_per_trigger, partitions)
    tag = query_tag or _tag("table", checkpoint)
    writer = CommittingTableWriter(table_path, commits_path, group, tag, fmt, log, state)
    return (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_for(once))
        .start()
    )


def start_resumed_document_ingest(
    spark: SparkSession,
    log: TopicLog,
    positions: DataFrame | State,
    documents_path: str | None,
    quarantine_path: str,
    commits_path: str,
    checkpoint: str,
    *,
    group: str,
    topic: str | Sequence[str] = DEFAULT_TOPIC,
    query_tag: str | None = None,
    once: bool = False,
    parallelism: int | None = None,
    max_per_trigger: int | None = None,
    partitions: int | dict[str, int] | None = None,
    mongo: dict[str, str] | None = None,
) -> StreamingQuery:
    """Restart the document consumer from ``positions``; new ones commit after documents are written.

    ``topic`` may list several topics. They are read as one stream into one
    collection, and the group keeps a position on every partition of each.
    """
    prepare_session(spark)
    topics = _topics(topic)
    state = _as_state(positions, topics)
    classified = classify_stream(_resumed_stream(spark, log, state, topics, parallelism, max_per_trigger, partitions))
    kept = PositionKeeper(commits_path, group, query_tag or _tag("documents", checkpoint), log, state)
    writer = CommittingDocumentWriter(documents_path, quarantine_path, kept, mongo=mongo)
    return (
        classified.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_for(once))
        .start()
    )

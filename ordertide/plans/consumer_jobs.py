"""Jobs over consumer-group commits: positions, lag, reports and tolerant resumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import offsets
from ordertide.plans.layout import commits, topic_records
from ordertide.schemas import DEFAULT_TOPIC, DOCUMENT_GROUP, LEGACY_GROUP


def committed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's current position on every partition it committed on."""
    return offsets.current_positions(commits(spark, data_dir))


COMMITTED_POSITIONS_SQL = """
SELECT group_id, topic, "partition",
       arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset,
       max(commit_time) AS commit_time, count(*) AS commits
FROM group_offsets GROUP BY group_id, topic, "partition"
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far behind each group is on each partition, and how much it lost to expiry."""
    return offsets.consumer_lag(commits(spark, data_dir), topic_records(spark, data_dir))


CONSUMER_LAG_SQL = """
WITH pos AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset
  FROM group_offsets GROUP BY ALL),
stats AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset
  FROM topic_messages GROUP BY ALL)
SELECT p.group_id, p.topic, p."partition", p.committed_offset, s.first_offset, s.end_offset,
       s.end_offset - p.committed_offset AS lag,
       CASE WHEN s.first_offset IS NULL THEN NULL
            ELSE greatest(s.first_offset - p.committed_offset, 0) END AS lost_offsets
FROM pos p LEFT JOIN stats s ON p.topic = s.topic AND p."partition" = s."partition"
"""


def consumer_group_report(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, group: str = DOCUMENT_GROUP
) -> DataFrame:
    """Per partition of the topic: retained range, records and the group's position."""
    return offsets.consumer_group_report(
        topic_records(spark, data_dir), commits(spark, data_dir), group, topic
    )


CONSUMER_GROUP_REPORT_SQL = """
WITH pos AS (
  SELECT "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset
  FROM group_offsets WHERE group_id = 'orders-docs-consumer' AND topic = 'orders.events' GROUP BY ALL),
stats AS (
  SELECT "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset, count(*) AS records
  FROM topic_messages WHERE topic = 'orders.events' GROUP BY ALL)
SELECT coalesce(s."partition", p."partition") AS "partition", s.first_offset, s.end_offset,
       coalesce(s.records, 0) AS records, p.committed_offset
FROM stats s FULL OUTER JOIN pos p ON s."partition" = p."partition"
"""


def tolerate_data_loss(
    spark: SparkSession,
    data_dir: str,
    topic: str = DEFAULT_TOPIC,
    group: str = LEGACY_GROUP,
    strict: bool = False,
) -> DataFrame:
    """Resume a group whose positions point at expired records.

    Tolerant: carry on from the oldest retained record, reporting what was
    lost.  Strict: fail when any position points at expired records.
    """
    plan = offsets.expired_resume(topic_records(spark, data_dir), commits(spark, data_dir), group, topic)
    if strict:
        lost = plan.where(F.col("lost_offsets") > 0).select("partition").limit(1).collect()
        if lost:
            raise RuntimeError(
                f"group {group!r} points at expired records of {topic!r} (partition {lost[0][0]})"
            )
    return plan


TOLERATE_DATA_LOSS_SQL = """
WITH pos AS (
  SELECT "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset
  FROM group_offsets WHERE group_id = 'orders-audit-legacy' AND topic = 'orders.events' GROUP BY ALL),
firsts AS (
  SELECT "partition", min("offset") AS first_offset FROM topic_messages
  WHERE topic = 'orders.events' GROUP BY ALL),
plan AS (
  SELECT p."partition", p.committed_offset, f.first_offset,
         CASE WHEN f.first_offset IS NULL THEN p.committed_offset
              ELSE greatest(p.committed_offset, f.first_offset) END AS start_offset,
         coalesce(greatest(f.first_offset - p.committed_offset, 0), 0) AS lost_offsets
  FROM pos p LEFT JOIN firsts f ON p."partition" = f."partition")
SELECT plan.*, (SELECT count(*) FROM topic_messages m WHERE m.topic = 'orders.events'
                AND m."partition" = plan."partition" AND m."offset" >= plan.start_offset) AS rows_read
FROM plan
"""


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that moved a consumer group backwards, with how far."""
    return offsets.commit_rewinds(commits(spark, data_dir))


COMMIT_REWINDS_SQL = """
SELECT group_id, topic, "partition", commit_time, committed_offset, previous_offset,
       previous_offset - committed_offset AS rewound_by
FROM (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                            ORDER BY commit_time, committed_offset) AS previous_offset
      FROM group_offsets)
WHERE committed_offset < previous_offset
"""


def commit_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per group and partition, their time span and the longest gap between them."""
    return offsets.commit_cadence(commits(spark, data_dir))


COMMIT_CADENCE_SQL = """
SELECT group_id, topic, "partition", count(*) AS commits, min(commit_time) AS first_commit,
       max(commit_time) AS last_commit, max(gap) AS longest_gap_seconds, avg(gap) AS mean_gap_seconds
FROM (SELECT *,
             (epoch_us(commit_time) - epoch_us(lag(commit_time) OVER (
                PARTITION BY group_id, topic, "partition" ORDER BY commit_time, committed_offset)))
             / 1000000.0 AS gap
      FROM group_offsets)
GROUP BY ALL
"""

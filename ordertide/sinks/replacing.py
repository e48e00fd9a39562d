"""Replacing parts of a Parquet order table in one step.

The table is a folder whose entries (files, or one folder per micro-batch)
together hold its rows. A replacement is written beside them under a name that
readers pass over. Then a small numbered file in ``_state`` says which entries it
stands for, and readers take the newest such file. They see the table before or
after the switch, never a mixture, and a run that fails earlier changes nothing.
Entries that are appended meanwhile, or later, belong to the table as before.

Replaced entries stay on disk, so running queries can finish. ``replaced_entries``
lists them for whoever cleans up.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.schemas import DEFAULT_TOPIC
from ordertide.sources.tables import (
    file_system,
    read_entries,
    read_state,
    state_folder,
    table_entries,
)
from ordertide.sources.topics import TopicLog
from ordertide.streaming.ingest import table_rows


def replaced_entries(spark: SparkSession, path: str) -> list[str]:
    """Entries of the table's folder that no reader needs any more."""
    return read_state(spark, path)[1]["without"]


def replace_entries(spark: SparkSession, path: str, old: Sequence[str], rows: DataFrame) -> None:
    """Let ``rows`` take the place of the entries ``old`` of the table at ``path``.

    Fails if another replacement was finished since this one began, because it
    may have changed the same entries.
    """
    number, state = read_state(spark, path)
    new = f"_rows-{uuid.uuid4().hex}"
    rows.write.parquet(f"{path.rstrip('/')}/{new}")
    state = {
        "with": [e for e in state["with"] if e not in set(old)] + [new],
        "without": [*state["without"], *old],
    }
    jvm = spark.sparkContext._jvm
    fs, folder = file_system(spark, state_folder(path))
    fs.mkdirs(folder)
    draft = jvm.org.apache.hadoop.fs.Path(folder, f".{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(state).encode()))
    out.close()
    # Renaming never overwrites, so of two switches from one state one fails.
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(folder.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    none = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    context.rename(fs.makeQualified(draft), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(folder, f"{number + 1:010d}")), none)


def entry_of_row(spark: SparkSession, path: str) -> Column:
    """The entry of the table at ``path`` that a row just read from it is stored in."""
    # Without scheme and host, a file's path goes on from the table's with the entry's name.
    fs, folder = file_system(spark, path)
    depth = len(fs.makeQualified(folder).toUri().getPath().rstrip("/").split("/"))
    return F.get(F.split(F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", ""), "/"), F.lit(depth))


def _complete(fs, entry) -> bool:
    """Whether an entry was written to its end: a file, or a folder marked by the job that wrote it."""
    return fs.getFileStatus(entry).isFile() or fs.exists(entry.suffix("/_SUCCESS"))


def compact_order_table(spark: SparkSession, path: str, *, file_bytes: int = 256 << 20) -> int:
    """Merge the table's small entries into files of about ``file_bytes``; how many entries were merged.

    Rows stay as they are, repeats included. Entries of half that size or more
    are left alone, so merging again has nothing to do until more were appended.
    """
    fs, folder = file_system(spark, path)
    jvm = spark.sparkContext._jvm
    sizes = {e: fs.getContentSummary(jvm.org.apache.hadoop.fs.Path(folder, e)).getLength() for e in table_entries(spark, path)}
    small = [e for e, size in sizes.items() if size < file_bytes // 2 and _complete(fs, jvm.org.apache.hadoop.fs.Path(folder, e))]
    if len(small) < 2:
        return 0
    files = math.ceil(sum(sizes[e] for e in small) / file_bytes)
    replace_entries(spark, path, small, read_entries(spark, path, small).coalesce(files))
    return len(small)


_DAY = 86_400_000_000


def _first_midnight(records: DataFrame) -> int | None:
    """The first UTC midnight at or after the earliest record time, in microseconds; None without records."""
    earliest = records.agg(F.unix_micros(F.min("timestamp"))).first()[0]
    return None if earliest is None else -(-earliest // _DAY) * _DAY


def repair_order_table(spark: SparkSession, path: str, log: TopicLog, *, topic: str = DEFAULT_TOPIC, since: datetime | None = None) -> None:
    """Replace the table's rows from ``since`` on by what the log holds from then on.

    For tables that lost batches or took some twice. Rows before ``since`` stay
    as they are, and each record from then on gives one row, as the ingest would
    store it. The log has to be complete from ``since``, by default the first UTC
    midnight it covers. A log without records of the topic changes nothing. Only
    entries that hold rows from ``since`` on are rewritten. Stop the ingest first:
    rows it appends meanwhile would be in both.
    """
    records = log.read(spark, [topic])
    midnight = _first_midnight(records) if since is None else None
    if since is None and midnight is None:
        return
    late = F.col("timestamp") >= (F.lit(since) if since else F.timestamp_micros(F.lit(midnight)))
    entries = table_entries(spark, path)
    name = entry_of_row(spark, path)
    touched = [r[0] for r in read_entries(spark, path, entries).where(late).select(name).distinct().collect()]
    kept = read_entries(spark, path, touched).where(~late)
    mended = kept.unionByName(table_rows(records.where(late)), allowMissingColumns=True)
    replace_entries(spark, path, touched, mended)

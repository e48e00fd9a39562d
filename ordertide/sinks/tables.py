"""Writing and registering the typed order table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordertide.schemas import ORDER_TABLE_SCHEMA
from ordertide.sources.tables import quote_identifier
from ordertide.streaming.runs import count_batches


def register_external_table(
    spark: SparkSession, name: str, path: str, *, fmt: str = "parquet"
) -> str:
    """Register ``name`` as an external table over ``path`` unless it exists.

    The name and the path are bound as SQL parameters, never spliced into
    the statement, so quotes and spaces in either are safe.  ``fmt`` must be
    a plain data source name.  Returns the quoted identifier.
    """
    if not fmt.replace("_", "").isalnum():
        raise ValueError(f"not a data source name: {fmt!r}")
    ident = quote_identifier(name)
    # Declared columns show in the table once a later append brings them.
    declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ORDER_TABLE_SCHEMA.fields)
    columns = f" ({declared})" if fmt == "parquet" else ""
    options = " OPTIONS (recursiveFileLookup 'true')" if fmt == "parquet" else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name){columns} USING {fmt}{options} LOCATION :path",
        args={"name": ident, "path": path},
    )
    return ident


def append_rows(df: DataFrame, path: str, *, fmt: str = "parquet", merge_schema: bool = True) -> None:
    """Append a batch of rows to the table at ``path``.

    ``merge_schema`` lets the append add columns (Delta's ``mergeSchema``);
    Parquet readers merge per-file schemas on read instead.
    """
    writer = df.write.format(fmt).mode("append")
    if fmt == "delta" and merge_schema:
        writer = writer.option("mergeSchema", "true")
    writer.save(path)


def writer_tag(checkpoint: str) -> str:
    """A name for the query that owns ``checkpoint``, the same after a restart."""
    return f"query-{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}"


def write_batch(rows: DataFrame, path: str, tag: str, batch_id: int, *, fmt: str = "parquet") -> None:
    """Add one micro-batch to the table at ``path``; a repeated batch adds nothing.

    In a Parquet table each batch has a folder of its own, named after the
    query and the batch, which a repeat overwrites. Readers see all folders,
    whichever query or job wrote them. Delta skips a batch it has committed.
    """
    if fmt == "delta":
        options = {"txnAppId": tag, "txnVersion": str(int(batch_id)), "mergeSchema": "true"}
        rows.write.format(fmt).mode("append").options(**options).save(path)
    else:
        rows.write.format(fmt).mode("overwrite").save(f"{path.rstrip('/')}/{tag}-{int(batch_id)}")


def start_stream_append(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append every row of ``stream`` to the table at ``path``, in append mode.

    The table may hold rows already. The checkpoint and ``write_batch`` make
    each micro-batch land exactly once, across failures and restarts.
    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: every
    10 seconds).
    """
    tag = writer_tag(checkpoint)
    writer = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, path, tag, batch_id, fmt=fmt))
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    count_batches(stream.sparkSession)
    return writer.start()


def store_by_route(routed: DataFrame, path: str) -> DataFrame:
    """Write routed records to a new table at ``path`` partitioned by route; read it back.

    A reader asking for some routes (the rejects, say) then scans only
    those partition folders.
    """
    routed.write.partitionBy("route").parquet(path)
    stored = routed.sparkSession.read.schema(routed.schema).parquet(path)
    return stored.select(*routed.columns)

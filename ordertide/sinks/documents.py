"""Writing documents to a collection, idempotently per batch.

A file-backed collection is a Parquet folder partitioned by ``batch_id``.
Writing a batch replaces exactly that batch's partition (dynamic partition
overwrite), so a retried micro-batch re-derives the same documents under
the same ids and adds nothing, while documents with equal content but
different ids are all kept.  A failed write raises, failing the batch so
the stream reruns it on restart rather than dropping documents.

On MongoDB (``mongodb`` connector, where installed) documents are upserted
by ``_id``, which makes a retry equally harmless; ``convertJson`` stores
the JSON text as a nested document.
"""

from __future__ import annotations

from datetime import datetime, timezone
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.instants import format_event_time


def mongo_options(uri: str | None, database: str, collection: str) -> dict[str, str]:
    """Options of the ``mongodb`` connector for the order collection.

    Raises ``ValueError`` when the connection URI is missing, before any
    query starts.
    """
    if not uri:
        raise ValueError("missing MongoDB connection URI")
    if not database or not collection:
        raise ValueError("missing MongoDB database or collection name")
    return {"connection.uri": uri, "database": database, "collection": collection}


def write_documents(
    docs: DataFrame,
    path: str | None,
    batch_id: int,
    *,
    mongo: dict[str, str] | None = None,
) -> None:
    """Write ``docs`` (``_id``, ``doc`` and any extra columns) as batch ``batch_id``."""
    if mongo is not None:
        (
            docs.select("_id", "doc")
            .write.format("mongodb")
            .mode("append")
            .options(**mongo)
            .option("operationType", "replace")
            .option("idFieldList", "_id")
            .option("upsertDocument", "true")
            .option("convertJson", "objectOrArrayOnly")
            .save()
        )
        return
    if path is None:
        raise ValueError("write_documents needs a path or MongoDB options")
    (
        docs.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def new_object_id(now: datetime | None = None) -> str:
    """A 24-hex-digit object id whose first 8 digits are the insert second."""
    now = now or datetime.now(timezone.utc)
    return f"{int(now.timestamp()):08x}{uuid.uuid4().hex[:16]}"


def insert_probe_document(
    spark: SparkSession,
    path: str,
    *,
    order_id: str,
    customer_id: str,
    amount: float,
    status: str,
    now: datetime | None = None,
) -> str:
    """Insert one sparse order document stamped with the insert time; returns its id.

    Each call adds a new document under a new id: nothing is replaced.
    """
    now = now or datetime.now(timezone.utc)
    _id = new_object_id(now)
    row = spark.createDataFrame(
        [(_id, order_id, customer_id, float(amount), status, now)],
        "_id string, order_id string, customer_id string, amount double, status string, at timestamp",
    )
    doc = F.to_json(
        F.struct("order_id", "customer_id", "amount", "status", format_event_time("at").alias("event_time"))
    )
    # Each probe writes its own batch (a random 63-bit id), so two probes,
    # even in the same microsecond, never replace each other.
    batch = uuid.uuid4().int >> 65
    write_documents(row.select("_id", doc.alias("doc")), path, batch)
    return _id

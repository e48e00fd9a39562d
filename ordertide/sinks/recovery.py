"""Second reading of messages that the document path rejected as unreadable."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.config import work_dir
from ordertide.functions.parsing import LENIENT_JSON_OPTIONS, json_field, parse_order_json, truthy
from ordertide.functions.text import payload_preview
from ordertide.operators.routing import classify_messages, computed_once, document_id
from ordertide.schemas import ORDER_FIELDS
from ordertide.sinks.documents import write_documents
from ordertide.sources.tables import read_stored
from ordertide.streaming.ingest import write_quarantine

UNREADABLE = ("invalid_utf8", "invalid_json")


def reread_rejects(records: DataFrame) -> DataFrame:
    """Every record that is not stored as a document, with what a lenient reading makes of it.

    Invalid bytes become U+FFFD, and single quotes, trailing text and bare NaN are
    accepted. ``recovered`` is true for unreadable records that turn out to be
    orders: ``doc`` is then the whole document, and the order fields are its typed
    parse. Cut-off texts stay rejected.
    """
    rejects = classify_messages(records).where(F.col("route") != "order")
    unreadable = F.col("route").isin(*UNREADABLE)
    typed = computed_once(rejects.drop("doc"), _typed=F.when(unreadable, parse_order_json("text")))
    whole = F.col("_typed").isNotNull()
    read = computed_once(typed, _doc=F.when(whole, F.from_json("text", "variant", LENIENT_JSON_OPTIONS)))
    recovered = truthy(json_field("_doc", "order_id")) & ~truthy(json_field("_doc", "healthcheck"))
    found = computed_once(read, recovered=recovered)
    return found.select(
        "topic",
        "partition",
        "offset",
        "route",
        *[F.col(f"_typed.{f}").alias(f) for f in ORDER_FIELDS],
        "timestamp",
        "recovered",
        payload_preview("value", 100).alias("preview"),
        document_id().alias("_id"),
        F.when(F.col("recovered"), F.to_json("_doc")).alias("doc"),
    )


def recover_orders(records: DataFrame, documents_path: str, quarantine_path: str) -> DataFrame:
    """Add the recovered orders to the document collection, and the other rejects to the quarantine.

    Returns the recovered records. What either store holds already is not added
    again, so a repeated or broken-off run can simply be started anew. A record
    quarantined earlier stays listed there after its recovery.
    """
    spark = records.sparkSession
    staged = f"{work_dir(spark, 'reread-rejects')}/records"
    reread_rejects(records).write.parquet(staged)
    read = spark.read.parquet(staged)
    stored = read_stored(spark, documents_path, "_id string")
    documents = read.where("recovered").join(stored, "_id", "left_anti").select("topic", "partition", "offset", "_id", "doc")
    # A batch id that no stream uses, so documents of other batches are never replaced.
    batch_id = uuid.uuid4().int >> 65
    write_documents(documents, documents_path, batch_id)
    place = ["topic", "partition", "offset"]
    known = read_stored(spark, quarantine_path, "topic string, partition int, offset long")
    rejects = read.where("not recovered").join(known, place, "left_anti")
    write_quarantine(rejects.select(*place, "route", "preview", "timestamp"), quarantine_path, batch_id)
    return read.where("recovered").select(*place, "route", *ORDER_FIELDS, "timestamp")

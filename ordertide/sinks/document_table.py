"""Loading the order-document collection into a typed table, a few documents at a time."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.parsing import parse_order_json
from ordertide.schemas import ORDER_FIELDS, ORDER_SCHEMA
from ordertide.sources.tables import read_stored

LOADED_SCHEMA = (
    "_id string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_SCHEMA.fields) + ", inserted_at timestamp"
)


def insert_time(object_id: Column | str) -> Column:
    """The insert second that starts a 24-digit hexadecimal object id; null for other ids."""
    text = F.col(object_id) if isinstance(object_id, str) else object_id
    seconds = F.conv(F.substring(text, 1, 8), 16, 10).cast("long")
    return F.when(text.rlike(r"\A[0-9A-Fa-f]{24}\z"), F.timestamp_seconds(seconds))


def typed_documents(docs: DataFrame) -> DataFrame:
    """One row per document: its id, the typed order fields and its insert time.

    Text that can't be read, or is no object, gives a row of nulls.
    """
    parsed = docs.select("_id", parse_order_json("doc").alias("o"))
    return parsed.select("_id", *[f"o.{f}" for f in ORDER_FIELDS], insert_time("_id").alias("inserted_at"))


def load_documents(spark: SparkSession, docs: DataFrame, path: str) -> None:
    """Add the documents that the table at ``path`` does not hold yet.

    Documents are told apart by ``_id``. Each load writes a folder of its own,
    which appears whole or, if the load fails, is loaded again by the next one.
    """
    loaded = read_loaded(spark, path).select("_id")
    new = docs.join(loaded, "_id", "left_anti")
    typed_documents(new).write.parquet(f"{path.rstrip('/')}/load-{uuid.uuid4().hex}")


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """The typed documents loaded so far; none before the first load."""
    return read_stored(spark, path, LOADED_SCHEMA)

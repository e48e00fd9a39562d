"""Jobs over the order-document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.config import prepare_session, work_dir
from ordertide.operators import quality
from ordertide.plans.layout import order_docs, topic_records
from ordertide.schemas import DEFAULT_TOPIC
from ordertide.sinks.document_table import load_documents, read_loaded
from ordertide.sinks.documents import insert_probe_document
from ordertide.sinks.recovery import recover_orders
from ordertide.sources.documents import read_documents

# Marks itself as a probe and adds nothing to any customer's or day's revenue.
PROBE_ORDER = {"order_id": "probe", "customer_id": "monitoring", "amount": 0.0, "status": "probe"}


def document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents, repeats included; an empty collection gives 0."""
    return order_docs(spark, data_dir).agg(F.count(F.lit(1)).alias("documents"))


DOCUMENT_COUNT_SQL = "SELECT count(*) AS documents FROM order_docs"


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document texts stored more than once under different ids."""
    return quality.duplicate_documents(order_docs(spark, data_dir))


DUPLICATE_DOCUMENTS_SQL = """
SELECT doc, count(*) AS copies, min(_id) AS first_id, max(_id) AS last_id
FROM order_docs GROUP BY doc HAVING count(*) >= 2
"""


def count_documents(docs: DataFrame) -> DataFrame:
    """One row: the number of documents."""
    return docs.agg(F.count(F.lit(1)).alias("documents"))


def document_probe(spark: SparkSession, data_dir: str, **probe) -> DataFrame:
    """Insert one sparse probe order, then count every document in the collection.

    The collection is the stored documents plus what this job inserts into
    its own folder; the probe adds one document and replaces nothing.
    """
    fields = {**PROBE_ORDER, **probe}
    inserted = work_dir(spark, "probe-documents")
    insert_probe_document(spark, inserted, **fields)
    collection = order_docs(spark, data_dir).unionByName(read_documents(spark, inserted))
    return count_documents(collection)


DOCUMENT_PROBE_SQL = "SELECT count(*) + 1 AS documents FROM order_docs"


def document_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents per top-level field and JSON type of its value."""
    prepare_session(spark)
    return quality.document_field_types(order_docs(spark, data_dir))


def documents_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the document collection into a typed table, and read the table."""
    path = f"{work_dir(spark, 'document-table')}/table"
    load_documents(spark, order_docs(spark, data_dir), path)
    return read_loaded(spark, path)


def recover_rejected_orders(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Orders among the messages rejected as unreadable, stored as documents after all."""
    root = work_dir(spark, "recovered-orders")
    return recover_orders(topic_records(spark, data_dir, topic, parse=True), f"{root}/documents", f"{root}/quarantine")

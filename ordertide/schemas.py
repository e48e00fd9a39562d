"""Schemas of the order-event data model.

* ``ORDER_SCHEMA`` - the fixed order record the table path parses into.
* ``ENVELOPE_SCHEMA`` - a broker record, as Spark's Kafka source returns it.
* ``ORDER_TABLE_SCHEMA`` - the typed order table (order fields, record
  timestamp, and ``coupon``, a column added to the table later).
* ``COMMIT_SCHEMA`` - the consumer-group offset commit log.
* ``DOCUMENT_SCHEMA`` - the order-document collection (id and JSON text).

These objects are shared: to declare a grown schema, build a new one
(``StructType(ORDER_SCHEMA.fields + [...])``), since ``StructType.add``
changes a schema in place.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ITEM_SCHEMA = StructType(
    [
        StructField("sku", StringType(), True),
        StructField("qty", IntegerType(), True),
        StructField("unit_price", DoubleType(), True),
    ]
)

# Field order is the table's order.  The producer writes ``items`` before
# ``source`` and ``event_time`` on the wire; JSON parsing is by name, so the
# two orders do not conflict.  Spark makes every parsed field nullable.
ORDER_SCHEMA = StructType(
    [
        StructField("order_id", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("amount", DoubleType(), True),
        StructField("currency", StringType(), True),
        StructField("status", StringType(), True),
        StructField("source", StringType(), True),
        StructField("event_time", StringType(), True),
        StructField("items", ArrayType(ITEM_SCHEMA, True), True),
    ]
)

ORDER_FIELDS = [f.name for f in ORDER_SCHEMA.fields]

# Key order of an order event on the wire, as the producer writes it.
WIRE_FIELDS = [
    "order_id",
    "customer_id",
    "amount",
    "currency",
    "status",
    "items",
    "source",
    "event_time",
]

ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# What one ingested message becomes on the table path.
INGESTED_ROW_SCHEMA = StructType(
    ORDER_SCHEMA.fields + [StructField("timestamp", TimestampType(), True)]
)

INGESTED_COLUMNS = [f.name for f in INGESTED_ROW_SCHEMA.fields]

ORDER_TABLE_SCHEMA = StructType(
    INGESTED_ROW_SCHEMA.fields + [StructField("coupon", StringType(), True)]
)

ORDER_TABLE_COLUMNS = [f.name for f in ORDER_TABLE_SCHEMA.fields]

COMMIT_SCHEMA = StructType(
    [
        StructField("group_id", StringType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("committed_offset", LongType(), True),
        StructField("commit_time", TimestampType(), True),
        StructField("metadata", StringType(), True),
    ]
)

DOCUMENT_SCHEMA = StructType(
    [
        StructField("_id", StringType(), True),
        StructField("doc", StringType(), True),
    ]
)

# Defaults of the deployment these jobs come from.
DEFAULT_TOPIC = "orders.events"
BACKFILL_TOPIC = "orders.backfill"
DEFAULT_TABLE_NAME = "orders_events_delta"
TABLE_GROUP = "orders-table-stream"
DOCUMENT_GROUP = "orders-docs-consumer"
LEGACY_GROUP = "orders-audit-legacy"

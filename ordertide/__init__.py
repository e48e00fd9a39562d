"""ordertide: ingest and query streams of JSON order events on Spark.

Order events and heartbeats arrive on a message-broker topic.  Two ingest
paths read the same topic: the *table path* parses every message leniently
into a fixed, typed order table, and the *document path* keeps only real
orders as schemaless documents and quarantines the rest.  Around them sit
producers (publish orders and heartbeats), inspection jobs (replay, tail,
offsets, consumer positions) and data-quality reports.

Everything is expressed with DataFrames, Spark SQL functions and Structured
Streaming, so the same code runs on a laptop over Parquet files and on a
cluster over Kafka, Delta Lake or MongoDB where those connectors are
installed.
"""

__version__ = "0.1.0"

__all__ = ["schemas", "config", "__version__"]

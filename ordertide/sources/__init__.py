"""Where data is read from: topic logs, the order table, commits, documents."""

from ordertide.sources.topics import TopicLog, kafka_options, log_at
from ordertide.sources.tables import read_order_table, resolve_order_table, table_exists_at
from ordertide.sources.commits import read_commits
from ordertide.sources.documents import read_documents

__all__ = [
    "TopicLog",
    "kafka_options",
    "log_at",
    "read_order_table",
    "resolve_order_table",
    "table_exists_at",
    "read_commits",
    "read_documents",
]

"""Where data is written: topics, the order table, the document collection."""

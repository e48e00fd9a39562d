"""Runnable jobs: each reads the project's tables from a data folder.

Every job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame.  ``data_dir`` holds ``topic_messages.parquet`` (broker records),
``order_rows.parquet`` (the typed order table), ``order_docs.parquet`` (the
document collection) and ``group_offsets.parquet`` (consumer commits).
Jobs that write (publishing, ingesting, registering) put their output
under a new folder in the session's shared checkpoint folder and return
what they wrote, read back.
"""

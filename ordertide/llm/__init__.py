"""Operators that prepare text documents for training language models.

Each module holds one operator over a DataFrame of documents, its own
settings, and a job ``(spark, data_dir)`` that applies it to the whole
``documents`` table and returns one row per document.
"""

"""The order table: scans, registration, resolution and the document collection."""

from helpers import load_rows

from ordertide.config import work_dir
from ordertide.plans import document_jobs, table_jobs
from ordertide.schemas import ORDER_TABLE_COLUMNS
from ordertide.sinks.documents import write_documents
from ordertide.sinks.tables import append_rows, register_external_table
from ordertide.sources.documents import read_documents
from ordertide.sources.tables import read_order_table, registered_over, resolve_order_table, table_exists_at

import pytest
from pyspark.errors import AnalysisException


def test_missing_table(spark):
    path = f"{work_dir(spark, 'missing')}/nothing"
    empty = read_order_table(spark, path, missing_ok=True)
    assert empty.count() == 0 and empty.columns == ORDER_TABLE_COLUMNS
    with pytest.raises(AnalysisException):
        read_order_table(spark, path)
    assert not table_exists_at(spark, path)


def test_register_with_awkward_names(spark, sf_small):
    path = f"{work_dir(spark, 'awkward')}/it's a \"table\""
    read_order_table(spark, f"{sf_small}/order_rows.parquet").write.parquet(path)
    for name in ["plain_orders", "default.qualified_orders"]:
        register_external_table(spark, name, path)
        register_external_table(spark, name, path)
        assert registered_over(spark, name, path)
        assert resolve_order_table(spark, name, path).count() == len(load_rows(sf_small, "order_rows"))
    # A made-up injection attempt: a name the catalog cannot hold is refused
    # as a name, not run as SQL.
    register_external_table(spark, "victim", path)
    with pytest.raises(AnalysisException):
        register_external_table(spark, "x` USING parquet LOCATION '/'; DROP TABLE victim; --", path)
    assert spark.catalog.tableExists("victim")


def test_name_over_another_path_is_not_used(spark, sf_small, sf_tiny):
    register_external_table(spark, "orders_elsewhere", f"{sf_tiny}/order_rows.parquet")
    rows = resolve_order_table(spark, "orders_elsewhere", f"{sf_small}/order_rows.parquet").count()
    assert rows == len(load_rows(sf_small, "order_rows"))


def test_inspect_registers_after_reading(spark, sf_small):
    name = "inspected_orders"
    latest = table_jobs.inspect_order_table(spark, sf_small, name=name).collect()
    assert len(latest) == 20
    assert registered_over(spark, name, f"{sf_small}/order_rows.parquet")
    again = table_jobs.inspect_order_table(spark, sf_small, name=name).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in latest]


def test_schema_growth_on_append(spark, sf_small):
    path = f"{work_dir(spark, 'growth')}/table"
    rows = read_order_table(spark, f"{sf_small}/order_rows.parquet")
    old, new = rows.randomSplit([0.5, 0.5], seed=3)
    append_rows(old.drop("coupon"), path)
    append_rows(new, path)
    merged = read_order_table(spark, path)
    assert merged.columns == ORDER_TABLE_COLUMNS
    assert merged.count() == rows.count()
    assert merged.where("coupon is not null").count() == new.where("coupon is not null").count()


def test_document_retry_adds_nothing(spark, sf_small):
    path = f"{work_dir(spark, 'docs')}/collection"
    docs = read_documents(spark, f"{sf_small}/order_docs.parquet")
    write_documents(docs, path, 1)
    write_documents(docs, path, 1)
    write_documents(docs.limit(5), path, 2)
    stored = read_documents(spark, path)
    assert stored.count() == docs.count() + 5
    assert spark.read.parquet(path).where("batch_id = 1").count() == docs.count()


def test_probe_adds_one_document_each_time(spark, sf_small):
    n = len(load_rows(sf_small, "order_docs"))
    assert document_jobs.document_probe(spark, sf_small).first()["documents"] == n + 1
    assert document_jobs.document_probe(spark, sf_small, order_id="ord_test_2").first()["documents"] == n + 1


def test_table_resolve_reports_whether_the_path_exists(spark, sf_small):
    assert table_jobs.order_table_exists(spark, sf_small)
    assert not table_jobs.order_table_exists(spark, f"{work_dir(spark, 'absent')}")

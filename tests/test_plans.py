"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from ordertide.operators import offsets
from ordertide.plans import table_jobs, topic_jobs


@pytest.fixture
def plan(capsys):
    def text(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return text


def test_topic_filter_and_columns_reach_the_scan(spark, sf_small, plan):
    detail = plan(topic_jobs.message_count(spark, sf_small))
    assert "EqualTo(topic,orders.events)" in detail
    assert "ReadSchema: struct<topic:string>" in detail
    assert "HashAggregate" in detail


def test_latest_orders_is_a_distributed_top_k(spark, sf_small, plan):
    assert "TakeOrderedAndProject" in plan(table_jobs.latest_orders(spark, sf_small))
    assert "TakeOrderedAndProject" in plan(table_jobs.latest_orders_by_instant(spark, sf_small))


@pytest.mark.parametrize("job", [topic_jobs.route_counts, topic_jobs.filter_order_events, topic_jobs.last_heartbeat])
def test_strict_parse_runs_twice_per_message_at_most(spark, sf_small, plan, job):
    text = plan(job(spark, sf_small), "simple")
    assert 1 <= text.count("parse_json") + text.count("parseJson") <= 2


def test_typed_parse_is_planned_once(spark, sf_small, plan):
    for job in (topic_jobs.late_messages, topic_jobs.flatten_order, topic_jobs.path_reconciliation):
        text = plan(job(spark, sf_small), "simple").lower()
        assert text.count("from_json") == 2, job.__name__


def test_numbering_never_windows_a_whole_partition(spark, sf_small, plan):
    records = spark.read.parquet(f"{sf_small}/topic_messages.parquet")
    text = plan(offsets.number_records(records), "simple")
    # The record-level window is keyed by (topic, partition, bucket).
    assert "Window [row_number()" in text and "_bucket" in text


@pytest.mark.parametrize(
    "job",
    [
        table_jobs.orders_per_customer,
        table_jobs.orders_by_status_source,
        table_jobs.sku_sales,
        topic_jobs.key_skew,
        topic_jobs.duplicate_payloads,
        topic_jobs.unknown_field_census,
    ],
)
def test_groupings_combine_map_side(spark, sf_small, plan, job):
    text = plan(job(spark, sf_small), "simple")
    # A partial aggregate below the first shuffle: a hot key sends one row per task.
    first_exchange = text.rfind("Exchange hashpartitioning")
    assert first_exchange > 0
    assert "partial_" in text[first_exchange:]


def test_routing_stays_in_whole_stage_codegen(spark, sf_small, plan):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(topic_jobs.route_counts(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    # Decode, parse, field look-ups and route all run in generated code,
    # together with the map-side aggregate.
    assert text.count("* Generate") == 4
    assert "* HashAggregate" in text

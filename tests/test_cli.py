"""The command-line runner finds jobs by name."""

import pytest

from ordertide.__main__ import find_job, parse_param
from ordertide.plans import table_jobs, topic_jobs


def test_find_job():
    assert find_job("latest_orders") is table_jobs.latest_orders
    assert find_job("route_counts") is topic_jobs.route_counts
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("F")


def test_parse_param():
    assert parse_param("k=50") == ("k", 50)
    assert parse_param("threshold_seconds=2.5") == ("threshold_seconds", 2.5)
    assert parse_param("strict=true") == ("strict", True)
    assert parse_param("topic=orders.backfill") == ("topic", "orders.backfill")
    with pytest.raises(SystemExit):
        parse_param("nothing")


def test_main_writes_a_job_result(spark, sf_small, tmp_path):
    from ordertide.__main__ import main

    out = str(tmp_path / "latest")
    main(["latest_orders", sf_small, "--param", "k=7", "--out", out])
    assert spark.read.parquet(out).count() == 7

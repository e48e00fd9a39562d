"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import datetime
import decimal
import math

import duckdb
from helpers import data_dirs
import pytest

from ordertide.plans import consumer_jobs, document_jobs, stream_jobs, table_jobs, topic_jobs

CHECKED = [
    (document_jobs.document_count, document_jobs.DOCUMENT_COUNT_SQL),
    (topic_jobs.message_count, topic_jobs.MESSAGE_COUNT_SQL),
    (topic_jobs.partition_offsets, topic_jobs.PARTITION_OFFSETS_SQL),
    (topic_jobs.number_messages, topic_jobs.NUMBER_MESSAGES_SQL),
    (table_jobs.latest_orders, table_jobs.LATEST_ORDERS_SQL),
    (table_jobs.order_amount, table_jobs.ORDER_AMOUNT_SQL),
    (topic_jobs.format_event_time, topic_jobs.FORMAT_EVENT_TIME_SQL),
    (table_jobs.inspect_order_table, table_jobs.LATEST_ORDERS_SQL),
    (consumer_jobs.consumer_group_report, consumer_jobs.CONSUMER_GROUP_REPORT_SQL),
    (document_jobs.document_probe, document_jobs.DOCUMENT_PROBE_SQL),
    (consumer_jobs.committed_positions, consumer_jobs.COMMITTED_POSITIONS_SQL),
    (consumer_jobs.consumer_lag, consumer_jobs.CONSUMER_LAG_SQL),
    (topic_jobs.offset_gaps, topic_jobs.OFFSET_GAPS_SQL),
    (topic_jobs.key_skew, topic_jobs.KEY_SKEW_SQL),
    (table_jobs.orders_per_customer, table_jobs.ORDERS_PER_CUSTOMER_SQL),
    (table_jobs.orders_by_status_source, table_jobs.ORDERS_BY_STATUS_SOURCE_SQL),
    (table_jobs.amount_mismatch, table_jobs.AMOUNT_MISMATCH_SQL),
    (table_jobs.malformed_ids, table_jobs.MALFORMED_IDS_SQL),
    (topic_jobs.duplicate_payloads, topic_jobs.DUPLICATE_PAYLOADS_SQL),
    (document_jobs.duplicate_documents, document_jobs.DUPLICATE_DOCUMENTS_SQL),
    (table_jobs.event_time_instant, table_jobs.EVENT_TIME_INSTANT_SQL),
    (topic_jobs.topic_replay, topic_jobs.TOPIC_REPLAY_SQL),
    (topic_jobs.topic_tail, topic_jobs.TOPIC_TAIL_SQL),
    (table_jobs.table_scan, table_jobs.ORDER_TABLE_SQL),
    (table_jobs.table_resolve, table_jobs.ORDER_TABLE_SQL),
    (consumer_jobs.tolerate_data_loss, consumer_jobs.TOLERATE_DATA_LOSS_SQL),
    (stream_jobs.stream_trigger, stream_jobs.STREAM_TRIGGER_SQL),
    (stream_jobs.topic_stream_read, stream_jobs.TOPIC_STREAM_READ_SQL),
    (stream_jobs.table_stream_append, table_jobs.ORDER_TABLE_SQL),
    (table_jobs.latest_orders_by_instant, table_jobs.LATEST_ORDERS_BY_INSTANT_SQL),
    (table_jobs.build_order_event, table_jobs.BUILD_ORDER_EVENT_SQL),
    (consumer_jobs.commit_rewinds, consumer_jobs.COMMIT_REWINDS_SQL),
    (table_jobs.sku_sales, table_jobs.SKU_SALES_SQL),
    (table_jobs.format_ids, table_jobs.FORMAT_IDS_SQL),
    (table_jobs.order_status_by_day, table_jobs.ORDER_STATUS_BY_DAY_SQL),
    (consumer_jobs.commit_cadence, consumer_jobs.COMMIT_CADENCE_SQL),
    (topic_jobs.partition_throughput, topic_jobs.PARTITION_THROUGHPUT_SQL),
    (topic_jobs.topic_summary, topic_jobs.TOPIC_SUMMARY_SQL),
]

TABLES = ["topic_messages", "order_rows", "order_docs", "group_offsets"]


def normalise(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return normalise(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, normalise(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def as_rows(rows):
    return sorted((normalise(tuple(r[i] for i in range(len(r)))) for r in rows), key=repr)


@pytest.fixture(scope="module", params=data_dirs())
def duck(request):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{request.param}/{t}.parquet'")
    yield request.param, con
    con.close()


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
def test_job_matches_reference_sql(spark, duck, job, sql):
    data_dir, con = duck
    got = as_rows(job(spark, data_dir).collect())
    expected = as_rows(con.execute(sql).fetchall())
    assert got == expected

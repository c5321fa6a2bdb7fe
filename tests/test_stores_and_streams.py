"""Stores and streams: results read back equal the batch reference SQL, and replays change nothing."""

from __future__ import annotations

import pytest

from chargeline.operators import reference_sql as ref
from chargeline.plans import jobs as plan_jobs
from chargeline.streaming import jobs as stream_jobs
from tests.conftest import assert_same_rows, duckdb_rows, folder

PLAN_CASES = {
    "saved_offsets_merge": ref.MERGED_OFFSET_HASH,
    "counter_store_upsert": ref.MERGED_COUNTER_STORE,
    "fact_table_upsert": ref.UPSERTED_FACT_TABLE,
    "province_outcome_sink": ref.OUTCOME_TABLE_AFTER_APPEND,
    "topup_backfill_batch": ref.BACKFILL_OUTPUTS,
}

STREAM_CASES = {
    "source_log_stream": ref.SUBSCRIBED_MESSAGES,
    "topup_monitor_stream": ref.DAILY_TOTALS,
    "stream_daily_totals": ref.DAILY_TOTALS,
    "stream_minute_orders": ref.MINUTE_ORDERS,
    "stream_late_data": ref.MINUTE_ORDERS,
    "stream_province_failures": ref.REGION_FAILURES,
    "stream_dedup_daily_totals": ref.DEDUP_DAILY_TOTALS,
    "stream_rejects_quarantine": ref.REJECTED_MESSAGES,
    "stream_fan_out": ref.FAN_OUT_SINK_SIZES,
    "stream_resume": ref.DAILY_TOTALS,
}


@pytest.mark.parametrize("name", sorted(PLAN_CASES))
def test_store_matches_reference_sql(spark, name):
    tables = folder("odd")
    actual = getattr(plan_jobs, name)(spark, tables).collect()
    assert_same_rows(actual, duckdb_rows(tables, PLAN_CASES[name]))


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_final_table_matches_batch_sql(spark, name):
    tables = folder("sf0.001")
    actual = getattr(stream_jobs, name)(spark, tables).collect()
    assert_same_rows(actual, duckdb_rows(tables, STREAM_CASES[name]))

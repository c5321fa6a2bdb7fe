"""Each batch report equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from chargeline import jobs
from chargeline.operators import reference_sql as ref
from tests.conftest import assert_same_rows, duckdb_rows, folder

CASES = {
    "decode_log": ref.DECODED_FIELDS,
    "filter_service": ref.RECHARGE_NOTIFICATIONS,
    "rejected_records": ref.REJECTED_MESSAGES,
    "recharge_facts": ref.FACT_TABLE,
    "outcome_measures": ref.FACT_OUTCOMES,
    "time_buckets": ref.FACT_TIME_BUCKETS,
    "request_latency": ref.NOTIFICATION_LATENCY,
    "record_trace": ref.FACT_TRACE,
    "province_dim": ref.REGION_DIMENSION,
    "province_dim_conflicts": ref.REGION_CONFLICTS,
    "province_lookup": ref.FACT_REGIONS,
    "province_status": ref.REGION_OUTCOME_ROWS,
    "province_failures": ref.REGION_FAILURES,
    "daily_totals": ref.DAILY_TOTALS,
    "minute_orders": ref.MINUTE_ORDERS,
    "daily_counter_sink": ref.DAILY_COUNTER_ROWS,
    "minute_counter_sink": ref.MINUTE_COUNTER_ROWS,
    "offset_ledger": ref.OFFSET_LEDGER,
    "saved_offset_parse": ref.SAVED_POSITIONS,
    "resume_from_offsets": ref.RESUMED_ROWS,
    "partition_offset_audit": ref.PARTITION_COVERAGE,
    "legacy_outcome_failures": ref.LEGACY_REGION_FAILURES,
    "counter_dump_parse": ref.STORED_DAILY_COUNTERS,
    "result_code_mix": ref.RESULT_CODE_MIX,
    "province_minute_orders": ref.REGION_MINUTE_ORDERS,
    "session_gap_profile": ref.SESSION_GAP_PROFILE,
    "unknown_province_audit": ref.UNKNOWN_REGION_CODES,
    "province_daily_outcomes": ref.REGION_DAILY_OUTCOMES,
    "province_revenue": ref.REGION_REVENUE,
    "province_failure_rank": ref.REGION_FAILURE_RANK,
    "hourly_orders": ref.HOURLY_ORDERS,
    "daily_success_rate": ref.DAILY_SUCCESS_RATE,
    "hour_of_day_profile": ref.HOUR_OF_DAY_PROFILE,
    "fee_distribution": ref.FEE_DISTRIBUTION,
    "minute_daily_consistency": ref.MINUTE_DAILY_CONSISTENCY,
    "peak_minutes": ref.PEAK_MINUTES,
    "minute_orders_dense": ref.DENSE_MINUTES,
    "rolling_order_rate": ref.ROLLING_ORDER_RATE,
    "minute_spike_detection": ref.MINUTE_SPIKES,
    "day_over_day": ref.DAY_OVER_DAY,
    "cumulative_money": ref.CUMULATIVE_MONEY,
    "counter_reconciliation": ref.COUNTER_RECONCILIATION,
    "service_mix": ref.SERVICE_MIX,
    "json_key_inventory": ref.KEY_INVENTORY,
    "field_count_audit": ref.TOP_LEVEL_KEY_COUNTS,
    "reject_reason_counts": ref.REJECT_REASON_COUNTS,
    "late_arrivals": ref.LATE_ARRIVALS,
    "negative_latency_audit": ref.NEGATIVE_LATENCY,
    "latency_percentiles": ref.LATENCY_PERCENTILES,
    "duplicate_notifications": ref.DUPLICATE_NOTIFICATIONS,
    "dedup_daily_totals": ref.DEDUP_DAILY_TOTALS,
    "distinct_phones_daily": ref.DISTINCT_PHONES_DAILY,
    "phone_recharge_profile": ref.PHONE_PROFILE,
    "top_phones": ref.TOP_PHONES,
    "retry_after_failure": ref.RETRY_AFTER_FAILURE,
    "recharge_sessions": ref.RECHARGE_SESSIONS,
    "channel_gateway_outcomes": ref.CHANNEL_GATEWAY_OUTCOMES,
    "failure_rate_anomaly": ref.FAILURE_RATE_ANOMALY,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    tables = folder(scale)
    actual = getattr(jobs, name)(spark, tables).collect()
    expected = duckdb_rows(tables, CASES[name])
    assert_same_rows(actual, expected)

"""Results do not depend on the session time zone: stamps are read as UTC explicitly."""

from __future__ import annotations

import pytest

from chargeline import jobs
from chargeline.operators import reference_sql as ref
from tests.conftest import assert_same_rows, duckdb_rows, folder

CASES = {
    "recharge_facts": ref.FACT_TABLE,
    "reject_reason_counts": ref.REJECT_REASON_COUNTS,
    "late_arrivals": ref.LATE_ARRIVALS,
    "minute_orders_dense": ref.DENSE_MINUTES,
    "day_over_day": ref.DAY_OVER_DAY,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_results_under_another_session_zone(spark, name):
    tables = folder("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        actual = getattr(jobs, name)(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(actual, duckdb_rows(tables, CASES[name]))

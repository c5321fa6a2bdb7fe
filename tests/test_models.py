"""Model and forecast outputs: shape, held-out evaluation and basic sanity."""

from __future__ import annotations

import random

import duckdb

from chargeline import jobs
from chargeline.operators import reference_sql as ref
from tests.conftest import duckdb_rows, folder


def test_success_predictor_reports_held_out_quality(spark):
    tables = folder("sf0.01")
    measures = {r.measure: r.value for r in jobs.success_predictor(spark, tables).collect()}
    facts = duckdb_rows(tables, ref._with_facts("SELECT count(*) FROM facts"))[0][0]
    assert measures["train_rows"] + measures["test_rows"] == facts
    assert 0.1 * facts <= measures["test_rows"] <= 0.3 * facts
    assert 0.0 <= measures["area_under_roc"] <= 1.0
    assert measures["accuracy"] >= measures["majority_accuracy"] - 0.02


def test_forecast_covers_the_next_day(spark):
    tables = folder("sf0.01")
    rows = jobs.order_volume_forecast(spark, tables).collect()
    last = max(d for (d,) in duckdb_rows(tables, ref._with_facts("SELECT DISTINCT day FROM facts")))
    next_day = duckdb.sql(f"SELECT strftime(strptime('{last}', '%Y%m%d') + INTERVAL 1 DAY, '%Y%m%d')").fetchall()[0][0]
    assert sorted(r.hour for r in rows) == [f"{h:02d}" for h in range(24)]
    assert {r.day for r in rows} == {next_day}
    assert all(0 <= r.low <= r.forecast_orders <= r.high for r in rows)


def test_clusters_cover_every_region_once(spark):
    tables = folder("sf0.01")
    rows = jobs.province_profile_clusters(spark, tables).collect()
    regions = {p for p, _, _ in duckdb_rows(tables, ref.REGION_FAILURES)}
    assert sorted(r.province for r in rows) == sorted(regions)
    assert len({r.cluster for r in rows}) <= 4

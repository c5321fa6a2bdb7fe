"""Sketch-based reports stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from chargeline import jobs
from chargeline.operators import reference_sql as ref
from chargeline.operators.sketches import misra_gries_summaries
from tests.conftest import duckdb_rows, folder

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_phone_estimate_within_five_percent(spark, scale):
    tables = folder(scale)
    exact = {day: phones for day, phones, _ in duckdb_rows(tables, ref.DISTINCT_PHONES_DAILY)}
    estimate = {r.day: r.phones_est for r in jobs.approx_distinct_phones(spark, tables).collect()}
    assert set(estimate) == set(exact)
    for day, phones in exact.items():
        if phones < 100:
            assert estimate[day] == phones
        else:
            assert abs(estimate[day] - phones) <= 0.05 * phones


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_phones_bounds(spark, scale):
    tables = folder(scale)
    counts = dict(
        duckdb_rows(tables, ref._with_facts("SELECT phone, count(*) FROM facts WHERE phone IS NOT NULL GROUP BY phone"))
    )
    n = sum(counts.values())
    got = {r.phone: r.orders_est for r in jobs.approx_heavy_phones(spark, tables).collect()}
    for phone, c in counts.items():
        if c >= 0.01 * n:
            assert phone in got
        if c < 0.009 * n:
            assert phone not in got
    for phone, est in got.items():
        assert counts[phone] <= est <= counts[phone] + 0.001 * n


def test_misra_gries_keeps_a_hot_key(spark):
    # Made-up skewed input: one key holds a third of the rows.
    rows = [("hot",)] * 3000 + [(f"k{i % 2500}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "phone string").repartition(4)
    summary = misra_gries_summaries(df, "phone", 9).toPandas()
    assert "hot" in set(summary["phone"])
    assert summary.groupby(summary.index // 1000).size().max() <= 4 * 9


@pytest.mark.parametrize("scale", SCALES)
def test_latency_quantiles_within_one_percent_of_rank(spark, scale):
    tables = folder(scale)
    values = defaultdict(list)
    for day, latency in duckdb_rows(tables, ref._with_facts("SELECT day, latency_ms FROM facts WHERE success = 1")):
        values[day].append(latency)
    rows = jobs.approx_latency_quantiles(spark, tables).collect()
    assert {r.day for r in rows} == set(values)
    for r in rows:
        ordered = sorted(values[r.day])
        n = len(ordered)
        assert r.successes == n
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            positions = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert positions, "the estimate must be a value of that day"
            target = math.ceil(q * n)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9

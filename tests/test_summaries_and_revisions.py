"""Stored latency summaries and report versions against plain computations over made-up facts."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from math import ceil

from chargeline import jobs
from chargeline.operators import latency
from chargeline.plans import jobs as plan_jobs
from chargeline.runtime import run_folder
from chargeline.sinks.revisions import ReportHistory
from tests.conftest import assert_same_rows, folder

FACTS = "day string, success int, fee decimal(18,2), latency_ms long, timestamp timestamp"


def test_trailing_weeks_stay_within_one_percent_of_rank(spark):
    draw, rows = random.Random(12), []
    for _ in range(120_000):
        day = date(2025, 2, 20) + timedelta(days=draw.choice([0, 1, 2, 2, 2, 9, 12, 13, 30]))
        scale = 10 ** draw.randrange(1, 7)
        rows.append((day.strftime("%Y%m%d"), int(draw.random() < 0.8), draw.randrange(-scale // 9, scale)))
    rows += [("20250501", 1, v) for v in (5, 5, 9, 1000)]
    facts = spark.createDataFrame(rows, "day string, success int, latency_ms long")
    summaries = latency.daily_latency_summaries(facts)
    assert all(len(r.sketch) < 100_000 for r in summaries.collect())
    by_day = defaultdict(list)
    for day, success, ms in rows:
        if success:
            by_day[day].append(ms)
    found = latency.period_percentiles(summaries, latency.trailing_periods(summaries)).collect()
    assert sorted(r.period for r in found) == sorted(by_day)
    for row in found:
        end = datetime.strptime(row.period, "%Y%m%d")
        week = sorted(v for i in range(7) for v in by_day.get((end - timedelta(days=i)).strftime("%Y%m%d"), []))
        assert row.successes == len(week)
        for value, q in ((row.p50_ms, 0.5), (row.p90_ms, 0.9), (row.p99_ms, 0.99)):
            ranks = [i for i, v in enumerate(week, 1) if v == value]
            assert min(abs(r - ceil(q * len(week))) for r in ranks) <= 0.01 * len(week)


def test_versions_do_not_depend_on_how_days_are_closed(spark):
    draw, rows = random.Random(13), []
    for _ in range(400):
        arrival = datetime(2025, 3, 1, 23, 50, tzinfo=UTC) + timedelta(hours=draw.randrange(120))
        day = (arrival - timedelta(days=draw.choice([-1, 0, 0, 0, 1, 3]))).strftime("%Y%m%d")
        success = draw.randrange(2)
        rows.append((day, success, Decimal(success * draw.randrange(1000)) / 100, success * draw.randrange(99), arrival))
    expected, sums = [], defaultdict(lambda: [0, 0, Decimal(0), 0])
    for closed in sorted({r[4].strftime("%Y%m%d") for r in rows}):
        new = [r for r in rows if r[4].strftime("%Y%m%d") == closed]
        for day, success, fee, ms, _ in new:
            sums[day] = [a + b for a, b in zip(sums[day], (1, success, fee, ms))]
        expected += [(closed, d, sums[d][0], sums[d][1], int(sums[d][2]), sums[d][3]) for d in {r[0] for r in new}]

    facts = spark.createDataFrame(rows, FACTS)
    whole = ReportHistory(spark, run_folder(spark, "revisions-whole"))
    whole.close(facts)
    assert_same_rows(whole.versions().collect(), expected)
    stepwise = ReportHistory(spark, run_folder(spark, "revisions-stepwise"))
    for first, last in ((1, 2), (3, 3), (3, 3), (4, 9)):  # one day is closed twice
        stepwise.close(facts.where(f"day(to_utc_timestamp(timestamp, current_timezone())) BETWEEN {first} AND {last}"))
    assert_same_rows(stepwise.versions().collect(), expected)
    stepwise.close(facts.limit(0))
    assert_same_rows(stepwise.versions().collect(), expected)


def test_last_versions_are_the_daily_totals(spark):
    versions = plan_jobs.daily_report_revisions(spark, folder("odd")).collect()
    last = {}
    for row in sorted(versions):
        last[row.day] = tuple(row)[1:]
    assert_same_rows(last.values(), jobs.daily_totals(spark, folder("odd")).collect())

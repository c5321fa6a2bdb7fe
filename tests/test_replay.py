"""Staging an archived log for stream replay: caps, completeness and order."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from chargeline.sources.tables import TableFolder
from chargeline.streaming import jobs as stream_jobs
from tests.conftest import folder


def test_bounded_intake_reads_every_row_once(spark):
    tables = folder("sf0.001")
    intake = stream_jobs.stream_bounded_intake(spark, tables).collect()
    total = TableFolder(spark, tables).topup_log().count()
    assert sum(r.records for r in intake) == total
    assert sorted(r.batch_id for r in intake) == list(range(len(intake)))


def test_watermark_only_drops_rows(spark):
    tables = folder("sf0.001")
    closed = stream_jobs.stream_watermark_minutes(spark, tables)
    from chargeline import jobs

    full = {(r.day, r.hour, r.minute): r.order_count for r in jobs.minute_orders(spark, tables).collect()}
    for r in closed.collect():
        assert r.order_count <= full[(r.day, r.hour, r.minute)]


def test_published_counters_end_at_the_final_counters(spark):
    from chargeline.operators import reference_sql as ref
    from chargeline.streaming import jobs as stream_jobs
    from tests.conftest import duckdb_rows

    tables = folder("sf0.001")
    published = stream_jobs.stream_counter_publish(spark, tables)
    batches = published.select("batch_id").distinct().count()
    assert batches > 1
    last = {}
    for r in sorted(published.collect(), key=lambda r: r.batch_id):
        last[(r.key, r.field)] = r.value
    expected = {(k, f): v for k, f, v in duckdb_rows(tables, ref.DAILY_COUNTER_ROWS) + duckdb_rows(tables, ref.MINUTE_COUNTER_ROWS)}
    assert last == expected

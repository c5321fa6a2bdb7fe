"""Physical plans have the intended shape: one shuffle per simple aggregate, a broadcast region
lookup, the JSON parsed once, no Python evaluation, and only the needed columns scanned."""

from __future__ import annotations

import re

import pytest

from chargeline import jobs
from tests.conftest import folder


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["daily_totals", "minute_orders", "offset_ledger", "approx_distinct_phones"])
def test_simple_aggregates_shuffle_once(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, folder("sf0.001")))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert not re.search(r"EvalPython|InPandas", plan)


def test_region_lookup_is_a_broadcast_join(spark):
    plan = executed_plan(jobs.province_status(spark, folder("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_json_is_parsed_once(spark):
    df = jobs.daily_totals(spark, folder("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_scan_reads_only_needed_columns(spark):
    df = jobs.offset_ledger(spark, folder("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "value" not in schema


def test_messages_are_searched_for_a_colon_before_any_number_pattern(spark):
    plan = jobs.minute_orders(spark, folder("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Contains\(replace\(value.*?\) AND RLIKE\(replace\(value", plan)

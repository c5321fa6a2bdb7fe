"""Laws of the replay-safe stores: split-and-order independence and neutral empty runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from chargeline.operators import decode as dec
from chargeline.plans import loads
from chargeline.runtime import run_folder
from chargeline.sinks.facts import FactTable
from chargeline.sources.tables import TableFolder
from tests.conftest import folder


def test_fact_table_is_the_same_for_any_split_and_order(spark):
    log = TableFolder(spark, folder("odd")).topup_log()
    facts = dec.facts_from_log(log)
    whole = FactTable(spark, run_folder(spark, "facts-whole"))
    whole.upsert(facts)
    pieces = FactTable(spark, run_folder(spark, "facts-pieces"))
    late, early = facts.where(F.col("offset") % 3 == 0), facts.where(F.col("offset") % 3 != 0)
    pieces.upsert(late)
    pieces.upsert(facts.where(F.col("partition") == 0))  # an overlapping reload
    pieces.upsert(early)
    assert sorted(whole.read().collect()) == sorted(pieces.read().collect())
    keys = whole.read().groupBy("topic", "partition", "offset").count()
    assert keys.where("count > 1").count() == 0


def test_counter_store_with_an_empty_log_is_the_dump(spark):
    tables = TableFolder(spark, folder("sf0.001"))
    empty = tables.topup_log().where(F.lit(False))
    merged = loads.counter_store_upsert(empty, tables.counter_dump(), run_folder(spark, "counters-empty"))
    assert sorted(merged.collect()) == sorted(tables.counter_dump().collect())


def test_every_log_row_is_a_fact_a_reject_or_another_service(spark):
    from chargeline.plans import jobs as plan_jobs

    tables = folder("odd")
    log = TableFolder(spark, tables).topup_log()
    kinds = {r.kind: r["count"] for r in dec.classify(dec.decode_log(log)).groupBy("kind").count().collect()}
    report = {r.output: r.rows for r in plan_jobs.topup_backfill_batch(spark, tables).collect()}
    assert report["facts"] == kinds.get("fact", 0)
    assert report["rejects"] == kinds.get("reject", 0)
    assert report["facts"] + report["rejects"] + kinds.get("other", 0) == log.count()
    assert report["province"] == report["facts"]

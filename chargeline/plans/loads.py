"""Replay-safe loads into the job's stores, each run over an archived log.

Every function takes the tables' DataFrames plus a work folder on shared
storage, performs the load and returns the store's content as read back.
Loading the same log again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeline.operators import decode as dec
from chargeline.operators.metrics import daily_totals_of_minutes, minute_sums
from chargeline.operators.offsets import offset_ledger
from chargeline.operators.provinces import province_status
from chargeline.runtime import materialize
from chargeline.sinks.counters import LakeCounterStore, daily_counter_rows, minute_counter_rows
from chargeline.sinks.facts import FactTable
from chargeline.sinks.offsets import saved_offsets_merge, write_offset_hash
from chargeline.sinks.outcomes import LakeOutcomeTable, outcome_rows_of


def counter_store_upsert(log: DataFrame, counter_dump: DataFrame, folder: str, run_id: str = "run") -> DataFrame:
    """Add this log's daily and minute counts to a store seeded with ``counter_dump``, and write the result back."""
    spark: SparkSession = log.sparkSession
    minutes = materialize(minute_sums(dec.facts_from_log(log)))
    run_rows = daily_counter_rows(daily_totals_of_minutes(minutes)).unionByName(minute_counter_rows(minutes))
    store = LakeCounterStore(spark, folder)
    store.initialise(counter_dump)
    store.apply(run_id, run_rows)
    return store.write_back()


def fact_table_upsert(log: DataFrame, folder: str) -> DataFrame:
    """Load the log's facts into the day-partitioned fact table; returns the table."""
    table = FactTable(log.sparkSession, folder)
    table.upsert(dec.facts_from_log(log))
    return table.read()


def province_outcome_sink(
    log: DataFrame, regions: DataFrame, outcome_rows: DataFrame, folder: str, load_id: str = "run"
) -> DataFrame:
    """Append one outcome row per fact to a table holding earlier rows; returns rows per ``(province, failed)``."""
    table = LakeOutcomeTable(log.sparkSession, folder)
    table.append(outcome_rows.select("province", "failed"), "earlier")
    rows = outcome_rows_of(province_status(dec.facts_from_log(log), regions))
    table.append(rows, load_id)
    return table.grouped()


def saved_offsets_write_back(log: DataFrame, offset_hash: DataFrame, folder: str) -> DataFrame:
    """Merge the positions this log reaches into the saved-offset hash, write it back and read it."""
    merged = saved_offsets_merge(offset_hash, offset_ledger(log))
    write_offset_hash(merged, folder)
    return log.sparkSession.read.parquet(folder)

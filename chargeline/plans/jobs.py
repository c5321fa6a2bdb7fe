"""Jobs that write to the job's stores, each in a fresh work folder under the checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeline.operators.decode import facts_from_log
from chargeline.plans import loads
from chargeline.plans.backfill import run_backfill
from chargeline.runtime import run_folder
from chargeline.sinks.revisions import ReportHistory
from chargeline.sources.provinces import province_dim
from chargeline.sources.tables import TableFolder


def topup_backfill_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job once over the archived log; rows each output received."""
    tables = TableFolder(spark, folder)
    return run_backfill(tables.topup_log(), province_dim(tables.province_lines()), run_folder(spark, "backfill"))


def counter_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The counter store after this log's counts are added to the earlier run's counters."""
    tables = TableFolder(spark, folder)
    return loads.counter_store_upsert(tables.topup_log(), tables.counter_dump(), run_folder(spark, "counter-store"))


def fact_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The day-partitioned fact table after loading the whole log."""
    return loads.fact_table_upsert(TableFolder(spark, folder).topup_log(), run_folder(spark, "fact-table"))


def province_outcome_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The province outcome table after a replay-safe append, grouped by row text."""
    tables = TableFolder(spark, folder)
    return loads.province_outcome_sink(
        tables.topup_log(), province_dim(tables.province_lines()), tables.outcome_rows(), run_folder(spark, "outcomes")
    )


def saved_offsets_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The saved-offset hash after this log's reached positions are upserted and written back."""
    tables = TableFolder(spark, folder)
    return loads.saved_offsets_write_back(tables.topup_log(), tables.offset_hash(), run_folder(spark, "offset-hash"))


def daily_report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the daily report, one per arrival day that changed it, from the whole log."""
    history = ReportHistory(spark, run_folder(spark, "report-history"))
    history.close(facts_from_log(TableFolder(spark, folder).topup_log(), keep=["timestamp"]))
    return history.versions()

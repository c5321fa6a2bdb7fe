"""Batch backfill: the whole monitoring job run once over an archived log.

The log is decoded and classified once; the classified rows are persisted
(memory and disk, recomputed from the source if an executor is lost) while the
fact table and the quarantine are written; the other outputs are derived from
the fact table as written.  Independent writes run as concurrent jobs:

* ``facts``: the fact table, partitioned by request day, every fact as it came;
* ``rejects``: the quarantine of messages that cannot become facts;
* ``daily`` and ``minute``: counter rows in the lake counter store;
* ``province``: the province outcome rows, appended under the backfill's load id.

The report lists how many rows each output holds when read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.operators import decode as dec
from chargeline.operators.metrics import daily_totals, minute_orders
from chargeline.operators.provinces import province_status
from chargeline.sinks.counters import daily_counter_rows, minute_counter_rows
from chargeline.sinks.facts import FactTable
from chargeline.sinks.outcomes import LakeOutcomeTable, outcome_rows_of

OUTPUTS = ("facts", "rejects", "daily", "minute", "province")


def _together(*writes) -> None:
    """Run independent write jobs concurrently and wait for all of them (errors propagate)."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(write) for write in writes]:
            done.result()


def run_backfill(log: DataFrame, regions: DataFrame, folder: str, load_id: str = "backfill") -> DataFrame:
    """Write every output of the job under ``folder`` and return ``output, rows`` as read back."""
    spark: SparkSession = log.sparkSession
    root = folder.rstrip("/")
    classified = dec.classify(dec.decode_log(log, keep=("topic", "partition", "offset", "value")))
    # Only the quarantine needs the message text.
    classified = classified.withColumn("value", F.when(F.col("kind") == "reject", F.col("value")))
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Filled by one job first: the concurrent writes below would each decode the log again.
        classified.count()
        facts = dec.recharge_facts(classified)
        _together(
            lambda: FactTable(spark, f"{root}/facts").write_all(facts),
            lambda: dec.rejected_records(classified).write.mode("overwrite").parquet(f"{root}/quarantine"),
        )
    finally:
        classified.unpersist()
    # Everything else is derived from the fact table as written, not from the log again.
    stored = FactTable(spark, f"{root}/facts").read()
    _together(
        lambda: daily_counter_rows(daily_totals(stored)).write.mode("overwrite").parquet(f"{root}/counters/daily"),
        lambda: minute_counter_rows(minute_orders(stored)).write.mode("overwrite").parquet(f"{root}/counters/minute"),
        lambda: LakeOutcomeTable(spark, f"{root}/province_outcomes").append(
            outcome_rows_of(province_status(stored, regions)), load_id
        ),
    )
    daily_keys = spark.read.parquet(f"{root}/counters/daily").select("key").distinct()
    counts = [
        ("facts", FactTable(spark, f"{root}/facts").read()),
        ("rejects", spark.read.parquet(f"{root}/quarantine")),
        ("daily", daily_keys),
        ("minute", spark.read.parquet(f"{root}/counters/minute")),
        ("province", LakeOutcomeTable(spark, f"{root}/province_outcomes").rows()),
    ]
    parts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("output"), "rows") for name, df in counts]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report

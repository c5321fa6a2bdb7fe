"""The fact table: Parquet partitioned by request day, keyed by log position.

Loading is an upsert on ``(topic, partition, offset)``: a message already in the
table is replaced, so the same or overlapping log rows can be loaded again
without duplicates, in any split or order.  Only the days an input touches
are rewritten (dynamic partition overwrite); the merged rows of those days are
first written to a staging folder, because Spark cannot overwrite a table it
is reading from in the same job.  Writes are grouped by day with the
``rebalance`` hint, so adaptive execution splits a busy day over several
tasks and files instead of sending it to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.operators.decode import FACT_COLUMNS, FACT_SCHEMA
from chargeline.runtime import broadcast_if_small, materialize, run_folder

FACT_KEY = ["topic", "partition", "offset"]


class FactTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        """Whether the table holds any day partition.

        Dynamic partition overwrite leaves no ``_SUCCESS`` marker at the root, so
        the partition folders themselves are the evidence.
        """
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return False
        return any(status.getPath().getName().startswith("day=") for status in fs.listStatus(root))

    def read(self) -> DataFrame:
        return self.spark.read.schema(FACT_SCHEMA).parquet(self.path).select(*FACT_COLUMNS)

    def write_all(self, facts: DataFrame) -> None:
        """Replace the table with ``facts`` as they are, copies included (a full backfill)."""
        facts.select(*FACT_COLUMNS).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(self.path)

    def upsert(self, facts: DataFrame) -> None:
        """Merge facts into the table by log position, rewriting only the days they touch."""
        # Written once: the days, the merge and the write all read this copy, not the log again.
        incoming = materialize(facts.select(*FACT_COLUMNS).dropDuplicates(FACT_KEY))
        if self.exists():
            days = broadcast_if_small(incoming.select("day").distinct())
            existing = self.read().join(days, "day", "left_semi")
            kept = existing.join(incoming.select(*FACT_KEY), FACT_KEY, "left_anti")
            staging = f"{run_folder(self.spark, 'fact-merge')}/rows"
            kept.unionByName(incoming).write.parquet(staging)
            merged = self.spark.read.parquet(staging)
        else:
            merged = incoming
        (
            merged.hint("rebalance", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.path)
        )

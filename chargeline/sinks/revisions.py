"""Versions of the daily report, one for each day of arrivals that changed it.

Notifications arrive late, so a day's totals grow after the day is over.  Closing an
arrival day restates the request days its notifications belong to and stores that version
for good.  A version builds on the latest earlier one, so closing a day reads only that day's
arrivals.  Closing it again writes the same version again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargeline.functions.numbers import whole_money
from chargeline.functions.stamps import utc_day_text
from chargeline.runtime import materialize, path_exists

SUMS = ("total", "success", "fee", "time_ms")
VERSION_SCHEMA = "day STRING, total BIGINT, success BIGINT, fee DECIMAL(28,2), time_ms BIGINT, arrival_day STRING"


class ReportHistory:
    """The stored versions under ``folder``, partitioned by arrival day."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/versions"

    def close(self, facts: DataFrame) -> None:
        """Store a version for every arrival day of ``facts``, which must hold all facts that arrived on these days.

        ``facts`` carry the envelope ``timestamp``.  Days are closed in order: later ones than
        those given must not have been closed before, unless they are closed again as well.
        """
        arrived = materialize(
            facts.groupBy(utc_day_text(F.unix_millis("timestamp")).alias("arrival_day"), "day").agg(
                F.count("*").alias("total"),
                F.sum("success").cast("bigint").alias("success"),
                F.sum("fee").cast("decimal(28,2)").alias("fee"),
                F.sum("latency_ms").cast("bigint").alias("time_ms"),
            )
        )
        first = arrived.agg(F.min("arrival_day")).first()[0]
        if first is None:
            return
        before = self._stored().where(F.col("arrival_day") < first).groupBy("day")
        before = before.agg(F.max_by(F.struct(*SUMS), "arrival_day").alias("_v")).select(
            F.lit("").alias("arrival_day"), "day", "_v.*"
        )
        so_far = Window.partitionBy("day").orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, 0)
        summed = before.unionByName(arrived).select(
            "arrival_day", "day", *[F.sum(name).over(so_far).alias(name) for name in SUMS]
        )
        versions = summed.where(F.col("arrival_day") != "").withColumn("fee", F.col("fee").cast("decimal(28,2)"))
        # Materialized, because the write replaces partitions of the table that is read here.
        materialize(versions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "arrival_day"
        ).parquet(self.path)

    def _stored(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        return self.spark.read.schema(VERSION_SCHEMA).parquet(self.path)

    def versions(self) -> DataFrame:
        """Every version of every day: ``arrival_day, day, total, success, money, time_ms``."""
        return self._stored().select(
            "arrival_day", "day", "total", "success", whole_money(F.col("fee")).alias("money"), "time_ms"
        )

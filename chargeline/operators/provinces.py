"""Region lookup and the per-region outcome reports.

The region dimension is tiny and fixed, so it is broadcast to every task once
its size has been checked; facts are never shuffled for the lookup.  All
aggregations group by small keys (region, day) and are planned as partial plus
final hash aggregates, which absorbs the hot regions without salting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargeline.functions.numbers import MONEY_TYPE
from chargeline.runtime import broadcast_if_small, materialize

UNKNOWN_PROVINCE = "UNKNOWN"


def province_lookup(facts: DataFrame, dim: DataFrame, keep=(), checked: bool = False) -> DataFrame:
    """Attach the region name to every fact by exact code; an unknown, empty or NULL code gives NULL.

    The dimension has one row per code, so the left join never multiplies facts.  Its size is
    measured first, except where ``checked`` says that the caller has done so.
    """
    # An empty code never names a region, even if a malformed line produced one.
    lookup = dim.select("province_code", "province").where(F.col("province_code") != "")
    lookup = lookup if checked else broadcast_if_small(lookup)
    return facts.join(lookup, on="province_code", how="left").select(
        "request_id", "province_code", "province", *keep
    )


def province_status(facts: DataFrame, dim: DataFrame, keep=(), checked: bool = False) -> DataFrame:
    """The project's outcome rows: one per fact, with region (or UNKNOWN) and outcome flags.

    ``legacy_flag`` is the text the project has always written into its ``failed``
    column, which in fact holds the success flag: ``1.0`` on success, ``0.0`` on failure.
    """
    looked_up = province_lookup(facts, dim, keep=["success", *keep], checked=checked)
    return looked_up.select(
        "request_id",
        F.coalesce("province", F.lit(UNKNOWN_PROVINCE)).alias("province"),
        "success",
        (F.lit(1) - F.col("success")).alias("failed"),
        F.col("success").cast("double").cast("string").alias("legacy_flag"),
        *keep,
    )


def province_failures(status: DataFrame) -> DataFrame:
    """Orders and failures per region, UNKNOWN included."""
    return status.groupBy("province").agg(
        F.count("*").alias("total"), F.sum("failed").cast("bigint").alias("failed")
    )


def unknown_province_audit(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Codes of facts the region file does not know, exactly as given (NULL is one group)."""
    looked_up = province_lookup(facts, dim, keep=["success"])
    return (
        looked_up.where(F.col("province").isNull())
        .groupBy("province_code")
        .agg(F.count("*").alias("facts"), F.sum(1 - F.col("success")).cast("bigint").alias("failed"))
    )


def province_daily_outcomes(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Per day and region: orders, successes, failures and exact money of successes."""
    status = province_status(facts, dim, keep=["day", "fee"])
    return status.groupBy("day", "province").agg(
        F.count("*").alias("total"),
        F.sum("success").cast("bigint").alias("success"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.sum("fee").cast(MONEY_TYPE).alias("money"),
    )


def province_revenue(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Regions ranked by money over the whole period, with each region's share of all money.

    The ranking window runs over one row per region, a set bounded by the region file.
    """
    status = province_status(facts, dim, keep=["fee"])
    per_province = materialize(
        status.groupBy("province").agg(
            F.sum("fee").cast(MONEY_TYPE).alias("money"), F.sum("success").cast("bigint").alias("success")
        )
    )
    all_money = per_province.agg(F.sum("money")).scalar()
    return per_province.select(
        "province",
        "money",
        "success",
        F.when(all_money == 0, F.lit(0.0)).otherwise(F.col("money").cast("double") / all_money.cast("double")).alias("share"),
        F.rank().over(Window.orderBy(F.desc("money"))).cast("int").alias("rank"),
    )


def province_failure_rank(daily_outcomes: DataFrame, top: int = 3) -> DataFrame:
    """For each day, the regions with the most failures (rank at most ``top``, ties kept)."""
    by_day = Window.partitionBy("day").orderBy(F.desc("failed"))
    return (
        daily_outcomes.where(F.col("failed") > 0)
        .select("day", "province", "failed", F.rank().over(by_day).cast("int").alias("rank"))
        .where(F.col("rank") <= top)
    )


def legacy_outcome_failures(outcome_rows: DataFrame) -> DataFrame:
    """Failures per region from rows earlier runs appended; their ``failed`` text holds the success flag."""
    return outcome_rows.groupBy("province").agg(
        F.count("*").alias("total"),
        F.count(F.when(F.col("failed") == "0.0", True)).alias("failed"),
        F.count(F.when(F.col("failed") == "1.0", True)).alias("successes"),
    )


def failure_rate_anomaly(daily_outcomes: DataFrame, min_orders: int = 20, z_limit: float = 3.0) -> DataFrame:
    """Region-days whose failure rate lies more than ``z_limit`` deviations from the region's usual rate.

    Only days with at least ``min_orders`` orders count, for the baseline and
    for flagging; the window per region holds one row per day.
    """
    busy = daily_outcomes.where(F.col("total") >= min_orders).withColumn(
        "rate", F.col("failed") / F.col("total")
    )
    region = Window.partitionBy("province")
    scored = busy.select(
        "day",
        "province",
        "rate",
        F.avg("rate").over(region).alias("mean_rate"),
        F.stddev_pop("rate").over(region).alias("_std"),
    ).withColumn("z", (F.col("rate") - F.col("mean_rate")) / F.col("_std"))
    return scored.where((F.col("_std") > 0) & (F.abs("z") > z_limit)).select("day", "province", "rate", "mean_rate", "z")


def province_minute_orders(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Orders and failures per region and request minute: the regional form of the order trend.

    A region that stops sending orders while the others go on shows up here
    first.  Minutes without orders for a region have no row.
    """
    status = province_status(facts, dim, keep=["day", "hour", "minute"])
    return status.groupBy("day", "hour", "minute", "province").agg(
        F.count("*").alias("order_count"), F.sum("failed").cast("bigint").alias("failed")
    )

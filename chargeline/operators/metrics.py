"""Daily, hourly and per-minute recharge metrics.

Every grouping key here (day, hour, minute) is small and evenly spread, so the
aggregates are planned as a partial aggregate per task, one exchange on the key
and a final merge; a hot phone or region cannot skew them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeline.functions.numbers import MONEY_TYPE, whole_money
from chargeline.runtime import materialize


def daily_totals(facts: DataFrame) -> DataFrame:
    """Per request day: orders, successes, money of successes (truncated) and summed processing time."""
    return facts.groupBy("day").agg(
        F.count("*").alias("total"),
        F.sum("success").cast("bigint").alias("success"),
        whole_money(F.sum("fee")).alias("money"),
        F.sum("latency_ms").cast("bigint").alias("time_ms"),
    )


def minute_orders(facts: DataFrame) -> DataFrame:
    """The order trend: facts per request minute, successes and failures alike."""
    return facts.groupBy("day", "hour", "minute").agg(F.count("*").alias("order_count"))


def minute_sums(facts: DataFrame) -> DataFrame:
    """Orders, successes, exact money and processing time per request minute, from which days can be summed."""
    return facts.groupBy("day", "hour", "minute").agg(
        F.count("*").alias("order_count"),
        F.sum("success").alias("success"),
        F.sum("fee").alias("fee"),
        F.sum("latency_ms").alias("latency_ms"),
    )


def daily_totals_of_minutes(minutes: DataFrame) -> DataFrame:
    """The daily totals, summed from ``minute_sums``."""
    return minutes.groupBy("day").agg(
        F.sum("order_count").alias("total"),
        F.sum("success").cast("bigint").alias("success"),
        whole_money(F.sum("fee")).alias("money"),
        F.sum("latency_ms").cast("bigint").alias("time_ms"),
    )


def hourly_orders(facts: DataFrame) -> DataFrame:
    """Orders, successes and exact money per request hour."""
    return facts.groupBy("day", "hour").agg(
        F.count("*").alias("orders"),
        F.sum("success").cast("bigint").alias("success"),
        F.sum("fee").cast(MONEY_TYPE).alias("money"),
    )


def daily_success_rate(facts: DataFrame) -> DataFrame:
    """Per day: success share, mean processing time and mean amount of successes."""
    agg = facts.groupBy("day").agg(
        F.count("*").alias("total"),
        F.sum("success").cast("bigint").alias("success"),
        F.sum("latency_ms").alias("_time"),
        F.sum("fee").alias("_money"),
    )
    ok = F.col("success") > 0
    return agg.select(
        "day",
        "total",
        "success",
        (F.col("success") / F.col("total")).alias("success_rate"),
        F.when(ok, F.col("_time") / F.col("success")).alias("avg_latency_ms"),
        F.when(ok, F.col("_money").cast("double") / F.col("success")).alias("avg_fee"),
    )


def hour_of_day_profile(facts: DataFrame) -> DataFrame:
    """Orders and success rate by hour of day over the whole period, and orders per active day."""
    per_hour_day = materialize(
        facts.groupBy("hour", "day").agg(F.count("*").alias("_n"), F.sum("success").alias("_ok"))
    )
    per_hour = per_hour_day.groupBy("hour").agg(F.sum("_n").alias("orders"), F.sum("_ok").alias("_ok"))
    days = per_hour_day.agg(F.countDistinct("day")).scalar()
    return per_hour.select(
        "hour",
        "orders",
        (F.col("_ok") / F.col("orders")).alias("success_rate"),
        (F.col("orders") / days).alias("avg_orders_per_day"),
    )


def fee_distribution(facts: DataFrame) -> DataFrame:
    """Per distinct amount of successful facts: count, share of all successes, and money."""
    per_fee = materialize(facts.where(F.col("success") == 1).groupBy("fee").agg(F.count("*").alias("successes")))
    total = per_fee.agg(F.sum("successes")).scalar()
    return per_fee.select(
        "fee",
        "successes",
        (F.col("successes") / total).alias("share"),
        (F.col("fee") * F.col("successes")).cast(MONEY_TYPE).alias("money"),
    )


def minute_daily_consistency(facts: DataFrame) -> DataFrame:
    """Per request day: whether the minute counts add up to the day's orders.

    Grouping sets count days and minutes separately in one pass over the facts.
    """
    counts = facts.groupingSets([["day"], ["day", "hour", "minute"]], "day", "hour", "minute").agg(
        F.count("*").alias("_n"), (F.grouping("minute") == 1).alias("_whole_day")
    )
    per_minute = F.when(~F.col("_whole_day"), F.col("_n"))
    sums = counts.groupBy("day").agg(
        F.max(F.when(F.col("_whole_day"), F.col("_n"))).alias("daily_total"),
        F.sum(per_minute).alias("minute_sum"),
        F.count(per_minute).alias("minutes"),
    )
    return sums.withColumn("consistent", F.col("daily_total") == F.col("minute_sum"))


def result_code_mix(facts: DataFrame) -> DataFrame:
    """Facts per result code, with each code's share of all facts and of all failures.

    ``facts`` must carry ``result_code``.  Shares come from the per-code rows,
    written once and summed as scalar subqueries.
    """
    per_code = materialize(
        facts.groupBy("result_code").agg(F.count("*").alias("facts"), F.max("success").alias("_ok"))
    )
    total = per_code.agg(F.sum("facts")).scalar()
    failures = per_code.agg(F.sum(F.when(F.col("_ok") == 0, F.col("facts")))).scalar()
    return per_code.select(
        "result_code",
        "facts",
        (F.col("_ok") == 1).alias("is_success"),
        (F.col("facts") / total).alias("share"),
        F.when(F.col("_ok") == 0, F.col("facts") / failures).alias("failure_share"),
    )

"""Processing-time and arrival-delay reports over the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargeline.functions.stamps import day_date

LATE_AFTER_MS = 600_000
# Percentiles as whole per-mille values, so ranks are computed in exact integer arithmetic.
PERCENTILES = {"p50_ms": 500, "p90_ms": 900, "p99_ms": 990}


def latency_percentiles(facts: DataFrame) -> DataFrame:
    """Exact per-day percentiles of success latency: the smallest value with at least q*n values at or below it.

    Values are first counted per (day, latency), so the ordered window per day
    holds one row per distinct latency value, however many facts share it.
    """
    ok = facts.where(F.col("success") == 1)
    counts = ok.groupBy("day", "latency_ms").agg(F.count("*").alias("_n"))
    per_day = Window.partitionBy("day")
    running = Window.partitionBy("day").orderBy("latency_ms").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select(
        "day",
        "latency_ms",
        "_n",
        F.sum("_n").over(running).alias("_cum"),
        F.sum("_n").over(per_day).alias("successes"),
    )
    picks = []
    for name, permille in PERCENTILES.items():
        # rank = ceil(permille * n / 1000), in integers
        target = F.floor((F.col("successes") * permille + 999) / 1000)
        hit = (F.col("_cum") >= target) & (F.col("_cum") - F.col("_n") < target)
        picks.append(F.max(F.when(hit, F.col("latency_ms"))).alias(name))
    return cum.groupBy("day").agg(
        F.first("successes").alias("successes"), *picks, F.max("latency_ms").alias("max_ms")
    )


def approx_latency_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-day success latency percentiles from a mergeable quantile sketch (rank error about 1/accuracy).

    ``percentile_approx`` keeps a bounded summary per day and works in streaming
    aggregations too; each result is a value that occurs in the day's data.
    """
    ok = facts.where(F.col("success") == 1)
    qs = F.percentile_approx("latency_ms", [p / 1000 for p in PERCENTILES.values()], accuracy)
    agg = ok.groupBy("day").agg(F.count("*").alias("successes"), qs.alias("_q"))
    return agg.select(
        "day", "successes", *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(PERCENTILES)]
    )


def negative_latency_audit(facts: DataFrame) -> DataFrame:
    """Successful facts whose end stamp precedes their start, per day: count, most negative and sum."""
    return (
        facts.where((F.col("success") == 1) & (F.col("latency_ms") < 0))
        .groupBy("day")
        .agg(
            F.count("*").alias("facts"),
            F.min("latency_ms").alias("min_latency_ms"),
            F.sum("latency_ms").cast("bigint").alias("sum_latency_ms"),
        )
    )


def late_arrivals(facts: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per request day: facts, facts that reached the log more than ``late_after_ms`` after request time, and the worst delay.

    ``facts`` must carry the envelope ``timestamp``.
    """
    delay = F.unix_millis("timestamp") - F.col("request_ms")
    return (
        facts.select("day", delay.alias("_delay"))
        .groupBy("day")
        .agg(
            F.count("*").alias("facts"),
            F.count(F.when(F.col("_delay") > late_after_ms, True)).alias("late_facts"),
            F.max("_delay").alias("max_delay_ms"),
        )
        .select("day", "facts", "late_facts", (F.col("late_facts") / F.col("facts")).alias("late_share"), "max_delay_ms")
    )


# Size of a stored latency summary: its rank error stays below 0.2 percent, and below 0.5 percent
# after merging any number of days, for about 50 KB a day.
SUMMARY_K = 2000


def daily_latency_summaries(facts: DataFrame, k: int = SUMMARY_K) -> DataFrame:
    """One mergeable quantile sketch of success latency per request day: ``day, successes, sketch``."""
    ok = facts.where(F.col("success") == 1)
    return ok.groupBy("day").agg(F.count("*").alias("successes"), F.kll_sketch_agg_bigint("latency_ms", k).alias("sketch"))


def period_percentiles(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Latency percentiles of any periods, from stored daily summaries alone.

    ``periods`` has a ``period`` name and the ``days`` (``yyyyMMdd`` text) it covers; days
    without a summary add nothing.  Each percentile is a latency that occurred in the period.
    """
    merged = (
        periods.select("period", F.explode("days").alias("day"))
        .join(summaries, "day")
        .groupBy("period")
        .agg(F.sum("successes").alias("successes"), F.kll_merge_agg_bigint("sketch").alias("_sketch"))
    )
    quantile = lambda permille: F.kll_sketch_get_quantile_bigint("_sketch", F.lit(permille / 1000))
    return merged.select(
        "period", "successes", *[quantile(permille).alias(name) for name, permille in PERCENTILES.items()]
    )


def trailing_periods(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For every summarised day, the period of ``days`` calendar days that ends with it."""
    date = day_date(F.col("day"))
    back = F.sequence(F.date_sub(date, days - 1), date)
    return summaries.select(
        F.col("day").alias("period"), F.transform(back, lambda d: F.date_format(d, "yyyyMMdd")).alias("days")
    )

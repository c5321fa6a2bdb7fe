"""Time-series views over the per-minute and per-day metrics.

These run on already aggregated series (one row per minute or per day), whose
size is bounded by the length of the period, not by the volume of the log.
Windows over a whole series are therefore ordered without a partition key only
where the series is a day series; minute series are handled in day-sized
partitions with the few rows of the previous day carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargeline.runtime import materialize
from chargeline.functions.stamps import (
    day_date,
    MILLIS_PER_DAY,
    MILLIS_PER_MINUTE,
    minute_text_millis,
    utc_day_text,
    utc_hour_text,
    utc_minute_text,
)


def peak_minutes(minutes: DataFrame, top: int = 10) -> DataFrame:
    """The busiest request minutes by order count; ties share a rank, so more than ``top`` rows may return.

    Each task keeps only its own top candidates before the global ranking, so
    the final sort sees a bounded number of rows.
    """
    # A minute can rank within the global top only if fewer than ``top`` minutes beat it,
    # which also holds within its own day: prune per day first.
    per_day = Window.partitionBy("day").orderBy(F.desc("order_count"))
    candidates = minutes.withColumn("_r", F.rank().over(per_day)).where(F.col("_r") <= top).drop("_r")
    ranked = candidates.withColumn("rank", F.rank().over(Window.orderBy(F.desc("order_count"))).cast("int"))
    return ranked.where(F.col("rank") <= top).select("day", "hour", "minute", "order_count", "rank")


def minute_orders_dense(minutes: DataFrame) -> DataFrame:
    """A gap-free minute series from the first to the last minute with orders, zero-filled.

    The range of minutes is generated by ``sequence`` per day, so each generated
    row comes from the day it belongs to and no single task builds the whole series.
    """
    timed = materialize(
        minutes.select(minute_text_millis(F.col("day"), F.col("hour"), F.col("minute")).alias("minute_ms"), "order_count")
    )
    bounds = timed.agg(F.min("minute_ms").alias("lo"), F.max("minute_ms").alias("hi"))
    days = bounds.select(
        F.explode(
            F.sequence(
                F.floor(F.col("lo") / MILLIS_PER_DAY).cast("bigint"),
                F.floor(F.col("hi") / MILLIS_PER_DAY).cast("bigint"),
            )
        ).alias("_day"),
        "lo",
        "hi",
    )
    grid = days.select(
        F.explode(
            F.sequence(
                F.greatest(F.col("lo"), F.col("_day") * MILLIS_PER_DAY),
                F.least(F.col("hi"), (F.col("_day") + 1) * MILLIS_PER_DAY - MILLIS_PER_MINUTE),
                F.lit(MILLIS_PER_MINUTE).cast("bigint"),
            )
        ).alias("minute_ms")
    )
    counted = grid.join(timed.select("minute_ms", "order_count"), "minute_ms", "left")
    return counted.select(
        "minute_ms",
        utc_day_text(F.col("minute_ms")).alias("day"),
        utc_hour_text(F.col("minute_ms")).alias("hour"),
        utc_minute_text(F.col("minute_ms")).alias("minute"),
        F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"),
    )


def _with_previous_minutes(dense: DataFrame, span: int) -> DataFrame:
    """Rows of each day plus copies of the last ``span`` minutes of the day before, tagged by day bucket.

    A trailing window of ``span`` minutes then runs inside one day bucket, so the
    sort per window partition holds at most one day and ``span`` extra rows.
    """
    bucket = F.floor(F.col("minute_ms") / MILLIS_PER_DAY)
    own = dense.withColumn("_bucket", bucket).withColumn("_own", F.lit(True))
    carried = (
        dense.where(F.pmod(F.col("minute_ms"), F.lit(MILLIS_PER_DAY)) >= MILLIS_PER_DAY - span * MILLIS_PER_MINUTE)
        .withColumn("_bucket", bucket + 1)
        .withColumn("_own", F.lit(False))
    )
    return own.unionByName(carried)


def rolling_order_rate(dense: DataFrame, span: int = 5) -> DataFrame:
    """Moving sum and rate of orders over each minute and the ``span - 1`` minutes before it."""
    rows = _with_previous_minutes(materialize(dense.select("minute_ms", "order_count")), span)
    frame = Window.partitionBy("_bucket").orderBy("minute_ms").rowsBetween(-(span - 1), 0)
    # Ranges of the series are gap-free, so row frames are minute frames.
    out = rows.select(
        "minute_ms",
        "order_count",
        "_own",
        F.sum("order_count").over(frame).cast("bigint").alias("orders_5min"),
        F.count("*").over(frame).alias("_n"),
    )
    return out.where("_own").select(
        "minute_ms", "order_count", "orders_5min", (F.col("orders_5min") / F.col("_n")).alias("rate_per_min")
    )


def minute_spike_detection(
    dense: DataFrame, baseline: int = 60, min_orders: int = 10, threshold_std: float = 5.0
) -> DataFrame:
    """Minutes whose orders jump above the mean plus ``threshold_std`` deviations of the previous ``baseline`` minutes.

    Only minutes with a full baseline are judged; the deviation is the population one.
    """
    rows = _with_previous_minutes(materialize(dense.select("minute_ms", "order_count")), baseline)
    before = Window.partitionBy("_bucket").orderBy("minute_ms").rowsBetween(-baseline, -1)
    stats = rows.select(
        "minute_ms",
        "order_count",
        "_own",
        F.count("*").over(before).alias("_n"),
        F.avg("order_count").over(before).alias("baseline_mean"),
        F.stddev_pop("order_count").over(before).alias("baseline_std"),
    )
    return stats.where(
        F.col("_own")
        & (F.col("_n") == baseline)
        & (F.col("order_count") >= min_orders)
        & (F.col("order_count") > F.col("baseline_mean") + threshold_std * F.col("baseline_std"))
    ).select("minute_ms", "order_count", "baseline_mean", "baseline_std")


def day_over_day(daily: DataFrame) -> DataFrame:
    """Daily orders with the change from the previous calendar day (NULL when that day has no row)."""
    daily = materialize(daily.select("day", "total"))
    as_date = day_date(F.col("day"))
    previous = daily.select(
        F.date_format(F.date_add(as_date, 1), "yyyyMMdd").alias("day"), F.col("total").alias("prev_total")
    )
    joined = daily.select("day", "total").join(previous, "day", "left")
    change = F.col("total") - F.col("prev_total")
    return joined.select("day", "total", "prev_total", change.alias("change"), (change / F.col("prev_total")).alias("change_ratio"))


def cumulative_money(daily: DataFrame) -> DataFrame:
    """Running totals of orders and of the per-day whole money, day by day.

    The day series has one row per day, so a single ordered window is small.
    """
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "day",
        "money",
        F.sum("total").over(running).cast("bigint").alias("cum_total"),
        F.sum("money").over(running).cast("bigint").alias("cum_money"),
    )

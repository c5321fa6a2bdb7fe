"""Client addresses that try to recharge many phones within a short time.

For every address this finds the time window with the most different phones.  A window
that starts at time t holds a phone exactly when the phone's first attempt at or after t is
early enough.  So each attempt adds one phone to the windows that start between the
phone's previous attempt and itself, at most a window's length back.  The number of phones
of any window is then a running sum of such starts and ends.

One address may hold a large share of all attempts.  Running sums are therefore taken within
time buckets of a window's length; one summary row per address and bucket carries the sum on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargeline.runtime import materialize

WINDOW_MS = 600_000


def _window_changes(attempts: DataFrame, window_ms: int) -> DataFrame:
    """``client_ip, at, change``: from start time ``at`` on, windows hold ``change`` more phones."""
    times = attempts.select("client_ip", "phone", "request_ms").distinct()
    times = times.withColumn("_bucket", F.floor(F.col("request_ms") / window_ms))
    last = times.groupBy("client_ip", "phone", "_bucket").agg(F.max("request_ms").alias("_last_before"))
    last = last.withColumn("_bucket", F.col("_bucket") + 1)
    keys = ["client_ip", "phone", "_bucket"]
    in_bucket = F.lag("request_ms").over(Window.partitionBy(*keys).orderBy("request_ms"))
    # An attempt before the previous bucket is more than a window's length back.
    previous = F.coalesce("_previous", "_last_before", F.lit(-(2**62)))
    placed = times.withColumn("_previous", in_bucket).join(last, keys, "left")
    earliest = F.greatest(previous, F.col("request_ms") - window_ms) + 1
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("change"))
    both = F.explode(F.array(change(earliest, 1), change(F.col("request_ms") + 1, -1))).alias("_c")
    return placed.select("client_ip", both).groupBy("client_ip", "_c.at").agg(F.sum("_c.change").alias("change"))


def client_ip_peaks(facts: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Per address, its window with the most different phones (the earliest such), with the requests in it."""
    attempts = materialize(
        facts.where((F.col("client_ip") != "") & (F.col("phone") != ""))
        .select("client_ip", "phone", "request_ms", "request_id")
        .distinct()
    )
    starts = attempts.select("client_ip", F.col("request_ms").alias("at"), F.lit(1).alias("_start")).distinct()
    points = (
        _window_changes(attempts, window_ms)
        .join(starts, ["client_ip", "at"], "full_outer")
        .withColumn("change", F.coalesce("change", F.lit(0)))
        .withColumn("_bucket", F.floor(F.col("at") / window_ms))
    )
    in_order = Window.partitionBy("client_ip", "_bucket").orderBy("at")
    sums = points.groupBy("client_ip", "_bucket").agg(F.sum("change").alias("_sum"))
    earlier = Window.partitionBy("client_ip").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("client_ip", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried"))
    counted = points.withColumn(
        "_here", F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).join(carried, ["client_ip", "_bucket"])
    windows = counted.where(F.col("_start") == 1).select(
        "client_ip", F.struct((F.col("_carried") + F.col("_here")).alias("phones"), (-F.col("at")).alias("_minus_start")).alias("_w")
    )
    peaks = windows.groupBy("client_ip").agg(F.max("_w").alias("_w")).select(
        "client_ip", (-F.col("_w._minus_start")).alias("window_start_ms"), F.col("_w.phones").alias("phones")
    )
    first = F.floor(F.col("window_start_ms") / window_ms)
    spread = peaks.withColumn("_bucket", F.explode(F.array(first, first + 1)))
    offset = F.col("request_ms") - F.col("window_start_ms")
    return (
        attempts.withColumn("_bucket", F.floor(F.col("request_ms") / window_ms))
        .join(spread, ["client_ip", "_bucket"])
        .where((offset >= 0) & (offset < window_ms))
        .groupBy("client_ip", "window_start_ms", "phones")
        .agg(F.count_distinct("request_id").alias("requests"))
    )

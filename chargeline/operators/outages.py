"""Gateway outages: stretches in which every recharge through a gateway failed.

One gateway can carry a large share of all recharges, so its history is never put in
order as a whole.  Facts are first reduced to moments, one row per gateway and
millisecond.  Moments are ordered within short time buckets only.  Each bucket leaves one
summary row, the time of its first success; looking ahead over these rows tells every
bucket when the gateway recovered after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargeline.runtime import materialize

BUCKET_MS = 600_000
LEAST_REQUESTS = 3


def with_recovery(moments: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """``moments`` (``gateway_id, request_ms, up``) with ``recovered_ms``, the gateway's next moment with a success.

    For a moment with a success that is the moment itself; NULL if none follows.
    """
    placed = moments.withColumn("_bucket", F.floor(F.col("request_ms") / bucket_ms))
    up_time = F.when(F.col("up"), F.col("request_ms"))
    buckets = placed.groupBy("gateway_id", "_bucket").agg(F.min(up_time).alias("_first_up"))
    later = Window.partitionBy("gateway_id").orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    buckets = buckets.select("gateway_id", "_bucket", F.min("_first_up").over(later).alias("_later_up"))
    # Backwards in time, so that the frame ends at the current row and is never read twice.
    ahead = Window.partitionBy("gateway_id", "_bucket").orderBy(F.desc("request_ms"))
    ahead = ahead.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        placed.withColumn("_next_up", F.min(up_time).over(ahead))
        .join(buckets, ["gateway_id", "_bucket"])
        .select(*moments.columns, F.coalesce("_next_up", "_later_up").alias("recovered_ms"))
    )


def gateway_failure_streaks(
    facts: DataFrame, least_requests: int = LEAST_REQUESTS, bucket_ms: int = BUCKET_MS
) -> DataFrame:
    """Longest unbroken runs of moments without a success, with at least ``least_requests`` different requests.

    All moments of a run share the time at which the gateway recovered, which therefore
    names the run.  Requests and phones are counted once each, in two exact steps.
    """
    used = materialize(
        facts.where(F.col("gateway_id").isNotNull())
        .groupBy("gateway_id", "request_ms", "request_id", "phone")
        .agg((F.max("success") == 1).alias("up"))
    )
    moments = used.groupBy("gateway_id", "request_ms").agg(F.max("up").alias("up"))
    down = with_recovery(moments, bucket_ms).where(~F.col("up")).drop("up")
    streaks = (
        used.join(down, ["gateway_id", "request_ms"])
        .groupBy("gateway_id", "recovered_ms")
        .agg(
            F.min("request_ms").alias("start_ms"),
            F.max("request_ms").alias("end_ms"),
            F.count_distinct("request_id").alias("requests"),
            F.count_distinct("phone").alias("phones"),
        )
    )
    return streaks.where(F.col("requests") >= least_requests).select(
        "gateway_id", "start_ms", "end_ms", "requests", "phones", "recovered_ms"
    )

"""Per-phone reports.

One agent phone can hold a large share of all facts, so nothing here sends a
phone's whole history to one task:

* counts and sums are mergeable aggregates, reduced map-side before the shuffle;
* distinct counts are two exact aggregation steps ((day, phone), then day);
* time-ordered logic (retries, sessions) works on fixed time buckets per phone,
  whose size is bounded by the bucket width in milliseconds, and carries state
  between buckets through small per-bucket summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargeline.functions.numbers import MONEY_TYPE
from chargeline.runtime import materialize

RETRY_WINDOW_MS = 600_000
SESSION_GAP_MS = 1_800_000


def with_phone(facts: DataFrame) -> DataFrame:
    """Facts whose message names a phone (``phone`` column from decoding); others are left out."""
    return facts.where(F.col("phone").isNotNull())


def distinct_phones_daily(facts: DataFrame) -> DataFrame:
    """Per day of the facts: distinct phones recharged, and distinct phones with a success."""
    per_phone = facts.groupBy("day", "phone").agg(F.max("success").alias("_ok"))
    return per_phone.groupBy("day").agg(
        F.count("phone").alias("phones"),
        F.count(F.when(F.col("_ok") == 1, F.col("phone"))).alias("phones_ok"),
    )


def approx_distinct_phones(facts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per day, an HLL sketch estimate of distinct phones.

    The sketch (``hll_sketch_agg``) has a fixed size per day, merges across tasks
    and micro-batches, and counts small sets exactly.
    """
    return facts.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("phone"), lg_k)).alias("phones_est")
    )


def phone_recharge_profile(facts: DataFrame) -> DataFrame:
    """Per phone: orders, successes, money, first and last request time, and active days."""
    per_day = with_phone(facts).groupBy("phone", "day").agg(
        F.count("*").alias("_orders"),
        F.sum("success").alias("_ok"),
        F.sum("fee").alias("_money"),
        F.min("request_ms").alias("_first"),
        F.max("request_ms").alias("_last"),
    )
    return per_day.groupBy("phone").agg(
        F.sum("_orders").cast("bigint").alias("orders"),
        F.sum("_ok").cast("bigint").alias("successes"),
        F.sum("_money").cast(MONEY_TYPE).alias("money"),
        F.min("_first").alias("first_request_ms"),
        F.max("_last").alias("last_request_ms"),
        F.count("*").alias("days_active"),
    )


def top_phones(profile: DataFrame, top: int = 10) -> DataFrame:
    """Phones ranked by money; ties share a rank, so more than ``top`` rows can return.

    The ``top``-th largest money is found with a bounded top-k (per-task heaps),
    and only phones at or above it are ranked.
    """
    profile = materialize(profile)
    cutoff = profile.select("money").orderBy(F.desc("money")).limit(top).agg(F.min("money")).scalar()
    contenders = profile.where(F.col("money") >= cutoff)
    ranked = contenders.select("phone", "money", "orders", F.rank().over(Window.orderBy(F.desc("money"))).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= top)


def retry_after_failure(facts: DataFrame, window_ms: int = RETRY_WINDOW_MS) -> DataFrame:
    """Per day: failed facts, those followed by a success of the same phone within ``window_ms``, and the share.

    With buckets of ``window_ms``, a success in (t, t + window] lies in the
    failure's own bucket (then it is later than t exactly when the bucket's
    latest success is) or in the next one (then it is soon enough exactly when
    that bucket's earliest success is).  Two lookups into one summary row per
    (phone, bucket) decide every failure; no pairs are formed.
    """
    phoned = materialize(
        with_phone(facts)
        .select("day", "phone", "request_ms", "success")
        .withColumn("_bucket", F.floor(F.col("request_ms") / window_ms))
    )
    successes = phoned.where(F.col("success") == 1).groupBy("phone", "_bucket").agg(
        F.max("request_ms").alias("_last_ok"), F.min("request_ms").alias("_first_ok")
    )
    # One counted row per time, so that a burst of one phone stays small in the joins.
    failures = phoned.where(F.col("success") == 0).groupBy("day", "phone", "_bucket", "request_ms").agg(F.count("*").alias("_n"))
    same = successes.select("phone", "_bucket", "_last_ok")
    following = successes.select("phone", (F.col("_bucket") - 1).alias("_bucket"), "_first_ok")
    judged = failures.join(same, ["phone", "_bucket"], "left").join(following, ["phone", "_bucket"], "left")
    retried = (F.col("_last_ok") > F.col("request_ms")) | (F.col("_first_ok") <= F.col("request_ms") + window_ms)
    return (
        judged.groupBy("day")
        .agg(F.sum("_n").alias("failures"), F.sum(F.when(retried, F.col("_n")).otherwise(0)).alias("retried"))
        .select("day", "failures", "retried", (F.col("retried") / F.col("failures")).alias("retry_share"))
    )


def recharge_sessions(facts: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each phone's recharges grouped into sessions split by more than ``gap_ms`` of silence.

    Facts are first reduced to one row per (phone, request time).  Buckets of
    ``gap_ms`` bound every ordered window: a time starts a session when neither
    an earlier time in its bucket nor the previous bucket's latest time lies
    within ``gap_ms``.  The start of the session in force at a bucket's first
    time is carried over from earlier buckets through a per-bucket summary
    (one row per phone and active bucket), so no phone's full history is sorted in one task.
    """
    times = with_phone(facts).groupBy("phone", "request_ms").agg(
        F.count("*").alias("_orders"), F.sum("success").alias("_ok"), F.sum("fee").alias("_money")
    )
    times = materialize(times.withColumn("_bucket", F.floor(F.col("request_ms") / gap_ms)))
    in_bucket = Window.partitionBy("phone", "_bucket").orderBy("request_ms")
    times = times.withColumn("_prev", F.lag("request_ms").over(in_bucket))
    bucket_last = times.groupBy("phone", "_bucket").agg(F.max("request_ms").alias("_prev_bucket_last"))
    bucket_last = bucket_last.select("phone", (F.col("_bucket") + 1).alias("_bucket"), "_prev_bucket_last")
    times = times.join(bucket_last, ["phone", "_bucket"], "left")
    previous = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    times = times.withColumn("_starts", previous.isNull() | (F.col("request_ms") - previous > gap_ms))
    start_time = F.when(F.col("_starts"), F.col("request_ms"))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    times = times.withColumn("_start_in_bucket", F.max(start_time).over(running))
    carried = times.groupBy("phone", "_bucket").agg(F.max(start_time).alias("_bucket_start"))
    earlier = Window.partitionBy("phone").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select("phone", "_bucket", F.max("_bucket_start").over(earlier).alias("_carried_start"))
    sessions = times.join(carried, ["phone", "_bucket"], "left").withColumn(
        "session_start_ms", F.coalesce("_start_in_bucket", "_carried_start")
    )
    return sessions.groupBy("phone", "session_start_ms").agg(
        F.max("request_ms").alias("session_end_ms"),
        F.sum("_orders").cast("bigint").alias("orders"),
        F.sum("_ok").cast("bigint").alias("successes"),
        F.sum("_money").cast(MONEY_TYPE).alias("money"),
    )


def channel_gateway_outcomes(facts: DataFrame) -> DataFrame:
    """Orders, successes, success rate and money per sales channel and payment gateway."""
    agg = facts.groupBy("channel_code", "gateway_id").agg(
        F.count("*").alias("orders"),
        F.sum("success").cast("bigint").alias("success"),
        F.sum("fee").cast(MONEY_TYPE).alias("money"),
    )
    return agg.select(
        "channel_code", "gateway_id", "orders", "success", (F.col("success") / F.col("orders")).alias("success_rate"), "money"
    )


# Upper bounds (ms, inclusive) of the silence classes in the gap profile, with their labels.
GAP_CLASSES = (
    ("up to 1 s", 1_000),
    ("up to 10 s", 10_000),
    ("up to 1 min", 60_000),
    ("up to 10 min", 600_000),
    ("up to 30 min", 1_800_000),
    ("up to 1 h", 3_600_000),
    ("up to 6 h", 21_600_000),
    ("up to 1 day", 86_400_000),
    ("up to 7 days", 604_800_000),
)
GAP_BUCKET_MS = 3_600_000


def previous_request_times(facts: DataFrame, bucket_ms: int = GAP_BUCKET_MS) -> DataFrame:
    """Each phone's distinct request times with the phone's previous distinct request time (NULL for the first).

    Within a bucket of ``bucket_ms`` the previous time comes from an ordered
    window; the first time of a bucket takes the latest time of the phone's
    nearest earlier active bucket, found with a window over one summary row per
    (phone, active bucket).  No phone's history is sorted in one task.
    """
    times = materialize(
        with_phone(facts)
        .select("phone", "request_ms")
        .distinct()
        .withColumn("_bucket", F.floor(F.col("request_ms") / bucket_ms))
    )
    in_bucket = Window.partitionBy("phone", "_bucket").orderBy("request_ms")
    lagged = times.withColumn("_prev", F.lag("request_ms").over(in_bucket))
    last_per_bucket = times.groupBy("phone", "_bucket").agg(F.max("request_ms").alias("_last"))
    earlier = Window.partitionBy("phone").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_per_bucket.select("phone", "_bucket", F.max("_last").over(earlier).alias("_before"))
    joined = lagged.join(carried, ["phone", "_bucket"], "left")
    return joined.select("phone", "request_ms", F.coalesce("_prev", "_before").alias("previous_ms"))


def session_gap_profile(facts: DataFrame) -> DataFrame:
    """How long phones stay silent between consecutive recharges, in classes from 1 s to over 7 days.

    One row per class: its label, inclusive upper bound (NULL for the last),
    the number of silences, their share and the cumulative share.
    """
    gaps = previous_request_times(facts).where(F.col("previous_ms").isNotNull())
    silence = F.col("request_ms") - F.col("previous_ms")
    label = F.lit("over 7 days")
    bound = F.lit(None).cast("bigint")
    for name, upper in reversed(GAP_CLASSES):
        label = F.when(silence <= upper, F.lit(name)).otherwise(label)
        bound = F.when(silence <= upper, F.lit(upper).cast("bigint")).otherwise(bound)
    counted = materialize(gaps.groupBy(label.alias("gap_class"), bound.alias("upper_ms")).agg(F.count("*").alias("gaps")))
    total = counted.agg(F.sum("gaps")).scalar()
    running = Window.orderBy(F.coalesce("upper_ms", F.lit(2**62))).rowsBetween(Window.unboundedPreceding, 0)
    return counted.select(
        "gap_class",
        "upper_ms",
        "gaps",
        (F.col("gaps") / total).alias("share"),
        (F.sum("gaps").over(running) / total).alias("cum_share"),
    )

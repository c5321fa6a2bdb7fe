"""Re-sent notifications: finding them, and totals that count each request once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeline.operators.metrics import daily_totals

ARRIVAL_ORDER = ("timestamp", "topic", "partition", "offset")


def duplicate_notifications(facts: DataFrame) -> DataFrame:
    """Requests with two or more facts: copies, distinct log positions, arrival span and outcome agreement.

    ``facts`` must carry ``timestamp``.  Positions are counted in two exact
    aggregation steps instead of a distinct count over a collected set.
    """
    per_position = facts.groupBy("request_id", "topic", "partition", "offset").agg(
        F.count("*").alias("_copies"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.min("success").alias("_min_ok"),
        F.max("success").alias("_max_ok"),
    )
    per_request = per_position.groupBy("request_id").agg(
        F.sum("_copies").alias("copies"),
        F.count("*").alias("distinct_positions"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.min("_min_ok").alias("_min_ok"),
        F.max("_max_ok").alias("_max_ok"),
    )
    return per_request.where(F.col("copies") >= 2).select(
        "request_id",
        F.col("copies").cast("bigint").alias("copies"),
        "distinct_positions",
        F.unix_millis("_first").alias("first_arrival_ms"),
        F.unix_millis("_last").alias("last_arrival_ms"),
        (F.col("_min_ok") == F.col("_max_ok")).alias("same_outcome"),
    )


def first_copies(facts: DataFrame, columns: list[str]) -> DataFrame:
    """``request_id`` and ``columns`` of one fact per request id: the copy with the least (timestamp, topic, partition, offset).

    ``min_by`` is an ordinary mergeable aggregate, so a request re-sent many
    times is reduced map-side before the shuffle.
    """
    order = F.struct(*ARRIVAL_ORDER)
    kept = facts.groupBy("request_id").agg(F.min_by(F.struct(*columns), order).alias("_kept"))
    return kept.select("request_id", *[F.col(f"_kept.{c}").alias(c) for c in columns])


def dedup_daily_totals(facts: DataFrame) -> DataFrame:
    """Daily totals over first copies only, so re-sent notifications are counted once."""
    return daily_totals(first_copies(facts, ["day", "success", "fee", "latency_ms"]))

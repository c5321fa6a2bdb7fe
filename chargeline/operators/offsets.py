"""Offset bookkeeping on the log: the next offset to read, and coverage audits of archived partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeline.sources.offsets import MONITOR_GROUP


def offset_ledger(log: DataFrame, group_id: str = MONITOR_GROUP) -> DataFrame:
    """Per topic partition, the next offset to read after consuming every row, malformed ones included."""
    return log.groupBy("topic", "partition").agg(
        F.lit(group_id).alias("group_id"), (F.max("offset") + 1).alias("until_offset")
    ).select("group_id", "topic", "partition", "until_offset")


def partition_offset_audit(log: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, holes, rows stored twice and arrival span.

    Distinct offsets are counted in two exact steps (one row per offset, then
    per partition), so no task ever holds a partition's set of offsets.
    """
    per_offset = log.groupBy("topic", "partition", "offset").agg(
        F.count("*").alias("_rows"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    per_partition = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count("*").alias("distinct_offsets"),
        F.sum("_rows").alias("_rows"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    return per_partition.select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "distinct_offsets",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        (F.col("_rows") - F.col("distinct_offsets")).alias("repeated_rows"),
        F.unix_millis("_first").alias("first_arrival_ms"),
        F.unix_millis("_last").alias("last_arrival_ms"),
    )

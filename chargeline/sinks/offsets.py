"""Writing reached positions back into the saved-offset hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeline.functions.numbers import DIGITS_PATTERN


def saved_offsets_merge(offset_hash: DataFrame, ledger: DataFrame) -> DataFrame:
    """Upsert ledger positions into the hash: the larger of saved and reached wins; untouched rows stay as they are."""
    reached = ledger.select(
        "group_id",
        F.concat(F.col("topic"), F.lit("-"), F.col("partition").cast("string")).alias("field"),
        F.col("until_offset").alias("_reached"),
    ).groupBy("group_id", "field").agg(F.max("_reached").alias("_reached"))
    joined = offset_hash.select("group_id", "field", F.col("value").alias("_saved")).join(
        reached, ["group_id", "field"], "full_outer"
    )
    saved_number = F.when(F.col("_saved").rlike(DIGITS_PATTERN), F.col("_saved").try_cast("decimal(38,0)"))
    merged = F.when(
        saved_number.isNull(), F.col("_reached").cast("decimal(38,0)")
    ).otherwise(F.greatest(saved_number, F.col("_reached").cast("decimal(38,0)")))
    return joined.select(
        "group_id",
        "field",
        F.when(F.col("_reached").isNull(), F.col("_saved")).otherwise(merged.cast("string")).alias("value"),
    )


def write_offset_hash(merged: DataFrame, path: str) -> None:
    """Replace the saved-offset table at ``path`` with the merged positions (one small file)."""
    merged.coalesce(1).write.mode("overwrite").parquet(path)

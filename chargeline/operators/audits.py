"""Data-quality audits of the raw log: key coverage, service spellings and rejects per arrival day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeline.functions.stamps import utc_day_text
from chargeline.operators.decode import decode_log, is_recharge
from chargeline.runtime import materialize
from chargeline.sources.log import MESSAGE_FIELDS

COMPLETE_FIELD_COUNT = len(MESSAGE_FIELDS)


def _object_keys(log: DataFrame) -> DataFrame:
    """Distinct top-level keys of every message whose value is one JSON object (others dropped)."""
    objects = decode_log(log, keep=["value"]).where("is_object")
    return objects.select(F.array_distinct(F.json_object_keys("value")).alias("keys"))


def field_count_audit(log: DataFrame, complete: int = COMPLETE_FIELD_COUNT) -> DataFrame:
    """How many object messages carry how many distinct top-level keys, and whether that is complete."""
    counted = _object_keys(log).select(F.size("keys").alias("field_count"))
    return counted.groupBy("field_count").agg(F.count("*").alias("messages")).select(
        "field_count", (F.col("field_count") >= complete).alias("is_complete"), "messages"
    )


def json_key_inventory(log: DataFrame) -> DataFrame:
    """Each top-level key name with the object messages that hold it, their share, and whether it is expected."""
    # One pass: every object row adds its distinct keys plus one NULL entry, so the
    # NULL group counts the object rows themselves.
    keyed = _object_keys(log).select(F.explode(F.concat("keys", F.array(F.lit(None).cast("string")))).alias("key_name"))
    counted = materialize(keyed.groupBy("key_name").agg(F.count("*").alias("messages")))
    per_key = counted.where(F.col("key_name").isNotNull())
    objects = counted.where(F.col("key_name").isNull()).agg(F.max("messages")).scalar()
    return per_key.select(
        "key_name",
        "messages",
        (F.col("messages") / objects).alias("share"),
        F.col("key_name").isin(*MESSAGE_FIELDS).alias("expected"),
    )


def service_mix(decoded: DataFrame) -> DataFrame:
    """Object messages per exact service text, with whether the job counts it as a recharge."""
    return (
        decoded.where("is_object")
        .groupBy("service_name")
        .agg(F.count("*").alias("messages"))
        .select("service_name", "messages", F.coalesce(is_recharge(F.col("service_name")), F.lit(False)).alias("is_recharge"))
    )


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """Rejected messages per UTC arrival day and reason; ``rejects`` must carry the envelope ``timestamp``."""
    return rejects.groupBy(
        utc_day_text(F.unix_millis("timestamp")).alias("arrival_day"), "reject_reason"
    ).agg(F.count("*").alias("rows"))

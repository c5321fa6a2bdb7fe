"""Weekly retention of recharged phones.

A phone's active weeks are bits of one number, so its whole history is a row or two
however often it is recharged.  Phones with the same first week and the same bits are then
counted together before their weeks are listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargeline.functions.stamps import day_date

# Weeks that one number holds.
SPAN_WEEKS = 60
# 1970-01-01 was a Thursday: weeks are counted from the Monday before.
MONDAY_SHIFT = 3


def week_number(day: Column) -> Column:
    """Weeks, Monday to Sunday, since the one of 1970-01-01."""
    return F.floor((F.unix_date(day_date(day)) + MONDAY_SHIFT) / 7)


def monday_text(week: Column) -> Column:
    """``yyyyMMdd`` of a numbered week's Monday."""
    return F.date_format(F.date_from_unix_date((week * 7 - MONDAY_SHIFT).cast("int")), "yyyyMMdd")


def phone_weeks(facts: DataFrame) -> DataFrame:
    """``phone, span, weeks``: bit i of ``weeks`` tells a success in week ``span * SPAN_WEEKS + i``."""
    week = week_number(F.col("day"))
    recharged = facts.where((F.col("success") == 1) & F.col("phone").isNotNull()).select(
        "phone", F.floor(week / SPAN_WEEKS).alias("span"), F.pmod(week, F.lit(SPAN_WEEKS)).cast("int").alias("_bit")
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_bit"))
    return recharged.groupBy("phone", "span").agg(F.bit_or(bit).alias("weeks"))


def phone_retention(facts: DataFrame) -> DataFrame:
    """Of the phones first recharged in a week, how many are recharged in that and each later week."""
    active = lambda span, weeks: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(SPAN_WEEKS - 1)), lambda i: F.getbit(weeks, i) == 1),
        lambda i: span * SPAN_WEEKS + i,
    )
    histories = phone_weeks(facts).groupBy("phone").agg(F.array_sort(F.collect_list(F.struct("span", "weeks"))).alias("spans"))
    alike = histories.groupBy("spans").agg(F.count("*").alias("_phones"))
    listed = alike.select(
        F.flatten(F.transform("spans", lambda s: active(s["span"], s["weeks"]))).alias("_weeks"), "_phones"
    )
    counted = (
        listed.select(F.array_min("_weeks").alias("_cohort"), F.explode("_weeks").alias("_week"), "_phones")
        .groupBy("_cohort", "_week")
        .agg(F.sum("_phones").alias("phones"))
    )
    # The cohort's own week comes first and holds all its phones.
    size = F.first("phones").over(Window.partitionBy("_cohort").orderBy("_week"))
    return counted.withColumn("cohort_size", size).select(
        monday_text(F.col("_cohort")).alias("cohort_week"),
        (F.col("_week") - F.col("_cohort")).cast("int").alias("weeks_later"),
        "phones",
        "cohort_size",
        (F.col("phones") / F.col("cohort_size")).alias("share"),
    )

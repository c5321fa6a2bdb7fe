"""Compact time stamps.

Messages carry zoneless 17-digit stamps ``yyyyMMddHHmmssSSS`` that are read as
UTC.  Spark's strict parser cannot read that pattern with adjacent fraction
digits, so a dot and an explicit ``Z`` offset are inserted first; the offset
also makes the result independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_LENGTH = 17
MILLIS_PER_MINUTE = 60_000
MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 86_400_000


def stamp_timestamp(text: Column) -> Column:
    """The instant of the first 17 characters of ``text``, or NULL when they are no real date-time."""
    return F.try_to_timestamp(
        F.concat(F.substring(text, 1, 14), F.lit("."), F.substring(text, 15, 3), F.lit("Z")),
        F.lit("yyyyMMddHHmmss.SSSX"),
    )


def leading_stamp_millis(text: Column) -> Column:
    """Epoch milliseconds of a text that starts with 17 digits forming a real UTC date-time, else NULL."""
    return F.when(text.rlike("^[0-9]{17}"), F.unix_millis(stamp_timestamp(text)))


def exact_stamp_millis(text: Column) -> Column:
    """Epoch milliseconds of a text that is exactly 17 digits forming a real UTC date-time, else NULL."""
    return F.when(text.rlike(r"^[0-9]{17}\z"), F.unix_millis(stamp_timestamp(text)))


def minute_text_millis(day: Column, hour: Column, minute: Column) -> Column:
    """Epoch milliseconds of the UTC minute written as ``yyyyMMdd``, ``HH`` and ``mm`` text."""
    return F.unix_millis(
        F.try_to_timestamp(F.concat(day, hour, minute, F.lit("Z")), F.lit("yyyyMMddHHmmX"))
    )


def utc_day_text(millis: Column) -> Column:
    """``yyyyMMdd`` of the UTC day holding an epoch-millisecond instant, whatever the session zone."""
    return F.date_format(F.date_from_unix_date(F.floor(millis / MILLIS_PER_DAY).cast("int")), "yyyyMMdd")


def utc_hour_text(millis: Column) -> Column:
    """``HH`` of the UTC hour holding an epoch-millisecond instant."""
    return F.lpad((F.pmod(millis, F.lit(MILLIS_PER_DAY)) / MILLIS_PER_HOUR).cast("int").cast("string"), 2, "0")


def utc_minute_text(millis: Column) -> Column:
    """``mm`` of the UTC minute holding an epoch-millisecond instant."""
    return F.lpad(
        (F.pmod(millis, F.lit(MILLIS_PER_HOUR)) / MILLIS_PER_MINUTE).cast("int").cast("string"), 2, "0"
    )


def day_date(day: Column) -> Column:
    """The date of ``yyyyMMdd`` text, NULL for text that is no real date.

    Never raises: Catalyst may evaluate it on rows that a later filter would drop.
    """
    return F.to_date(F.try_to_timestamp(day, F.lit("yyyyMMdd")))

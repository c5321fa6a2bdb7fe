"""Amounts and integers carried as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEE_TYPE = "decimal(18,2)"
MONEY_TYPE = "decimal(20,2)"
# An optional minus, digits, and an optional fraction of at least one digit.
FEE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def parse_fee(text: Column) -> Column:
    """The fee as DECIMAL(18,2), rounded half up; NULL when the text is no plain number or overflows."""
    return F.when(text.rlike(FEE_PATTERN), text.try_cast(FEE_TYPE))


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """An integer written as optional minus and digits, cast without failing; NULL otherwise."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))


def parse_digits(text: Column, sql_type: str = "bigint") -> Column:
    """A non-negative integer written only with digits; NULL otherwise or on overflow."""
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast(sql_type))


def whole_money(total: Column) -> Column:
    """A decimal sum truncated toward zero to a whole number (BIGINT)."""
    return total.cast("bigint")


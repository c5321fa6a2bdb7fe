"""Extracts for outside analysts, with phone numbers replaced by tokens.

A token is the HMAC-SHA256 of the phone text under a secret of the caller.  Phone numbers are
few enough to try them all, so a plain hash would not hide them; without the secret nobody
can compute a known number's token.  The secret travels inside the tasks' code only: as
part of a column expression it would show up in query plans and event logs.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEPT = ("channel_code", "gateway_id", "success", "fee", "latency_ms")


def tokenizer(secret: bytes) -> Callable[[Column], Column]:
    """A function from a text column to its tokens; absent and empty texts have none."""
    if not secret:
        raise ValueError("an empty secret protects nothing")

    def token(text: str | None) -> str | None:
        return hmac.digest(secret, text.encode(), "sha256").hex() if text else None

    @F.pandas_udf("string")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(token, na_action="ignore")

    return tokens


def pseudonymous_extract(facts: DataFrame, secret: bytes) -> DataFrame:
    """One row per fact without anything that names a person or an order.

    ``facts`` carry ``phone``, ``pay_phone``, ``channel_code`` and ``gateway_id``.
    """
    token = tokenizer(secret)
    return facts.select(
        "topic",
        "partition",
        "offset",
        token(F.col("phone")).alias("phone_token"),
        token(F.col("pay_phone")).alias("payer_token"),
        "day",
        "hour",
        "province_code",
        *KEPT,
    )

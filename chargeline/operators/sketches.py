"""Heavy hitters with bounded memory.

Each task summarises its rows with a Misra-Gries summary of ``k`` counters
(vectorised with pandas over Arrow batches, merged with the mergeable-summary
rule: add, subtract the (k+1)-th largest count, drop non-positive).  Any phone
with more than 1/(k+1) of a task's rows survives in that task's summary, and a
phone with share ``s`` of all rows has share at least ``s`` in some task, so
the union of summaries holds every heavy phone.  The candidates, whose number
is checked, are then counted exactly in one more pass.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeline.operators.phones import with_phone
from chargeline.runtime import broadcast_if_small, materialize

SUMMARY_COUNTERS = 199


def misra_gries_summaries(values: DataFrame, column: str, counters: int = SUMMARY_COUNTERS) -> DataFrame:
    """One Misra-Gries summary per task over ``column``: at most ``counters`` ``(value, weight)`` rows each."""

    def summarise(batches):
        counts = pd.Series(dtype="int64")
        for batch in batches:
            seen = batch[column].value_counts()
            counts = counts.add(seen, fill_value=0)
            if len(counts) > counters:
                floor = counts.nlargest(counters + 1).iloc[-1]
                counts = counts[counts > floor] - floor
        yield pd.DataFrame({column: counts.index.astype(object), "weight": counts.values.astype("int64")})

    return values.select(column).mapInPandas(summarise, f"{column} string, weight long")


def approx_heavy_phones(facts: DataFrame, min_share: float = 0.01, counters: int = SUMMARY_COUNTERS) -> DataFrame:
    """Phones holding at least ``min_share`` of all facts with a phone, with their fact counts.

    Summaries must keep every phone above ``min_share`` of a task's rows, which
    holds while ``1 / (counters + 1) < min_share``.
    """
    if 1.0 / (counters + 1) >= min_share:
        raise ValueError("too few counters for the requested share")
    phoned = materialize(with_phone(facts).select("phone"))
    candidates = misra_gries_summaries(phoned, "phone", counters).select("phone").distinct()
    exact = phoned.join(broadcast_if_small(candidates), "phone", "left_semi").groupBy("phone").agg(
        F.count("*").alias("orders_est")
    )
    total = phoned.agg(F.count("*")).scalar()
    return exact.where(F.col("orders_est") >= F.lit(min_share) * total).select("phone", "orders_est")

"""From raw log messages to typed recharge facts.

The JSON text of every message is parsed exactly once: ``explode(array(from_json(...)))``
turns the parsed struct into a generated column, so Catalyst cannot copy the
parse into both a pushed-down filter and the projection above it.  Everything
else is built-in column expressions inside whole-stage code generation.

Classification of a message, first matching rule wins:

1. ``malformed_json``: NULL, blank, unparseable, or not one JSON object.
2. ``missing_service``: no ``serviceName``.
3. Messages of other services are set aside (kind ``other``), not rejected.
4. ``missing_result``: no ``bussinessRst``.
5. ``bad_request_id``: ``requestId`` does not start with a real 17-digit UTC stamp.
6. ``bad_notify_time``: a success whose ``receiveNotifyTime`` is not exactly such a stamp.
7. ``bad_fee``: a success whose ``chargefee`` is no plain number or overflows DECIMAL(18,2).

Everything else is a fact.  Duplicates are kept: a re-sent notification counts again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.functions.numbers import FEE_TYPE, parse_fee
from chargeline.functions.stamps import exact_stamp_millis, leading_stamp_millis
from chargeline.sources.log import EXTRA_FIELDS, JOB_FIELDS, message_schema

RECHARGE_SERVICE = "reChargeNotifyReq"
SUCCESS_CODE = "0000"
# Marks the element put behind each message while parsing.
END_FIELD = "_end"
ENVELOPE_KEYS = ("topic", "partition", "offset")

FACT_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "request_id",
    "request_ms",
    "day",
    "hour",
    "minute",
    "province_code",
    "success",
    "fee",
    "latency_ms",
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("request_ms", T.LongType()),
        T.StructField("day", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("minute", T.StringType()),
        T.StructField("province_code", T.StringType()),
        T.StructField("success", T.IntegerType()),
        T.StructField("fee", T.DecimalType(18, 2)),
        T.StructField("latency_ms", T.LongType()),
    ]
)


def _quoted_numbers(value: Column, fields: list[str]) -> Column:
    """The message with quotes around bare numbers in ``fields``, so that their text is kept as written."""
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    pattern = rf'("(?:{"|".join(fields)})"[ \t\r\n]*:[ \t\r\n]*)({number})(?=[ \t\r\n]*[,}}])'
    # Most messages hold text fields only.  Without their '":"' no quote is followed by a colon,
    # which is far cheaper to see than that the pattern above matches nowhere.
    # Usually no colon is left at all, and to look for one costs less still than any pattern.
    others = F.replace(value, F.lit('":"'), F.lit(""))
    unquoted = F.contains(others, F.lit(":")) & others.rlike(r'"[ \t\r\n]*:')
    return F.when(unquoted, F.regexp_replace(value, pattern, '$1"$2"')).otherwise(value)


def decode_log(log: DataFrame, extra: Iterable[str] = (), keep: Iterable[str] = ENVELOPE_KEYS) -> DataFrame:
    """Parse each message once and expose the six job fields as text.

    ``is_object`` tells whether the value is one JSON object.  A string field keeps
    its exact text, a bare number its JSON text, and an absent or null field is
    NULL; for a repeated key the last value counts.  ``extra`` names further
    fields by column name (``phone``, ``pay_phone``, ``channel_code``,
    ``gateway_id``); ``keep`` lists the envelope columns carried along.
    """
    extra = list(extra)
    wire_to_col = dict(JOB_FIELDS)
    for wire, name in EXTRA_FIELDS.items():
        if name in extra:
            wire_to_col[wire] = name
    # Read as the first of two array elements: text after the object, or a second
    # object, then breaks the array or shifts the marker that must come second.
    parsed = F.from_json(
        F.concat(F.lit("["), _quoted_numbers(F.col("value"), list(wire_to_col)), F.lit(f',{{"{END_FIELD}":"1"}}]')),
        T.ArrayType(message_schema([*wire_to_col, END_FIELD])),
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    exploded = log.select(*keep, F.explode(F.array(parsed)).alias("_pair")).select(
        *keep, "_pair", F.get("_pair", F.lit(0)).alias("_msg")
    )
    end = F.get("_pair", F.lit(1))[END_FIELD]
    is_object = F.coalesce((F.size("_pair") == 2) & F.col("_msg").isNotNull() & (end == "1"), F.lit(False))
    fields = [
        F.when(F.col("_is_object"), F.col(f"_msg.{wire}")).alias(name) for wire, name in wire_to_col.items()
    ]
    return (
        exploded.withColumn("_is_object", is_object)
        .select(*keep, F.col("_is_object").alias("is_object"), *fields)
    )


def is_recharge(service_name: Column) -> Column:
    """True for the recharge notification service, ignoring case but not blanks; NULL for NULL."""
    return F.lower(service_name) == RECHARGE_SERVICE.lower()


def classify(decoded: DataFrame) -> DataFrame:
    """Add the derived measures, ``reject_reason`` and ``kind`` (fact, reject or other) to decoded rows."""
    success = F.col("result_code") == SUCCESS_CODE
    measures = F.struct(
        leading_stamp_millis(F.col("request_id")).alias("request_ms"),
        exact_stamp_millis(F.col("notify_time")).alias("notify_ms"),
        parse_fee(F.col("charge_fee")).alias("fee_value"),
        F.coalesce(success, F.lit(False)).alias("is_success"),
    )
    # As for the JSON parse, a generated column keeps later filters from being
    # pushed below the stamp and fee parsing, which would then run twice.
    with_measures = decoded.select("*", F.explode(F.array(measures)).alias("_m")).select(
        *decoded.columns, "_m.request_ms", "_m.notify_ms", "_m.fee_value", "_m.is_success"
    )
    reason = (
        F.when(~F.col("is_object"), F.lit("malformed_json"))
        .when(F.col("service_name").isNull(), F.lit("missing_service"))
        .when(~is_recharge(F.col("service_name")), F.lit(None).cast("string"))
        .when(F.col("result_code").isNull(), F.lit("missing_result"))
        .when(F.col("request_ms").isNull(), F.lit("bad_request_id"))
        .when(F.col("is_success") & F.col("notify_ms").isNull(), F.lit("bad_notify_time"))
        .when(F.col("is_success") & F.col("fee_value").isNull(), F.lit("bad_fee"))
    )
    return with_measures.withColumn("reject_reason", reason).withColumn(
        "kind",
        F.when(F.col("reject_reason").isNotNull(), F.lit("reject"))
        .when(is_recharge(F.col("service_name")), F.lit("fact"))
        .otherwise(F.lit("other")),
    )


def filter_service(decoded: DataFrame) -> DataFrame:
    """Only recharge notifications; rows without an object or a service are dropped."""
    return decoded.where(F.col("is_object") & is_recharge(F.col("service_name"))).drop("is_object")


def rejected_records(classified: DataFrame) -> DataFrame:
    """Messages that cannot become facts, each with the first reason that applies and its value as given."""
    return classified.where(F.col("kind") == "reject").select(*ENVELOPE_KEYS, "reject_reason", "value")


def recharge_facts(classified: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One typed fact per accepted recharge notification (see ``FACT_COLUMNS``).

    ``day``, ``hour`` and ``minute`` are cut from the request id text, so an order
    crossing midnight stays on its request day.  A failure carries fee 0 and
    latency 0 whatever its fee or end stamp say.  ``keep`` carries further
    columns of the classified rows along (for example ``timestamp`` or ``phone``).
    """
    return classified.where(F.col("kind") == "fact").select(*fact_columns(), *keep)


def fact_columns() -> list[Column]:
    """The columns of a fact (``FACT_COLUMNS``), computed from a classified row."""
    success = F.col("is_success")
    zero_fee = F.lit(0).cast(FEE_TYPE)
    return [
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("request_id"),
        F.col("request_ms"),
        F.substring("request_id", 1, 8).alias("day"),
        F.substring("request_id", 9, 2).alias("hour"),
        F.substring("request_id", 11, 2).alias("minute"),
        F.col("province_code"),
        success.cast("int").alias("success"),
        F.when(success, F.col("fee_value")).otherwise(zero_fee).alias("fee"),
        F.when(success, F.col("notify_ms") - F.col("request_ms")).otherwise(F.lit(0).cast("bigint")).alias("latency_ms"),
    ]


def facts_from_log(log: DataFrame, extra: Iterable[str] = (), keep: Iterable[str] = ()) -> DataFrame:
    """Shortcut: decode, classify and keep the facts of an envelope DataFrame."""
    keep = list(keep)
    envelope = list(ENVELOPE_KEYS) + [c for c in ("timestamp", "value") if c in keep]
    decoded = decode_log(log, extra=extra, keep=envelope)
    return recharge_facts(classify(decoded), keep=keep)


def outcome_measures(facts: DataFrame) -> DataFrame:
    """Each fact's success flag, fee counted only on success and latency counted only on success."""
    return facts.select("topic", "partition", "offset", "request_id", "success", "fee", "latency_ms")


def time_buckets(facts: DataFrame) -> DataFrame:
    """Day, hour and minute text cut from each fact's request id."""
    return facts.select("request_id", "day", "hour", "minute")


def request_latency(decoded: DataFrame) -> DataFrame:
    """Processing time of every recharge notification with two valid stamps, success or not."""
    recharges = filter_service(decoded)
    timed = recharges.select(
        "topic",
        "partition",
        "offset",
        "request_id",
        leading_stamp_millis(F.col("request_id")).alias("request_ms"),
        exact_stamp_millis(F.col("notify_time")).alias("notify_ms"),
    )
    return timed.where(F.col("request_ms").isNotNull() & F.col("notify_ms").isNotNull()).withColumn(
        "elapsed_ms", F.col("notify_ms") - F.col("request_ms")
    )


def record_trace(classified: DataFrame) -> DataFrame:
    """Result code, gated fee, province code, request id and end stamp of each fact, for operators."""
    facts = recharge_facts(classified, keep=["result_code", "notify_time"])
    return facts.select(
        "result_code",
        "fee",
        "province_code",
        "request_id",
        F.col("notify_time"),
    )

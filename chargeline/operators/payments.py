"""Reports per order: payments without a recharge, and the settlement of sales channels.

An order is told by its order id, across message kinds and however often a message was
sent again.  Everything about it is one mergeable aggregate, reduced before the shuffle;
no message is joined to another.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeline.functions.numbers import FEE_TYPE, MONEY_TYPE, parse_fee
from chargeline.operators.decode import SUCCESS_CODE, is_recharge

PAYMENT_SERVICE = "payNotifyReq"
# Decides which of several messages came first.
ARRIVAL_ORDER = ("timestamp", "topic", "partition", "offset")


def is_payment(service_name: Column) -> Column:
    """True for the payment notification service, ignoring case but not blanks; NULL for NULL."""
    return F.lower(service_name) == PAYMENT_SERVICE.lower()


def order_events(decoded: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Messages that matter to an order, with ``paid``, ``recharge`` and ``fulfils`` flags.

    ``decoded`` needs ``order_id``, ``phone`` and the arrival columns besides the job's fields;
    ``keep`` carries further columns along.
    """
    success = F.coalesce(F.col("result_code") == SUCCESS_CODE, F.lit(False))
    recharge = F.coalesce(is_recharge(F.col("service_name")), F.lit(False))
    payment = F.coalesce(is_payment(F.col("service_name")), F.lit(False))
    events = decoded.where(F.col("order_id") != "").select(
        *ARRIVAL_ORDER,
        "order_id",
        "phone",
        "charge_fee",
        (payment & success).alias("paid"),
        recharge.alias("recharge"),
        (recharge & success).alias("fulfils"),
        *keep,
    )
    return events.where(F.col("paid") | F.col("recharge"))


def unfulfilled_payments(events: DataFrame) -> DataFrame:
    """Paid orders that no successful recharge message names, with their first payment.

    ``recharge_failed`` tells orders whose recharge was tried from those never recharged.
    """
    first = F.min(F.when(F.col("paid"), F.struct(*ARRIVAL_ORDER, "phone", "charge_fee")))
    orders = events.groupBy("order_id").agg(
        first.alias("_first"), F.max("fulfils").alias("_fulfilled"), F.max("recharge").alias("recharge_failed")
    )
    return orders.where(F.col("_first").isNotNull() & ~F.col("_fulfilled")).select(
        "order_id",
        F.col("_first.phone").alias("phone"),
        parse_fee(F.col("_first.charge_fee")).alias("amount"),
        F.unix_millis("_first.timestamp").alias("arrival_ms"),
        "recharge_failed",
    )


def settled_orders(facts: DataFrame) -> DataFrame:
    """One row per successful order: ``order_id, topic, partition, offset, day, channel_code, charged, due``.

    The first fact to arrive stands for its order; facts without an order id stand for
    themselves.  ``due`` is NULL where the amount due cannot be read.
    """
    named = F.when(F.col("order_id") != "", F.col("order_id"))
    unnamed = F.when(named.isNull(), F.struct("topic", "partition", "offset"))
    first = F.min(F.struct(*ARRIVAL_ORDER, "day", "channel_code", "fee", "due_fee"))
    orders = (
        facts.where(F.col("success") == 1)
        .groupBy(named.alias("order_id"), unnamed.alias("_message"))
        .agg(first.alias("_first"))
    )
    return orders.select(
        "order_id",
        *[F.col(f"_first.{c}").alias(c) for c in ("topic", "partition", "offset", "day", "channel_code")],
        F.col("_first.fee").alias("charged"),
        parse_fee(F.col("_first.due_fee")).alias("due"),
    )


def channel_settlement(orders: DataFrame) -> DataFrame:
    """Per day and sales channel: orders, those without a readable amount due, and the money of the others."""
    settled = F.col("due").isNotNull()
    money = lambda c: F.sum(F.when(settled, F.col(c)).otherwise(F.lit(0).cast(FEE_TYPE))).cast(MONEY_TYPE)
    sums = orders.groupBy("day", "channel_code").agg(
        F.count("*").alias("orders"),
        F.count_if(~settled).alias("unsettled"),
        money("charged").alias("charged"),
        money("due").alias("due"),
    )
    return sums.withColumn("difference", (F.col("charged") - F.col("due")).cast(MONEY_TYPE))

"""Alerts for payments that see no successful recharge in time.

Each payment is joined, as a left outer join of streams, with the messages of its order that
rule out an alert: a successful recharge up to the deadline, or an earlier payment, whose own
deadline counts.  The join follows the log's own clock, the latest arrival time of any
message, so a quiet or delayed stream raises no false alerts.  Once the clock has passed
a payment's deadline, a payment without such a message leaves the join as an alert.  Spark
keeps the waiting payments and the messages seen across batches and restarts.

Batches must follow arrival order, as a Kafka topic's do; how the log is cut into batches
does not matter.  The orders of all alerts stay in the state, so that repeated messages
raise no second one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeline.functions.numbers import parse_fee
from chargeline.operators import decode as dec
from chargeline.operators.payments import ARRIVAL_ORDER, order_events

DEADLINE_MS = 600_000


def overdue_payments(log_stream: DataFrame, deadline_ms: int = DEADLINE_MS) -> DataFrame:
    """A stream of alerts: ``order_id, phone, amount, paid_ms``."""
    # Times count in whole milliseconds.  The clock is read before messages of other kinds are dropped.
    timed = log_stream.withColumn("clock", F.date_trunc("millisecond", "timestamp")).withWatermark("clock", "0 seconds")
    decoded = dec.decode_log(timed, extra=["order_id", "phone"], keep=[*ARRIVAL_ORDER, "clock"])
    events = order_events(decoded, keep=["clock"]).withColumn("place", F.struct(*ARRIVAL_ORDER))
    payments = events.where("paid").select("order_id", "phone", "charge_fee", "clock", "place").alias("payment")
    others = events.where(F.col("paid") | F.col("fulfils")).select("order_id", "clock", "place", "paid", "fulfils").alias("other")
    settles = F.col("other.fulfils") | (F.col("other.paid") & (F.col("other.place") < F.col("payment.place")))
    in_time = F.col("other.clock") <= F.col("payment.clock") + F.expr(f"INTERVAL {deadline_ms / 1000:.3f} SECONDS")
    joined = payments.join(others, (F.col("payment.order_id") == F.col("other.order_id")) & in_time & settles, "left_outer")
    alerts = joined.where(F.col("other.order_id").isNull()).select(
        "payment.order_id",
        "payment.phone",
        parse_fee(F.col("payment.charge_fee")).alias("amount"),
        F.unix_millis("payment.clock").alias("paid_ms"),
    )
    # Only copies of one message are left to an order.
    return alerts.dropDuplicates(["order_id"])

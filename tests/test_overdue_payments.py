"""Overdue payment alerts against a plain loop, with restarts and deadlines met to the millisecond."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from chargeline.operators import decode as dec
from chargeline.operators.payments import ARRIVAL_ORDER, order_events
from chargeline.runtime import run_folder
from chargeline.sources.log import ENVELOPE_SCHEMA
from chargeline.sources.tables import TableFolder
from chargeline.streaming import jobs
from chargeline.streaming.overdue import DEADLINE_MS, overdue_payments
from tests.conftest import folder


def plain_alerts(log):
    end = log.agg(F.max(F.unix_millis("timestamp"))).first()[0]
    events = order_events(dec.decode_log(log, extra=["order_id", "phone"], keep=ARRIVAL_ORDER))
    paid, fulfilled = {}, {}
    for r in events.withColumn("ms", F.unix_millis("timestamp")).collect():
        if r.paid:
            place = (r.timestamp, r.topic, r.partition, r.offset)
            paid[r.order_id] = min(paid.get(r.order_id, (place, r.phone, r.ms)), (place, r.phone, r.ms), key=lambda p: p[0])
        if r.fulfils:
            fulfilled[r.order_id] = min(fulfilled.get(r.order_id, r.ms), r.ms)
    return sorted(
        (order, phone or "", ms)
        for order, (_, phone, ms) in paid.items()
        if ms + DEADLINE_MS < end and fulfilled.get(order, end + DEADLINE_MS) > ms + DEADLINE_MS
    )


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_alerts_of_the_whole_log(spark, name):
    found = jobs.overdue_payment_alerts(spark, folder(name)).collect()
    expected = plain_alerts(TableFolder(spark, folder(name)).topup_log())
    assert len(expected) > 20
    assert sorted((r.order_id, r.phone or "", r.paid_ms) for r in found) == expected


def test_orders_are_matched_by_a_join_without_python(spark):
    log = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(run_folder(spark, "overdue-plan"))
    plan = overdue_payments(log)._jdf.queryExecution().analyzed().toString()
    assert "Join LeftOuter" in plan
    assert "TransformWithState" not in plan

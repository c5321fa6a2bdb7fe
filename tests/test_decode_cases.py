"""Decoding and classification of hand-made messages, clean and dirty.

Every message below is made up for the test; phone numbers and addresses are left out.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from chargeline.operators import decode as dec
from chargeline.operators import metrics
from chargeline.sources.log import ENVELOPE_SCHEMA

ARRIVAL = datetime(2017, 4, 15, tzinfo=timezone.utc)
SUFFIX = "000000000000001"


def message(service="reChargeNotifyReq", result="0000", fee="1000", province="280", stamp=None, notify=None, **more):
    fields = {"serviceName": service, "bussinessRst": result, "chargefee": fee, "provinceCode": province,
              "requestId": None if stamp is None else stamp + SUFFIX, "receiveNotifyTime": notify, **more}
    return json.dumps({k: v for k, v in fields.items() if v is not ...}, ensure_ascii=False)


GOOD = [
    ("C1", message(stamp="20170412030013393", notify="20170412030031554")),
    ("C2", message(service="RECHARGENOTIFYREQ", fee="3000", province="200", stamp="20170412030059999", notify="20170412030100499")),
    ("C3", message(result="0001", fee="5000", stamp="20170412030100000", notify="20170412030105000")),
    ("C4", message(service="payNotifyReq", stamp="20170412030013393", notify="20170412030031554")),
    ("C5", message(fee="2000", province="100", stamp="20170412235959000", notify="20170413000001000")),
    ("C6", message(fee="10.5", province="100", stamp="20170413000000000", notify="20170413000000250")),
    ("C7", message(fee="10.5", province="100", stamp="20170413000030000", notify="20170413000029900")),
    ("C8", message(stamp="20170412030013393", notify="20170412030031554")),
    ("C9", message(result="9999", fee=..., province="200", stamp="20170413101500000", notify="20170413101501000")),
]

DIRTY = [
    ("D1", message(fee="100", province="999", stamp="20170414010000000", notify="20170414010001000"), None),
    ("D2", message(result="0001", fee="100", province="100", stamp="20170414010000000", notify="null"), None),
    ("D3", message(fee="100", province="100", stamp="20170414010000000", notify="null"), "bad_notify_time"),
    ("D4", message(service=..., fee="100", stamp="20170414010000000", notify="20170414010001000"), "missing_service"),
    ("D5", message(result=..., fee="100", stamp="20170414010000000", notify="20170414010001000"), "missing_result"),
    ("D6", message(fee="100", notify="20170414010001000", requestId="20170414"), "bad_request_id"),
    ("D7", message(fee="100", stamp="20171314010000000", notify="20170414010001000"), "bad_request_id"),
    ("D8", message(fee="abc", stamp="20170414010000000", notify="20170414010001000"), "bad_fee"),
    ("D9", message(fee="100", stamp="20170414010000000", notify="2017041401000139"), "bad_notify_time"),
    ("D10", None, "malformed_json"),
    ("D11", "   ", "malformed_json"),
    ("D12", '{"serviceName":"reChargeNotifyReq"', "malformed_json"),
    ("D13", "[1]", "malformed_json"),
    ("D14", "42", "malformed_json"),
    ("D15", message(fee="1,000", stamp="20170414010000000", notify="20170414010001000"), "bad_fee"),
    ("D16", message(fee="99999999999999999", stamp="20170414010000000", notify="20170414010001000"), "bad_fee"),
    ("D17", message(service=" reChargeNotifyReq", stamp="20170414010000000", notify="20170414010001000"), None),
    ("D18", message(stamp="20170229010000000", notify="20170414010001000"), "bad_request_id"),
]


def frame(spark, values):
    rows = [(None, v, "recharge-log", 0, i, ARRIVAL, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_clean_cases_give_the_worked_totals(spark):
    facts = dec.facts_from_log(frame(spark, [v for _, v in GOOD]))
    totals = {r.day: tuple(r)[1:] for r in metrics.daily_totals(facts).collect()}
    assert totals == {"20170412": (5, 4, 7000, 38822), "20170413": (3, 2, 21, 150)}
    minutes = sorted(tuple(r) for r in metrics.minute_orders(facts).collect())
    assert minutes == [
        ("20170412", "03", "00", 3), ("20170412", "03", "01", 1), ("20170412", "23", "59", 1),
        ("20170413", "00", "00", 2), ("20170413", "10", "15", 1),
    ]


def test_failures_carry_no_fee_or_latency(spark):
    facts = dec.facts_from_log(frame(spark, [GOOD[2][1], GOOD[8][1]])).collect()
    assert [(f.success, f.fee, f.latency_ms) for f in facts] == [(0, Decimal("0.00"), 0)] * 2


@pytest.mark.parametrize("case,value,reason", DIRTY, ids=[c for c, _, _ in DIRTY])
def test_dirty_cases(spark, case, value, reason):
    classified = dec.classify(dec.decode_log(frame(spark, [value]), keep=("topic", "partition", "offset", "value")))
    row = classified.collect()[0]
    if reason is None:
        assert row.reject_reason is None
    else:
        assert row.reject_reason == reason


def test_bare_numbers_and_repeated_keys(spark):
    # Made-up message with a numeric fee and a repeated key whose last value counts.
    value = ('{"serviceName":"x","serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":5000,'
             '"requestId":"20170414010000000' + SUFFIX + '","receiveNotifyTime":"20170414010001000","extInfo":{"a":1}}')
    row = dec.decode_log(frame(spark, [value])).collect()[0]
    assert row.is_object and row.service_name == "reChargeNotifyReq" and row.charge_fee == "5000"
    fact = dec.facts_from_log(frame(spark, [value])).collect()[0]
    assert fact.fee == Decimal("5000.00") and fact.latency_ms == 1000


def test_fee_rounds_half_up(spark):
    values = [message(fee=f, stamp="20170414010000000", notify="20170414010001000") for f in ("10.005", "-10.005", "7")]
    fees = sorted(r.fee for r in dec.facts_from_log(frame(spark, values)).collect())
    assert fees == [Decimal("-10.01"), Decimal("7.00"), Decimal("10.01")]


def test_escaped_unicode_is_decoded(spark):
    # Made-up message whose service name and status text use JSON escapes.
    value = ('{"serviceName":"\\u0072eChargeNotifyReq","bussinessRst":"0000","chargefee":"100",'
             '"provinceCode":"\\u0032\\u0038\\u0030","requestId":"20170414010000000' + SUFFIX + '",'
             '"receiveNotifyTime":"20170414010001000","retMsg":"\\u5904\\u7406\\u6210\\u529f"}')
    row = dec.decode_log(frame(spark, [value])).collect()[0]
    assert row.service_name == "reChargeNotifyReq" and row.province_code == "280"
    assert dec.facts_from_log(frame(spark, [value])).count() == 1


def test_an_empty_code_never_finds_a_region(spark):
    from chargeline.operators.provinces import province_lookup
    from chargeline.sources.provinces import province_dim

    # Made-up region lines: one starts with a blank, which yields an empty code.
    lines = spark.createDataFrame([(1, " 100 北原"), (2, "200 南川")], "line_no int, line string")
    values = [message(province=p, stamp="20170414010000000", notify="20170414010001000") for p in ("", "200", " 100")]
    looked_up = province_lookup(dec.facts_from_log(frame(spark, values)), province_dim(lines)).collect()
    assert sorted((r.province_code, r.province) for r in looked_up) == [("", None), (" 100", None), ("200", "南川")]


FACT_TEXT = message(fee="100", stamp="20170414010000000", notify="20170414010001000")


@pytest.mark.parametrize(
    "value,reason",
    [
        (FACT_TEXT + "xyz", "malformed_json"),
        (FACT_TEXT + FACT_TEXT, "malformed_json"),
        (FACT_TEXT + "," + FACT_TEXT, "malformed_json"),
        (FACT_TEXT.replace('"', "'"), "malformed_json"),
        (FACT_TEXT.replace('"100"', "NaN"), "malformed_json"),
        (FACT_TEXT.replace('"100"', "01"), "malformed_json"),
        (FACT_TEXT.replace('"100"', "1E2"), "bad_fee"),
        (FACT_TEXT.replace('"100"', '"100\\n"'), "bad_fee"),
        (FACT_TEXT.replace('"20170414010001000"', '"20170414010001000\\n"'), "bad_notify_time"),
        (" " + FACT_TEXT + "\n", None),
    ],
)
def test_only_one_whole_object_with_exact_fields_is_a_fact(spark, value, reason):
    # Deliberately broken variants of a made-up message.
    row = dec.classify(dec.decode_log(frame(spark, [value]))).collect()[0]
    assert row.reject_reason == reason


def test_bare_numbers_keep_their_text(spark):
    row = dec.decode_log(frame(spark, [FACT_TEXT.replace('"100"', "10.50")])).collect()[0]
    assert row.charge_fee == "10.50"

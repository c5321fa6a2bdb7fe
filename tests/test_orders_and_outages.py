"""Reports per order, gateway outages, retention and address peaks against plain loops over made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from chargeline.operators import addresses, outages, payments, retention
from tests.conftest import assert_same_rows

MINUTE = 60_000


# --- payments and settlement: invented orders ---------------------------------------------


def made_up_messages(seed=5):
    """Messages of 300 invented orders: several payments, failed and late recharges, copies, odd amounts."""
    draw = random.Random(seed)
    rows = []
    for i in range(1500):
        service = draw.choice(["payNotifyReq", "PAYNOTIFYREQ", "payNotifyReq ", "reChargeNotifyReq", "queryBalanceReq", None])
        rows.append(
            (
                draw.randrange(50) * 1000 + 7,
                draw.choice(["a", "b"]),
                draw.randrange(3),
                i,
                service,
                draw.choice(["0000", "0000", "0001", "", None]),
                draw.choice(["5000", "49.955", "10.5", "abc", "", None]),
                draw.choice([*map(str, range(300)), "", None]),
                draw.choice(["p1", "p2", "", None]),
            )
        )
    return rows + draw.sample(rows, 200)


def messages_frame(spark, rows):
    schema = "ms long, topic string, partition int, offset long, service_name string, result_code string, charge_fee string, order_id string, phone string"
    return spark.createDataFrame(rows, schema).selectExpr("*", "timestamp_millis(ms) AS timestamp")


def amount(text):
    try:
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except Exception:
        return None


def test_unfulfilled_payments(spark):
    rows, paid, fulfilled, tried = made_up_messages(), {}, set(), set()
    for row in rows:
        ms, topic, partition, offset, service, code, fee, order, phone = row
        if not order or service is None:
            continue
        if service.lower() == "paynotifyreq" and code == "0000":
            paid[order] = min(paid.get(order, row), row, key=lambda r: r[:4])
        if service.lower() == "rechargenotifyreq":
            tried.add(order)
            if code == "0000":
                fulfilled.add(order)
    expected = [(o, r[8], amount(r[6]), r[0], o in tried) for o, r in paid.items() if o not in fulfilled]
    assert len(expected) > 50 and len({r[4] for r in expected}) == 2
    found = payments.unfulfilled_payments(payments.order_events(messages_frame(spark, rows)))
    assert_same_rows(found.collect(), expected)


def test_channel_settlement(spark):
    draw = random.Random(6)
    rows = []
    for i in range(800):
        order = draw.choice([*map(str, range(250)), "", None])
        due = draw.choice(["100", "99.995", "1,000", None])
        channel = draw.choice(["c1", "c1", "c2", "free", "", None])
        rows.append(
            (draw.randrange(40), "t", i % 3, i, draw.choice(["20250101", "20250102"]), channel, draw.randrange(2), Decimal(draw.randrange(100)), order, "abc" if channel == "free" else due)
        )
    rows += draw.sample(rows, 100)
    orders = {}
    for row in rows:
        if row[6] == 1:
            key = row[8] or row[1:4]
            orders[key] = min(orders.get(key, row), row, key=lambda r: r[:4])
    sums = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for row in orders.values():
        total, due = sums[row[4], row[5]], amount(row[9])
        total[0] += 1
        if due is None:
            total[1] += 1
        else:
            total[2] += row[7]
            total[3] += due
    schema = "ms long, topic string, partition int, offset long, day string, channel_code string, success int, fee decimal(18,2), order_id string, due_fee string"
    facts = spark.createDataFrame(rows, schema).selectExpr("*", "timestamp_millis(ms) AS timestamp")
    found = payments.channel_settlement(payments.settled_orders(facts)).collect()
    assert_same_rows(found, [(*key, *total, total[2] - total[3]) for key, total in sums.items()])
    assert any(r.orders == r.unsettled and r.difference == 0 for r in found)


# --- gateway outages --------------------------------------------------------------------------


def plain_streaks(rows, least):
    gateways = defaultdict(lambda: defaultdict(list))
    for gateway, ms, request, phone, success in rows:
        if gateway is not None:
            gateways[gateway][ms].append((request, phone, success))
    result = []
    for gateway, moments in gateways.items():
        run = []
        for ms in [*sorted(moments), None]:
            if ms is not None and not any(success for *_, success in moments[ms]):
                run.append(ms)
                continue
            found = [r for at in run for r in moments[at]]
            requests, phones = {r[0] for r in found}, {r[1] for r in found} - {None}
            if len(requests) >= least:
                result.append((gateway, run[0], run[-1], len(requests), len(phones), ms))
            run = []
    return result


@pytest.mark.parametrize("bucket_ms", [1, 7 * MINUTE, 600 * MINUTE])
def test_streaks_cross_buckets_and_days(spark, bucket_ms):
    draw, rows, at = random.Random(7), [], 1_762_000_000_000
    for i in range(2500):
        at += draw.choice([0, 0, 1, MINUTE, 90 * MINUTE])
        gateway = draw.choice(["busy", "busy", f"g{draw.randrange(12)}", None])
        outage = (at // (900 * MINUTE)) % 2 == 0
        rows.append((gateway, at, f"r{draw.randrange(1500)}", draw.choice(["p1", "p2", "p3", None]), int(not outage and draw.random() < 0.4)))
    rows += draw.sample(rows, 300)
    draw.shuffle(rows)
    facts = spark.createDataFrame(rows, "gateway_id string, request_ms long, request_id string, phone string, success int")
    expected = plain_streaks(rows, 3)
    assert any(r[2] - r[1] > 1440 * MINUTE for r in expected) and any(r[5] is None for r in expected)
    assert_same_rows(outages.gateway_failure_streaks(facts, bucket_ms=bucket_ms).collect(), expected)


# --- retention ----------------------------------------------------------------------------------


def test_phone_retention(spark):
    draw, rows = random.Random(8), []
    for _ in range(3000):
        day = date(2023, 12, 25) + timedelta(days=int(draw.random() ** 2 * 900))
        rows.append((draw.choice(["hot", None, *[f"p{i}" for i in range(200)]]), day.strftime("%Y%m%d"), draw.randrange(2)))
    weeks = defaultdict(set)
    for phone, day, success in rows:
        if phone is not None and success:
            found = date(int(day[:4]), int(day[4:6]), int(day[6:]))
            weeks[phone].add(found - timedelta(days=found.weekday()))
    sizes, active = defaultdict(int), defaultdict(int)
    for found in weeks.values():
        sizes[min(found)] += 1
        for week in found:
            active[min(found), week] += 1
    expected = [
        (first.strftime("%Y%m%d"), (week - first).days // 7, n, sizes[first], n / sizes[first])
        for (first, week), n in active.items()
    ]
    facts = spark.createDataFrame(rows, "phone string, day string, success int")
    assert max(r[1] for r in expected) > 2 * retention.SPAN_WEEKS - 10
    assert_same_rows(retention.phone_retention(facts).collect(), expected)


# --- address peaks --------------------------------------------------------------------------------


@pytest.mark.parametrize("window", [10, 600_000])
def test_address_peaks(spark, window):
    draw, rows, at = random.Random(9), [], -3 * window
    for i in range(1500):
        at += draw.choice([0, 1, window // 9, window // 5, window - 1, window]) if draw.random() < 0.5 else 0
        rows.append((draw.choice(["hot", "hot", f"ip{draw.randrange(20)}", "", None]), draw.choice([*map(str, range(40)), "", None]), at, f"r{i // 2}"))
    rows += draw.sample(rows, 200)
    by_address = defaultdict(list)
    for address, phone, ms, request in rows:
        if address and phone:
            by_address[address].append((ms, phone, request))
    expected = []
    for address, found in by_address.items():
        inside = lambda start: [r for r in found if start <= r[0] < start + window]
        start = min({r[0] for r in found}, key=lambda t: (-len({r[1] for r in inside(t)}), t))
        expected.append((address, start, len({r[1] for r in inside(start)}), len({r[2] for r in inside(start)})))
    facts = spark.createDataFrame(rows, "client_ip string, phone string, request_ms long, request_id string")
    assert_same_rows(addresses.client_ip_peaks(facts, window).collect(), expected)

"""Per-phone time logic against brute force, on made-up facts with a hot phone and edge gaps."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from chargeline import jobs
from chargeline.operators import graph, phones
from chargeline.operators import reference_sql as ref
from tests.conftest import assert_same_rows, duckdb_rows, folder

GAP = 1_800_000
RETRY = 600_000


def made_up_facts(seed: int = 3):
    """Invented facts: a hot phone with bursts, exact-gap neighbours, equal times and bucket edges."""
    rng = random.Random(seed)
    rows = []
    base = 1_762_000_000_000
    t = base
    for _ in range(600):  # hot phone, steady bursts
        t += rng.choice([1, 500, 60_000, GAP, GAP + 1, RETRY, RETRY + 1])
        rows.append(("hot", t, rng.randint(0, 1)))
    for p in range(30):
        t = base + rng.randint(0, 10**8)
        for _ in range(rng.randint(1, 12)):
            t += rng.choice([0, 1, GAP - 1, GAP, GAP + 1, RETRY, RETRY + 1, 10**7])
            rows.append((f"p{p}", t, rng.randint(0, 1)))
    rows.append(("edge", 2 * GAP - 1, 0))
    rows.append(("edge", 2 * GAP, 1))  # next bucket, 1 ms later
    rows.append(("edge", 3 * GAP, 1))  # exactly one gap after
    return rows


def facts_frame(spark, rows):
    return spark.createDataFrame(
        [(ph, ms, str(ms // 86_400_000), ok, Decimal(ok * 10)) for ph, ms, ok in rows],
        "phone string, request_ms long, day string, success int, fee decimal(18,2)",
    )


def brute_sessions(rows):
    out = {}
    by_phone = {}
    for ph, ms, ok in rows:
        by_phone.setdefault(ph, []).append((ms, ok))
    for ph, items in by_phone.items():
        items.sort()
        start = prev = None
        for ms, ok in items:
            if prev is None or ms - prev > GAP:
                start = ms
            key = (ph, start)
            end, n, s, m = out.get(key, (ms, 0, 0, 0))
            out[key] = (max(end, ms), n + 1, s + ok, m + ok * 10)
            prev = ms
    return [(ph, st, e, n, s, float(m)) for (ph, st), (e, n, s, m) in out.items()]


def brute_retries(rows):
    per_day = {}
    for ph, ms, ok in rows:
        if ok == 0:
            retried = any(p == ph and o == 1 and ms < t <= ms + RETRY for p, t, o in rows)
            f, r = per_day.get(str(ms // 86_400_000), (0, 0))
            per_day[str(ms // 86_400_000)] = (f + 1, r + int(retried))
    return [(d, f, r, r / f) for d, (f, r) in per_day.items()]


def test_sessions_match_brute_force(spark):
    rows = made_up_facts()
    actual = phones.recharge_sessions(facts_frame(spark, rows)).collect()
    assert_same_rows(actual, brute_sessions(rows))


def test_retries_match_brute_force(spark):
    rows = made_up_facts(5)
    actual = phones.retry_after_failure(facts_frame(spark, rows)).collect()
    assert_same_rows(actual, brute_retries(rows))


def union_find_groups(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return [(n, min(g), len(g)) for g in groups.values() for n in g if len(g) >= 2]


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    # Made-up links: a long chain, a star around a hub, and random pairs.
    edges = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    edges += [("hub", f"s{i:03d}") for i in range(50)]
    edges += [(f"r{rng.randint(0, 60):03d}", f"r{rng.randint(0, 60):03d}") for _ in range(50)]
    df = spark.createDataFrame(edges, "u string, v string")
    got = graph.connected_components(df).collect()
    expected = {(n, g) for n, g, _ in union_find_groups([(a, b) for a, b in edges if a != b])}
    assert {(r.node, r.component) for r in got} == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payer_groups_match_union_find(spark, scale):
    tables = folder(scale)
    links = duckdb_rows(
        tables,
        ref._with_facts(
            "SELECT phone, pay_phone FROM facts WHERE phone IS NOT NULL AND pay_phone IS NOT NULL "
            "AND pay_phone <> '' AND pay_phone <> phone"
        ),
    )
    actual = jobs.payer_phone_groups(spark, tables).collect()
    assert_same_rows(actual, union_find_groups(links))


def test_previous_times_match_brute_force(spark):
    rows = made_up_facts(7)
    got = {(r.phone, r.request_ms): r.previous_ms for r in phones.previous_request_times(facts_frame(spark, rows)).collect()}
    expected = {}
    by_phone = {}
    for ph, ms, _ in rows:
        by_phone.setdefault(ph, set()).add(ms)
    for ph, times in by_phone.items():
        previous = None
        for ms in sorted(times):
            expected[(ph, ms)] = previous
            previous = ms
    assert got == expected

"""Conversation trie against a plain rebuild with Python dictionaries.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from chargeline.llm import conversation_trie as trie

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def expected_nodes(rows, others=()):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((r, t) for _, _, r, t in sorted(found)) for c, found in turns.items()}
    paths |= {c: () for c in others if c not in paths and c is not None}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves, saved = int(not children[node]), (len(members[node]) - 1) * n_words
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    result = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if paths[c] == node)
        result.add(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                len(children[node]),
                *below(node),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return result


def random_turns(conversations, longest, seed):
    draw = random.Random(seed)
    rows = []
    for c in range(conversations):
        for turn in range(draw.randrange(longest + 1)):
            rows.append((c * 3001 - 500, turn, draw.choice(["user", None]), draw.choice(["hi", "hi there", "", None])))
    return rows


@pytest.mark.parametrize("shard_rows", [5, 1 << 19])
def test_equals_a_plain_trie(spark, shard_rows):
    rows = random_turns(150, 7, seed=1) + [(7, None, "user", "late one"), (7, None, "user", "hi"), (7, 2, "a", "b")]
    rows += [(8, 1, "user", "same"), (8, 1, "user", "same"), (None, 0, "user", "nobody's")]
    others = [(8,), (99,), (-10_000,), (None,)]
    found = trie.build_trie(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(others, "conv_id BIGINT"), shard_rows
    )
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected_nodes(rows, [c for (c,) in others])


def test_one_long_conversation_over_many_shards(spark):
    rows = [(1, t, "user", f"turn {t}") for t in range(60)] + [(2, t, "user", f"turn {t}") for t in range(25)]
    rows += [(3, t, "user", f"turn {t}" if t < 40 else "else") for t in range(45)]
    found = trie.build_trie(spark.createDataFrame(rows, SCHEMA).coalesce(1), shard_rows=7)
    assert {tuple(r) for r in found.collect()} == expected_nodes(rows)


def test_no_rows_and_extra_columns(spark):
    columns = "hi STRING, depth STRING, words INT, " + SCHEMA
    assert trie.build_trie(spark.createDataFrame([], columns)).count() == 0
    rows = [("x", "y", 1, 5, 0, "user", "a b"), ("x", "y", 1, 6, 0, "user", "a b")]
    found = trie.build_trie(spark.createDataFrame(rows, columns))
    assert {tuple(r) for r in found.collect()} == expected_nodes([r[3:] for r in rows])


def test_slots_are_dense_and_separate_digests():
    draw = np.random.default_rng(3)
    hi, lo = draw.integers(-50, 50, 20_000), draw.integers(0, 40, 20_000)
    slots, size = trie.assign_slots(hi, lo)
    pairs = {}
    for pair, slot in zip(zip(hi.tolist(), lo.tolist()), slots.tolist()):
        assert pairs.setdefault(pair, slot) == slot
    assert sorted(pairs.values()) == list(range(size))

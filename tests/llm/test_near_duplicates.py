"""Near-duplicate components against all pairs compared directly."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from chargeline.llm import near_duplicates
from tests.llm.helpers import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, size):
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def components(rows, size):
    sets = [shingles(t, size) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows))


def made_up_rows(seed):
    """Unrelated texts, chains of small edits, a large group of near copies and a passage many texts share."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["the"] * 60 + ["of"] * 60
    text = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    rows = [text(draw.randint(1, 150)) for _ in range(60)]
    passage = text(60)
    rows += [text(30) + passage + text(30) for _ in range(25)]
    chain = text(100)
    for _ in range(12):
        chain = list(chain)
        chain[draw.randrange(100)] = draw.choice(vocabulary)
        rows.append(chain)
    base = text(80)
    for _ in range(50):
        copy = list(base)
        for _ in range(draw.randint(0, 8)):
            copy[draw.randrange(80)] = draw.choice(vocabulary)
        rows.append(copy)
    short = [["a"], ["A"], ["a", "b"], ["a", "b", "c"], []]
    ids = draw.sample(range(10_000), len(rows) + len(short))
    return list(zip(ids, [" ".join(r) for r in rows + short]))


@pytest.mark.parametrize("size,seed", [(2, 1), (5, 2)])
def test_components_match_all_pairs(spark, size, seed):
    rows = made_up_rows(seed) + [(20_000, None), (20_001, " \t"), (20_002, "É é"), (20_003, "é É")]
    found = near_duplicates.group_near_duplicates(documents(spark, rows), shingle_words=size)
    assert sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect())) == components(rows, size)


def test_short_texts_with_one_more_word_are_linked(spark):
    draw = random.Random(4)
    texts = [[f"w{draw.randrange(10**6)}" for _ in range(6)] for _ in range(200)]
    rows = [(2 * i + k, " ".join(t[: 5 + k])) for i, t in enumerate(texts) for k in (0, 1)]
    found = near_duplicates.group_near_duplicates(documents(spark, rows), shingle_words=2)
    assert sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect())) == components(rows, 2)


def test_one_text_stays_per_group(spark):
    rows = made_up_rows(3)
    kept = near_duplicates.drop_near_duplicates(documents(spark, rows))
    groups = Counter(c for _, _, c in components(rows, 5))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_repeated_and_null_ids(spark):
    text = " ".join(f"word{i}" for i in range(40))
    docs = documents(spark, [(1, text), (1, text), (None, text), (2, "other text of five words"), (None, None), (3, "")])
    kept = near_duplicates.drop_near_duplicates(docs).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1, text), (2, "other text of five words"), (None, None), (3, "")], key=repr)


def test_columns_of_the_caller_stay_as_they_are(spark):
    docs = documents(spark, [(1, "one text"), (2, "one text")]).selectExpr("*", "'mine' AS text_key", "'too' AS part")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert [(r.doc_id, r.text_key, r.part) for r in kept.collect()] == [(1, "mine", "too")]


def test_empty_table(spark):
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).count() == 0

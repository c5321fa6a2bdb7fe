"""Exact deduplication against a plain grouping, and the bucket directory."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from chargeline.llm import exact_duplicates
from chargeline.llm.jobs import table
from tests.llm.helpers import documents, odd_folder

ROWS = [
    (3, "a  b"), (1, "a b"), (2, "a\tb"), (4, "a b "), (5, None), (6, ""), (7, "\n"), (8, " "),
    (9, "é x"), (10, "é x"), (11, "long " * 40_000), (12, "long " * 40_000), (1, "a b"), (None, "lone"), (None, "a b"),
]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        free = True
        for i in ids:
            kept = i == keep and free
            free = free and not kept
            out.append((i, keep, len(ids), kept, sha))
    return sorted(out, key=repr)


def test_marks_match_plain_grouping(spark):
    assert sorted(map(tuple, exact_duplicates.mark_copies(documents(spark, ROWS)).collect()), key=repr) == expected(ROWS)


def test_tables_with_nulls_and_repeats(spark):
    docs = table(spark, odd_folder(), "documents")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, exact_duplicates.mark_copies(docs).collect()), key=repr) == expected(rows)


def test_one_row_stays_per_text_with_its_own_columns(spark):
    kept = exact_duplicates.drop_copies(documents(spark, ROWS))
    rows = kept.collect()
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted((r.doc_id for r in rows), key=repr) == sorted([1, 4, 5, 7, 9, 10, 11, None], key=repr)
    assert {r.doc_id: r.text for r in rows}[1] == "a b"


def test_small_buckets_split_and_change_nothing(spark):
    docs = documents(spark, [(i, f"text {i % 50}") for i in range(200)])
    whole = exact_duplicates.mark_copies(docs)
    split = exact_duplicates.mark_copies(docs, capacity=3)
    assert sorted(whole.collect()) == sorted(split.collect())


def test_directory_splits_only_overfull_ranges():
    cells = exact_duplicates._directory({0: 5, 1: 5, 4095: 1}, capacity=5)
    assert cells[0] == 0 and cells[1] == 1 and cells[4095] == 2048
    assert len(set(cells)) == 13


def test_empty_table(spark):
    empty = documents(spark, [])
    assert exact_duplicates.mark_copies(empty).count() == 0
    assert exact_duplicates.drop_copies(empty).count() == 0

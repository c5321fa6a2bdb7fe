"""Stages that change or drop documents return every column of their caller, whatever its name."""

from __future__ import annotations

import pytest

from chargeline.llm import exact_duplicates, near_duplicates, quality_rules, secrets

NAMES = (
    "n_words kept furniture_lines _host host _words text_hash text_sha256 keep_id _hash _sha _size secrets document "
    "text_key _stay_id _key a.b"
).split()
STAGES = {
    "quality rules": quality_rules.clean,
    "exact copies": exact_duplicates.drop_copies,
    "near copies": near_duplicates.drop_near_duplicates,
    "masking": secrets.redact,
}


@pytest.mark.parametrize("stage", STAGES)
def test_clashing_names_come_back_unchanged(spark, stage):
    text = "A short text of more than ten words, made up for this very test of columns."
    schema = ", ".join(["doc_id LONG", "text STRING", "source STRING", *[f"`{name}` STRING" for name in NAMES]])
    docs = spark.createDataFrame([(7, text, "host", *NAMES)], schema)
    found = STAGES[stage](docs)
    assert found.columns == docs.columns
    assert [tuple(r) for r in found.collect()] == [(7, text, "host", *NAMES)]


@pytest.mark.parametrize("stage", ["exact copies", "masking"])
def test_no_other_columns(spark, stage):
    docs = spark.createDataFrame([(7, "one"), (8, "one"), (9, None)], "doc_id LONG, text STRING")
    rows = STAGES[stage](docs).collect()
    assert sorted(map(tuple, rows))[0] == (7, "one") and len(rows) == (2 if stage == "exact copies" else 3)

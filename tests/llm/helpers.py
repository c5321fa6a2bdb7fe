"""Rows for corpus tests.  All texts, ids and credentials in these tests are made up."""

from __future__ import annotations

import os

DOC_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def documents(spark, rows):
    """A documents table from (doc_id, text) or (doc_id, text, source) rows."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "host", None if r[1] is None else len(r[1])) for r in rows]
    return spark.createDataFrame(full, DOC_SCHEMA)


def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def odd_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")

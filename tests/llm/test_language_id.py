"""Language identification: accuracy on held-out texts, and odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargeline.llm import language_id

SYLLABLES = {
    "aa": ["ka", "to", "mi", "ren", "sho", "ta"],
    "bb": ["sch", "ung", "ein", "ver", "keit", "ta"],
    "cc": ["eau", "ou", "è", "que", "tion", "ta"],
}
SCHEMA = "doc_id BIGINT, text STRING, language STRING"


def sentence(draw, language):
    return " ".join("".join(draw.choices(SYLLABLES[language], k=3)) for _ in range(draw.randrange(3, 60)))


@pytest.fixture(scope="module")
def trained(spark):
    draw = random.Random(2)
    rows = [(i, sentence(draw, language), language) for i, language in enumerate(draw.choices(list(SYLLABLES), k=600))]
    copied = sentence(draw, "aa")
    rows += [(1000 + i, copied, "aa") for i in range(300)] + [(2000, None, "bb"), (2001, "text", None), (None, "x", "bb")]
    return language_id.fit(spark.createDataFrame(rows, SCHEMA), texts_per_language=100)


def test_held_out_texts(spark, trained):
    assert trained.languages == tuple(SYLLABLES)
    draw = random.Random(3)
    rows = [(i, sentence(draw, language), language) for i, language in enumerate(draw.choices(list(SYLLABLES), k=300))]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("language", "truth")
    found = language_id.identify(docs, trained).collect()
    right = [r.language == r.truth for r in found]
    assert np.mean(right) > 0.98
    assert abs(np.mean([r.score for r in found]) - np.mean(right)) < 0.1


def test_odd_texts(spark, trained):
    texts = [None, "", "12 :-) ́", "é", "queeautionou " * 100_000, "queeautionou"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").withColumn("score", F.lit("own"))
    found = [(r.language, r.score) for r in language_id.identify(docs, trained).orderBy("doc_id").collect()]
    assert found[:3] == [("und", 0.0)] * 3
    assert found[3][0] in SYLLABLES and found[4][0] == found[5][0] == "cc"
    assert all(0 <= score <= 1 for _, score in found)


def test_neighbours_do_not_matter(trained):
    alone, *_ = language_id.gram_buckets(["abc"])
    joined, starts, ends = language_id.gram_buckets(["x", "", "abc", "zz"])
    for one, many in zip(alone, joined, strict=True):
        assert one[:3].tolist() == many[starts[2] : ends[2]].tolist()


def test_nothing_to_learn(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = language_id.fit(empty)
    assert model is None
    docs = spark.createDataFrame([(1, "some text")], "doc_id BIGINT, text STRING")
    assert language_id.identify(docs, model).first().language == "und"
    one = language_id.fit(spark.createDataFrame([(1, "a text", "aa")], SCHEMA))
    assert language_id.identify(docs, one).first().language == "aa"
    assert language_id.identify(docs.limit(0), one).count() == 0

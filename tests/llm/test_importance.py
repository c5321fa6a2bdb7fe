"""Importance resampling against a plain computation over lists.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from hashlib import sha256

from chargeline.llm import importance
from tests.llm.helpers import documents


def plain_features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return found, found + [" ".join(pair) for pair in zip(found, found[1:])]


def expected_rows(docs, target, percent, least_words):
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10_000
    raw, wanted = [0] * 10_000, [0] * 10_000
    for counts, texts in ((raw, [t for _, t in docs]), (wanted, target)):
        for text in texts:
            for feature in plain_features(text)[1]:
                counts[bucket(feature)] += 1
    s_all, t_all = sum(raw), sum(wanted)
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((raw[b] + 1) * (t_all + 10_000))))
    rows, eligible = {}, []
    for doc_id, text in docs:
        found, features = plain_features(text)
        weight = math.floor(sum(gain(bucket(f)) for f in features) / len(features)) if features else 0
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [doc_id, len(features), weight, score, None]
        if len(found) >= least_words:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[: percent * len(eligible) // 100], 1):
        rows[doc_id][4] = rank
    return sorted(map(tuple, rows.values()))


def test_equals_a_plain_computation(spark):
    draw = random.Random(4)
    vocabulary = ["Alpha", "beta", "GAMMA", "été", "ÉTÉ", "x1", "1", "a'b", "ſ", " ", "漢字", "-", "K"]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randrange(40))) for _ in range(400)]
    docs = list(enumerate([None, "", "\x00\x7f !", *texts, texts[0], texts[0]]))
    target = ["alpha beta gamma x1", None, "", texts[5]]
    found = importance.resample(
        documents(spark, docs).withColumnRenamed("lang", "score"),
        spark.createDataFrame([(t,) for t in target], "text STRING"),
        percent=25,
        least_words=20,
    )
    rows = found.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, rows)) == expected_rows(docs, target, 25, 20)


def test_ties_go_to_the_smaller_id(spark):
    weighed = spark.range(200).selectExpr("id AS doc_id", "30L AS n_words", "0L AS n_features", "0L AS weight")
    tied = weighed.union(weighed).coalesce(3)
    rows = importance.draw(tied, percent=50).collect()
    drawn = sorted((r["rank"], -r["score"], r["doc_id"]) for r in rows if r["rank"])
    assert [r[0] for r in drawn] == list(range(1, 201))
    assert drawn == sorted(drawn, key=lambda r: r[1:])


def test_no_rows(spark):
    empty = documents(spark, [])
    assert importance.resample(empty, empty, 25).count() == 0
    assert importance.resample(documents(spark, [(1, "one text")]), empty, 100).count() == 1

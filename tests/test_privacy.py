"""The extract for analysts: tokens depend on the secret alone, and nothing else names a person."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chargeline import jobs
from chargeline.operators import privacy
from tests.conftest import folder


def test_tokens(spark):
    # Invented phone numbers and secrets.
    phones = spark.createDataFrame([("10000000001",), ("10000000002",), (" 10000000001",), ("",), (None,)], "phone string")
    tokens = lambda secret: [r[0] for r in phones.coalesce(1).select(privacy.tokenizer(secret)(F.col("phone"))).collect()]
    first, again, other = tokens(b"one"), tokens(b"one"), tokens(b"two")
    assert first == again and first[3:] == [None, None]
    assert len({*first[:3], *other[:3]}) == 6
    with pytest.raises(ValueError):
        privacy.tokenizer(b"")


def test_extract_keeps_all_facts_and_no_phone(spark):
    facts = jobs._facts(spark, folder("odd"), extra=["phone", "pay_phone"], keep=["phone", "pay_phone"])
    extract = jobs.pseudonymous_extract(spark, folder("odd"), secret=b"made up")
    assert "made up" not in extract._jdf.queryExecution().toString()
    keys = ["topic", "partition", "offset"]
    joined = facts.distinct().join(extract.distinct(), keys).select("phone", "phone_token", "pay_phone", "payer_token")
    phone_of = {}
    for phone, token, payer, payer_token in joined.collect():
        for text, name in ((phone, token), (payer, payer_token)):
            assert (name is None) == (not text)
            assert phone_of.setdefault(name, text) == text or name is None
    assert len(set(phone_of.values()) - {None, ""}) == len(set(phone_of) - {None})
    assert extract.count() == facts.count()
    assert set(extract.columns) & {"phone", "pay_phone", "request_id", "request_ms", "minute"} == set()

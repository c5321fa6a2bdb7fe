"""Importance resampling: draw documents whose n-grams look like those of a target corpus.

Texts are read as UTF-8 bytes.  One 256-byte table lower-cases A to Z and blanks every
ASCII character that is neither letter nor digit; splitting at blanks yields the words.
The features of a text are its runs of one or more neighbouring words, joined by a blank,
repeats included.  Each is hashed by CRC-32: the checksum of a run seeds that of the run
with one more word, so no run is ever put together.  Checksums fall into a fixed number of
buckets.

Every task reduces its texts to one counter of buckets; Spark adds the counters up.  The
gain of a bucket is the logarithm of its smoothed share in the target over that in the raw
corpus, in thousandths, and a document's weight is the mean gain of its features.  Drawing
the highest weights after adding Gumbel noise is sampling without replacement with
probabilities proportional to the exponential of the weights.

Edge cases: a text that is NULL or has no word has no features and weight 0; equal scores
are drawn by the smaller id; an empty table gives an empty result; other columns of the
documents are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from math import floor, log
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.llm.texts import add_arrow_columns, text_slices
from chargeline.runtime import materialize

BUCKETS = 10_000
LONGEST_RUN = 2
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def features(text: bytes, longest: int = LONGEST_RUN) -> tuple[int, Iterator[int]]:
    """The number of words of a text, and the checksums of its runs of 1 to ``longest`` words."""
    words = text.translate(WORD_BYTES).split()
    runs = [list(map(crc32, words))]
    following = [b" " + word for word in words]
    for n in range(1, longest):
        runs.append(list(map(crc32, following[n:], runs[-1])))
    return len(words), chain.from_iterable(runs)


def count_buckets(docs: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> list[int]:
    """How many features of all texts fall into each bucket."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for part in text_slices(batch, "text"):
                for text in part.column("text").cast(pa.binary()).to_pylist():
                    counts.update([run % buckets for run in features(text or b"", longest)[1]])
        yield pa.RecordBatch.from_pydict(
            {"bucket": pa.array(counts.keys(), pa.int32()), "n": pa.array(counts.values(), pa.int64())}
        )

    found = docs.select("text").mapInArrow(compute, "bucket INT, n BIGINT").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = dict(found.collect())  # one row per bucket at most
    return [counts.get(i, 0) for i in range(buckets)]


def bucket_gains(raw: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed shares, target over raw, floored."""
    more_raw, more_target = float(sum(raw) + len(raw)), float(sum(target) + len(target))
    return [floor(1000 * log((t + 1) * more_raw / ((s + 1) * more_target))) for s, t in zip(raw, target, strict=True)]


def weigh(docs: DataFrame, gains: list[int], longest: int = LONGEST_RUN) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, the floored mean gain of its features."""
    buckets = len(gains)

    def prepare():
        def measure(texts: pa.Array) -> list[pa.Array]:
            rows = []
            for text in texts.cast(pa.binary()).to_pylist():
                n_words, runs = features(text, longest)
                found = [gains[run % buckets] for run in runs]
                rows.append((n_words, len(found), sum(found) // max(len(found), 1)))
            return [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]

        return measure

    fields = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
    return add_arrow_columns(docs, "text", fields, prepare)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate fixed by the id and the seed, floored."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw(weighed: DataFrame, percent: int, least_words: int = 0, seed: int = 7) -> DataFrame:
    """``weighed`` with ``score``, weight plus noise, and ``rank`` for the drawn documents (else NULL).

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn,
    highest scores first.  Scores are whole numbers within a range fixed by the buckets and
    the noise (below 100,000 values), so counting documents per score gives each score its
    first rank, and only equal scores are ordered by id.
    """
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    eligible = F.col("n_words") >= least_words
    counts = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n")).collect()
    before, first_ranks = 0, []
    for score, n in sorted(counts, reverse=True):
        first_ranks.append((score, before))
        before += n
    wanted = percent * before // 100
    starts = scored.sparkSession.createDataFrame(
        [row for row in first_ranks if row[1] < wanted], "score BIGINT, _before BIGINT"
    )
    place = F.row_number().over(Window.partitionBy("score", eligible).orderBy("doc_id")) + F.col("_before")
    ranked = scored.join(F.broadcast(starts), "score", "left").withColumn("rank", F.when(eligible, place))
    return ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).drop("_before")


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 0, seed: int = 7) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw a share of them.

    Returns ``doc_id, n_words, n_features, weight, score, rank``.
    """
    texts = docs.select("doc_id", "text")
    gains = bucket_gains(count_buckets(texts), count_buckets(target.select("text")))
    return draw(materialize(weigh(texts, gains).drop("text")), percent, least_words, seed)

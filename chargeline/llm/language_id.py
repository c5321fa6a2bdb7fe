"""Language identification by sparse multinomial logistic regression on character n-grams.

A text is lower-cased and cut into all its runs of one to three characters, hashed into a
fixed number of buckets.  Features are TF-IDF values: the share of a bucket among the
text's n-grams, times the logarithm of how rare the bucket is among the training texts.

The regression is trained with the follow-the-regularised-leader rule, one text at a time,
under an elastic-net penalty.  The absolute part of the penalty leaves most weights at zero,
so the model that travels to the tasks is small.  Afterwards one temperature, fitted to
texts that the training did not see, makes the scores honest probabilities.

Training takes about ``TEXTS_PER_LANGUAGE`` different whole texts of each language, drawn by
hash; only their n-gram counts reach the driver.  Prediction reads every text in full and
needs no shuffle.

Edge cases: a text that is NULL or has no letter is ``und`` with score 0; texts without a
known language train nothing, and without any training text every prediction is ``und``;
an empty table gives an empty result; other columns pass through, except those named like
the new ones, which are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.llm.texts import add_arrow_columns, distinct_sample, text_slices

UNKNOWN = "und"
LONGEST_GRAM = 3
BUCKET_BITS = 16
TEXTS_PER_LANGUAGE = 1500
CALIBRATION_SHARE = 0.2
# Characters that mark the end of a text, so that no n-gram spans two texts.
END = "\0" * LONGEST_GRAM


@dataclass(frozen=True)
class Training:
    """Settings of the training: step size and its damping, elastic-net penalties, passes over the texts."""

    step: float = 1.0
    damping: float = 0.1
    absolute: float = 1e-3
    squared: float = 1e-3
    passes: int = 4


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the buckets with any weight, and their weights times IDF, by bucket and language."""

    languages: tuple[str, ...]
    buckets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def gram_buckets(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the n-grams at every character of the joined texts, by n, and where each text starts and ends."""
    lowered = [text.lower() for text in texts]
    lengths = np.array([len(text) for text in lowered])
    starts = np.cumsum(lengths + len(END)) - lengths - len(END)
    codes = np.frombuffer((END.join(lowered) + END).encode("utf-32-le"), np.uint32).astype(np.uint64)
    found, rolled = [], np.zeros(len(codes), np.uint64)
    for n in range(LONGEST_GRAM):
        following = np.concatenate([codes[n:], np.zeros(n, np.uint64)])
        rolled = (rolled + following + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        found.append((rolled >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return found, starts, starts + lengths


def gram_counts(texts: DataFrame) -> DataFrame:
    """``language, buckets, counts``: how often each bucket occurs in each whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found, starts, ends = gram_buckets(part.column("text").to_pylist())
                counted = [
                    np.unique(np.concatenate([grams[a:b] for grams in found]), return_counts=True)
                    for a, b in zip(starts, ends, strict=True)
                ]
                yield pa.RecordBatch.from_pydict(
                    {
                        "language": part.column("language"),
                        "buckets": pa.array([c[0] for c in counted], pa.list_(pa.int32())),
                        "counts": pa.array([c[1] for c in counted], pa.list_(pa.int32())),
                    }
                )

    columns = texts.select(F.col("language").cast("string").alias("language"), "text")
    return columns.mapInArrow(compute, "language STRING, buckets ARRAY<INT>, counts ARRAY<INT>")


def softmax(strengths: np.ndarray) -> np.ndarray:
    raised = np.exp(strengths - strengths.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def follow_the_leader(
    features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: int, how: Training, seed: int
) -> np.ndarray:
    """Weights by bucket and language.  Each feature row is (buckets, values); the last bucket is the bias."""
    size = (1 << BUCKET_BITS) + 1
    gradients, squares = np.zeros((size, languages)), np.zeros((size, languages))

    def weights(rows: np.ndarray | slice) -> np.ndarray:
        total = gradients[rows]
        shrunk = np.sign(total) * np.maximum(np.abs(total) - how.absolute, 0)
        return -shrunk / ((how.damping + np.sqrt(squares[rows])) / how.step + how.squared)

    draw = np.random.default_rng(seed)
    for _ in range(how.passes):
        for i in draw.permutation(len(features)):
            buckets, values = features[i]
            current = weights(buckets)
            error = softmax(values @ current)
            error[labels[i]] -= 1
            gradient = values[:, None] * error
            before = squares[buckets]
            after = before + gradient**2
            gradients[buckets] += gradient - (np.sqrt(after) - np.sqrt(before)) / how.step * current
            squares[buckets] = after
    return weights(slice(None))


def fit_temperature(strengths: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the strengths under which the labels are likeliest, between 1/20 and 20."""
    candidates = np.exp(np.linspace(-np.log(20), np.log(20), 241))
    chosen = [softmax(strengths / t)[np.arange(len(labels)), labels] for t in candidates]
    return float(candidates[np.argmin([-np.log(p + 1e-12).mean() for p in chosen])])


def fit(
    labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, how: Training = Training(), seed: int = 13
) -> LanguageModel | None:
    """Learn from ``labelled`` rows (``doc_id, text, language``); None if no row has both a text and a language."""
    sample = gram_counts(distinct_sample(labelled, texts_per_language, "language")).toArrow().to_pydict()
    languages = tuple(sorted(set(sample["language"])))
    if not languages:
        return None
    labels = np.array([languages.index(name) for name in sample["language"]])
    size = 1 << BUCKET_BITS
    texts_with = np.zeros(size + 1)
    for buckets in sample["buckets"]:
        texts_with[buckets] += 1
    rarity = np.log((1 + len(labels)) / (1 + texts_with)) + 1
    rarity[size] = 1
    features = []
    for buckets, counts in zip(sample["buckets"], sample["counts"], strict=True):
        places, n = np.array([*buckets, size]), np.array(counts, float)
        features.append((places, np.append(n / max(n.sum(), 1), 1) * rarity[places]))

    unseen = np.random.default_rng(seed).random(len(labels)) < CALIBRATION_SHARE
    seen = np.flatnonzero(~unseen) if not unseen.all() else np.arange(len(labels))
    weights = follow_the_leader([features[i] for i in seen], labels[seen], len(languages), how, seed)
    judged = np.flatnonzero(unseen) if unseen.any() else seen
    strengths = np.array([features[i][1] @ weights[features[i][0]] for i in judged])
    used = np.flatnonzero(np.any(weights[:size] != 0, axis=1))
    return LanguageModel(
        languages,
        used.astype(np.int32),
        (weights[used] * rarity[used, None]).astype(np.float32),
        weights[size],
        fit_temperature(strengths, labels[judged]),
    )


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``language`` and ``score``, the probability of that language."""
    if model is None:
        return docs.withColumn("language", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))

    def prepare():
        weights = np.zeros((1 << BUCKET_BITS, len(model.languages)), np.float32)
        weights[model.buckets] = model.weights

        def predict(texts: pa.Array) -> list[pa.Array]:
            texts = texts.to_pylist()
            found, starts, ends = gram_buckets(texts)
            strengths = np.empty((len(texts), len(model.languages)))
            for i, (a, b) in enumerate(zip(starts, ends, strict=True)):
                total = sum(weights[grams[a:b]].sum(axis=0, dtype=float) for grams in found)
                strengths[i] = total / max(LONGEST_GRAM * (b - a), 1) + model.bias
            shares = softmax(strengths / model.temperature)
            best = shares.argmax(axis=1)
            lettered = [any(map(str.isalpha, text)) for text in texts]
            names = [model.languages[k] if known else UNKNOWN for k, known in zip(best, lettered, strict=True)]
            return [pa.array(names, pa.string()), pa.array(np.where(lettered, shares.max(axis=1), 0.0))]

        return predict

    fields = [T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType())]
    return add_arrow_columns(docs, "text", fields, prepare)

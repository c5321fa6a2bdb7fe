"""Quality classifier: documents ranked by a Bradley-Terry model of preference pairs.

Each labelled good document is preferred to a few labelled bad ones.  The model gives
every document a strength, linear in its features, such that the probability that one
is preferred to another is the logistic function of the difference of their strengths.
It is fitted by minimising the logistic loss on feature differences.

A document is accepted when its strength exceeds a quantile of the strengths of the
labelled documents, the share of bad ones among them.  Scores are strengths mapped to
0..1 so that this threshold lands on ``ACCEPT``.

Features are shares of character classes and repetition measures of the whole text,
computed by built-in expressions; scoring needs no shuffle.  The model learns from every
labelled text, each counted once.  Their features are dealt into groups of about
``GROUP_ROWS``; pairs are formed within a group, and each step of the fit adds up the groups'
gradients, so that only sums reach the driver.

Edge cases: a NULL text is empty and scored like any other; documents labelled more
than once count only where all labels agree; with labels of one kind only, every
document scores one half.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeline.llm.texts import WHITE_SPACE, words
from chargeline.runtime import broadcast_if_small, materialize

GROUP_ROWS = 1000
# Each group holds about this many documents of either label, or all there are.
LEAST_OF_LABEL = 20
PAIRS_PER_DOCUMENT = 8
ACCEPT = 0.7
PENALTY = 1e-3


def features(text: Column) -> list[Column]:
    """Measures of one text, each about 0 to 1 in size."""
    text = F.coalesce(text, F.lit(""))
    chars = F.length(text)
    share = lambda characters: (chars - F.length(F.translate(text, characters, ""))) / (chars + 1)
    capitals = (chars - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))) / (chars + 1)

    def of_words(w: Column) -> Column:
        n = F.size(w)
        return F.array(
            (n - F.size(F.array_distinct(w))) / (n + 1),
            F.log1p(n.cast("double")) / 10,
            F.exp(-n / 10),
        )

    spread = F.get(F.transform(F.array(words(text)), of_words), F.lit(0))
    shares = [share("#*$%&"), share("|"), share("<>{}[]=/\\_"), share("!?"), share(".,"), share("0123456789"), share(WHITE_SPACE)]
    # Small amounts of junk matter as much as large ones, so shares also count by their root.
    return [spread, *shares, capitals, *(F.sqrt(s) for s in (*shares[:4], capitals))]


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_features``, an array of doubles."""
    spread, *rest = features(F.col(text))
    return docs.withColumn("_features", F.concat(spread, F.array(*rest)))


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the strength at which documents are accepted."""

    weights: tuple[float, ...]
    threshold: float

    def score(self, found: Column) -> Column:
        """The score of a feature array, 0 to 1; ``ACCEPT`` lies at the threshold."""
        strength = sum((F.get(found, F.lit(i)) * w for i, w in enumerate(self.weights)), F.lit(0.0))
        return 1 / (1 + F.exp(-(strength - self.threshold + float(np.log(ACCEPT / (1 - ACCEPT))))))


def labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``quality, _hash, _features`` of every labelled text, once for each label it has."""
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    labelled = with_features(texts.join(broadcast_if_small(agreed_labels(labels)), "doc_id"))
    hashed = labelled.select("quality", F.xxhash64("text").alias("_hash"), "_features")
    return hashed.groupBy("quality", "_hash").agg(F.min("_features").alias("_features"))


def comparison_groups(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Rows dealt by hash into groups with the features of their ``good`` and ``bad`` documents, one after another.

    Documents of a rare label join several groups, so that no group lacks either.
    """
    groups = -(-sum(counts.values()) // GROUP_ROWS)
    copies = {label: min(groups, -(-LEAST_OF_LABEL * groups // n)) for label, n in counts.items()}
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("quality") == 1, copies[1] - 1).otherwise(copies[0] - 1)))
    dealt = rows.select("*", copy.alias("_copy")).withColumn("_group", F.pmod(F.pmod("_hash", F.lit(groups)) + F.col("_copy"), F.lit(groups)))

    def members(label: int) -> Column:
        found = F.sort_array(F.collect_list(F.when(F.col("quality") == label, F.struct("_hash", "_features"))))
        return F.flatten(F.transform(found, lambda row: row["_features"]))

    return dealt.groupBy("_group").agg(members(1).alias("good"), members(0).alias("bad"))


def fit_pairs(groups: DataFrame, scale: np.ndarray, seed: int, penalty: float = PENALTY, steps: int = 60) -> np.ndarray:
    """Weights of the scaled features minimising the mean logistic loss over pairs, by Newton's method."""
    size = len(scale)
    weights = np.zeros(size)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The number of pairs, the gradient and the curvature, added up over a task's groups."""
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            for group, *sides in zip(*(batch.column(c) for c in ("_group", "good", "bad"))):
                good, bad = (side.values.to_numpy(zero_copy_only=False).reshape(-1, size) / scale for side in sides)
                if not len(good) or not len(bad):
                    continue
                draw = np.random.default_rng([seed, group.as_py()])
                n = PAIRS_PER_DOCUMENT * max(len(good), len(bad))
                differences = good[draw.integers(len(good), size=n)] - bad[draw.integers(len(bad), size=n)]
                p = 1 / (1 + np.exp(np.clip(differences @ weights, -50, 50)))
                curvature = (differences.T * (p * (1 - p))) @ differences
                total += np.concatenate([[n], -(differences.T @ p), curvature.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["sums"])

    for _ in range(steps):
        n, *found = np.sum([r.sums for r in groups.mapInArrow(sums, "sums ARRAY<DOUBLE>").collect()], axis=0)
        gradient = np.array(found[:size]) / n + penalty * weights
        curvature = np.reshape(found[size:], (size, size)) / n + penalty * np.eye(size)
        change = np.linalg.solve(curvature, gradient)
        weights = weights - change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def fit(docs: DataFrame, labels: DataFrame, seed: int = 5) -> Ranking:
    """Learn a ranking from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality``: 1 good, 0 bad)."""
    rows = materialize(labelled_features(docs, labels))
    counts = {r.quality: r["count"] for r in rows.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return Ranking((), float(np.log(ACCEPT / (1 - ACCEPT))))
    size = rows.select(F.size("_features")).first()[0]
    scale = np.array(rows.agg(*[F.stddev_pop(F.get("_features", F.lit(i))) for i in range(size)]).first(), dtype=float) + 1e-9
    weights = fit_pairs(materialize(comparison_groups(rows, counts)), scale, seed) / scale
    # The threshold lies between the two strengths that part as many documents as are bad from the others.
    total = sum(counts.values())
    strength = sum((F.get("_features", F.lit(i)) * w for i, w in enumerate(weights.tolist())), F.lit(0.0))
    parting = [counts[0] / total, (counts[0] + 1) / total]
    below, above = rows.agg(F.percentile_approx(strength, parting, 100_000)).first()[0]
    return Ranking(tuple(weights.tolist()), below + (above - below) * counts[1] / total)


def agreed_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, quality`` of documents whose labels all agree."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("_other"))
        .where(F.col("quality") == F.col("_other"))
        .drop("_other")
    )


def rank(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 for accepted documents)."""
    scored = with_features(docs).withColumn("score", ranking.score(F.col("_features"))).drop("_features")
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))

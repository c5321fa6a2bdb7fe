"""Near-duplicate detection with bottom-k sketches from one hash function.

A text is the set of its word shingles.  Its sketch is the ``SKETCH`` least hashes of
that set, in order.  Texts that share most shingles share most of their sketch, and so
share runs of ``RUN`` neighbouring sketch values.  Half of all runs, chosen by hash,
are kept in inverted lists, which generate the overlaps.  The share of common values in
the union of two sketches then estimates their similarity and filters, and the exact
Jaccard similarity of the full sets decides.  Sketches shorter than ``SKETCH`` keep all
their runs, and those of ``SHORT`` values also have runs of two: two such texts with a
similarity of 0.8 or more always share a list.  For longer ones at exactly 0.8 the chance
that they share none is one in a million, and less above.

Groups of copies never become all their pairs:

* texts with the same set are one class, found by grouping, and take part once;
* every list has a head, the class whose own lists are the longest in all: of many edited
  copies the one nearest to their common origin, and so more like each than they are like
  one another;
* each class is first compared with the ``HEADS`` heads that most of its lists name: this
  joins a group of near copies to few components in a number of comparisons linear in its size;
* where the texts under one head still form several components, all outside the largest
  one are compared with all texts under that head, so no link between components is missed.

Comparisons are made in blocks: a task gets up to ``BLOCK`` sets of either side of a
group, so the largest group spreads over many tasks.  A block yields only links that join
components, fewer than it has sets.

Edge cases: a NULL or blank text has an empty set and is linked with nothing, so it
stands alone.  A text with fewer words than a shingle is one shingle.  Rows repeating
a ``doc_id`` are rows of their own; the least id of a component names it, NULL ids come
last.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.llm.texts import add_arrow_columns, put_back, set_aside, text_slices
from chargeline.operators.graph import connected_components
from chargeline.runtime import broadcast_if_small, materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
SKETCH = 64
RUN = 3
# Of five values without the middle one no three neighbours are left, but two are.
SHORT = (4, 5)
# Sets whose sketches agree on less of their union's sketch than the wanted similarity less this are not compared.
ESTIMATE_MARGIN = 0.3
# Heads that each class is compared with before whole groups are.
HEADS = 2
BLOCK = 1024
# Shingles of left sets that are searched at once (a larger set comes alone).
SEARCHED = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(max(0, n - 1), base)]).cumprod(dtype=np.uint64)[:n]


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text of a string array without nulls.

    Works on the array's bytes at once.  A word's hash is a polynomial in its bytes
    (A-Z lower-cased), read off running sums.
    """
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    in_word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    starts = in_word.copy()
    starts[1:] &= ~in_word[:-1]
    edges = offsets[:-1][(offsets[:-1] < len(data))]
    starts[edges] = in_word[edges]
    start = np.flatnonzero(starts)
    ends = in_word.copy()
    ends[:-1] &= ~in_word[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = in_word[edges]
    end = np.flatnonzero(ends) + 1

    lower = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[lower] * _powers(_ODD, len(data)), dtype=np.uint64)])
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    word = _mixed((sums[end] - sums[start]) * _powers(inverse, len(data) + 1)[start] + (end - start).astype(np.uint64))

    first = np.searchsorted(start, offsets)  # the first word of every text, and one past the last
    rolled = word.copy()
    for k in range(1, min(size, len(word))):
        rolled[: len(word) - k] = _mixed(rolled[: len(word) - k] * _ODD + word[k:])
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(rolled[a : b - size + 1]))
        elif b > a:
            short = xxhash.xxh3_64_intdigest(word[a:b].tobytes())
            sets.append(np.array([short], dtype=np.uint64))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def _runs(sketch: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the runs of ``width`` neighbouring sketch values."""
    keys = sketch[: len(sketch) - width + 1].copy()
    for k in range(1, width):
        keys = _mixed(keys * _ODD + sketch[k : len(sketch) - width + 1 + k])
    return keys


def _run_keys(sketch: np.ndarray) -> np.ndarray:
    """The runs that a sketch is listed under: of a full one every other by hash, of a tiny one all of it as one."""
    keys = _runs(sketch, min(RUN, len(sketch)))
    if len(sketch) in SHORT:
        return np.concatenate([keys, _runs(sketch, 2)])
    return keys[keys & np.uint64(1) == 0] if len(sketch) >= SKETCH else keys


def _long_lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64))


def _set_ids(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], dtype=np.uint64).view(np.int64))


def with_sets(docs: DataFrame, size: int) -> DataFrame:
    """``docs`` with ``set_id`` (a hash naming its shingle set), ``n_shingles`` and ``runs``."""

    def prepare():
        def compute(texts: pa.Array) -> list[pa.Array]:
            sets = shingle_sets(texts, size)
            runs = _long_lists([_run_keys(s[:SKETCH]) for s in sets])
            return [_set_ids(sets), pa.array([len(s) for s in sets], pa.int64()), runs]

        return compute

    fields = [
        T.StructField("set_id", T.LongType()),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("runs", T.ArrayType(T.LongType())),
    ]
    return add_arrow_columns(docs, "text", fields, prepare)


class _Postings:
    """The values of several sorted sets, each with the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        self.n = len(sets)
        self.values = values[order]
        self.owners = np.repeat(np.arange(self.n), [len(s) for s in sets])[order]

    def common(self, members: np.ndarray) -> np.ndarray:
        """How many of ``members`` each set holds."""
        first = np.searchsorted(self.values, members, "left")
        held = np.searchsorted(self.values, members, "right") - first
        ends = np.cumsum(held)
        at = np.arange(ends[-1]) + np.repeat(first - ends + held, held)
        return np.bincount(self.owners[at], minlength=self.n)


class _Sets:
    """Sorted sets that others are compared with: by size, then by sketches, then exactly."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.sketches = np.full((len(sets), SKETCH), np.iinfo(np.uint64).max)
        for row, members in zip(self.sketches, sets):
            row[: len(members)] = members[:SKETCH]
        self.in_sketches = _Postings([s[:SKETCH] for s in sets])
        self.in_sets = _Postings(sets)

    def _estimates(self, members: np.ndarray) -> np.ndarray:
        """Estimated similarity to each set: the common share of the union of both sketches, as far as both reach."""
        sketch = members[:SKETCH]
        common = self.in_sketches.common(sketch)
        mine = np.searchsorted(sketch, self.sketches[:, -1], "right")
        theirs = np.count_nonzero(self.sketches <= sketch[-1], axis=1)
        return common / (mine + theirs - common)

    def similar(self, members: np.ndarray, percent: int) -> np.ndarray:
        """The places of the sets that reach the similarity to ``members``."""
        n = len(members)
        possible = 100 * np.minimum(self.sizes, n) >= percent * np.maximum(self.sizes, n)
        if n > 2 * SKETCH and possible.any():
            small = self.sizes <= 2 * SKETCH
            possible &= small | (self._estimates(members) >= percent / 100 - ESTIMATE_MARGIN)
        if not possible.any():
            return np.zeros(0, dtype=np.int64)
        common = self.in_sets.common(members)
        return np.flatnonzero(possible & (100 * common >= percent * (self.sizes + n - common)))


class _Block:
    """The left sets of one block, and which components its links have joined so far."""

    def __init__(self):
        self.ids, self.parts, self.waiting, self.searched, self.joined = [], [], [], [], {}

    def add(self, set_id: int, part: int, members: np.ndarray) -> None:
        if self.waiting and sum(map(len, self.waiting)) + len(members) > SEARCHED:
            self._close()
        self.ids.append(set_id)
        self.parts.append(part)
        self.waiting.append(members)

    def _close(self) -> None:
        if self.waiting:
            self.searched.append((len(self.ids) - len(self.waiting), _Sets(self.waiting)))
            self.waiting = []

    def links(self, part: int, members: np.ndarray, percent: int) -> list[int]:
        """Left sets similar to ``members``, one of each component that is not yet joined to ``part``."""
        self._close()
        self.parts = np.asarray(self.parts)
        while part in self.joined:
            part = self.joined[part]
        found = []
        for start, sets in self.searched:
            at = start + sets.similar(members, percent)
            while len(at := at[self.parts[at] != part]):
                other = int(self.parts[at[0]])
                found.append(self.ids[at[0]])
                self.joined[other] = part
                self.parts[self.parts == other] = part
        return found


def _links(groups: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``u, v`` between the two sides of every group, enough to join what is joined.

    ``groups`` has ``grp, set_id, part, is_left``.  Every right member is compared with the
    left ones, and linked with one of each part not yet joined to its own.  Sets are built
    again from the texts, only for the classes named in ``groups``.
    """
    blocks = lambda side: F.ceil(F.sum(side.cast("int")) / BLOCK)
    counts = groups.groupBy("grp").agg(
        blocks(F.col("is_left")).alias("_left"), blocks(~F.col("is_left")).alias("_right")
    )
    # A member has one block on its own side and meets every block of the other side.
    own = lambda n: F.pmod(F.xxhash64("set_id"), n)
    routes = (
        groups.join(counts, "grp")
        .withColumn("_other", F.explode(F.sequence(F.lit(1), F.when(F.col("is_left"), F.col("_right")).otherwise(F.col("_left")))))
        .select(
            "set_id",
            "is_left",
            "part",
            F.when(F.col("is_left"), F.xxhash64("grp", own(F.col("_left")), F.col("_other") - 1))
            .otherwise(F.xxhash64("grp", F.col("_other") - 1, own(F.col("_right"))))
            .alias("cell"),
        )
    )
    needed = classes.join(groups.select("set_id").distinct(), "set_id").select("text_key", "first_id")
    needed = broadcast_if_small(materialize(needed).withColumnRenamed("text_key", "_key"))
    keyed = docs.select("doc_id", "text").withColumn("_text_key", F.xxhash64("text"))
    texts = keyed.join(
        needed, (keyed["_text_key"] == needed["_key"]) & keyed["doc_id"].eqNullSafe(needed["first_id"]), "left_semi"
    ).select("text")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_sets(pc.fill_null(part.column("text"), ""), size)
                yield pa.RecordBatch.from_arrays([_set_ids(sets), _long_lists(sets)], names=["set_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, left = None, _Block()
        for batch in batches:
            found = []
            offsets, values = batch.column("shingles").offsets.to_numpy(), batch.column("shingles").values.to_numpy()
            rows = zip(*(batch.column(c).to_pylist() for c in ("cell", "is_left", "set_id", "part")), offsets[:-1], offsets[1:])
            for at, is_left, set_id, part, start, end in rows:
                if at != cell:
                    cell, left = at, _Block()
                members = values[start:end].view(np.uint64)
                if is_left:
                    left.add(set_id, part, members.copy())
                elif left.ids:
                    found += [(other, set_id) for other in left.links(part, members, percent)]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["u", "v"])

    return (
        texts.mapInArrow(build, "set_id BIGINT, shingles ARRAY<BIGINT>")
        .join(broadcast_if_small(materialize(routes)), "set_id")
        .repartition("cell")
        .sortWithinPartitions("cell", F.desc("is_left"))
        .select("cell", "is_left", "set_id", "part", "shingles")
        .mapInArrow(compare, "u BIGINT, v BIGINT")
    )


def _parts(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``set_id, part``: the component of every class under ``links``."""
    found = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("_part"))
    return materialize(
        classes.select("set_id").join(found, "set_id", "left").select("set_id", F.coalesce("_part", "set_id").alias("part"))
    )


def _head_groups(heads: DataFrame) -> DataFrame:
    """Each class with the ``HEADS`` heads that it shares most lists with (it has no more heads than lists)."""
    ranked = F.sort_array(F.collect_list(F.struct("shared", "head")), asc=False)
    best = (
        heads.groupBy("set_id")
        .agg(F.slice(ranked, 1, HEADS).alias("_best"))
        .select("set_id", F.explode("_best.head").alias("grp"))
        .select("grp", "set_id", F.col("set_id").alias("part"), F.lit(False).alias("is_left"))
    )
    head = F.col("grp")
    return best.union(best.select("grp", head.alias("set_id"), head.alias("part"), F.lit(True)).distinct())


def _open_groups(heads: DataFrame, parts: DataFrame) -> DataFrame:
    """All classes under one head, where they are not one component yet.

    Texts that share a list are both under its head, so these groups hold every pair
    that shares one.  All members are on the left, those outside the group's largest
    component on the right.
    """
    under = heads.select(F.col("head").alias("grp"), "set_id").union(heads.select("head", F.col("head")).distinct())
    placed = materialize(under.join(parts, "set_id"))
    main = (
        placed.groupBy("grp", "part")
        .agg(F.count("*").alias("_n"))
        .groupBy("grp")
        .agg(F.max(F.struct("_n", "part")).alias("_main"), F.count("*").alias("_parts"))
        .where("_parts > 1")
        .select("grp", F.col("_main.part").alias("_main"))
    )
    still_open = placed.join(main, "grp")
    right = still_open.where("part != _main").select("grp", "set_id", "part", F.lit(False).alias("is_left"))
    return still_open.select("grp", "set_id", "part", F.lit(True).alias("is_left")).union(right)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, text_key, n_shingles, component_id, part``.

    ``text_key`` is the text's hash; ``part`` names the component apart from ids (NULL
    for texts without words).
    """
    members = materialize(
        with_sets(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")), shingle_words).drop("text")
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("_last"), "doc_id", "text_key")).alias("_first")
    classes = materialize(
        members.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(first, F.first("n_shingles").alias("n_shingles"), F.first("runs").alias("runs"))
        .select("set_id", "n_shingles", F.col("_first.doc_id").alias("first_id"), F.col("_first.text_key").alias("text_key"), "runs")
    )
    runs = classes.select("set_id", F.explode("runs").alias("run"))
    lengths = runs.groupBy("run").agg(F.count("*").alias("_n")).where("_n > 1")
    listed = materialize(runs.join(lengths, "run"))
    reach = listed.groupBy("set_id").agg(F.sum("_n").alias("_reach"))
    lists = (
        listed.join(reach, "set_id").groupBy("run").agg(F.max(F.struct("_reach", "set_id")).alias("_head"))
        .select("run", F.col("_head.set_id").alias("head"))
    )
    heads = materialize(
        listed.join(lists, "run").where("set_id != head").groupBy("head", "set_id").agg(F.count("*").alias("shared"))
    )
    compared = lambda groups: materialize(_links(materialize(groups), classes, docs, shingle_words, percent))
    parts = _parts(classes, compared(_head_groups(heads)))
    joined = parts.where("set_id != part").select(F.col("set_id").alias("u"), F.col("part").alias("v"))
    parts = _parts(classes, joined.union(compared(_open_groups(heads, parts))))

    class_part = classes.select("set_id", "first_id").join(parts, "set_id")
    least = class_part.groupBy("part").agg(F.min("first_id").alias("component_id"))
    named = class_part.join(least, "part").select("set_id", "component_id", "part")
    return members.drop("runs").join(named, "set_id", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "part",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """The rows of ``docs`` that stay: of each component the one with the least id.

    Rows repeating both id and text count as one.  Texts without words all stay.
    """
    groups = group_near_duplicates(docs, shingle_words, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("_last"), "doc_id", "text_key"))
    stay = groups.where("part IS NOT NULL").groupBy("part").agg(first.alias("_first")).select("_first.*").drop("_last")
    stay = stay.union(groups.where("part IS NULL").select("doc_id", "text_key").distinct())
    stay = broadcast_if_small(materialize(stay).toDF("_stay_id", "_stay_key"))
    keyed = set_aside(docs, ["doc_id", "text"]).withColumn("_key", F.xxhash64("text"))
    same = F.col("_key").eqNullSafe(F.col("_stay_key")) & F.col("doc_id").eqNullSafe(F.col("_stay_id"))
    found = keyed.join(stay, same, "left_semi").dropDuplicates(["doc_id", "_key"])
    return put_back(found, docs, ["doc_id", "text"])

"""Prefix trie of conversations: which openings conversations share, and the tokens sharing saves.

A node of depth d stands for one sequence of d turns (role and text); the conversations
that start with it are its members.  The root is the empty sequence.

A sequence is known by a 128-bit digest, the exclusive or of the hashes of its numbered
turns, so a window function yields the digests of all openings of a conversation.  Spark
counts the members of each digest.  What depends on subtrees is summed in shards of whole
conversations.  A shard lists the distinct digests of its openings in a minimal perfect
hash table: digests are thrown at slots, a slot is settled once all that fell on it prove
equal, and the others are thrown again.  Each node's own values lie in flat arrays at its
slot, entered in the one shard that holds the node's smallest member.  Going up from the
deepest nodes, every slot adds its sums to its parent's slot.  The sums of a node that
several shards know are then added by Spark, so an opening shared by a third of all
conversations costs one row per shard.

Turns are ordered by turn (NULL first), then role and text.  A NULL role or text is empty.
Rows without a conversation id belong to none and are left out.  Repeated rows are turns of
their own.  An empty table has no nodes, not even a root.  Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeline.llm.texts import words
from chargeline.runtime import materialize

# Openings that one shard holds at most.
SHARD_ROWS = 1 << 19
# Ids joined into one piece of text before hashing: those that agree in id // PIECE_IDS.
PIECE_IDS = 4096
DIGEST = ["hi", "lo"]
SUMS = ["n_children", "n_leaves", "saved_tokens"]


def openings(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Every opening of every conversation: digest, parent's digest, words of its last turn, whether it is all of it."""
    text_of = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", text_of("role"), text_of("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    numbered = turns.withColumn("depth", F.row_number().over(in_order).cast("long"))
    hashed = numbered.select(
        "conv_id",
        "depth",
        *[F.xxhash64(F.lit(name), "depth", "role", "text").alias(name) for name in DIGEST],
        F.size(words(F.col("text"))).cast("long").alias("words"),
    )
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    so_far = by_depth.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    digests = hashed.select(
        "conv_id",
        "depth",
        *[F.bit_xor(name).over(so_far).alias(name) for name in DIGEST],
        *[F.bit_xor(name).over(so_far).bitwiseXOR(F.col(name)).alias(f"parent_{name}") for name in DIGEST],
        "words",
        F.lead("depth").over(by_depth).isNull().alias("ends"),
    )
    everyone = turns.select("conv_id", F.lit(False).alias("ends"))
    if members is not None:
        known = members.where(F.col("conv_id").isNotNull())
        everyone = everyone.union(known.select("conv_id", F.lit(True).alias("ends")))
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    roots = everyone.groupBy("conv_id").agg(F.min("ends").alias("ends"))
    return digests.union(roots.select("conv_id", zero, zero, zero, none, none, zero, "ends"))


def assign_slots(hi: np.ndarray, lo: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for every row, the same for equal digests only, without gaps; and the number of slots.

    Rows that fall on one place of a table settle there if all their digests are equal.
    Otherwise they are hashed again, with another seed, into a table for the rows left.
    """
    slots, used, left, seed = np.empty(len(hi), np.int64), 0, np.arange(len(hi)), 0
    while len(left):
        seed += 1
        a, b = hi[left].view(np.uint64), lo[left].view(np.uint64)
        mixed = (a ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = ((mixed ^ (mixed >> np.uint64(31))) + b) * np.uint64(0x94D049BB133111EB)
        size = 2 * len(left)
        place = ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)
        holder = np.zeros(size, np.int64)
        holder[place] = np.arange(len(left))
        unlike = (a != a[holder[place]]) | (b != b[holder[place]])
        clash, taken = np.zeros(size, bool), np.zeros(size, bool)
        clash[place[unlike]] = True
        settled = ~clash[place]
        taken[place[settled]] = True
        slots[left[settled]] = used + np.cumsum(taken)[place[settled]] - 1
        used, left = used + int(taken.sum()), left[~settled]
    return slots, used


def sum_subtrees(rows: dict[str, np.ndarray], carried: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Children, leaves and saved tokens below each distinct digest of one shard.

    ``rows`` lists conversations one after another, each from its deepest opening to the
    root.  A long conversation may start in the shard before and go on in the next one:
    ``carried`` holds the sums that the opening before the first row hands to its parent,
    and the same is returned for the last row.
    """
    slots, size = assign_slots(rows["hi"], rows["lo"])
    depth, first = np.zeros(size, np.int64), np.zeros(size, np.int64)
    depth[slots], first[slots] = rows["depth"], np.arange(len(slots))
    parent = np.full(size, -1)
    below = rows["depth"][:-1] > 0
    parent[slots[:-1][below]] = slots[1:][below]

    sums = np.zeros((size, len(SUMS)), np.int64)
    owned = rows["owned"] == 1
    sums[slots[owned], 1] = rows["leaf"][owned]
    sums[slots[owned], 2] = rows["saved"][owned]
    new = np.zeros(size, np.int64)
    new[slots[owned]] = 1
    sums[slots[0]] += carried

    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        inner = level[parent[level] >= 0]
        np.add.at(sums, parent[inner], np.column_stack([new[inner], sums[inner, 1:]]))
    last = slots[-1]
    cut = depth[last] > 0 and parent[last] < 0
    carry = np.array([new[last], *sums[last, 1:]]) if cut else np.zeros(len(SUMS), np.int64)
    result = {name: rows[name][first] for name in DIGEST} | {name: sums[:, i] for i, name in enumerate(SUMS)}
    return result, carry


def subtree_sums(chains: DataFrame, nodes: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``hi, lo, n_children, n_leaves, saved_tokens`` of every node, summed in shards of conversations."""
    own = nodes.select(
        "conv_id",
        "depth",
        F.lit(1).alias("owned"),
        (F.col("n_convs") == F.col("n_ends")).cast("int").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    rows = chains.select("conv_id", "depth", *DIGEST).join(own, ["conv_id", "depth"], "left").na.fill(0)
    names = ["depth", *DIGEST, "owned", "leaf", "saved"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, carry = [], 0, np.zeros(len(SUMS), np.int64)

        def shard() -> pa.RecordBatch:
            nonlocal held, count, carry
            table = pa.Table.from_batches(held)
            found, carry = sum_subtrees({name: table[name].to_numpy() for name in names}, carry)
            held, count = [], 0
            return pa.RecordBatch.from_pydict(found)

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                count += batch.num_rows
            if count >= shard_rows:
                yield shard()
        if held:
            yield shard()

    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth")).select(*names)
    partial = in_order.mapInArrow(compute, ", ".join(f"{name} BIGINT" for name in [*DIGEST, *SUMS]))
    return partial.groupBy(*DIGEST).agg(*[F.sum(name).alias(name) for name in SUMS])


def hash_ids(rows: DataFrame, piece_ids: int = PIECE_IDS) -> DataFrame:
    """``hi, lo, ends_sha256``: the hash of each digest's conversation ids, ascending and joined by commas.

    Ids are joined in pieces of bounded length, which then run through the hash in order:
    no list of all ids of a digest is ever held.
    """
    piece = F.floor(F.col("conv_id") / piece_ids).alias("piece")
    pieces = rows.groupBy(*DIGEST, piece).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = state = None
        for batch in batches:
            done = []
            for hi, lo, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (hi, lo) == current:
                    state.update(b",")
                else:
                    if state:
                        done.append((*current, state.hexdigest()))
                    current, state = (hi, lo), hashlib.sha256()
                state.update(ids.encode())
            yield as_batch(done)
        if state:
            yield as_batch([(*current, state.hexdigest())])

    def as_batch(done: list[tuple]) -> pa.RecordBatch:
        kinds = {"hi": pa.int64(), "lo": pa.int64(), "ends_sha256": pa.string()}
        return pa.RecordBatch.from_pydict(
            {name: pa.array([row[i] for row in done], kind) for i, (name, kind) in enumerate(kinds.items())}
        )

    in_order = pieces.repartition(*DIGEST).sortWithinPartitions(*DIGEST, "piece").select(*DIGEST, "ids")
    return in_order.mapInArrow(compute, "hi BIGINT, lo BIGINT, ends_sha256 STRING")


def build_trie(turns: DataFrame, members: DataFrame | None = None, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id, turn, role, text``).

    ``members`` may list further conversations by ``conv_id``; those without turns are members
    of the root alone.  A node is named by its depth and its smallest member ``conv_id``:

    * ``parent_conv_id``: the smallest member of its parent (NULL for the root)
    * ``n_convs``, ``n_children``: its members and child nodes
    * ``n_leaves``: nodes without children in its subtree, itself included
    * ``saved_tokens``: words that storing each shared turn once saves in its subtree
    * ``ends_sha256``: hash of the ids of the conversations that end here
    """
    chains = materialize(openings(turns, members))
    nodes = materialize(
        chains.groupBy(*DIGEST, "depth").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.count_if("ends").alias("n_ends"),
            F.max("words").alias("words"),
            *[F.max(f"parent_{name}").alias(f"parent_{name}") for name in DIGEST],
        )
    )
    parents = nodes.select(
        *[F.col(name).alias(f"parent_{name}") for name in DIGEST],
        (F.col("depth") + 1).alias("depth"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    no_ids: Column = F.sha2(F.lit(""), 256)
    return (
        nodes.join(subtree_sums(chains, nodes, shard_rows), DIGEST)
        .join(hash_ids(chains.where("ends")), DIGEST, "left")
        .join(parents, ["depth", *[f"parent_{name}" for name in DIGEST]], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", no_ids).alias("ends_sha256"),
        )
    )

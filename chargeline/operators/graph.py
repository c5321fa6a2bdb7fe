"""Connected components of phone payment links.

Implements the alternating Large-Star / Small-Star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014) with DataFrame
joins and aggregations.  Every round is a handful of shuffles keyed by node;
the per-node minimum is a mergeable aggregate, so a hub with many links is
reduced map-side.  Edges are checkpointed after each round to cut lineage, and
rounds stop once the edges form stars around each component's least node
(O(log^2 n) rounds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeline.runtime import materialize

MAX_ROUNDS = 60


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("_m"))
    linked = both.join(low, "u").where(F.col("v") > F.col("u"))
    return linked.select(F.col("v").alias("u"), F.least("u", "_m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = oriented.groupBy("u").agg(F.min("v").alias("_m"))
    linked = oriented.join(low, "u")
    moved = linked.select(F.col("v").alias("u"), F.col("_m").alias("v")).where(F.col("u") != F.col("v"))
    centre = low.select("u", F.col("_m").alias("v"))
    return moved.unionByName(centre).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf ``u`` to its only centre ``v`` and no centre is also a leaf.

    Small-Star output points each node at a smaller one, so centres are then the
    least nodes of their stars, and each star is a whole component.  One
    aggregation decides both conditions.
    """
    roles = edges.select(F.col("u").alias("node"), F.lit(1).alias("_leaf"), F.lit(0).alias("_centre")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("_leaf"), F.lit(1).alias("_centre"))
    )
    per_node = roles.groupBy("node").agg(F.sum("_leaf").alias("_as_leaf"), F.max("_centre").alias("_is_centre"))
    bad = per_node.where((F.col("_as_leaf") > 1) | ((F.col("_as_leaf") > 0) & (F.col("_is_centre") == 1)))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected edge list ``(u, v)`` with the least node of its component.

    Returns ``node, component`` for every node that has at least one edge.
    """
    current = materialize(edges.select("u", "v").where(F.col("u") != F.col("v")).distinct())
    for _ in range(MAX_ROUNDS):
        current = materialize(_small_star(_large_star(current)))
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every edge points from a node to its component's least node.
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return members.unionByName(roots).distinct()


def payer_phone_groups(facts: DataFrame) -> DataFrame:
    """Phones linked by paying for one another, grouped into connected components of two or more.

    ``facts`` must carry ``phone`` and ``pay_phone``; a message links the two when
    the payer is a non-empty text different from the phone.
    """
    links = facts.where(
        F.col("phone").isNotNull()
        & F.col("pay_phone").isNotNull()
        & (F.col("pay_phone") != "")
        & (F.col("pay_phone") != F.col("phone"))
    ).select(F.col("phone").alias("u"), F.col("pay_phone").alias("v"))
    components = connected_components(links)
    sizes = components.groupBy("component").agg(F.count("*").alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("phone"), F.col("component").alias("group_id"), "group_size"
    )

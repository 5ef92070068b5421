"""Connected components and PageRank, implemented as iterative joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.operators.keys import lookup, with_group_size
from newslake.operators.overlaps import (
    symmetrize_pairs,
    generate_member_pairs,
    count_partners,
)
from newslake.sources.folders import Scratch, materialize

_CHECKPOINT_INTERVAL = 5
# Each row holds two numbers, so the broadcast hash table takes a few tens of megabytes.
_MAX_BROADCAST_SCORES = 500_000


def build_star_edges(
    memberships: DataFrame, group_columns: Sequence[str], member_column: str
) -> DataFrame:
    """Build edges from each member ``a`` to its group's minimum ``b``, giving the same connectivity as all pairs."""
    bounds = memberships.groupBy(*group_columns).agg(
        F.min(member_column).alias("b"), F.max(member_column).alias("highest")
    )
    return lookup(memberships, bounds.where("b < highest"), group_columns).select(
        F.col(member_column).alias("a"), "b"
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from ``node`` to ``lower``."""

    def get_min_neighbours(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(F.min("lower").alias("lowest"))

    next_hops = get_min_neighbours(edges).withColumnRenamed("node", "lower")
    large_star = lookup(edges, next_hops, ["lower"], "left").selectExpr(
        "node", "coalesce(lowest, lower) as lower"
    )
    edges_with_min = lookup(large_star, get_min_neighbours(large_star), ["node"])
    return edges_with_min.selectExpr(
        "if(lower = lowest, node, lower) as node", "lowest as lower"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is either a leaf (one outgoing edge, none incoming) or a root (only incoming edges)."""
    by_node = edges.selectExpr(
        "stack(2, node, 1, 0, lower, 0, 1) as (node, points, is_pointed_to)"
    ).groupBy("node")
    return (
        by_node.agg(F.expr("sum(points) + max(is_pointed_to) as roles"))
        .where("roles > 1")
        .isEmpty()
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of the undirected ``a``-``b`` edges to its ``component``, the minimum reachable node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the edges form stars. The edge count
    never grows, long chains converge in roughly logarithmically many steps, and no adjacency list is collected.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark)
    directed_edges = edges.where(F.col("a") != F.col("b")).selectExpr(
        "greatest(a, b) as node", "least(a, b) as lower"
    )
    current_edges = scratch.save(directed_edges.distinct())
    while not _is_star_forest(current_edges):
        with scratch:
            scratch = Scratch(spark)
            current_edges = scratch.save(_contract_edges(current_edges))
    return current_edges.withColumnRenamed("lower", "component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the ``a``-``b`` edges to its ``component`` (the minimum node), ignoring self-loops."""
    non_roots = find_component_roots(edges)
    return non_roots.union(
        non_roots.selectExpr("component as node", "component").distinct()
    )


def label_components(
    nodes: DataFrame, key: str, edges: DataFrame, label_column: str
) -> DataFrame:
    """Add each node's component as ``label_column``, plus its ``group_size``. Isolated nodes form singletons."""
    labelled = nodes.join(
        connected_components(edges).toDF(key, label_column), key, "left"
    )
    return with_group_size(
        labelled.withColumn(label_column, F.coalesce(label_column, key)),
        [label_column],
        "group_size",
    )


def _build_direct_transitions(memberships: DataFrame, members: DataFrame) -> DataFrame:
    """Build member-to-member transitions, weighted by the fraction of the source's score that each partner gets."""
    pair_counts = symmetrize_pairs(
        generate_member_pairs(memberships).groupBy("a", "b").count()
    )
    weighted_pairs = pair_counts.join(members.selectExpr("node as a", "ties"), "a")
    return weighted_pairs.selectExpr(
        "a as source", "b as target", "count / ties as weight"
    )


def _build_group_transitions(
    memberships: DataFrame, members: DataFrame
) -> list[DataFrame]:
    """Factor the direct transitions into two hops (member to group, group to member) to avoid enumerating pairs.

    Each group sends the sum of its members' contributions back to every member. That sum includes the member's own
    contribution, which a per-member virtual group with a negative weight cancels out.
    """
    nodes = members.selectExpr("node as member", "ties", "groups")
    group_edges = memberships.join(nodes, "member").selectExpr(
        "member", "ties", "'+' || group as hub", "1L as weight"
    )
    hub_edges = group_edges.union(
        nodes.selectExpr("member", "ties", "'-' || member", "-groups")
    )
    return [
        hub_edges.selectExpr("member as source", "hub as target", "1 / ties as weight"),
        hub_edges.selectExpr("hub as source", "member as target", "weight"),
    ]


def page_rank(
    memberships: DataFrame, iterations: int, damping: float, max_fan_out: int = 4
) -> DataFrame:
    """Compute the PageRank ``score`` and number of ``partners`` of each ``member`` that shares a ``group``.

    Edges are weighted by the number of shared groups. Each iteration is linear in the number of memberships: scores
    propagate along member pairs only if there are at most ``max_fan_out`` pairs per membership, and through the
    groups otherwise. Members are encoded as integer ids, and scores are broadcast only if the member count is known
    to be small enough.
    """
    with Scratch(memberships.sparkSession) as scratch:
        shared = scratch.save(
            with_group_size(memberships, ["group"], "size").where("size > 1")
        )
        degrees = shared.groupBy("member").agg(
            F.sum(F.col("size") - 1).alias("ties"), F.count("*").alias("groups")
        )
        members = scratch.save(
            degrees.withColumn("node", F.monotonically_increasing_id())
        )
        node_count, pair_count, membership_count = members.agg(
            F.count("*"), F.sum("ties"), F.sum("groups")
        ).first()
        if not node_count:
            return memberships.limit(0).selectExpr(
                "member", "0L as partners", "0D as score"
            )

        encoded = scratch.save(
            shared.join(members, "member").selectExpr("group", "node as member")
        )
        is_direct = pair_count <= max_fan_out * membership_count
        hops = (
            [_build_direct_transitions(encoded, members)]
            if is_direct
            else _build_group_transitions(encoded, members)
        )
        hops = [scratch.save(hop.hint("rebalance", "target")) for hop in hops]
        partners = (
            hops[0].groupBy("target").count() if is_direct else count_partners(encoded)
        )

        scores = members.select(
            F.col("node").alias("source"), F.lit(1 / node_count).alias("score")
        )
        for iteration in range(iterations):
            if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
                scores = scratch.save(scores)
            if node_count <= _MAX_BROADCAST_SCORES:
                scores = F.broadcast(scores)
            for hop in hops:
                contributions = lookup(hop, scores, ["source"]).groupBy(
                    F.col("target").alias("source")
                )
                scores = contributions.agg(F.expr("sum(score * weight) as score"))
            scores = scores.withColumn(
                "score", (1 - damping) / node_count + damping * F.col("score")
            )

        ranked = members.join(partners.toDF("node", "partners"), "node").join(
            scores.toDF("node", "score"), "node"
        )
        return materialize(ranked.select("member", "partners", "score"))

"""Co-occurrence of members in groups, such as authors in bylines, terms in articles or articles sharing terms.

``memberships`` holds distinct ``group`` and ``member`` rows. All functions return exact, untruncated results;
they differ in how they avoid enumerating unnecessary pairs. A group is only collected in a single task after
its size has been checked against the block size.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.operators.keys import lookup, with_group_size
from newslake.operators.ranking import top_n_per_group
from newslake.sources.folders import materialize

BLOCK_SIZE = 256


class _GroupsBySize(NamedTuple):
    """Pairs ``a`` < ``b`` for groups that fit in a block, and the memberships of larger groups, if any."""

    small_pairs: DataFrame
    large: DataFrame | None


def _split_by_size(memberships: DataFrame, block_size: int) -> _GroupsBySize:
    oversized_groups = materialize(
        memberships.groupBy("group").count().where(F.col("count") > block_size)
    )
    small_df, large_df = memberships, None
    if not oversized_groups.isEmpty():
        small_df, large_df = (
            memberships.join(oversized_groups, "group", how)
            for how in ("left_anti", "left_semi")
        )
    pairs = (
        small_df.groupBy("group")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .selectExpr("group", "members", "posexplode(members) as (place, b)")
        .selectExpr("group", "explode(slice(members, 1, place)) as a", "b")
    )
    return _GroupsBySize(pairs, None if large_df is None else materialize(large_df))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row twice, the second time with ``a`` and ``b`` swapped."""
    return pairs.selectExpr(
        "stack(2, a, b, b, a) as (a, b)", *pairs.drop("a", "b").columns
    )


def join_group_partners(
    selected_df: DataFrame, memberships: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Pair the member of each membership in ``selected_df``, as ``a``, with every other member ``b`` of its group.

    Large groups are salted: each side is hashed into blocks, and each pair of blocks is a separate join key. No key
    yields much more than ``block_size`` squared rows, so the work is spread across the cluster. The merge hint
    prevents a broadcast join, which Spark would choose based on the size before the blocks are replicated.
    """
    sides = {"a": selected_df, "b": memberships.select("group", "member")}
    block_counts = (
        selected_df.selectExpr("group", "'a' as side")
        .union(memberships.selectExpr("group", "'b'"))
        .groupBy("group")
        .agg(
            *(
                F.ceil(F.count_if(F.col("side") == side) / block_size).alias(
                    f"blocks_{side}"
                )
                for side in sides
            )
        )
        .where(F.col("blocks_a") > 0)
    )

    def add_salt(side: str, other_side: str) -> DataFrame:
        return (
            lookup(
                sides[side].withColumnRenamed("member", side), block_counts, ["group"]
            )
            .withColumn(f"block_{side}", F.pmod(F.xxhash64(side), f"blocks_{side}"))
            .withColumn(
                f"block_{other_side}",
                F.explode(F.sequence(F.lit(0), F.col(f"blocks_{other_side}") - 1)),
            )
            .drop("blocks_a", "blocks_b")
        )

    pairs = add_salt("a", "b").join(
        add_salt("b", "a").hint("merge"), ["group", "block_a", "block_b"]
    )
    return pairs.where(F.col("a") != F.col("b")).drop("block_a", "block_b")


def generate_member_pairs(
    memberships: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return one row per ``group`` and member pair ``a`` < ``b``. Use only when the result needs every pair."""
    pairs, large_df = _split_by_size(memberships, block_size)
    return (
        pairs
        if large_df is None
        else pairs.unionByName(
            join_group_partners(large_df, large_df, block_size).where("a < b")
        )
    )


def frequent_pairs(
    memberships: DataFrame,
    min_shared: int,
    block_size: int = BLOCK_SIZE,
    wanted: Column | str = "true",
) -> DataFrame:
    """Return member pairs ``a`` < ``b`` with at least ``min_shared`` common groups, and that count as ``shared``.

    Uses the prefix filter from set-similarity joins: a qualifying pair's smallest common group cannot be among
    either member's ``min_shared - 1`` largest. Where those suffix groups exceed a block, their pairs are never
    enumerated; they are only probed for candidates found elsewhere. ``wanted`` is a predicate on ``a`` and ``b``
    that filters pairs before the shuffle.
    """

    def count_shared(pairs: DataFrame) -> DataFrame:
        return pairs.where(wanted).groupBy("a", "b").agg(F.count("*").alias("shared"))

    small_pairs, large_df = _split_by_size(memberships, block_size)
    if large_df is None:
        return count_shared(small_pairs).where(F.col("shared") >= min_shared)

    largest_groups = top_n_per_group(
        with_group_size(large_df, ["group"], "size"),
        ["member"],
        [F.desc("size"), "group"],
        min_shared - 1,
    )
    suffix_df = materialize(largest_groups.select("group", "member"))
    prefix_df = large_df.join(suffix_df, ["group", "member"], "left_anti")
    candidates = materialize(
        count_shared(
            small_pairs.unionByName(generate_member_pairs(prefix_df, block_size))
        )
    )

    def probe_suffix_groups(side: str, other_side: str) -> DataFrame:
        probes = candidates.join(suffix_df.withColumnRenamed("member", side), side)
        matches = probes.join(
            large_df.withColumnRenamed("member", other_side),
            ["group", other_side],
            "left_semi",
        )
        return matches.select("a", "b", "group")

    suffix_matches = (
        probe_suffix_groups("a", "b").union(probe_suffix_groups("b", "a")).distinct()
    )
    counts = (
        candidates.union(suffix_matches.select("a", "b", F.lit(1)))
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )
    return counts.where(F.col("shared") >= min_shared)


def count_partners(memberships: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Count the distinct ``partners`` that each ``member`` shares a group with.

    Partners in a member's largest group (``home``) are counted from the group's size, without enumerating pairs.
    Only partners from its other groups are enumerated.
    """
    largest = F.max(F.struct("size", "group"))
    largest_groups = materialize(
        with_group_size(memberships, ["group"], "size")
        .groupBy("member")
        .agg(largest["group"].alias("home"), (largest["size"] - 1).alias("partners"))
    )
    other_groups = memberships.join(largest_groups.drop("partners"), "member").where(
        F.col("group") != F.col("home")
    )
    other_pairs = (
        join_group_partners(other_groups, memberships, block_size)
        .select("a", "b", "home")
        .distinct()
    )
    extra_pairs = other_pairs.join(
        memberships.selectExpr("group as home", "member as b"),
        ["home", "b"],
        "left_anti",
    )
    partial_counts = largest_groups.drop("home").union(
        extra_pairs.select("a", F.lit(1))
    )
    return partial_counts.groupBy("member").agg(F.sum("partners").alias("partners"))


def find_multi_group_pairs(memberships: DataFrame, max_degree: int = 32) -> DataFrame:
    """Return member pairs ``a``, ``b``, in both directions, with two or more ``shared`` groups. Groups must be small.

    Nearly all co-occurring members share only one group, so members are joined on pairs of their groups, which
    matches only the qualifying ones: ``n`` common groups give ``n (n - 1) / 2`` matches. A member of more than
    ``max_degree`` groups would produce too many join keys, and is joined on individual groups instead.
    """
    group_pairs, high_degree_df = _split_by_size(
        memberships.selectExpr("member as group", "group as member"), max_degree
    )
    left_df, right_df = (group_pairs.toDF(side, "first", "second") for side in "ab")
    matches = left_df.join(right_df.hint("merge"), ["first", "second"]).where("a < b")
    pairs = matches.groupBy("a", "b").agg(
        F.round((1 + F.sqrt(1 + 8 * F.count("*"))) / 2).cast("long").alias("shared")
    )
    if high_degree_df is not None:
        cooccurrences = (
            high_degree_df.toDF("wide", "group")
            .join(memberships, "group")
            .where("wide != member")
        )
        by_pair = cooccurrences.groupBy(
            F.least("wide", "member"), F.greatest("wide", "member")
        )
        pairs = pairs.union(
            by_pair.agg(F.count_distinct("group").alias("shared")).where("shared > 1")
        )
    return symmetrize_pairs(pairs)

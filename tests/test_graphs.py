"""Tests for overlaps, connected components and PageRank against brute force, using small blocks to force splitting."""

from collections import Counter, defaultdict
from itertools import pairwise, permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from newslake.operators import graph, overlaps
from tests.support import make_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def groups() -> dict[str, list[str]]:
    """Return groups with skewed sizes. Group and member names deliberately collide to check they are kept distinct."""
    rng = Random(3)
    sizes = [1, 1, 45, 40, 40, 25, 12, *(rng.randint(2, 6) for _ in range(50))]
    return {
        f"m{n}": rng.sample([f"m{k}" for k in range(60)], size)
        for n, size in enumerate(sizes)
    }


@pytest.fixture(scope="module")
def together(groups) -> Counter:
    return Counter(
        pair for members in groups.values() for pair in permutations(members, 2)
    )


@pytest.fixture(scope="module")
def memberships(spark, groups):
    return make_df(
        spark,
        "group string, member string",
        [(g, m) for g, members in groups.items() for m in members],
    )


def test_blocking_generates_each_pair_once_per_group(memberships, together):
    pairs = overlaps.generate_member_pairs(memberships, block_size=4)
    assert Counter(collect_sorted_tuples(pairs, "a", "b")) == {
        (a, b): n for (a, b), n in together.items() if a < b
    }


@pytest.mark.parametrize(
    ("min_shared", "block_size"), [(1, 4), (2, 2), (3, 4), (3, 30), (4, 10), (3, 100)]
)
def test_frequent_pairs_are_exact_across_thresholds_and_block_sizes(
    memberships, together, min_shared, block_size
):
    expected = sorted(
        (a, b, n) for (a, b), n in together.items() if a < b and n >= min_shared
    )
    assert (
        expected
        and collect_sorted_tuples(
            overlaps.frequent_pairs(memberships, min_shared, block_size)
        )
        == expected
    )


def test_count_partners_counts_distinct_partners(memberships, together):
    assert dict(
        collect_sorted_tuples(overlaps.count_partners(memberships, block_size=4))
    ) == Counter(a for a, _ in together)


@pytest.mark.parametrize("wide", [1, 5, 100])
def test_multi_group_pairs_are_exact_on_both_code_paths(memberships, together, wide):
    expected = sorted((a, b, n) for (a, b), n in together.items() if n >= 2)
    assert (
        collect_sorted_tuples(overlaps.find_multi_group_pairs(memberships, wide))
        == expected
    )


def test_skewed_group_is_not_expanded_into_pairs(spark):
    """Expanding a group of 200,000 members would produce twenty billion pairs."""
    large_df = spark.range(200_000).select(
        F.lit("huge").alias("group"), F.col("id").cast("string").alias("member")
    )
    small_df = make_df(
        spark,
        large_df.schema,
        [(group, member) for group in "xy" for member in ("1", "2", "outsider")],
    )
    memberships = large_df.union(small_df)
    assert collect_sorted_tuples(overlaps.frequent_pairs(memberships, 3)) == [
        ("1", "2", 3)
    ]
    degree_distribution = (
        overlaps.count_partners(memberships).groupBy("partners").count()
    )
    assert collect_sorted_tuples(degree_distribution) == [
        (2, 1),
        (199_999, 199_998),
        (200_000, 2),
    ]


@pytest.mark.parametrize("max_fan_out", [0, 100], ids=["through groups", "direct"])
def test_page_rank_matches_reference_power_iteration(
    memberships, together, max_fan_out
):
    weighted_degrees = Counter()
    for (a, _), weight in together.items():
        weighted_degrees[a] += weight
    scores = dict.fromkeys(weighted_degrees, 1 / len(weighted_degrees))
    for _ in range(7):
        contributions = defaultdict(float)
        for (a, b), weight in together.items():
            contributions[b] += scores[a] * weight / weighted_degrees[a]
        scores = {
            member: 0.2 / len(weighted_degrees) + 0.8 * contributions[member]
            for member in weighted_degrees
        }
    ranks_df = graph.page_rank(
        memberships, iterations=7, damping=0.8, max_fan_out=max_fan_out
    )
    assert dict(collect_sorted_tuples(ranks_df, "member", "score")) == pytest.approx(
        scores, rel=1e-12
    )
    assert dict(collect_sorted_tuples(ranks_df, "member", "partners")) == Counter(
        a for a, _ in together
    )


def test_connected_components_handles_long_chains_stars_and_loops(spark):
    shuffled = Random(5).sample(range(1000, 1200), 200)
    chains = [list(range(100)), shuffled]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    edges += [(599, leaf) for leaf in range(500, 600)] + [
        (700, 701),
        (701, 700),
        (700, 701),
        (900, 900),
    ]
    expected = {
        node: min(component)
        for component in [*chains, range(500, 600), (700, 701)]
        for node in component
    }
    assert collect_sorted_tuples(
        graph.connected_components(make_df(spark, "a int, b int", edges))
    ) == sorted(expected.items())

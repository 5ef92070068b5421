"""Test tiled top-k search against brute-force pairwise scoring."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newslake.llm.search import _split_by_magnitude, quantize, top_k_search
from tests.llm.corpus import add_conflicting_columns
from tests.support import make_df, collect_sorted_tuples


def make_vectors_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "vec_id long, vector array<long>", rows),
        "id",
        "shard",
        "block",
        "score",
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, candidate)), id_)
            for id_, candidate in candidates
            if id_ != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    "k, tile_rows, fan_in", [(5, 8192, 64), (5, 16, 3), (400, 50, 2)]
)
def test_top_k_matches_brute_force_for_any_tiling_with_ties(
    spark, k, tile_rows, fan_in
):
    rng = random.Random(k)
    rows = [
        (vec_id, [rng.randint(-2, 2) for _ in range(rng.choice([0, 3, 4, 4]))])
        for vec_id in range(-100, 200)
    ]
    result_df = top_k_search(
        make_vectors_df(spark, rows[::7]),
        make_vectors_df(spark, rows),
        k,
        tile_rows=tile_rows,
        fan_in=fan_in,
    )
    assert collect_sorted_tuples(result_df) == list(
        brute_force_top_k(rows[::7], rows, k)
    )


def test_scores_beyond_float_precision_are_exact(spark):
    rows = [(vec_id, [2**30 + 1, vec_id]) for vec_id in range(6)]
    assert collect_sorted_tuples(
        top_k_search(make_vectors_df(spark, rows), make_vectors_df(spark, rows), 2)
    ) == list(brute_force_top_k(rows, rows, 2))
    overflow_df = make_vectors_df(spark, [(1, [2**62]), (2, [-(2**62)])])
    assert collect_sorted_tuples(
        top_k_search(overflow_df, overflow_df, 1), "score"
    ) == [(1 - 2**63,), (1 - 2**63,)]


@pytest.mark.parametrize("tile_rows", [4, 8192])
def test_ranking_is_exact_when_some_scores_overflow_int64(spark, tile_rows):
    rng = random.Random(3)
    scales = [1.0] * 20 + [2.0**25, 2.0**27, 2.0**60, 2.0**120] * 3
    embeddings = [
        (vec_id, [rng.randint(-9, 9) * scale for _ in range(3)])
        for vec_id, scale in enumerate(scales)
    ]
    vectors_df = make_df(spark, "vec_id long, e array<float>", embeddings).withColumn(
        "vector", quantize(F.col("e"))
    )
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    expected = [
        (*match, max(1 - 2**63, min(score, 2**63 - 1)))
        for *match, score in brute_force_top_k(rows, rows, 29)
    ]
    assert (
        collect_sorted_tuples(
            top_k_search(vectors_df, vectors_df, 29, tile_rows=tile_rows, fan_in=3)
        )
        == expected
    )


def test_split_by_magnitude_keeps_small_vectors_on_fast_path():
    large, small = _split_by_magnitude(
        pa.table({"id": [1, 2, 3], "vector": [[1, 2], [2**40, 0], [3]]})
    )
    assert (list(large.ids), large.are_small, list(small.ids), small.are_small) == (
        [2],
        False,
        [1, 3],
        True,
    )


def test_ignores_nulls_and_deduplicates_ids(spark):
    vectors_df = make_vectors_df(
        spark,
        [(1, [1]), (1, [1]), (2, [9]), (2, [3]), (None, [5]), (3, None), (4, [None])],
    )
    assert collect_sorted_tuples(top_k_search(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, 3),
        (2, 1, 1, 3),
    ]
    assert collect_sorted_tuples(
        top_k_search(vectors_df, vectors_df, 1, exclude_own=False)
    ) == [(1, 1, 2, 3), (2, 1, 2, 9)]
    assert (
        top_k_search(vectors_df, vectors_df.limit(0), 5).isEmpty()
        and top_k_search(vectors_df.limit(0), vectors_df, 5).isEmpty()
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    cases = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf, 1.0]]
    result_df = make_df(
        spark, "embedding array<float>", [(case,) for case in cases]
    ).select(quantize(F.col("embedding")))
    assert [row[0] for row in result_df.collect()] == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
    ]

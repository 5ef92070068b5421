"""Test near-duplicate grouping against brute-force pairwise comparison, and check sketch accuracy."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from newslake.llm import near_duplicates
from newslake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from newslake.llm.ragged import Ragged
from newslake.llm.sketching import compute_similarity_sketches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    add_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_tuples


def brute_force_duplicate_groups(texts, shingle_size):
    word_lists = [
        words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        for text in texts
    ]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingle_sets[a]
            and labels[a] != labels[b]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 80 * len(shingle_sets[a] | shingle_sets[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicates(rng, count):
    """Generate texts by mutating earlier ones, so most pairs are dissimilar and some fall just below the threshold."""
    variants = [generate_words(rng, 120)]
    for _ in range(count):
        variants.append(list(rng.choice(variants)))
        for word in generate_words(rng, rng.randint(1, 4)):
            variants[-1][rng.randrange(120)] = word
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize("size, block_shingles", [(4, 1000), (5, 100_000)])
def test_groups_match_brute_force(spark, size, block_shingles):
    rng = random.Random(size)
    long_doc_words = generate_words(rng, 100_000)
    boundary_words = generate_words(rng, 99 + size)
    boundary_texts = [
        " ".join(words)
        for words in (boundary_words, boundary_words[:-20], boundary_words[21:])
    ]
    texts = [*generate_near_duplicates(rng, 300), *2 * EDGE_CASE_TEXTS, *boundary_texts]
    rng.shuffle(texts)
    expected = brute_force_duplicate_groups(texts, size)
    long_doc_id = len(texts)
    n_shingles = len(long_doc_words) - size + 1
    expected += [
        (long_doc_id, n_shingles, long_doc_id, True),
        (long_doc_id + 1, n_shingles - 5000, long_doc_id, False),
    ]
    docs_df = documents(
        spark, [*texts, " ".join(long_doc_words), " ".join(long_doc_words[5000:])]
    ).repartition(4)
    assert (
        collect_sorted_tuples(
            near_duplicate_components(
                docs_df, SimilarityConfig(size, block_shingles=block_shingles)
            )
        )
        == expected
    )


@pytest.mark.parametrize("own_words, groups", [(1, 1), (40, 1000)])
def test_avoids_quadratic_comparisons_for_large_groups_and_boilerplate(
    spark, monkeypatch, own_words, groups
):
    rng = random.Random(1)
    comparison_counts = []
    original_verified = near_duplicates._verified

    def spy_verified(tiles_df, threshold_percent):
        comparison_counts.append(
            tiles_df.selectExpr("sum(size(left) * size(right))").first()[0] or 0
        )
        return original_verified(tiles_df, threshold_percent)

    monkeypatch.setattr(near_duplicates, "_verified", spy_verified)
    shared_words = generate_words(rng, 100)
    docs_df = documents(
        spark,
        [" ".join(shared_words + generate_words(rng, own_words)) for _ in range(1000)],
    )
    assert near_duplicate_components(docs_df).where("kept").count() == groups
    assert 0 < sum(comparison_counts) < 10 * 1000


def test_large_group_representative_is_shuffled_once_per_tile_not_per_duplicate(
    spark, monkeypatch
):
    rng = random.Random(2)
    max_rows_per_key = []
    original_side_by_side = near_duplicates._side_by_side

    def spy_side_by_side(requests_df, blocks_df):
        max_rows_per_key.append(
            [
                requests_df.groupBy(key).count().agg({"count": "max"}).first()[0]
                for key in ("block", "tile")
            ]
        )
        return original_side_by_side(requests_df, blocks_df)

    monkeypatch.setattr(near_duplicates, "_side_by_side", spy_side_by_side)
    shared_words = generate_words(rng, 100)
    docs_df = documents(
        spark, [" ".join(shared_words + generate_words(rng, 1)) for _ in range(3000)]
    )
    assert (
        near_duplicate_components(docs_df, SimilarityConfig(block_shingles=10_000))
        .where("kept")
        .count()
        == 1
    )
    assert max(max_rows_per_key[0]) < 150


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = [
        "a b c",
        "a b c",
        "A  B C",
        "other",
        "another",
        "another",
        None,
        "",
        "a b c",
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts, doc_id=[1, 1, 2, 3, 3, 4, 5, 6, None]),
        "kept",
        "row",
        "component",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "a b c"),
        (1, "a b c"),
        (3, "another"),
        (5, None),
        (6, ""),
    ]


@pytest.mark.parametrize("union", [5, 50, 5000])
def test_sketches_are_dense_unbiased_and_within_minhash_variance(union):
    n_pairs = 200
    sketch_size = 160
    intersection_size = 4 * union // 5
    elements = np.random.default_rng(union).integers(
        0, 2**64, (n_pairs, union), np.uint64
    )
    superset_sketches = compute_similarity_sketches(
        Ragged.of_lengths(elements.ravel(), [union] * n_pairs), sketch_size
    )
    subset_sketches = compute_similarity_sketches(
        Ragged.of_lengths(
            elements[:, :intersection_size].ravel(), [intersection_size] * n_pairs
        ),
        sketch_size,
    )
    estimates = (superset_sketches == subset_sketches).mean(axis=1)
    assert superset_sketches.max() < np.iinfo(np.uint64).max
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 1.15 * (0.8 * 0.2 / sketch_size) ** 0.5

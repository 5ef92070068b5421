"""Test keyword proposals against brute-force scoring and check their hit counts on held-out articles."""

import math
from collections import Counter, defaultdict

import pytest

from newslake.classifier import tagging
from newslake.sources.store import Store
from tests.support import (
    collect_dicts,
    run_duckdb_sql,
    collect_sorted_tuples,
    write_tables,
)

ARTICLE_TERMS_SQL = """
SELECT DISTINCT _id, keyword_name, keyword_value
FROM articles JOIN article_keywords ON article_id = _id JOIN keywords USING (keyword_id)
WHERE keyword_name <> '' AND keyword_value <> ''
"""


def wilson_lower_bound(successes: int, trials: int, z: float = 3.0) -> float:
    proportion = successes / trials
    margin = z * math.sqrt(
        proportion * (1 - proportion) / trials + z**2 / (4 * trials**2)
    )
    return (proportion + z**2 / (2 * trials) - margin) / (1 + z**2 / trials)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_proposals_match_brute_force_top_k(spark, results, request, tables):
    data_dir = request.getfixturevalue(tables)
    article_terms = defaultdict(set)
    proposals = defaultdict(list)
    for row in run_duckdb_sql(data_dir, ARTICLE_TERMS_SQL):
        article_terms[row["_id"]].add((row["keyword_name"], row["keyword_value"]))
    articles = collect_sorted_tuples(
        tagging.extract_article_features(Store(spark, data_dir))
    )
    training = {
        article_id: features
        for article_id, day, features in articles
        if article_terms[article_id] and day and day < tagging.DEFAULT_CUTOFF
    }
    held_out = {
        article_id: features
        for article_id, _, features in articles
        if article_id not in training
    }
    feature_counts = Counter(
        feature for features in training.values() for feature in features
    )
    cooccurrences = defaultdict(Counter)
    for article_id, features in training.items():
        for feature in features:
            cooccurrences[feature].update(article_terms[article_id])

    rows = collect_sorted_tuples(
        tagging.propose_keywords(Store(spark, data_dir), results)
    )
    for article_id, rank, category, value, score, is_hit in rows:
        proposals[article_id].append(((category, value), score))
        assert rank == len(dict(proposals[article_id]))
        assert is_hit == (
            (category, value) in article_terms[article_id]
            if article_terms[article_id]
            else None
        )
    assert training and set(proposals) == set(held_out)
    for article_id, features in held_out.items():
        scores = Counter()
        for feature in features:
            scores |= Counter(
                {
                    term: wilson_lower_bound(count, feature_counts[feature])
                    for term, count in cooccurrences[feature].items()
                }
            )
        top_scores = pytest.approx([score for _, score in scores.most_common(5)])
        assert (
            [score for _, score in proposals[article_id]]
            == top_scores
            == [scores[term] for term, _ in proposals[article_id]]
        )

    assert collect_sorted_tuples(results.read(tagging.PROPOSALS_TABLE)) == [
        row[:-1] for row in rows if row[-1] is None
    ]
    [metrics] = collect_dicts(results.read(tagging.HITS_TABLE))
    assert metrics["hits"] == sum(row[-1] is True for row in rows)
    if tables == "sample_dir":
        baseline_terms = dict(cooccurrences[tagging.BASELINE_FEATURE].most_common(5))
        assert metrics["commonest_term_hits"] == sum(
            term in baseline_terms
            for article_id in held_out
            for term in article_terms[article_id]
        )
        assert metrics["hits"] >= 1.3 * metrics["commonest_term_hits"]


def test_no_proposals_without_training_articles(spark, tmp_path):
    assert tagging.suggest_missing_keywords(
        spark, write_tables(tmp_path, articles=[{"_id": "a"}])
    ).isEmpty()

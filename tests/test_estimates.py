"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import pytest

from newslake.plans import estimates
from newslake.plans.views_sql import ARTICLE_SECTIONS_CTE
from tests.support import collect_dicts, run_duckdb_sql, write_tables


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory) -> str:
    """Write a dataset whose cardinality exceeds the capacity of every sketch."""
    size = 60_000
    heavy_hitters = [term for term in range(40) for _ in range(20 + 8 * term)]
    return write_tables(
        tmp_path_factory.mktemp("long_tail"),
        articles=[{"_id": str(n), "word_count": n * n % 99_991} for n in range(size)],
        sections=[{"section_id": 1}],
        article_facts=[{"article_id": str(n), "section_id": 1} for n in range(size)],
        article_authors=[
            {"articleid": str(n), "authorid": str(n // 2)} for n in range(size)
        ],
        keywords=[
            {"keyword_id": n, "keyword_value": f"term {n}" if n else None}
            for n in range(size)
        ],
        article_keywords=[
            {"article_id": str(n), "keyword_id": n}
            for n in [*heavy_hitters[::2], *range(size), *heavy_hitters[1::2]]
        ],
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "long_tail_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = run_duckdb_sql(
        data_dir,
        f"""WITH {ARTICLE_SECTIONS_CTE}
        SELECT section_name, year(timezone('UTC', pub_date)) AS pub_year, count(DISTINCT _id) AS num_articles,
            count(DISTINCT authorid) AS approx_authors, count(DISTINCT keyword_value) AS approx_terms
        FROM articles JOIN placed ON article_id = _id LEFT JOIN article_authors ON articleid = _id
            LEFT JOIN article_keywords USING (article_id) LEFT JOIN keywords USING (keyword_id)
        GROUP BY ALL""",
    )
    rows = collect_dicts(estimates.approx_section_reach(spark, data_dir))
    actual = {(row["section_name"], row["pub_year"]): row for row in rows}
    assert len(actual) == len(exact_rows)
    for expected in exact_rows:
        row = actual[expected["section_name"], expected["pub_year"]]
        assert row["num_articles"] == expected["num_articles"]
        for name in ("approx_authors", "approx_terms"):
            assert abs(row[name] - expected[name]) <= (
                expected[name] and max(2, 0.05 * expected[name])
            )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    word_counts_sql = "SELECT type_of_material, list(word_count) AS counts FROM articles WHERE word_count NOT NULL GROUP BY ALL"
    exact_rows = run_duckdb_sql(data_dir, word_counts_sql)
    actual = {
        row["type_of_material"]: row
        for row in collect_dicts(estimates.approx_word_count_quantiles(spark, data_dir))
    }
    assert len(actual) == len(exact_rows)
    for expected in exact_rows:
        row, counts = actual[expected["type_of_material"]], expected["counts"]
        assert row["num_articles"] == len(counts)
        for value, quantile in (
            (row["p50"], 0.5),
            (row["p90"], 0.9),
            (row["p99"], 0.99),
        ):
            assert value in counts
            assert (
                sum(count < value for count in counts)
                <= (quantile + 0.002) * len(counts) + 1
            )
            assert (
                sum(count <= value for count in counts)
                >= (quantile - 0.002) * len(counts) - 1
            )


def test_frequent_keywords_include_all_heavy_hitters_and_exclude_rare_terms(
    spark, data_dir
):
    term_counts_sql = """SELECT keyword_name, keyword_value, count(*) AS n
        FROM article_keywords JOIN keywords USING (keyword_id) GROUP BY ALL"""
    exact_counts = {
        (row["keyword_name"], row["keyword_value"]): row["n"]
        for row in run_duckdb_sql(data_dir, term_counts_sql)
    }
    total = sum(exact_counts.values())
    rows = collect_dicts(estimates.approx_frequent_keywords(spark, data_dir))
    actual = {(row["keyword_name"], row["keyword_value"]): row for row in rows}
    assert len(actual) == len(rows)
    assert set(actual) >= {
        term for term, num_links in exact_counts.items() if num_links >= 0.002 * total
    }
    for term, row in actual.items():
        assert exact_counts[term] >= 0.001 * total
        assert abs(row["approx_links"] - exact_counts[term]) <= 0.001 * total
        assert row["total_links"] == total

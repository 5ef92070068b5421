"""Tests for author name disambiguation: each feature in isolation, and accuracy on deliberately merged authors."""

from collections import Counter, defaultdict
from datetime import UTC, datetime
from hashlib import shake_128
from math import comb
from statistics import mean
from string import ascii_lowercase

import pytest

from newslake.plans.namesakes import split_namesake_authors
from newslake.plans.views_sql import ARTICLE_SECTIONS_CTE
from newslake.schemas import STORE_TABLES
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_duckdb_sql,
    collect_sorted_tuples,
    write_tables,
)

SECTIONS = [
    ("Sports", "Sports"),
    ("Food", "Dining"),
    ("Arts", "Culture"),
    ("Books", "Culture"),
    ("Metro", None),
]


def resolve_articles_by_person(
    spark, folder, sections, articles
) -> dict[str, set[str]]:
    """Return each resolved person's article IDs, with trailing digits stripped.

    Each input article is an (id, authors, section_id, year, keyword_id) tuple.
    """
    data_dir = write_tables(
        folder,
        authors=[
            {"authorid": name, "lastname": name}
            for name in {name for row in articles for name in row[1]}
        ],
        sections=[
            {"section_id": n, "section_name": name, "news_desk": desk}
            for n, (name, desk) in enumerate(sections)
        ],
        keywords=[{"keyword_id": n, "keyword_value": f"term {n}"} for n in (1, 2, 3)],
        articles=[
            {"_id": i, "pub_date": year and datetime(year, 6, 1, tzinfo=UTC)}
            for i, _, _, year, _ in articles
        ],
        article_facts=[
            {"article_id": i, "section_id": section} for i, _, section, _, _ in articles
        ],
        article_authors=[
            {"articleid": i, "authorid": name}
            for i, names, *_ in articles
            for name in names
        ],
        article_keywords=[
            {"article_id": i, "keyword_id": keyword}
            for i, *_, keyword in articles
            if keyword
        ],
    )
    articles_by_person = defaultdict(set)
    for person_id, article_id in collect_sorted_tuples(
        split_namesake_authors(spark, data_dir), "person_id", "articleid"
    ):
        articles_by_person[person_id].add(article_id.rstrip("0123456789"))
    return articles_by_person


def pairwise_precision_and_recall(people: list[Counter]) -> tuple[float, float]:
    """Return pairwise clustering precision and recall, given each resolved person's article counts by true author."""
    true_positives = sum(
        comb(size, 2) for author_counts in people for size in author_counts.values()
    )
    predicted_pairs = sum(comb(author_counts.total(), 2) for author_counts in people)
    return true_positives / predicted_pairs, true_positives / sum(
        comb(size, 2) for size in sum(people, Counter()).values()
    )


def test_disambiguates_by_each_feature_type(spark, tmp_path):
    articles = [
        *((f"goal{n}", ["two"], 0, 2020, 1) for n in range(6)),
        *((f"soup{n}", ["two", "cook"], 1, 2022, 2) for n in range(4)),
        ("by term", ["two"], 4, None, 2),
        ("by coauthor", ["two", "cook"], 4, None, None),
        ("by year", ["two"], 4, 2022, None),
        ("no clue", ["two"], 4, None, None),
        *((f"desk{n}", ["one desk"], 2 + n % 2, 2021, None) for n in range(8)),
        *(
            (f"era{n}", ["father and son"], 0, 1990 if n < 4 else 2020, 1)
            for n in range(7)
        ),
    ]
    assert resolve_articles_by_person(spark, tmp_path, SECTIONS, articles) == {
        "two#1": {"goal", "no clue"},
        "two#2": {"soup", "by term", "by coauthor", "by year"},
        "cook#1": {"soup", "by coauthor"},
        "one desk#1": {"desk"},
        "father and son#1": {"era"},
        "father and son#2": {"era"},
    }


@pytest.mark.parametrize("count", [8, 26])
def test_splits_any_number_of_equally_active_namesakes(spark, tmp_path, count):
    sections = [(letter, letter) for letter in ascii_lowercase[:count]]
    articles = [
        (f"{sections[n % count][0]}{n}", ["many"], n % count, 2020, None)
        for n in range(4 * count)
    ]
    clusters = resolve_articles_by_person(spark, tmp_path, sections, articles)
    assert sorted(map(sorted, clusters.values())) == [
        [letter] for letter, _ in sections
    ]


def test_splits_same_section_namesakes_by_coauthors_and_keywords_but_not_keywords_alone(
    spark, tmp_path
):
    articles = [
        *((f"golf{n}", ["two", "caddie"], 0, 2020, 1) for n in range(7)),
        *((f"chess{n}", ["two", "second"], 0, 2020, 2) for n in range(5)),
        ("alone", ["two"], 0, 2020, 2),
        *((f"dish{n}", ["cook"], 1, 2020, 2 + n % 2) for n in range(10)),
        ("petition", ["two", *map(str, range(30_000))], 4, 2020, None),
    ]
    clusters = resolve_articles_by_person(spark, tmp_path, SECTIONS, articles)
    assert clusters["two#1"] == {"golf", "petition"} and clusters["two#2"] == {
        "chess",
        "alone",
    }
    assert len(clusters) == 30_000 + 5


def test_uses_recurring_coauthor_despite_more_prolific_one_off_coauthors(
    spark, tmp_path
):
    articles = [
        *((f"golf{n}", ["two", "caddie", f"staff{n}"], 0, 2020, 1) for n in range(4)),
        *(
            (f"chess{n}", ["two", "second", f"staff{n}"], 0, 2020, 2)
            for n in range(4, 7)
        ),
        ("by coauthor", ["two", "second", "staff7"], 4, None, None),
        *((f"news{n}", [f"staff{n % 8}"], 1, 2020, None) for n in range(80)),
    ]
    clusters = resolve_articles_by_person(spark, tmp_path, SECTIONS, articles)
    assert clusters["two#1"] == {"golf"} and clusters["two#2"] == {
        "chess",
        "by coauthor",
    }


def test_uses_recurring_coauthor_on_very_large_bylines(spark, tmp_path):
    articles = [
        *((f"goal{n}", ["two"], 0, 2020, 1) for n in range(6)),
        *((f"soup{n}", ["two", "cook"], 1, 2022, 2) for n in range(4)),
        *((f"news{n}", ["staff"], 2, 2020, None) for n in range(20)),
        ("petition", ["two", "cook", "staff", *map(str, range(2_000))], 4, None, None),
        ("appeal", ["two", "cook", "staff", *map(str, range(1_000))], 4, None, None),
    ]
    clusters = resolve_articles_by_person(spark, tmp_path, SECTIONS, articles)
    assert clusters["two#1"] == {"goal"} and clusters["two#2"] == {
        "soup",
        "petition",
        "appeal",
    }


@pytest.mark.parametrize("block_size", [2, 100])
def test_one_off_coauthor_weight_does_not_depend_on_block_size(
    spark, tmp_path, monkeypatch, block_size
):
    """Check that the split threshold is the same whether one-off coauthors are enumerated or only counted.

    An author with four articles in each of two sections of the same desk resolves to one person
    as long as one of those articles has no more than 48 coauthors.
    """
    monkeypatch.setattr("newslake.plans.namesakes.BLOCK_SIZE", block_size)
    articles = [(f"news{n}", ["staff"], 0, 2020, None) for n in range(400)]
    for name, coauthor_count in {"alike": 47, "unlike": 49}.items():
        articles += [(f"{name}{n}", [name], 2 + n % 2, 2020, None) for n in range(7)]
        articles.append(
            (f"{name}7", [name, *map(str, range(coauthor_count))], 3, 2020, None)
        )
    clusters = resolve_articles_by_person(spark, tmp_path, SECTIONS, articles)
    assert {person_id for person_id in clusters if "like" in person_id} == {
        "alike#1",
        "unlike#1",
        "unlike#2",
    }


def test_long_article_ids_are_not_shuffled_with_every_feature(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    article_count, id_length = 400, 4000
    topics = [
        ("golf", ["two", "caddie", "coach", "pro"], 1),
        ("chess", ["two", "second", "judge", "rival"], 2),
    ]
    articles = [
        (
            f"{topic} {shake_128(f'{topic}{n}'.encode()).hexdigest(id_length // 2)}",
            names,
            0,
            2020,
            keyword_id,
        )
        for topic, names, keyword_id in topics
        for n in range(article_count // 2)
    ]
    articles += [
        (f"news{n}", ["staff"], 1, 2020, None) for n in range(10 * article_count)
    ]

    def get_shuffle_write_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    clusters = resolve_articles_by_person(spark, tmp_path, SECTIONS, articles)
    assert sorted(
        sorted({i.split()[0] for i in clusters[f"two#{n}"]}) for n in (1, 2)
    ) == [["chess"], ["golf"]]
    assert 0 < get_shuffle_write_bytes() - bytes_before < 25 * article_count * id_length


def test_splits_authors_from_different_sections_merged_under_one_name(
    spark, sample_dir, tmp_path
):
    frequent_authors = run_duckdb_sql(
        sample_dir,
        f"""WITH {ARTICLE_SECTIONS_CTE}, output AS (
            SELECT authorid, section_name, count(*) AS articles
            FROM article_authors JOIN authors USING (authorid) JOIN placed ON article_id = articleid GROUP BY ALL
        )
        SELECT authorid, first(section_name ORDER BY articles DESC, section_name) AS home, sum(articles) AS n
        FROM output GROUP BY authorid HAVING n >= 12 ORDER BY n, authorid""",
    )
    author_pairs = [
        pair
        for pair in zip(frequent_authors[::2], frequent_authors[1::2])
        if pair[0]["home"] != pair[1]["home"]
    ][::2]
    merged_names = {
        author["authorid"]: f"Couple {n}"
        for n, pair in enumerate(author_pairs)
        for author in pair
    }
    tables = {
        table: run_duckdb_sql(sample_dir, f"FROM {table}") for table in STORE_TABLES
    }
    for author in tables["authors"]:
        author.update(
            firstname=None,
            middlename=None,
            lastname=merged_names.get(author["authorid"], author["authorid"]),
        )

    rows = collect_dicts(
        split_namesake_authors(spark, write_tables(tmp_path, **tables))
    )
    author_counts_by_person = defaultdict(Counter)
    for row in rows:
        if row["authorid"] in merged_names:
            author_counts_by_person[row["person_id"]][row["authorid"]] += 1
    majority_count = sum(
        max(author_counts.values())
        for author_counts in author_counts_by_person.values()
    )
    purity = majority_count / sum(map(Counter.total, author_counts_by_person.values()))
    unmerged_namesake_counts = {
        row["authorid"]: row["namesakes"]
        for row in rows
        if row["authorid"] not in merged_names
    }
    clusters_by_name = defaultdict(list)
    for person_id, author_counts in author_counts_by_person.items():
        clusters_by_name[person_id.partition("#")[0]].append(author_counts)
    precision, recall = map(
        mean, zip(*map(pairwise_precision_and_recall, clusters_by_name.values()))
    )
    assert len(author_pairs) >= 10
    assert (
        precision >= 0.7 and recall >= 0.7
    ), "leaving a couple together has a precision of about 0.5"
    assert purity >= 0.8
    assert sum(count > 1 for count in unmerged_namesake_counts.values()) <= 0.05 * len(
        unmerged_namesake_counts
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_assigns_each_author_link_to_exactly_one_person(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    author_links_sql = """SELECT DISTINCT authorid, articleid
        FROM article_authors JOIN authors USING (authorid) JOIN articles ON articleid = _id"""
    assigned_df = split_namesake_authors(spark, data_dir).select(
        "authorid", "articleid"
    )
    assert_same_rows(assigned_df, run_duckdb_sql(data_dir, author_links_sql))

"""Tests for the effects of maintenance and correction jobs on the store's tables."""

import pytest

from newslake.jobs import corrections, loader, maintenance, monthly
from newslake.plans import reports
from newslake.plans.loads import read_snapshot
from newslake.sources.store import Store
from tests.support import archive_documents, collect_sorted_tuples, write_tables


def collect_store_rows(store: Store) -> dict[str, list[tuple]]:
    tables = read_snapshot(store) | (
        {"rejected": store.read("rejected_facts")}
        if store.has("rejected_facts")
        else {}
    )
    return {table: collect_sorted_tuples(df) for table, df in tables.items()}


@pytest.fixture
def copy(spark, awkward_dir) -> Store:
    return Store(spark, awkward_dir).working_copy()


@pytest.mark.parametrize(
    ("repair", "last_table"),
    [
        (maintenance.merge_authors, "authors"),
        (maintenance.merge_keywords, "keywords"),
        (maintenance.merge_sections, "sections"),
        (maintenance.repair_facts, "article_facts"),
        (maintenance.tidy_headlines, "headlines"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_repair_is_restartable_and_idempotent(copy, monkeypatch, repair, last_table):
    reference_store = copy.base.working_copy()
    repair(reference_store)
    expected = collect_store_rows(reference_store)
    original_replace = copy.replace

    def fail_on_last_table(table, df):
        if table == last_table:
            raise InterruptedError
        return original_replace(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(copy, "replace", fail_on_last_table)
        repair(copy)
    for _ in range(2):
        repair(copy)
        assert collect_store_rows(copy) == expected


def test_none_sentinel_is_nulled_in_all_fields_of_backfilled_headlines_only(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        headlines=[
            {
                "highlight_id": 1,
                "main": "None",
                "kicker": "None",
                "sub": "None left",
                "article_id": "a",
            },
            {"highlight_id": 2, "main": "None", "kicker": "None", "sub": ""},
            {"highlight_id": 3, "main": "Unused"},
        ],
        article_facts=[
            {"article_id": "a", "highlight_id": 1},
            {"article_id": "b", "highlight_id": 2},
        ],
    )
    cleaned_rows = collect_sorted_tuples(
        maintenance.clean_headlines(spark, data_dir),
        "highlight_id",
        "main",
        "kicker",
        "sub",
    )
    assert cleaned_rows == [(1, None, None, "None left"), (2, "None", "None", None)]


def test_only_backfill_sets_article_id_on_headlines(spark, store):
    for route_name in ("MONTHLY", "DAILY", "HISTORY"):
        documents_df = archive_documents(spark, {"_id": route_name})
        loader.load_documents(
            store, documents_df, getattr(loader, route_name), steps=[loader.add_facts]
        )
    assert collect_sorted_tuples(
        store.read("headlines"), "highlight_id", "article_id"
    ) == [(1, None), (2, None), (3, "HISTORY")]


def test_corrections_modify_only_target_tables_and_are_idempotent(
    spark, copy, awkward_dir
):
    landing_dir = monthly.land_recorded_archive(spark, awkward_dir)
    before = collect_store_rows(copy)

    def apply_corrections() -> list[int]:
        changed_count = corrections.correct_articles(copy, landing_dir).count()
        return [
            changed_count,
            corrections.correct_bylines(
                copy, monthly.read_recorded_documents(spark, awkward_dir)
            ).count(),
        ]

    assert all(apply_corrections())
    after = collect_store_rows(copy)
    assert {table for table in after if after[table] != before[table]} == {
        "articles",
        "authors",
        "article_authors",
    }
    assert apply_corrections() == [0, 0] and collect_store_rows(copy) == after


def test_merge_keywords_preserves_article_keywords(copy):
    def collect_article_keywords():
        links_df = copy.read("article_keywords").join(
            copy.read("keywords"), "keyword_id"
        )
        return set(
            collect_sorted_tuples(
                links_df, "article_id", "keyword_name", "keyword_value"
            )
        )

    before = collect_article_keywords()
    maintenance.merge_keywords(copy)
    assert collect_article_keywords() == before


def test_merge_sections_preserves_fact_and_section_article_counts(copy):
    maintenance.merge_sections(copy)
    assert copy.read("article_facts").count() == copy.base.read("article_facts").count()
    assert collect_sorted_tuples(
        reports.articles_by_section(copy)
    ) == collect_sorted_tuples(reports.articles_by_section(copy.base))


def test_union_of_valid_and_rejected_facts_equals_input(copy):
    rejected_df = maintenance.repair_facts(copy)
    assert collect_sorted_tuples(
        copy.read("article_facts").unionByName(rejected_df)
    ) == collect_sorted_tuples(copy.base.read("article_facts"))


def test_compaction_preserves_rows_and_skips_tables_within_batch_limit(spark, copy):
    for section_id in (-1, -2):
        copy.append("sections", spark.sql(f"SELECT {section_id} AS section_id"))
    before = collect_store_rows(copy)
    maintenance.compact_batches(copy, max_batches=2)
    assert collect_store_rows(copy) == before
    assert len(copy.read("sections").inputFiles()) == 1
    assert copy.locations("articles") == copy.base.locations("articles")

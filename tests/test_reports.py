"""Tests for intentionally preserved report behavior and report table refreshes."""

import pytest

from newslake.jobs import catalog, incremental, refresh
from newslake.jobs.drills import LoadStopped, FaultInjectingStore
from newslake.jobs.incremental_sql import INCREMENTAL_REPORT_REFRESH
from newslake.jobs.monthly import load_archive_documents
from newslake.plans import dashboards, reports
from newslake.sources.database import Database
from newslake.sources.deliveries import read_deliveries
from newslake.sources.store import Store
from tests.support import (
    archive_documents,
    assert_same_rows,
    list_files,
    collect_dicts,
    run_duckdb_sql,
    collect_sorted_tuples,
    write_tables,
)


def test_region_mentions_use_substring_matching(spark, tmp_path):
    abstracts = [
        "America and India",
        "London.",
        "London today",
        "china",
        "Indiana",
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        articles=[
            {"_id": str(n), "abstract": text} for n, text in enumerate(abstracts)
        ],
    )
    assert collect_sorted_tuples(refresh.region_mentions(spark, data_dir)) == [(1, 3)]
    assert collect_sorted_tuples(
        dashboards.region_mentions_any_case(spark, data_dir)
    ) == [(1, 4)]


def test_training_rows_start_at_row_500_of_each_section(spark, tmp_path):
    sizes = [499, 500, 502]
    data_dir = write_tables(
        tmp_path,
        articles=[
            {"_id": f"{n:03d}", "abstract": None if n == 0 else "Same text"}
            for n in range(502)
        ],
        sections=[{"section_id": size, "section_name": f"of {size}"} for size in sizes],
        article_facts=[
            {"article_id": f"{n:03d}", "section_id": size}
            for size in sizes
            for n in range(size)
        ],
    )
    training_rows = collect_sorted_tuples(
        reports.training_rows(Store(spark, data_dir)), "section_name", "_id"
    )
    assert training_rows == [
        ("of 500", "000"),
        ("of 502", "000"),
        ("of 502", "500"),
        ("of 502", "501"),
    ]


def test_ordered_reports_are_sorted(spark, sample_dir):
    months = [
        row["publication_month"]
        for row in collect_dicts(refresh.articles_by_month(spark, sample_dir))
    ]
    counts = [
        row["num_articles"]
        for row in collect_dicts(refresh.top_author_per_desk(spark, sample_dir))
    ]
    assert months == sorted(months, key=lambda month: (month is None, month))
    assert counts == sorted(counts, reverse=True)


def test_failed_report_keeps_its_table_while_others_are_replaced(
    spark, results, awkward_dir, monkeypatch
):
    def failing_report(_):
        raise ValueError("on purpose")

    store = Store(spark, awkward_dir)
    initial_rows = {
        name: collect_sorted_tuples(df)
        for name, df in refresh.refresh_all_reports(store, results).items()
    }
    monkeypatch.setitem(refresh.REPORTS, "author_stats", failing_report)
    with pytest.raises(ValueError, match="on purpose"):
        refresh.refresh_all_reports(store, results)
    assert {
        name: collect_sorted_tuples(results.read(name)) for name in refresh.REPORTS
    } == initial_rows
    assert [name for name in refresh.REPORTS if not results.superseded(name)] == [
        "author_stats"
    ]


def test_refresh_recovers_interrupted_load_first(spark, store, results):
    with pytest.raises(LoadStopped):
        load_archive_documents(
            FaultInjectingStore(store, 1),
            archive_documents(spark, {"_id": "a", "section_name": "Arts"}),
        )
    assert collect_sorted_tuples(
        refresh.refresh_all_reports(store, results)["articles_by_section"]
    ) == [("Arts", 1)]


def test_incremental_counts_are_correct_after_failure_and_replayed_month(
    spark, results, awkward_dir, monkeypatch
):
    documents_df = read_deliveries(spark, awkward_dir, "monthly_docs")
    december_df, april_df = (
        documents_df.where(f"archive_month = {month}") for month in (12, 4)
    )
    incremental.initialize_counts(results, Store(spark, awkward_dir).read("articles"))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(results, "replace", None)
        incremental.merge_documents(results, december_df)
    for batch_df in (april_df, december_df, april_df):
        incremental.merge_documents(results, batch_df)
    assert_same_rows(
        results.read(incremental.COUNTS_TABLE),
        run_duckdb_sql(awkward_dir, INCREMENTAL_REPORT_REFRESH),
    )


def test_catalog_is_partitioned_by_month(spark, results, awkward_dir):
    published_df = catalog.publish_catalog(Store(spark, awkward_dir), results)
    partition_dirs = {
        path.split("/")[-2]
        for path in list_files(results.path)
        if path.endswith(".parquet")
    }
    months = {
        month or "__HIVE_DEFAULT_PARTITION__"
        for (month,) in collect_sorted_tuples(published_df, "publication_month")
    }
    assert partition_dirs == {f"publication_month={month}" for month in months}
    assert collect_sorted_tuples(
        Database(spark, results.path).read("article_catalog"), *published_df.columns
    ) == collect_sorted_tuples(published_df)

"""Tests that incrementally maintained join reports match a full rebuild."""

import pytest
from pyspark.sql import functions as F

from newslake.jobs import join_reports
from newslake.jobs.join_reports import SOURCE_TABLES, apply_load, update_join_reports
from newslake.jobs.refresh import REPORTS
from newslake.operators.deltas import Growth, inner_join_delta
from newslake.sources.database import Database
from newslake.sources.folders import materialize
from newslake.sources.store import Store
from tests.support import (
    assert_same_rows,
    list_files,
    get_metric_values,
    collect_dicts,
    collect_sorted_tuples,
)


class FailingDatabase(Database):
    """Database that simulates an interruption when the live by-author table is replaced."""

    def replace(self, table, *args):
        if table == join_reports.live_table_name(join_reports.BY_AUTHOR):
            raise InterruptedError
        return super().replace(table, *args)


def assert_matches_full_rebuild(store: Store, incremental_reports: dict) -> None:
    for report_name, report_df in incremental_reports.items():
        rebuilt_df = REPORTS[report_name](store)
        assert_same_rows(
            report_df.select(*rebuilt_df.columns),
            collect_dicts(rebuilt_df),
            report_name,
        )


def test_reports_match_full_rebuild_after_out_of_order_and_interrupted_loads(
    spark, store, results, awkward_dir
):
    tables = {table: Store(spark, awkward_dir).read(table) for table in SOURCE_TABLES}
    for load_number in (1, 2, 3):
        load = {
            table: df.where(F.pmod(F.xxhash64("*"), 3) == load_number - 1)
            for table, df in tables.items()
        }
        if load_number == 2:
            with pytest.raises(InterruptedError):
                apply_load(
                    store, FailingDatabase(spark, results.path), load_number, load
                )
        assert_matches_full_rebuild(
            store, apply_load(store, results, load_number, load)
        )
    files_before = list_files(store.path) | list_files(results.path)
    apply_load(store, results, 3, load)
    assert list_files(store.path) | list_files(results.path) == files_before

    store.replace("article_facts", store.read("article_facts").distinct())
    assert_matches_full_rebuild(store, update_join_reports(store, results))


def test_late_arriving_rows_join_existing_links_and_update_top_author(
    spark, store, results
):
    def run_load(number: int, **tables: str) -> dict:
        return apply_load(
            store,
            results,
            number,
            {name: spark.sql(f"VALUES {sql}") for name, sql in tables.items()},
        )

    reports = run_load(
        1,
        sections="(1, 'World', 'Foreign') t(section_id, section_name, news_desk)",
        authors="('1', 'Lim') t(authorid, lastname)",
        article_facts="('a', 1), ('b', 2), ('c', 2), ('a', null) t(article_id, section_id)",
        article_authors="('a', '1'), ('b', '2'), ('c', '2'), ('c', null) t(articleid, authorid)",
    )
    assert (
        collect_sorted_tuples(reports["top_author_per_desk"])
        == [("Foreign", None, "Lim", 1)]
        and reports["author_stats"].isEmpty()
    )
    reports = run_load(
        2,
        sections="(2, 'World', 'Foreign') t(section_id, section_name, news_desk)",
        authors="('2', 'Oye') t(authorid, lastname)",
        articles="('a', null), ('b', 10), ('c', 15) t(_id, word_count)",
    )
    assert collect_sorted_tuples(reports["top_author_per_desk"]) == [
        ("Foreign", None, "Oye", 2)
    ]
    assert collect_sorted_tuples(
        reports["author_stats"], "lastname", "avg_word_count"
    ) == [("Lim", None), ("Oye", 12.5)]
    assert collect_sorted_tuples(reports["articles_by_section"]) == [("World", 3)]


def test_small_delta_does_not_shuffle_large_tables(spark, configure):
    def make_join_input(column: str) -> Growth:
        df = spark.range(300_000).selectExpr(
            "md5(string(id)) as key", f"id as {column}"
        )
        return Growth(materialize(df), materialize(df.where(f"{column} = 7")))

    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    delta_df = inner_join_delta(
        make_join_input("left"), make_join_input("right"), "key"
    )
    assert sum(row.copies for row in delta_df.collect()) == 3
    assert max(get_metric_values(delta_df, "Exchange", "shuffleRecordsWritten")) < 10

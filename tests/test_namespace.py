"""Tests for publishing store tables to the catalog: access by name, bucketing and reuse across sessions."""

import re

import pytest

from newslake.plans import reports, reports_sql
from newslake.schemas import STORE_TABLES
from newslake.sources import folders
from newslake.sources.namespace import Namespace
from newslake.sources.store import Store
from tests.support import (
    commit_load,
    assert_same_rows,
    list_files,
    get_final_plan,
    collect_dicts,
    run_duckdb_sql,
    collect_sorted_tuples,
)

ARTICLE_JOINS = {
    reports.author_stats: reports_sql.AUTHOR_STATS,
    reports.section_keywords: reports_sql.SECTION_KEYWORDS,
    reports.top_author_per_desk: reports_sql.TOP_AUTHOR_PER_DESK,
}
ARTICLE_SHUFFLE_PATTERN = re.compile(
    r"Exchange hashpartitioning\([^)]*\b(_id|article_id|articleid)#"
)


def assert_no_shuffle_by_article(namespace) -> None:
    for report in ARTICLE_JOINS:
        plan = get_final_plan(report(namespace))
        assert (
            plan.count("Bucketed: true") >= 2
            and "Broadcast" not in plan
            and not ARTICLE_SHUFFLE_PATTERN.search(plan)
        )


def test_bucketed_article_joins_stay_shuffle_free_after_append_and_reregistration(
    spark, configure, awkward_dir, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = Store(spark, awkward_dir)
    path = str(tmp_path / "it's published")
    namespace = Namespace(spark, "newsroom", path)
    namespace.publish(store, buckets=4)
    assert ARTICLE_SHUFFLE_PATTERN.search(get_final_plan(reports.author_stats(store)))
    assert_no_shuffle_by_article(namespace)
    for report, sql in ARTICLE_JOINS.items():
        assert_same_rows(report(namespace), run_duckdb_sql(awkward_dir, sql))

    spark.sql("INSERT INTO newsroom.articles (_id, word_count) VALUES ('late', 7)")
    spark.sql(
        "INSERT INTO newsroom.authors (authorid, lastname) VALUES ('new', 'Newcomer')"
    )
    namespace.append(
        "article_authors", spark.sql("SELECT 'new' AS authorid, 'late' AS articleid")
    )
    new_author_sql = """
        SELECT word_count FROM newsroom.articles JOIN newsroom.article_authors ON _id = articleid
        JOIN newsroom.authors USING (authorid) WHERE lastname = 'Newcomer'
    """
    assert collect_sorted_tuples(spark.sql(new_author_sql)) == [(7,)]
    assert_no_shuffle_by_article(namespace)

    files_before = list_files(path)
    for table in STORE_TABLES:
        spark.sql(f"DROP TABLE newsroom.{table}")
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_namespace = Namespace(new_session, "newsroom", path)
    new_namespace.register()
    assert (
        collect_sorted_tuples(new_session.sql(new_author_sql)) == [(7,)]
        and list_files(path) == files_before
    )
    assert_no_shuffle_by_article(new_namespace)


def test_republish_replaces_tables_without_deleting_files(spark, store, awkward_dir):
    namespace = Namespace(spark, "republished")
    namespace.publish(store)
    namespace.append("articles", spark.sql("SELECT 'gone' AS _id"))
    files_before = list_files(namespace.files.path.removeprefix("file:"))
    namespace.publish(Store(spark, awkward_dir), buckets=2)
    assert sorted(namespace.tables()) == sorted(STORE_TABLES)
    assert_same_rows(
        spark.table("republished.articles"),
        collect_dicts(Store(spark, awkward_dir).read("articles")),
    )
    assert files_before and files_before < list_files(
        namespace.files.path.removeprefix("file:")
    )


def test_publish_does_not_overwrite_managed_table_with_same_name(spark, store):
    namespace = Namespace(spark, "occupied")
    spark.range(3).write.saveAsTable("occupied.authors")
    with pytest.raises(FileExistsError):
        namespace.publish(store)
    assert spark.table("occupied.authors").count() == 3


def test_update_writes_only_new_rows_and_recovers_from_partial_write(
    spark, store, configure, monkeypatch, tmp_path
):
    def make_articles_with_author_links(numbers: range) -> dict[str, list[dict]]:
        return {
            "articles": [
                {"_id": f"a{number}", "word_count": number} for number in numbers
            ],
            "article_authors": [
                {"articleid": f"a{number}", "authorid": "staff"} for number in numbers
            ],
        }

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    namespace = Namespace(spark, "current", str(tmp_path / "published"))
    with pytest.raises(FileNotFoundError, match="has not been published"):
        namespace.update(store)
    commit_load(
        store,
        **make_articles_with_author_links(range(10)),
        authors=[{"authorid": "staff", "lastname": "Misspelt"}],
    )
    namespace.publish(store, buckets=4)
    initial_files = {
        table: set(namespace.read(table).inputFiles()) for table in STORE_TABLES
    }

    commit_load(store, **make_articles_with_author_links(range(10, 30)))
    store.replace("authors", store.read("authors").replace("Misspelt", "Mended"))
    original_list_names = folders.list_names

    def fail_after_first_file(*args):
        for name in original_list_names(*args):
            yield name
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "list_names", fail_after_first_file)
        namespace.update(store)
    commit_load(store, **make_articles_with_author_links(range(30, 41)))
    namespace.update(store)

    assert collect_sorted_tuples(reports.author_stats(namespace)) == [
        (None, "Mended", 41, 20.0)
    ]
    assert not ARTICLE_SHUFFLE_PATTERN.search(
        get_final_plan(reports.author_stats(namespace))
    )
    current_files = {
        table: set(namespace.read(table).inputFiles()) for table in STORE_TABLES
    }
    assert [
        table
        for table in STORE_TABLES
        if not initial_files[table] <= current_files[table]
    ] == ["authors"]
    assert (
        spark.read.parquet(
            *current_files["articles"] - initial_files["articles"]
        ).count()
        == 31
    )
    published_files = list_files(tmp_path / "published")
    namespace.update(store)
    assert list_files(tmp_path / "published") == published_files

"""Tests for the shared loader: natural keys, ID assignment, replays, overlapping batches and failure recovery."""

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from newslake.jobs import loader, monthly, monthly_sql
from newslake.jobs.drills import LoadStopped, FaultInjectingStore
from newslake.jobs.monthly import load_archive_documents, read_recorded_documents
from newslake.plans.audits import (
    IntegrityError,
    find_integrity_violations,
    require_integrity,
)
from newslake.plans.loads import get_added_articles, read_snapshot
from newslake.schemas import AUTHOR_NAME_FIELDS, STORE_TABLES
from newslake.sources.store import Store
from tests.support import (
    archive_documents,
    assert_same_rows,
    list_files,
    recorded_stages,
    run_duckdb_sql,
    collect_sorted_tuples,
    write_tables,
)


def collect_store_rows(store: Store) -> dict[str, list[tuple]]:
    return {
        table: collect_sorted_tuples(df) for table, df in read_snapshot(store).items()
    }


def make_byline(*persons: tuple) -> dict:
    return {
        "person": [
            dict(zip((*AUTHOR_NAME_FIELDS, "rank"), person)) for person in persons
        ]
    }


@pytest.fixture(scope="module")
def uninterrupted(spark, awkward_dir) -> dict[str, list[tuple]]:
    store = Store(spark, awkward_dir).working_copy()
    load_archive_documents(store, read_recorded_documents(spark, awkward_dir))
    return collect_store_rows(store)


def test_overlapping_batches_deduplicate_articles_keeping_first_version(spark, store):
    def make_batch(*versions):
        return archive_documents(
            spark, *({"_id": i, "headline": {"main": title}} for i, title in versions)
        )

    load_archive_documents(store, make_batch(("a", "A"), ("b", "B")))
    load_archive_documents(
        store,
        make_batch(("b", "B revised"), ("c", "C"), ("c", "C revised"), ("", "no id")),
    )
    added_rows = collect_sorted_tuples(
        get_added_articles(store), "_id", "highlight_id", "main"
    )
    assert added_rows == [("a", 1, "A"), ("b", 2, "B"), ("c", 3, "C")]
    assert store.read("sections").count() == 1
    require_integrity(store)


def test_replayed_load_writes_nothing(spark, store, awkward_dir):
    assert load_archive_documents(store, read_recorded_documents(spark, awkward_dir))
    files_before = list_files(store.path)
    assert (
        load_archive_documents(store, read_recorded_documents(spark, awkward_dir))
        is None
    )
    assert list_files(store.path) == files_before


def test_catch_up_counts_new_rows_per_month_without_scanning_store(spark, tmp_path):
    tagged_doc = {
        "_id": "a",
        "keywords": [{"value": "Rain"}, None, {"value": "Rain"}, {}],
        "byline": make_byline(("Ada",)),
    }
    monthly_docs = [
        (1, tagged_doc),
        (1, tagged_doc),
        (1, {"_id": None}),
        (2, tagged_doc),
        (2, {"_id": ""}),
        (3, {"_id": "b"}),
    ]
    documents = [
        {"doc_seq": doc_seq, "archive_year": 2024, "archive_month": month, **document}
        for doc_seq, (month, document) in enumerate(monthly_docs)
    ]
    report_df = monthly.monthly_catch_up(
        spark, write_tables(tmp_path, monthly_docs=documents)
    )
    assert collect_sorted_tuples(report_df) == [
        (2024, 1, 3, 1, 1, 1, 1, 1, 1, 2, 2),
        (2024, 2, 2, 0, 0, 0, 0, 0, 0, 0, 0),
        (2024, 3, 1, 1, 0, 1, 1, 0, 0, 0, 0),
    ]
    assert [dtype for _, dtype in report_df.dtypes] == ["int"] * 2 + ["bigint"] * 9
    assert all(file.endswith("monthly_docs.parquet") for file in report_df.inputFiles())


@pytest.mark.parametrize(
    ("ids", "statistics", "highest", "reads_rows"),
    [
        ([3, None, 2**40, 2**40, -1], True, 2**40, False),
        ([3, None, 2**40, 2**40, -1], False, 2**40, True),
        ([None, None, -4], True, -4, True),
        ([None], True, 0, True),
    ],
    ids=["stated", "no statistics", "a group of nulls", "only nulls"],
)
def test_highest_id_uses_parquet_footer_statistics_when_available(
    spark, tmp_path, ids, statistics, highest, reads_rows
):
    sections = pa.table(
        {"news_desk": ["Metro"] * len(ids), "section_id": pa.array(ids, pa.int64())}
    )
    pq.write_table(
        sections,
        tmp_path / "sections.parquet",
        row_group_size=2,
        write_statistics=statistics,
    )
    with recorded_stages(spark) as stages:
        assert Store(spark, tmp_path).highest_id("sections", "section_id") == highest
    assert bool(stages) == reads_rows


def test_existing_keys_reuse_min_id_and_new_keys_continue_from_max_id(spark, tmp_path):
    existing_keywords = [
        {"keyword_id": i, "keyword_name": "subject", "keyword_value": "Rain"}
        for i in (8, 3)
    ]
    store = Store(spark, write_tables(tmp_path, keywords=existing_keywords))
    keywords = [
        {"name": "subject", "value": value, "rank": 1}
        for value in ("Snow", "Rain", "Hail", "Snow")
    ]
    load = load_archive_documents(
        store, archive_documents(spark, {"_id": "a", "keywords": keywords})
    )
    assert collect_sorted_tuples(
        store.read("keywords", [load]), "keyword_id", "keyword_value"
    ) == [(9, "Snow"), (10, "Hail")]
    assert collect_sorted_tuples(store.read("article_keywords"), "keyword_id") == [
        (3,),
        (9,),
        (10,),
    ]


@pytest.mark.parametrize(
    ("route", "sections", "keywords", "rankings"),
    [
        (loader.MONTHLY, 1, 1, [0, 3, 4]),
        (loader.DAILY, 2, 2, [1, 3, 4]),
        (loader.HISTORY, 2, 3, [2, 3]),
    ],
    ids=["monthly", "daily", "history"],
)
def test_each_route_deduplicates_on_its_own_natural_keys(
    spark, store, route, sections, keywords, rankings
):
    persons = [("Ada", None, "Lim", 2), ("Ada", "", "Lim", 1), ("Ada", None, "Lim")]
    persons += [("Ada", "B.", "Lim", 3), ("Cy", "", "", 4)]
    article_keywords = [
        {"name": "subject", "value": "Rain", "rank": rank} for rank in (1, 2, 2)
    ]
    documents_df = archive_documents(
        spark,
        {"_id": "a", "subsection_name": "Europe", "keywords": article_keywords},
        {"_id": "b", "byline": make_byline(*persons)},
    )
    loader.load_documents(store, documents_df, route)
    assert (store.read("sections").count(), store.read("keywords").count()) == (
        sections,
        keywords,
    )
    assert collect_sorted_tuples(store.read("article_authors"), "ranking") == [
        (ranking,) for ranking in rankings
    ]
    require_integrity(store)


def test_loaded_at_is_set_on_all_tables_except_facts(spark, store):
    now = datetime(2024, 5, 1, 6, tzinfo=UTC)
    document = {
        "_id": "a",
        "keywords": [{"value": "Rain"}],
        "byline": make_byline(("Ada", None, "Lim")),
    }
    loader.load_documents(
        store, archive_documents(spark, document), loader.DAILY, loaded_at=now
    )
    for table in set(STORE_TABLES) - {"article_facts"}:
        assert collect_sorted_tuples(store.read(table), "loaded_at") == [(now,)]


def test_id_of_renamed_author_is_not_reused(spark, store):
    load_archive_documents(
        store,
        archive_documents(
            spark, {"_id": "a", "byline": make_byline(("Adda", None, "Lim"))}
        ),
    )
    store.replace("authors", store.read("authors").replace("Adda", "Ada"))
    load_archive_documents(
        store,
        archive_documents(
            spark, {"_id": "b", "byline": make_byline(("Adda", None, "Lim"))}
        ),
    )
    assert len(set(collect_sorted_tuples(store.read("authors"), "authorid"))) == 2


@pytest.mark.parametrize("tables_written", [0, 1, 5, 7])
def test_retry_after_partial_write_matches_uninterrupted_load(
    spark, awkward_dir, uninterrupted, tables_written
):
    store = Store(spark, awkward_dir).working_copy()
    documents_df = read_recorded_documents(spark, awkward_dir)
    with pytest.raises(LoadStopped):
        load_archive_documents(FaultInjectingStore(store, tables_written), documents_df)
    assert sum(bool(store.batches(table)) for table in STORE_TABLES) == tables_written
    load_archive_documents(store, documents_df)
    assert collect_store_rows(store) == uninterrupted


def test_failed_load_step_leaves_no_files(spark, awkward_dir, uninterrupted, tmp_path):
    def failing_step(_):
        raise LoadStopped

    store = Store(spark, awkward_dir).working_copy(tmp_path)
    documents_df = read_recorded_documents(spark, awkward_dir)
    with pytest.raises(LoadStopped):
        load_archive_documents(store, documents_df, [*loader.ALL_STEPS, failing_step])
    assert list_files(tmp_path) == set()
    load_archive_documents(store, documents_df)
    assert collect_store_rows(store) == uninterrupted


def test_concurrent_commit_fails_load_instead_of_duplicating_rows(spark, store):
    def commit_concurrent_load(_):
        load_archive_documents(store, archive_documents(spark, {"_id": "a"}))

    documents_df = archive_documents(spark, {"_id": "a"}, {"_id": "b"})
    with pytest.raises(FileExistsError):
        load_archive_documents(
            store, documents_df, [*loader.ALL_STEPS, commit_concurrent_load]
        )
    load_archive_documents(store, documents_df)
    assert collect_sorted_tuples(store.read("article_facts")) == [
        ("a", 1, 1),
        ("b", 1, 2),
    ]


def test_result_does_not_depend_on_partitioning(
    spark, awkward_dir, uninterrupted, configure
):
    configure(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )
    store = Store(spark, awkward_dir).working_copy()
    load_archive_documents(
        store, read_recorded_documents(spark, awkward_dir).repartition(7)
    )
    assert collect_store_rows(store) == uninterrupted


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_existing_authors_keep_ids_and_new_authors_get_unused_ids(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    links_df = monthly.monthly_load_authors(spark, data_dir)
    assert_same_rows(
        links_df.drop("authorid"),
        run_duckdb_sql(data_dir, monthly_sql.NEW_AUTHOR_LINKS),
    )
    authors = collect_sorted_tuples(
        links_df.select("stored_authorid", "authorid", *AUTHOR_NAME_FIELDS).distinct()
    )
    stored_ids = {
        row["authorid"]
        for row in run_duckdb_sql(data_dir, "SELECT authorid FROM authors")
    }
    assert (
        len({row[1] for row in authors})
        == len({row[2:] for row in authors})
        == len(authors)
    )
    assert all(
        assigned_id not in stored_ids if stored_id is None else assigned_id == stored_id
        for stored_id, assigned_id, *_ in authors
    )


def test_integrity_check_reports_duplicates_orphans_and_missing_facts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        articles=[{"_id": "twice"}, {"_id": "never"}],
        sections=[{"section_id": 1}],
        headlines=[{"highlight_id": 1}],
        article_facts=[
            {"article_id": "twice", "section_id": section, "highlight_id": 1}
            for section in (1, 2)
        ],
    )
    violations = collect_sorted_tuples(
        find_integrity_violations(Store(spark, data_dir)), "table_name", "id", "held"
    )
    assert violations == [
        ("article_facts", "never", 0),
        ("article_facts", "twice", 2),
        ("sections", "2", 0),
    ]
    with pytest.raises(IntegrityError):
        require_integrity(Store(spark, data_dir))

"""Tests for the backfill jobs that decode Python literals, checked against ``ast.literal_eval``."""

import ast

import pytest

from newslake.jobs import backfill
from newslake.schemas import (
    AUTHOR_NAME_FIELDS,
    HEADLINE_FIELDS,
    KEYWORD_SCHEMA,
    KEYWORD_FIELDS,
)
from newslake.sources.deliveries import read_deliveries
from newslake.sources.deliveries_sql import leading_date, rounded_count
from tests.support import (
    assert_same_rows,
    make_df,
    run_duckdb_sql,
    collect_sorted_tuples,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_archive_rows(data_dir: str) -> list[dict]:
    return run_duckdb_sql(data_dir, "SELECT * FROM archive_rows ORDER BY row_no")


def read_deduplicated_rows(data_dir: str, columns: str = "*") -> list[dict]:
    return run_duckdb_sql(
        data_dir,
        f"SELECT DISTINCT ON (_id) {columns} FROM archive_rows WHERE _id <> '' ORDER BY row_no",
    )


def decode(row: dict, column: str):
    try:
        value = ast.literal_eval(row[column])
    except (SyntaxError, ValueError):
        return None
    if column == "headline":
        return value if isinstance(value, dict) else None
    value = [value] if column == "byline" and isinstance(value, dict) else value
    return (
        value
        if isinstance(value, list) and all(isinstance(entry, dict) for entry in value)
        else None
    )


def authors(row: dict) -> dict[tuple, int | None]:
    rank_by_name = {}
    for person in (decode(row, "byline") or [{}])[0].get("person") or []:
        if person and person.get("firstname") and person.get("lastname"):
            rank_by_name.setdefault(
                tuple(person.get(field) or "" for field in AUTHOR_NAME_FIELDS),
                person.get("rank"),
            )
    return rank_by_name


def test_assigns_sequential_id_to_each_keyword_occurrence(spark, data_dir):
    occurrences = [
        (row["_id"], entry)
        for row in read_archive_rows(data_dir)
        for entry in decode(row, "keywords") or []
    ]
    expected = [
        {
            "keyword_id": keyword_id,
            **dict(zip(KEYWORD_FIELDS, map(entry.get, KEYWORD_SCHEMA.names))),
            "article_id": article_id,
        }
        for keyword_id, (article_id, entry) in enumerate(occurrences, start=1)
    ]
    assert_same_rows(backfill.backfill_keywords(spark, data_dir), expected)


def test_assigns_sequential_headline_ids_in_row_order(spark, data_dir):
    headlines = [
        (row["_id"], decode(row, "headline")) for row in read_archive_rows(data_dir)
    ]
    valid_headlines = [
        (article_id, headline)
        for article_id, headline in headlines
        if headline is not None
    ]
    expected = [
        {
            "highlight_id": highlight_id,
            **{field: headline.get(field) for field in HEADLINE_FIELDS},
            "article_id": article_id,
        }
        for highlight_id, (article_id, headline) in enumerate(valid_headlines, start=1)
    ]
    assert_same_rows(backfill.backfill_headlines(spark, data_dir), expected)


def test_reports_undecodable_cells_as_rejects(spark, data_dir):
    expected = [
        {
            "row_no": row["row_no"],
            "column_name": column,
            "_id": row["_id"],
            "cell": row[column],
        }
        for row in read_archive_rows(data_dir)
        for column in ("headline", "keywords", "byline")
        if row[column] and decode(row, column) is None
    ]
    assert_same_rows(backfill.archive_cell_rejects(spark, data_dir), expected)


def test_assigns_one_author_id_per_full_name(spark, data_dir):
    links_df = backfill.backfill_authors(spark, data_dir)
    expected = [
        {
            "articleid": row["_id"],
            **dict(zip(AUTHOR_NAME_FIELDS, name)),
            "ranking": rank,
        }
        for row in read_deduplicated_rows(data_dir)
        for name, rank in authors(row).items()
    ]
    assert_same_rows(links_df.drop("authorid"), expected)
    author_rows = set(collect_sorted_tuples(links_df, "authorid", *AUTHOR_NAME_FIELDS))
    assert (
        len({row[0] for row in author_rows})
        == len({row[1:] for row in author_rows})
        == len(author_rows)
    )


def test_rejects_orphaned_and_duplicate_author_links(spark, data_dir):
    stored_ids = {
        row["_id"] for row in run_duckdb_sql(data_dir, "SELECT _id FROM articles")
    }
    expected = []
    for row in read_deduplicated_rows(data_dir):
        seen_names = []
        for position, person in enumerate(
            (decode(row, "byline") or [{}])[0].get("person") or [], start=1
        ):
            if person and person.get("firstname") and person.get("lastname"):
                name = {field: person.get(field) or "" for field in AUTHOR_NAME_FIELDS}
                reason = (
                    "unknown_article"
                    if row["_id"] not in stored_ids
                    else "repeated_link" if name in seen_names else None
                )
                link = {
                    "row_no": row["row_no"],
                    "position": position,
                    "articleid": row["_id"],
                    **name,
                }
                expected += (
                    [link | {"ranking": person.get("rank"), "reason": reason}]
                    if reason
                    else []
                )
                seen_names.append(name)
    assert_same_rows(backfill.backfill_author_rejects(spark, data_dir), expected)


def test_decodes_only_rows_that_will_be_stored(spark, store, awkward_dir, monkeypatch):
    decoded_counts = []
    original_history_documents = backfill.history_documents

    def spy_history_documents(scratch, df):
        decoded_counts.append(df.count())
        return original_history_documents(scratch, df)

    monkeypatch.setattr(backfill, "history_documents", spy_history_documents)
    for _ in range(2):
        backfill.load_history(
            store, read_deliveries(spark, awkward_dir, "archive_rows")
        )
    assert decoded_counts == [len(read_deduplicated_rows(awkward_dir)), 0]


def test_fills_null_headline_fields_with_placeholder(spark, results):
    df = make_df(
        spark,
        "row_no bigint, _id string, headline string",
        [(1, None, "{'main': '', 'kicker': None}")],
    )
    headlines_df = backfill.replace_headlines(results, df, none_as="None")
    assert collect_sorted_tuples(headlines_df, "main", "kicker", "article_id") == [
        ("", "None", None)
    ]


def test_backfill_preserves_every_article(spark, data_dir):
    scalar_columns = f"""_id, {leading_date("pub_date")} AS pub_date, {rounded_count("word_count")} AS word_count,
        nullif(COLUMNS(['section_name', 'subsection_name', 'news_desk']), '')"""
    expected = [
        {
            **typed_row,
            "main": (decode(row, "headline") or {}).get("main"),
            "num_authors": len(authors(row)),
            "num_keywords": len(decode(row, "keywords") or []),
        }
        for row, typed_row in zip(
            read_deduplicated_rows(data_dir),
            read_deduplicated_rows(data_dir, scalar_columns),
        )
    ]
    assert_same_rows(backfill.backfill_archive(spark, data_dir), expected)


def test_create_author_tables_rejects_duplicates_and_fails_if_tables_exist(
    spark, results
):
    persons = [{"firstname": "Ada", "lastname": "Lim", "rank": rank} for rank in (2, 1)]
    df = make_df(
        spark,
        "row_no bigint, _id string, byline string",
        [(1, "a", repr({"person": persons}))],
    )
    backfill.create_author_tables(results, df)
    assert collect_sorted_tuples(results.read("article_authors"), "ranking") == [(2,)]
    assert collect_sorted_tuples(
        results.read("article_author_rejects"), "ranking", "reason"
    ) == [(1, "repeated_link")]
    with pytest.raises(FileExistsError):
        backfill.create_author_tables(results, df)


def test_replace_keyword_uses_is_idempotent_for_rows_and_rejects(
    spark, results, awkward_dir
):
    df = read_deliveries(spark, awkward_dir, "archive_rows")
    first_run = collect_sorted_tuples(backfill.replace_keyword_uses(results, df))
    assert (
        collect_sorted_tuples(backfill.replace_keyword_uses(results, df.repartition(5)))
        == first_run
    )
    expected_rejects = [
        (row["row_no"],)
        for row in read_archive_rows(awkward_dir)
        if row["keywords"] and decode(row, "keywords") is None
    ]
    assert (
        expected_rejects
        and collect_sorted_tuples(results.read("keywords_cell_rejects"), "row_no")
        == expected_rejects
    )


def test_replace_complete_rows_is_idempotent(spark, results, awkward_dir):
    cleaned_df = backfill.replace_complete_rows(
        results, read_deliveries(spark, awkward_dir, "archive_rows")
    )
    assert collect_sorted_tuples(
        backfill.replace_complete_rows(results, cleaned_df)
    ) == collect_sorted_tuples(cleaned_df)

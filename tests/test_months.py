"""Tests for overwriting individual publication-month partitions. All articles are fictional."""

import json
import shutil
from pathlib import Path

import pytest

from newslake.jobs.archive import upsert_documents
from newslake.jobs.corrections import correct_articles
from newslake.jobs.maintenance import compact_batches
from newslake.jobs.monthly import load_archive_documents
from newslake.sources import database
from newslake.sources.database import Database
from newslake.sources.months import MonthPartitionedTable, publication_month
from tests.support import archive_documents, collect_sorted_tuples


def article(name: str, month: int | None, abstract: str | None = "first") -> dict:
    return {
        "_id": name,
        "pub_date": month and f"2024-{month:02d}-15T00:00:00Z",
        "abstract": abstract,
    }


def get_files_by_month(table: MonthPartitionedTable) -> dict[str | None, str]:
    return dict(
        table.database.read("articles")
        .select(publication_month(), "_metadata.file_path")
        .collect()
    )


@pytest.fixture
def articles(spark, store, results) -> MonthPartitionedTable:
    table = MonthPartitionedTable(results)
    table.start(store.read("articles"))
    upsert_documents(
        table, archive_documents(spark, *map(article, "abcde", [1, 1, 2, 3, None]))
    )
    return table


def test_upsert_rewrites_only_changed_partitions_and_drops_empty_ones(spark, articles):
    before = get_files_by_month(articles)
    revisions = article("a", 1, "draft"), article("a", 1, None)
    updates_df = archive_documents(spark, *revisions, article("c", 4), article("d", 3))
    changes_by_month = upsert_documents(articles, updates_df)
    assert changes_by_month == {
        "2024-01": (0, 1, 0, 0),
        "2024-02": (0, 0, 0, 1),
        "2024-04": (0, 0, 1, 0),
    }
    after = get_files_by_month(articles)
    assert {month for month in after if after[month] == before.get(month)} == {
        "2024-03",
        None,
    }
    assert (
        "2024-02" not in after
        and len(articles.read(["2024-04", None]).inputFiles()) == 2
    )
    assert collect_sorted_tuples(articles.read(["2024-01"]), "_id", "abstract") == [
        ("a", None),
        ("b", "first"),
    ]
    assert (
        upsert_documents(articles, updates_df) == {}
        and get_files_by_month(articles) == after
    )


def test_interrupted_upsert_changes_nothing_and_can_be_retried(
    spark, articles, monkeypatch
):
    def interrupt(*_) -> None:
        raise InterruptedError

    before = get_files_by_month(articles)
    updates_df = archive_documents(spark, article("c", 1), article("f", None))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(database, "move_folder", interrupt)
        upsert_documents(articles, updates_df)
    assert get_files_by_month(articles) == before
    assert set(upsert_documents(articles, updates_df)) == {"2024-01", "2024-02", None}
    assert collect_sorted_tuples(articles.database.read("articles"), "_id") == [
        (name,) for name in "abcdef"
    ]


def test_copy_without_superseded_folders_contains_all_rows(spark, articles, tmp_path):
    upsert_documents(articles, archive_documents(spark, article("a", 1, "second")))
    superseded = articles.database.superseded("articles")
    assert [Path(folder).name for folder in superseded] == [
        "00000001",
        "publication_month=2024-01",
    ]
    shutil.copytree(
        articles.database.path,
        tmp_path / "copy",
        ignore=lambda parent, names: [
            n for n in names if f"{parent}/{n}" in superseded
        ],
    )
    copy_df = Database(spark, tmp_path / "copy").read("articles")
    assert collect_sorted_tuples(copy_df) == collect_sorted_tuples(
        articles.database.read("articles")
    )
    assert all("/copy/" in path for path in copy_df.inputFiles())


def test_correction_rewrites_only_affected_store_partition(spark, store, tmp_path):
    folder = tmp_path / "archive" / "year=2024" / "month=4"
    folder.mkdir(parents=True)

    def apply_correction(document: dict) -> dict[str | None, str]:
        (folder / "1.json").write_text(json.dumps({"response": {"docs": [document]}}))
        correct_articles(store, str(tmp_path / "archive"))
        return get_files_by_month(MonthPartitionedTable(store))

    load_archive_documents(
        store, archive_documents(spark, article("a", 1), article("b", 2))
    )
    before = apply_correction(article("a", 1, "second"))
    load_archive_documents(
        store, archive_documents(spark, article("b", 2), article("c", 3))
    )
    after = apply_correction(article("b", 2, "third"))
    assert (
        after["2024-01"] == before["2024-01"] and after["2024-02"] != before["2024-02"]
    )
    assert collect_sorted_tuples(store.read("articles"), "_id", "abstract") == [
        ("a", "second"),
        ("b", "third"),
        ("c", "first"),
    ]

    load_archive_documents(store, archive_documents(spark, article("d", 3)))
    compact_batches(store, max_batches=0)
    assert len(store.locations("articles")) == 3 and store.read("articles").count() == 4
    assert (
        get_files_by_month(MonthPartitionedTable(store))["2024-01"] == before["2024-01"]
    )

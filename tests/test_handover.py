"""Tests for exporting the store to CSV."""

from newslake.jobs.handover import ARTICLES_EXPORT, export_store_files, write_exports
from tests.support import recorded_stages, collect_sorted_tuples, write_tables


def test_exported_articles_are_shuffled_once(spark, configure, store, tmp_path):
    store.replace("articles", spark.range(1000).selectExpr("id as _id"))
    store.replace("sections", spark.range(1).selectExpr("id as section_id"))
    store.replace(
        "article_facts",
        spark.range(1).selectExpr("id as article_id", "id as section_id"),
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with recorded_stages(spark) as stages:
        write_exports(store, str(tmp_path / "exports"))
    assert sum(stage.shuffleWriteRecords() >= 1000 for stage in stages) == 1


def test_export_preserves_null_and_duplicate_ids_and_ignores_orphan_facts(
    spark, tmp_path
):
    facts = [
        ("a", 7),
        ("a", 7),
        ("a", 5),
        ("a", 1),
        ("b", 1),
        ("b", None),
        ("orphan", 5),
        (None, 5),
        ("", 7),
    ]
    data_dir = write_tables(
        tmp_path,
        articles=[{"_id": article_id} for article_id in ("c", "a", None, "b", "a", "")],
        sections=[{"section_id": 5}, {"section_id": 5}, {"section_id": 7}],
        article_facts=[
            {"article_id": article_id, "section_id": section_id}
            for article_id, section_id in facts
        ],
    )
    records = export_store_files(spark, data_dir).where("file_name = 'article.csv'")
    fields = [
        records["fields"][ARTICLES_EXPORT.fields.index(name)]
        for name in ("_id", "section_id")
    ]
    expected = [
        (1, "", ""),
        (2, "", "7"),
        (3, "a", "5"),
        (4, "a", "5"),
        (5, "b", ""),
        (6, "c", ""),
    ]
    assert collect_sorted_tuples(records.select("record_id", *fields)) == expected

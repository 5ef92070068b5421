"""End-to-end CLI tests, from landed files to reports."""

from functools import partial

import pytest

from newslake.cli import main
from newslake.jobs.sequences_sql import REBUILD_STORE_FROM_ALL_ROUTES
from newslake.plans.audits import IntegrityError
from newslake.session import run_concurrently
from newslake.sources.archive import land_archive, land_whole_months
from newslake.sources.csv_files import write_history_csv
from newslake.sources.database import Database
from newslake.sources.deliveries import read_deliveries
from tests.support import assert_same_rows, run_duckdb_sql


def test_builds_repairs_and_reports_on_store(spark, awkward_dir, tmp_path):
    write_history_csv(
        read_deliveries(spark, awkward_dir, "archive_rows"), f"{tmp_path}/history"
    )
    land_archive(
        read_deliveries(spark, awkward_dir, "monthly_docs"), f"{tmp_path}/archive"
    )
    read_deliveries(spark, awkward_dir, "daily_pages").write.json(f"{tmp_path}/pages")
    store_arg = f"--store={tmp_path}/store"
    results_arg = f"--results={tmp_path}/results"
    for args in (
        ["backfill", store_arg, f"--source={tmp_path}/history", "--id-column=_id"],
        [
            "load-month",
            store_arg,
            f"--source={tmp_path}/archive",
            "--run-date=2024-01-01",
        ],
        [
            "load-feed",
            store_arg,
            f"--source={tmp_path}/pages",
            f"--checkpoint={tmp_path}/checkpoint",
            "--file-format=json",
        ],
        ["repair", store_arg],
        [
            "month-end",
            store_arg,
            results_arg,
            f"--source={tmp_path}/archive",
            "--run-date=2024-05-01",
        ],
        ["correct", store_arg, f"--source={tmp_path}/archive"],
        ["export", store_arg, f"--target={tmp_path}/exports"],
        [
            "import-exports",
            store_arg,
            f"--results={tmp_path}/imported",
            f"--source={tmp_path}/exports",
        ],
        ["check", store_arg],
        ["catalog", store_arg, results_arg],
    ):
        main(args, spark)
    assert Database(spark, tmp_path / "imported").read("article_rejects").isEmpty()
    catalog = Database(spark, tmp_path / "results").read("article_catalog")
    assert_same_rows(
        catalog.select("_id"),
        run_duckdb_sql(
            awkward_dir, f"SELECT _id FROM ({REBUILD_STORE_FROM_ALL_ROUTES})"
        ),
    )


def test_additional_jobs_write_their_output_tables(
    spark, awkward_dir, results, tmp_path
):
    write_history_csv(
        read_deliveries(spark, awkward_dir, "archive_rows"), f"{tmp_path}/history"
    )
    land_whole_months(
        read_deliveries(spark, awkward_dir, "monthly_docs"), f"{tmp_path}/archive"
    )
    store_arg = f"--store={awkward_dir}"
    results_arg = f"--results={results.path}"
    archive_arg = f"--source={tmp_path}/archive"
    args_by_table = {
        "history": [
            "load-csv",
            results_arg,
            f"--source={tmp_path}/history",
            "--table=history",
        ],
        "archive_documents": ["ingest-archive", results_arg, archive_arg],
        "articles": [
            "sync-months",
            store_arg,
            f"--target={results.path}",
            archive_arg,
            "--run-date=2024-05-01",
        ],
        "feed_flat_documents": [
            "discover-feed",
            results_arg,
            f"--source={awkward_dir}/daily_pages.parquet",
        ],
        "live_author_stats": ["update-reports", store_arg, results_arg],
        "live_section_classifier": ["update-model", store_arg, results_arg],
        "keyword_rules": [
            "suggest-keywords",
            store_arg,
            results_arg,
            "--cutoff=2024-01-01",
        ],
        "collated_authors": ["collate-authors", store_arg, results_arg],
        "sql/authors": [
            "publish",
            store_arg,
            "--namespace=scheduled",
            f"--target={results.path}/sql",
            "--buckets=2",
        ],
    }
    run_concurrently(
        spark, [partial(main, args, spark) for args in args_by_table.values()]
    )
    main(
        [
            "update-published",
            store_arg,
            "--namespace=scheduled",
            f"--target={results.path}/sql",
        ],
        spark,
    )
    assert [table for table in args_by_table if results.read(table).isEmpty()] == []


def test_analyse_writes_table_named_after_plan_and_rejects_unknown_plan(
    spark, awkward_dir, results, capsys
):
    args = ["analyse", "--store", awkward_dir, "--results", results.path, "--plan"]
    main([*args, "audits.key_high_water"], spark)
    assert results.read("key_high_water").count() == 3
    with pytest.raises(SystemExit):
        main([*args, "audits.misspelt"], spark)
    assert "no audits.misspelt" in capsys.readouterr().err


def test_watch_feed_quarantines_all_failed_polls(spark, awkward_dir, results, tmp_path):
    read_deliveries(spark, awkward_dir, "daily_pages").write.parquet(
        f"{tmp_path}/pages"
    )
    path_args = [
        f"--results={results.path}",
        f"--source={tmp_path}/pages",
        f"--checkpoint={tmp_path}/checkpoint",
    ]
    main(["watch-feed", *path_args], spark)
    [num_failed] = results.read("feed_health").selectExpr("sum(failed_polls)").first()
    assert results.read("failed_polls").count() == num_failed > 0


def test_check_raises_on_integrity_violations(spark, awkward_dir):
    with pytest.raises(IntegrityError):
        main(["check", "--store", awkward_dir], spark)

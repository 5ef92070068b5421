"""Pipelines that run several jobs in sequence. Every stage is idempotent, so an interrupted pipeline can be rerun."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.classifier.scoring import METRICS_TABLE, retrain_and_score
from newslake.jobs.backfill import load_history
from newslake.jobs.monthly import (
    DEFAULT_RUN_DATE,
    land_recorded_archive,
    load_archive_documents,
    load_previous_month,
    read_recorded_documents,
)
from newslake.jobs.refresh import refresh_all_reports
from newslake.operators.cleaning import union_batches
from newslake.plans.audits import require_integrity
from newslake.sources.archive import Month
from newslake.sources.database import Database
from newslake.sources.deliveries import read_deliveries
from newslake.sources.store import Store
from newslake.streaming.daily import load_pages


def run_month_end(
    store: Store,
    results_db: Database,
    landing_dir: str,
    run_date: date,
    multi_line: bool = False,
) -> str | None:
    """Load the previous month's archive, rebuild the reports, then retrain and evaluate the classifier.

    Returns the load label, or ``None`` if the month had no new data.
    """
    load_label = load_previous_month(store, landing_dir, run_date, multi_line)
    reports = refresh_all_reports(store, results_db)
    retrain_and_score(results_db, reports["classification_input"])
    return load_label


def rebuild_store(
    store: Store, history: DataFrame, documents: DataFrame, pages: DataFrame
) -> dict[str, str | None]:
    """Load historical rows, archive documents and feed pages in that order, then run the integrity checks.

    Returns the load label for each ingestion route.
    """
    load_labels = {
        "archive": load_history(store, history),
        "monthly": load_archive_documents(store, documents),
        "daily": load_pages(store, pages),
    }
    require_integrity(store)
    return load_labels


def month_end_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the month-end pipeline and count added articles, training rows and correct predictions per section."""
    store = Store(spark, data_dir).working_copy()
    results_db = Database.temporary(spark)
    load_label = run_month_end(
        store,
        results_db,
        land_recorded_archive(spark, data_dir, Month.before(run_date)),
        run_date,
    )
    added_by_section = (
        store.read("article_facts", [load_label])
        .join(store.read("sections"), "section_id")
        .groupBy("section_name")
    )
    metrics_df = results_db.read(METRICS_TABLE).selectExpr(
        "group_name as section_name",
        "actual_count as training_rows",
        "correct_predictions",
    )
    return (
        results_db.read("articles_by_section")
        .where(F.isnotnull("section_name"))
        .join(
            added_by_section.agg(F.count("*").alias("added_articles")),
            "section_name",
            "left",
        )
        .join(metrics_df, "section_name", "left")
        .fillna(0)
    )


def rebuild_store_from_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a store from all recorded source data and return each article with the route that ingested it."""
    store = Store.temporary(spark)
    history, pages = (
        read_deliveries(spark, data_dir, table)
        for table in ("archive_rows", "daily_pages")
    )
    load_labels = rebuild_store(
        store, history, read_recorded_documents(spark, data_dir), pages
    )
    return (
        union_batches(
            store.read("articles", [label]).withColumn("route", F.lit(route))
            for route, label in load_labels.items()
        )
        .join(store.read("article_facts").withColumnRenamed("article_id", "_id"), "_id")
        .join(store.read("sections"), "section_id")
        .select("_id", "route", "section_name", "news_desk", "pub_date")
    )

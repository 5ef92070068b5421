"""Rebuild the report tables in a separate results database."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.operators.cleaning import count_rows
from newslake.plans import reports
from newslake.session import run_concurrently
from newslake.sources.database import Database
from newslake.sources.store import Store

REPORTS = {
    "articles_by_month": reports.articles_by_month,
    "articles_by_type": reports.articles_by_type,
    "articles_by_section": reports.articles_by_section,
    "author_stats": reports.author_stats,
    "region_mentions": reports.region_mentions,
    "section_keywords": reports.section_keywords,
    "top_keywords": reports.top_keywords,
    "top_author_per_desk": reports.top_author_per_desk,
    "classification_input": reports.classification_input,
}


def refresh_report(store: Store, results: Database, name: str) -> DataFrame:
    """Overwrite one report table and return it. If the rebuild fails, the previous version is preserved."""
    return results.replace(name, REPORTS[name](store))


def refresh_all_reports(store: Store, results: Database) -> dict[str, DataFrame]:
    """Overwrite all nine report tables concurrently. A failure in one does not block the others."""
    store.recover()
    tasks = [partial(refresh_report, store, results, name) for name in REPORTS]
    return dict(zip(REPORTS, run_concurrently(store.spark, tasks)))


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all nine reports and return their row counts."""
    return count_rows(
        refresh_all_reports(Store(spark, data_dir), Database.temporary(spark))
    )


def _run_report_refresh(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return refresh_report(Store(spark, data_dir), Database.temporary(spark), name)


def articles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the article counts per month and return them in chronological order."""
    return _run_report_refresh(spark, data_dir, "articles_by_month").orderBy(
        F.asc_nulls_last("publication_month")
    )


def articles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the article counts per material type."""
    return _run_report_refresh(spark, data_dir, "articles_by_type")


def articles_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the article counts per section name."""
    return _run_report_refresh(spark, data_dir, "articles_by_section")


def author_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the article count and average article length per author."""
    return _run_report_refresh(spark, data_dir, "author_stats")


def region_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the counts of abstracts that mention America and that mention other regions."""
    return _run_report_refresh(spark, data_dir, "region_mentions")


def section_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the list of keywords used in each section."""
    return _run_report_refresh(spark, data_dir, "section_keywords")


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five most frequent keywords per category."""
    return _run_report_refresh(spark, data_dir, "top_keywords")


def top_author_per_desk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the top author per news desk and return the rows by descending article count."""
    return _run_report_refresh(spark, data_dir, "top_author_per_desk").orderBy(
        F.desc("num_articles"), "news_desk"
    )


def classification_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the classifier's training table from the articles of the larger sections."""
    return _run_report_refresh(spark, data_dir, "classification_input")

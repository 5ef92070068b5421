"""Jobs that sync tables with the monthly archive: its raw documents and the latest version of each article."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.dates import iso_instant
from newslake.functions.text import is_filled
from newslake.operators.cleaning import union_batches
from newslake.schemas import ARTICLE_FIELDS
from newslake.sources.archive import (
    Month,
    land_whole_months,
    list_landed_months,
    read_archive_month,
    read_whole_months,
)
from newslake.sources.database import Database
from newslake.sources.deliveries import read_deliveries
from newslake.sources.folders import Scratch
from newslake.sources.months import (
    MONTH_COLUMN,
    MonthPartitionedTable,
    publication_month,
)
from newslake.sources.store import Store

DOCUMENTS_TABLE = "archive_documents"


class MonthChanges(NamedTuple):
    """Change counts for one publication month partition after an upsert."""

    added_articles: int
    updated_articles: int
    moved_in: int
    moved_out: int


def ingest_responses(database: Database, landing_path: str) -> DataFrame:
    """Overwrite ``archive_documents`` with the landed documents and their positions, unless a response is truncated."""
    return database.replace(
        DOCUMENTS_TABLE, read_whole_months(database.spark, landing_path)
    )


def _count_changes_by_month(changes_df: DataFrame) -> dict[str | None, MonthChanges]:
    """Count changed articles per month. An article that moves is counted in both its old and new months."""
    exists = F.isnotnull("stored")
    same_month = publication_month("stored.pub_date").eqNullSafe(publication_month())
    change_type = (
        F.when(~exists, "added_articles")
        .when(same_month, "updated_articles")
        .otherwise("moved_in")
    )
    upserts_df = changes_df.select(publication_month(), change_type.alias("event"))
    moved_df = changes_df.where(exists & ~same_month).select(
        publication_month("stored.pub_date"), F.lit("moved_out")
    )
    counts = (F.count_if(F.col("event") == event) for event in MonthChanges._fields)
    return {
        month: MonthChanges(*row)
        for month, *row in upserts_df.union(moved_df)
        .groupBy(MONTH_COLUMN)
        .agg(*counts)
        .collect()
    }


def upsert_documents(
    articles: MonthPartitionedTable, documents_df: DataFrame
) -> dict[str | None, MonthChanges]:
    """Upsert the latest version of each article by ``arrival`` and return change counts for the affected months.

    Documents without an ID are dropped, and incoming nulls overwrite stored values. Only the affected partitions are
    rewritten, in a single step, so an interrupted run can be retried and rerunning a completed one is a no-op.
    """
    article = F.struct(*ARTICLE_FIELDS)
    valid_df = documents_df.where(is_filled("_id")).withColumn(
        "pub_date", iso_instant("pub_date")
    )
    with Scratch(articles.database.spark) as scratch:
        latest_df = scratch.save(
            valid_df.groupBy("_id")
            .agg(F.max_by(article, "arrival").alias("last"))
            .select("last.*")
        )
        stored_df = articles.read(articles.months_holding(latest_df)).join(
            latest_df.select("_id"), "_id", "left_semi"
        )
        joined_df = latest_df.join(
            stored_df.withColumn("stored", article).drop(
                MONTH_COLUMN, *ARTICLE_FIELDS[1:]
            ),
            "_id",
            "left",
        )
        changes_df = scratch.save(joined_df.where(~article.eqNullSafe(F.col("stored"))))
        month_changes = _count_changes_by_month(changes_df)
        if month_changes:
            articles.revise(
                month_changes,
                lambda df: union_batches(
                    [df.join(changes_df, "_id", "left_anti"), changes_df.drop("stored")]
                ),
            )
    return month_changes


def sync_archive(
    store: Store,
    target: Database,
    landing_path: str,
    start_month: Month,
    multi_line: bool = False,
) -> None:
    """Upsert landed months from ``start_month`` onward into the target's ``articles``, seeded from the store if absent."""
    articles = MonthPartitionedTable(target)
    if not target.has(articles.table):
        articles.start(store.read("articles"))
    for month in list_landed_months(store.spark, landing_path):
        if month >= start_month:
            upsert_documents(
                articles,
                read_archive_month(store.spark, landing_path, month, multi_line),
            )


def ingest_archive_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each recorded month as a single response, then ingest and return all documents with their positions."""
    with Scratch(spark) as scratch:
        land_whole_months(
            spark.read.parquet(f"{data_dir}/monthly_docs.parquet"),
            scratch.folder("archive"),
        )
        return ingest_responses(Database.temporary(spark), scratch.folder("archive"))


def sync_article_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each archive month into a copy of the articles and report the publication months it changes."""
    articles = MonthPartitionedTable(Store.temporary(spark))
    articles.start(Store(spark, data_dir).read("articles"))
    documents_df = read_deliveries(spark, data_dir, "monthly_docs").withColumn(
        "arrival", F.col("doc_seq")
    )
    report = []
    for year, month in sorted(
        documents_df.select("archive_year", "archive_month").distinct().collect()
    ):
        month_changes = upsert_documents(
            articles,
            documents_df.where(f"archive_year = {year} and archive_month = {month}"),
        )
        agg_rows = (
            articles.read(month_changes)
            .groupBy(MONTH_COLUMN)
            .agg(F.count("*"), F.sum("word_count"))
            .fillna(0)
            .collect()
        )
        totals = {partition: metrics for partition, *metrics in agg_rows}
        report += [
            (year, month, partition, *counts, *totals.get(partition, (0, 0)))
            for partition, counts in month_changes.items()
        ]
    counts_ddl = ", ".join(
        f"{name} long"
        for name in (*MonthChanges._fields, "num_articles", "total_words")
    )
    return spark.createDataFrame(
        report,
        f"archive_year int, archive_month int, {MONTH_COLUMN} string, {counts_ddl}",
    ).coalesce(1)

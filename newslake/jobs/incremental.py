"""Incrementally maintained article counts by publication month and material type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.dates import iso_instant, format_month, utc_date
from newslake.operators.documents import deduplicate_documents
from newslake.operators.keys import filter_new_rows
from newslake.sources.database import Database, sequence_label
from newslake.sources.deliveries import read_deliveries
from newslake.sources.store import Store

COUNTS_TABLE = "article_counts"
LEDGER_TABLE = "counted_articles"
_GROUP_KEYS = ("publication_month", "type_of_material")


def _select_group_keys(articles: DataFrame) -> DataFrame:
    return articles.select(
        "_id",
        format_month(utc_date("pub_date")).alias("publication_month"),
        "type_of_material",
    )


def initialize_counts(results: Database, articles: DataFrame) -> None:
    """Compute the initial article counts and record the counted IDs in the ledger table."""
    ledger = results.replace(
        LEDGER_TABLE, _select_group_keys(articles), sequence_label(1)
    )
    counts = ledger.groupBy(*_GROUP_KEYS).agg(F.count("*").alias("num_articles"))
    results.replace(
        COUNTS_TABLE,
        counts.withColumn("added_articles", F.lit(0).cast("long")),
        sequence_label(1),
    )


def merge_documents(results: Database, documents: DataFrame) -> None:
    """Merge archive documents that have not been counted yet into the counts. This operation is idempotent.

    New IDs are written to the ledger first, and the counts are labelled with the last ledger batch they include.
    If the job fails between the two writes, the next merge applies the pending batches.
    """
    deduplicated = deduplicate_documents(
        documents.select("_id", "doc_seq", "pub_date", "type_of_material"), "doc_seq"
    )
    new_documents = filter_new_rows(deduplicated, results.read(LEDGER_TABLE), "_id")
    results.append(
        LEDGER_TABLE,
        _select_group_keys(
            new_documents.withColumn("pub_date", iso_instant("pub_date"))
        ),
    )

    [last_applied_batch] = results.batches(COUNTS_TABLE)
    pending_batches = [
        batch for batch in results.batches(LEDGER_TABLE) if batch > last_applied_batch
    ]
    deltas = results.read(LEDGER_TABLE, pending_batches).select(
        *_GROUP_KEYS, F.lit(1), F.lit(1)
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("num_articles", "added_articles"))
    results.replace(
        COUNTS_TABLE,
        results.read(COUNTS_TABLE).union(deltas).groupBy(*_GROUP_KEYS).agg(*sum_exprs),
        pending_batches[-1],
    )


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the counts from the store, merge each archive month in order, and return the result."""
    results = Database.temporary(spark)
    initialize_counts(results, Store(spark, data_dir).read("articles"))
    documents = read_deliveries(spark, data_dir, "monthly_docs")
    for year, month in sorted(
        documents.select("archive_year", "archive_month").distinct().collect()
    ):
        merge_documents(
            results,
            documents.where(
                (F.col("archive_year") == year) & (F.col("archive_month") == month)
            ),
        )
    return results.read(COUNTS_TABLE)

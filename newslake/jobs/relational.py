"""Replicate the article table to a relational database over JDBC."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.dates import iso_instant
from newslake.operators.documents import deduplicate_documents
from newslake.schemas import ARTICLE_FIELDS
from newslake.sources.deliveries import read_deliveries
from newslake.sources.folders import Scratch, materialize
from newslake.sources.relational import ArticleTable, Connection, embedded_database
from newslake.sources.store import Store

log = logging.getLogger(__name__)

JDBC_URL_KEY = "spark.newslake.jdbc.url"


def insert_missing_articles(
    table: ArticleTable, articles: DataFrame, max_attempts: int = 3
) -> None:
    """Insert articles whose ID is not already in the table. Existing rows are never updated.

    If an executor is lost just after it commits, Spark's task retry fails with a primary key violation. The
    next attempt re-reads the existing IDs and inserts only the rows that are still missing.
    """
    for attempts_left in reversed(range(max_attempts)):
        with Scratch(table.spark) as scratch:
            missing_df = scratch.save(
                articles.join(table.read().select("_id"), "_id", "left_anti")
            )
            try:
                return table.append(missing_df)
            except Py4JJavaError:
                if not attempts_left:
                    raise
                log.warning(
                    "appending to %s failed; trying again with what is still missing",
                    table.name,
                )


def append_archive_articles(table: ArticleTable, documents: DataFrame) -> None:
    """Deduplicate archive documents, keeping the first occurrence, and insert those not in the table. Idempotent."""
    deduplicated_df = deduplicate_documents(
        documents.select("doc_seq", *ARTICLE_FIELDS), "doc_seq"
    )
    insert_missing_articles(
        table, deduplicated_df.withColumn("pub_date", iso_instant("pub_date"))
    )


def database_load_articles(
    spark: SparkSession, data_dir: str, connection: Connection | None = None
) -> DataFrame:
    """Copy the store's articles to a database, append new archive articles, and read the full table back.

    If ``connection`` is omitted, use the URL in ``spark.newslake.jdbc.url``. If that is unset, fall back to an
    embedded database (local mode only). ``is_new`` flags articles that are not in the store.
    """
    if connection is None:
        if url := spark.conf.get(JDBC_URL_KEY, None):
            return database_load_articles(spark, data_dir, Connection(url))
        with embedded_database(spark) as embedded_connection:
            return materialize(
                database_load_articles(spark, data_dir, embedded_connection)
            )

    stored_df = Store(spark, data_dir).read("articles")
    table = ArticleTable(spark, connection)
    table.create_if_absent()
    insert_missing_articles(table, stored_df)
    append_archive_articles(table, read_deliveries(spark, data_dir, "monthly_docs"))
    flagged_df = table.read().join(
        stored_df.select("_id", F.lit(False).alias("is_new")), "_id", "left"
    )
    return flagged_df.select(
        "_id", "pub_date", "type_of_material", "word_count", "abstract", "is_new"
    ).fillna(True)

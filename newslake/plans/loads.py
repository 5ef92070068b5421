"""Queries over the rows that loads added to the store's tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.operators.cleaning import count_rows, union_batches
from newslake.schemas import STORE_TABLES
from newslake.sources.store import Store


def get_added_articles(store: Store, loads: Sequence[str] | None = None) -> DataFrame:
    """Return one row per article added by the given loads (all loads by default).

    Each row has the article's columns, its section names, its headline fields and the link counts
    ``num_authors`` and ``num_keywords``.
    """
    facts = (
        store.read("article_facts", loads)
        .join(store.read("sections").drop("loaded_at"), "section_id")
        .join(
            store.read("headlines", loads).drop("article_id", "loaded_at"),
            "highlight_id",
        )
        .withColumnRenamed("article_id", "_id")
    )
    authors_by_article = store.read("article_authors", loads).groupBy(
        F.col("articleid").alias("_id")
    )
    keywords_by_article = store.read("article_keywords", loads).groupBy(
        F.col("article_id").alias("_id")
    )
    return (
        store.read("articles", loads)
        .join(facts, "_id")
        .join(authors_by_article.agg(F.count("*").alias("num_authors")), "_id", "left")
        .join(
            keywords_by_article.agg(F.count("*").alias("num_keywords")), "_id", "left"
        )
        .fillna(0, ["num_authors", "num_keywords"])
    )


def read_snapshot(
    store: Store, loads: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Read the current state of all eight tables, or only the rows added by the given loads."""
    return {table: store.read(table, loads) for table in STORE_TABLES}


def count_snapshot_rows(**snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``table_name``, with a row count column named after each snapshot."""
    counts = union_batches(
        count_rows(tables, name) for name, tables in snapshots.items()
    )
    return counts.groupBy("table_name").agg(
        *(F.max(name).alias(name) for name in snapshots)
    )

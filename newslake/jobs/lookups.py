"""Match incoming feed records against the store without loading them."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.dates import format_month, utc_date
from newslake.functions.text import is_filled
from newslake.operators.cleaning import empty_dataframe, union_batches
from newslake.operators.documents import explode_keywords, explode_persons
from newslake.schemas import AUTHOR_NAME_FIELDS, TERM_FIELDS
from newslake.session import run_concurrently
from newslake.sources.database import Database
from newslake.sources.deliveries import read_deliveries
from newslake.sources.feed import parse_feed_documents
from newslake.sources.folders import materialize
from newslake.sources.key_tables import get_key_table
from newslake.sources.store import Store

COLLATED_AUTHORS_TABLE = "collated_authors"
COLLATION = "UNICODE_CI_AI"


def publish_collated_authors(store: Store, results: Database) -> DataFrame:
    """Overwrite ``collated_authors`` with a copy of the authors that has case- and accent-insensitive name columns.

    All spellings are preserved. The collation is part of the column type, so it applies to downstream filters,
    joins and aggregations.
    """
    collated = {name: F.collate(name, COLLATION) for name in AUTHOR_NAME_FIELDS}
    return results.replace(
        COLLATED_AUTHORS_TABLE, store.read("authors").withColumns(collated)
    )


def _name_join_keys() -> dict[str, Column]:
    """Return the join keys for name matching. Collation alone would also equate some whitespace and punctuation."""
    parts = {name: F.coalesce(name, F.lit("")) for name in AUTHOR_NAME_FIELDS}
    non_alphanumeric = (
        F.regexp_replace(F.collate(part, "UTF8_BINARY"), r"[\p{L}\p{M}\p{N}]++", "")
        for part in parts.values()
    )
    collated = {
        f"loose_{name}": F.collate(part, COLLATION) for name, part in parts.items()
    }
    return collated | {"signs": F.array(*non_alphanumeric)}


def match_names(persons: DataFrame, authors: DataFrame, links: DataFrame) -> DataFrame:
    """Match each distinct name in ``persons`` against the collated ``authors``.

    Returns one row per exact name with its occurrence count (``num_credits``), the number of matching authors
    (``num_matches``), how many are spelled identically (``exact_matches``), their lowest ``authorid`` and their
    distinct article count (``num_articles``). Authors are pre-aggregated by name to avoid a many-to-many join.
    """
    key_exprs = _name_join_keys()
    join_keys = list(key_exprs)
    names = materialize(
        persons.groupBy(*AUTHOR_NAME_FIELDS).agg(F.count("*").alias("num_credits"))
    ).withColumns(key_exprs)
    matched = materialize(
        authors.withColumns(key_exprs).join(
            names.select(*join_keys), join_keys, "left_semi"
        )
    )
    match_counts = matched.groupBy(*join_keys).agg(
        F.count("*").alias("num_matches"), F.min("authorid").alias("authorid")
    )
    article_counts = (
        links.join(matched, "authorid")
        .groupBy(*join_keys)
        .agg(F.count_distinct("articleid").alias("num_articles"))
    )
    exact_keys = (
        F.collate(f"loose_{name}", "UTF8_BINARY").alias(name)
        for name in AUTHOR_NAME_FIELDS
    )
    exact_counts = matched.groupBy(*exact_keys).agg(F.count("*").alias("exact_matches"))
    joined = (
        names.join(exact_counts, list(AUTHOR_NAME_FIELDS), "left")
        .join(match_counts, join_keys, "left")
        .join(article_counts, join_keys, "left")
    )
    agg_columns = [
        "num_credits",
        "num_matches",
        "exact_matches",
        "authorid",
        "num_articles",
    ]
    return joined.select(*AUTHOR_NAME_FIELDS, *agg_columns).fillna(0)


def resolve_byline_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every byline name in the feed against the stored authors, ignoring case and accents."""
    store = Store(spark, data_dir)
    persons = explode_persons(
        parse_feed_documents(
            read_deliveries(spark, data_dir, "daily_pages"), ["byline"]
        ),
        keep=[],
    )
    authors = publish_collated_authors(store, Database.temporary(spark))
    return match_names(persons, authors, store.read("article_authors"))


def count_stored_keys(store: Store, table: str, keys: DataFrame) -> DataFrame:
    """Count ``keys``, which must be distinct, and how many exist in ``table``. Stored nulls are treated as ``''``."""
    existing = (
        get_key_table(store, table).candidates(keys).select(*keys.columns).fillna("")
    )
    matched = (
        existing.join(keys, keys.columns, "left_semi")
        .distinct()
        .withColumn("is_stored", F.lit(True))
    )
    flagged = keys.join(matched, keys.columns, "left")
    return flagged.agg(
        F.count("*").alias("delivered_keys"), F.count("is_stored").alias("stored_keys")
    )


def feed_store_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct article IDs, author names and terms per poll month, and how many are already stored.

    This estimates the size of a load before it runs. Keys are looked up the same way as in a load: batch by batch,
    in partitioned key tables.
    """
    store = Store(spark, data_dir).working_copy()
    pages = read_deliveries(spark, data_dir, "daily_pages")
    documents = parse_feed_documents(pages, ["_id", "byline", "keywords"]).where(
        is_filled("_id")
    )
    documents = materialize(
        documents.withColumn("poll_month", format_month(utc_date("fetched_at")))
    )
    months = [month for [month] in documents.select("poll_month").distinct().collect()]
    incoming_keys = {
        "articles": documents.select("poll_month", "_id"),
        "authors": explode_persons(documents, ["poll_month"]).select(
            "poll_month", *AUTHOR_NAME_FIELDS
        ),
        "keywords": explode_keywords(documents, ["poll_month"])
        .select("poll_month", *TERM_FIELDS)
        .fillna("", TERM_FIELDS),
    }

    def count_monthly_overlap(table: str) -> list[DataFrame]:
        get_key_table(store, table).rebuild(min_bits=4)
        keys = materialize(incoming_keys[table].distinct())
        batches = {
            month: keys.where(F.col("poll_month").eqNullSafe(month)).drop("poll_month")
            for month in months
        }
        return [
            count_stored_keys(store, table, batch).withColumns(
                {"poll_month": F.lit(month), "table_name": F.lit(table)}
            )
            for month, batch in batches.items()
        ]

    empty_df = empty_dataframe(
        spark,
        "poll_month string, table_name string, delivered_keys long, stored_keys long",
    )
    return union_batches(
        sum(
            run_concurrently(
                spark,
                [partial(count_monthly_overlap, table) for table in incoming_keys],
            ),
            [empty_df],
        )
    )

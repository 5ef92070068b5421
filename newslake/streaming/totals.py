"""Reports updated incrementally from the feed between monthly rebuilds.

Each micro-batch is filtered to its new articles and merged into a table of running totals, so its cost depends
on the size of the batch and the report, not on how long the feed has been running.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newslake.functions.dates import iso_instant, format_month, utc_date
from newslake.operators.cleaning import union_batches
from newslake.operators.keys import filter_new_rows
from newslake.operators.ranking import top_n_with_ties
from newslake.schemas import AUTHOR_NAME_FIELDS, TERM_FIELDS
from newslake.sources.database import Database
from newslake.sources.feed import page_documents, read_page_stream
from newslake.sources.folders import Scratch, materialize
from newslake.sources.key_tables import KeyTable
from newslake.sources.store import Store
from newslake.streaming.batches import (
    deduplicate_by_arrival,
    extract_new_articles,
    replay_feed,
    start_idempotent_sink,
)


def _start_running_totals(
    stream: DataFrame,
    results: Database,
    table: str,
    checkpoint: str,
    keys: Sequence[str],
    totals: Sequence[Column],
    contributions: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    opening: Callable[[], DataFrame | None] = lambda: None,
    afterwards: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Maintain a table of the ``totals`` aggregates grouped by ``keys``.

    Each micro-batch re-aggregates the union of the table's current rows and ``contributions(batch)``. The first
    batch uses the initial rows from ``opening()``, if any, in place of the table's rows.
    """

    def write_batch(batch: DataFrame, label: str, is_first_batch: bool) -> None:
        previous_df = opening() if is_first_batch else results.read(table)
        combined_df = union_batches(
            df for df in (previous_df, contributions(batch)) if df is not None
        )
        results.replace(table, combined_df.groupBy(*keys).agg(*totals), label)

    return start_idempotent_sink(
        stream, results, table, checkpoint, write_batch, afterwards
    )


def _sum_counts(*names: str) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]


def _project_entries(array_column: str, **fields: str) -> Column:
    """Project an array's non-null structs to the given aliased string fields, replacing null values with ``''``."""

    def project_entry(entry: Column) -> Column:
        return F.struct(
            *(
                F.coalesce(entry[field], F.lit("")).alias(name)
                for name, field in fields.items()
            )
        )

    return F.transform(F.array_compact(array_column), project_entry)


def start_articles_by_month(
    store: Store, results: Database, landing: str, checkpoint: str
) -> StreamingQuery:
    """Maintain ``live_articles_by_month``: monthly counts of stored articles plus feed articles not in the store.

    On a new checkpoint, the stored articles are counted and their IDs are snapshotted to ``counted_articles``.
    Batches are deduplicated against that snapshot, so an article that the daily load stores later is still counted
    exactly once, under ``fed_articles``.
    """
    counted_keys = KeyTable(results, "counted_articles")
    counted_keys.refresh()

    def to_count_rows(
        articles: DataFrame, published_at: Column | str, count_column: str
    ) -> DataFrame:
        month = format_month(utc_date(published_at)).alias("publication_month")
        return articles.select(
            month, F.lit(1).alias(count_column), F.lit(1).alias("num_articles")
        )

    def snapshot_stored_articles() -> DataFrame:
        snapshot_df = results.replace(
            "counted_articles", store.read("articles").select("_id", "pub_date")
        )
        return to_count_rows(snapshot_df, "pub_date", "stored_articles")

    def get_new_count_rows(batch: DataFrame) -> DataFrame:
        batch = materialize(batch)
        new_df = filter_new_rows(batch, counted_keys.candidates(batch), "_id")
        return to_count_rows(new_df, iso_instant("pub_date"), "fed_articles")

    return _start_running_totals(
        extract_new_articles(read_page_stream(results.spark, landing), ["pub_date"]),
        results,
        "live_articles_by_month",
        checkpoint,
        keys=["publication_month"],
        totals=_sum_counts("stored_articles", "fed_articles", "num_articles"),
        contributions=get_new_count_rows,
        opening=snapshot_stored_articles,
    )


def start_section_counts(
    results: Database, landing: str, checkpoint: str
) -> StreamingQuery:
    """Maintain ``daily_section_counts``: article and word counts per publication day and section."""
    articles = extract_new_articles(
        read_page_stream(results.spark, landing),
        ["pub_date", "section_name", "word_count"],
    )
    return _start_running_totals(
        articles.select(
            utc_date(iso_instant("pub_date")).alias("pub_day"),
            "section_name",
            F.lit(1).alias("num_articles"),
            F.col("word_count").alias("total_words"),
        ),
        results,
        "daily_section_counts",
        checkpoint,
        keys=["pub_day", "section_name"],
        totals=[
            *_sum_counts("num_articles"),
            F.sum("total_words").alias("total_words"),
        ],
    )


def start_top_keywords(
    results: Database, landing: str, checkpoint: str, limit: int = 5
) -> StreamingQuery:
    """Maintain ``feed_top_keywords``: the most frequent terms in each category, including ties.

    Any term can enter the top N later, so counts for all terms are kept in ``feed_keyword_counts``.
    """

    def select_terms(documents: DataFrame) -> DataFrame:
        terms = _project_entries("keywords", keyword_name="name", keyword_value="value")
        return documents.select("_id", "arrival", terms.alias("terms"))

    def explode_terms(batch: DataFrame) -> DataFrame:
        return batch.select(
            "_id", F.inline("terms"), F.lit(1).alias("num_articles")
        ).distinct()

    def publish_top_keywords() -> None:
        counts = results.read("feed_keyword_counts")
        top_keywords = top_n_with_ties(
            counts, ["keyword_name"], "num_articles", limit, "keyword_place"
        )
        results.replace("feed_top_keywords", top_keywords)

    return _start_running_totals(
        extract_new_articles(
            read_page_stream(results.spark, landing), ["keywords"], select_terms
        ),
        results,
        "feed_keyword_counts",
        checkpoint,
        keys=TERM_FIELDS,
        totals=_sum_counts("num_articles"),
        contributions=explode_terms,
        afterwards=publish_top_keywords,
    )


def start_author_stats(
    results: Database, landing: str, checkpoint: str
) -> StreamingQuery:
    """Maintain ``feed_author_stats``: article count, average word count and latest publication date per author."""

    def select_authors(documents: DataFrame) -> DataFrame:
        authors = _project_entries(
            "byline.person", **{name: name for name in AUTHOR_NAME_FIELDS}
        )
        return documents.select(
            "_id", "arrival", "word_count", "pub_date", authors.alias("authors")
        )

    def explode_authors(batch: DataFrame) -> DataFrame:
        return batch.select(
            "_id",
            F.inline("authors"),
            F.lit(1).alias("num_articles"),
            F.isnotnull("word_count").cast("int").alias("measured_articles"),
            F.col("word_count").alias("total_words"),
            iso_instant("pub_date").alias("last_published"),
        ).distinct()

    return _start_running_totals(
        extract_new_articles(
            read_page_stream(results.spark, landing),
            ["word_count", "pub_date", "byline"],
            select_authors,
        ),
        results,
        "feed_author_stats",
        checkpoint,
        keys=AUTHOR_NAME_FIELDS,
        totals=[
            *_sum_counts("num_articles", "measured_articles", "total_words"),
            F.try_divide(F.sum("total_words"), F.sum("measured_articles")).alias(
                "avg_word_count"
            ),
            F.max("last_published").alias("last_published"),
        ],
        contributions=explode_authors,
    )


def _build_health_events(pages: DataFrame) -> DataFrame:
    """Emit one event per ``page`` with its metrics, and one event per valid ``_id`` on that page."""
    parsed_df = pages.withColumn("ids", page_documents("_id")["_id"])
    valid_ids = F.array_remove(F.array_compact("ids"), "")
    num_documents = F.array_size("ids")
    page_metrics = {
        "polls": F.lit(1),
        "failed_polls": F.isnull("ids").cast("int"),
        "empty_polls": (num_documents == 0).cast("int"),
        "documents": num_documents,
        "missing_ids": num_documents - F.array_size(valid_ids),
    }
    id_or_page_sentinel = F.explode(
        F.array_append(F.coalesce(valid_ids, F.array()), F.lit(None))
    )
    is_page_event = F.isnull("_id")
    return (
        parsed_df.withColumns(page_metrics)
        .withColumn("_id", id_or_page_sentinel)
        .select(
            "_id",
            F.when(is_page_event, F.col("poll_id")).alias("page"),
            F.col("poll_id").alias("arrival"),
            utc_date("fetched_at").alias("fetch_day"),
            *(F.when(is_page_event, F.col(name)).alias(name) for name in page_metrics),
            (~is_page_event).cast("int").alias("first_seen"),
        )
    )


def start_feed_health(
    results: Database, landing: str, checkpoint: str
) -> StreamingQuery:
    """Maintain ``feed_health``: daily counts of total, failed and empty polls, and of new articles."""
    return _start_running_totals(
        deduplicate_by_arrival(
            _build_health_events(read_page_stream(results.spark, landing)),
            ["_id", "page"],
        ),
        results,
        "feed_health",
        checkpoint,
        keys=["fetch_day"],
        totals=_sum_counts(
            "polls",
            "failed_polls",
            "empty_polls",
            "documents",
            "missing_ids",
            "first_seen",
        ),
    )


def start_quarantine(
    spark: SparkSession, folder: str, landing: str, checkpoint: str
) -> StreamingQuery:
    """Write each failed poll, unmodified, to ``folder`` exactly once."""
    failed_polls = read_page_stream(spark, landing).where(
        F.isnull(page_documents("_id"))
    )
    return failed_polls.writeStream.trigger(availableNow=True).start(
        folder, "parquet", checkpointLocation=checkpoint
    )


def stream_articles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of stored articles and of feed articles not in the store."""
    results = Database.temporary(spark)
    replay_feed(
        spark,
        data_dir,
        partial(start_articles_by_month, Store(spark, data_dir), results),
    )
    return results.read("live_articles_by_month")


def stream_daily_section_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's article and word counts per publication day and section, including late arrivals."""
    results = Database.temporary(spark)
    replay_feed(spark, data_dir, partial(start_section_counts, results))
    return results.read("daily_section_counts")


def stream_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's five most frequent terms in each category."""
    results = Database.temporary(spark)
    replay_feed(spark, data_dir, partial(start_top_keywords, results))
    return results.read("feed_top_keywords")


def stream_author_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed author's article count, average word count and latest publication date."""
    results = Database.temporary(spark)
    replay_feed(spark, data_dir, partial(start_author_stats, results))
    return results.read("feed_author_stats").drop("measured_articles", "total_words")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed health metrics. Failed responses are written to a quarantine directory."""
    results = Database.temporary(spark)
    quarantine_dir = Scratch(spark).folder("failed_polls")
    replay_feed(
        spark,
        data_dir,
        partial(start_feed_health, results),
        partial(start_quarantine, spark, quarantine_dir),
    )
    return results.read("feed_health")

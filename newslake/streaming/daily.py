"""Streaming ingestion of the daily feed into the store."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newslake.functions.dates import iso_instant
from newslake.jobs.loader import DAILY, load_documents
from newslake.plans.loads import get_added_articles
from newslake.schemas import LOOKUP_COLUMNS, SECTION_NAME_FIELDS
from newslake.session import run_concurrently
from newslake.sources.feed import parse_feed_documents, read_page_stream
from newslake.sources.key_tables import get_key_table
from newslake.sources.store import Store
from newslake.streaming.batches import replay_feed, start_foreach_batch


def load_pages(store: Store, pages: DataFrame) -> str | None:
    """Load feed pages using the daily keys and record the load timestamp on new rows. Failed polls are skipped."""
    documents = parse_feed_documents(pages).withColumn(
        "pub_date", iso_instant("pub_date")
    )
    return load_documents(store, documents, DAILY, loaded_at=datetime.now(UTC))


def start_daily_load(
    store: Store,
    landing: str,
    checkpoint: str,
    file_format: str = "parquet",
    max_bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Load the pages that have landed since the last checkpoint.

    Articles are deduplicated against the store itself, so the stream is stateless, late articles are never
    dropped, and replaying a batch after a failure is idempotent. Key tables that are due for a rebuild are
    refreshed before the stream starts, so that no micro-batch has to rebuild them.
    """
    store.recover()
    run_concurrently(
        store.spark, [get_key_table(store, table).refresh for table in LOOKUP_COLUMNS]
    )
    pages = read_page_stream(store.spark, landing, file_format, max_bytes_per_batch)
    return start_foreach_batch(
        pages, checkpoint, lambda batch, _: load_pages(store, batch)
    )


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the store and return each added article with its section, headline and link counts."""
    store = Store(spark, data_dir).working_copy()
    replay_feed(spark, data_dir, partial(start_daily_load, store))
    return get_added_articles(store, store.loads()).select(
        "_id",
        "pub_date",
        "print_page",
        *SECTION_NAME_FIELDS,
        "main",
        "kicker",
        "num_authors",
        "num_keywords"
    )

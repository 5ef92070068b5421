"""Read and replay the daily feed: one page per poll, with ``poll_id``, ``fetched_at`` and the raw response ``body``."""

from collections.abc import Iterator, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from newslake.functions.serialized import parse_json_strict
from newslake.operators.sizing import repartition_small_scan
from newslake.schemas import (
    DELIVERY_TABLES,
    DOCUMENT_SCHEMA,
    DOCUMENT_FIELDS,
    response_schema,
)

# Minimum compressed input per task. JSON parsing is fast enough that smaller tasks are not worth the overhead.
_MIN_TASK_KB = 400


@cache
def page_documents(*fields: str) -> Column:
    """Parse a page's ``body`` into an array of documents containing only ``fields``.

    The result is null for a failed poll, meaning the body is not complete JSON with an array at ``response.docs``.
    On a type mismatch, entries are parsed individually so that one bad entry does not affect the others.
    """
    document_schema = StructType([DOCUMENT_SCHEMA[name] for name in fields])
    raw_entries = F.from_json("body", response_schema(StringType()))["response"]["docs"]
    parsed_entries = F.transform(
        raw_entries,
        lambda entry: F.when(
            entry.startswith("{"), F.from_json(entry, document_schema)
        ),
    )
    fallback = F.struct(F.struct(parsed_entries.alias("docs")).alias("response"))
    return parse_json_strict("body", response_schema(document_schema), fallback)[
        "response"
    ]["docs"]


def parse_feed_documents(
    pages: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS
) -> DataFrame:
    """Explode a batch or streaming DataFrame of pages into one row per document. Failed polls produce no rows.

    ``position`` is the 1-based index within the page, and ``arrival`` orders documents by poll and position.
    """
    documents = F.posexplode(page_documents(*fields)).alias("offset", "doc")
    exploded = repartition_small_scan(pages, _MIN_TASK_KB).select(
        "poll_id", "fetched_at", documents
    )
    return exploded.selectExpr(
        "struct(poll_id, offset) as arrival",
        "poll_id",
        "fetched_at",
        "offset + 1 as position",
        "doc.*",
    )


def read_page_stream(
    spark: SparkSession,
    landing_dir: str,
    file_format: str = "parquet",
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the pages that a poller writes to ``landing_dir`` as Parquet or JSON Lines, in arrival order.

    ``max_bytes_per_batch`` splits a large backlog into multiple micro-batches.
    """
    options = {"maxBytesPerTrigger": max_bytes_per_batch} if max_bytes_per_batch else {}
    return spark.readStream.load(
        landing_dir, file_format, DELIVERY_TABLES["daily_pages"], **options
    )


def replay_in_batches(
    pages: DataFrame, landing_dir: str, waves: int = 3
) -> Iterator[int]:
    """Replay recorded polls into ``landing_dir`` in poll order, split into ``waves`` batches of roughly equal size.

    Yields the 1-based batch number after writing each batch.
    """
    quantiles = [batch_no / waves for batch_no in range(1, waves + 1)]
    upper_bounds = (
        pages.agg(F.percentile_approx("poll_id", quantiles)).first()[0] or [0] * waves
    )
    remaining_pages = pages = repartition_small_scan(pages, waves * _MIN_TASK_KB)
    for batch_no, max_poll_id in enumerate(upper_bounds, start=1):
        batch_pages = (
            remaining_pages
            if batch_no == waves
            else remaining_pages.where(F.col("poll_id") <= max_poll_id)
        )
        batch_pages.write.mode("append").parquet(landing_dir)
        remaining_pages = pages.where(F.col("poll_id") > max_poll_id)
        yield batch_no

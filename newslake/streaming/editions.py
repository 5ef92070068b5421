"""Edition history (SCD Type 2) of each feed article.

The stream keeps each article's current edition as keyed state. A micro-batch appends only opened, closed or
redelivered editions to a change log, and never reads that log. ``read_editions`` merges each edition's log rows.
"""

import json
from collections.abc import Iterator
from dataclasses import astuple, dataclass, fields
from functools import partial
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newslake.functions.text import is_filled
from newslake.schemas import INT, record
from newslake.sources.database import Database
from newslake.sources.feed import parse_feed_documents, read_page_stream
from newslake.streaming.batches import replay_feed, start_append_sink

EDITION_LOG_TABLE = "article_editions"
_TOP_LEVEL_FIELDS = (
    "abstract",
    "lead_paragraph",
    "word_count",
    "type_of_material",
    "section_name",
)
CONTENT_FIELDS = (*_TOP_LEVEL_FIELDS, "main")
_DELIVERY_FIELDS = ("poll_id", "position", "fetched")
_EDITION_SCHEMA = "edition_no int, content string, valid_from string, valid_to string, num_deliveries long"


@dataclass
class _Edition:
    """One edition of an article.

    Content is JSON and timestamps are epoch microseconds as strings, so pandas cannot alter nulls or time zones.
    """

    edition_no: int
    content: str
    valid_from: str | None
    valid_to: str | None = None
    num_deliveries: int = 0


_OUTPUT_COLUMNS = pd.Index(["_id", *(field.name for field in fields(_Edition))])


def _group_deliveries_by_content(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group each Arrow batch by article and content, so a duplicate adds only three small values to the shuffle."""
    for batch in batches:
        grouped = pa.table(batch).group_by(["_id", "content"], use_threads=False)
        yield from grouped.aggregate(
            [(name, "list") for name in _DELIVERY_FIELDS]
        ).to_batches()


def _arrival_sort_key(delivery: tuple) -> tuple:
    """Return a key that sorts deliveries by poll ID and position, with null poll IDs last."""
    poll_id, position, *_ = delivery
    return poll_id is None, poll_id, position


def _update_edition_state(
    key: tuple[str], bundles: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply an article's new deliveries to its state and yield all affected editions.

    This runs once per article, so per-column pandas conversion costs far more than the update itself. To limit that
    overhead, each bundle is a single JSON string, and the output is built from one array and a shared column index.
    """
    rows = (
        json.loads(bundle).values() for pdf in bundles for _, bundle in pdf.to_numpy()
    )
    deliveries = chain.from_iterable(
        zip(*field_lists, repeat(content)) for content, *field_lists in rows
    )
    editions = [_Edition(*state.get)] if state.exists else []
    for _, _, fetched_at, content in sorted(deliveries, key=_arrival_sort_key):
        if not editions:
            editions.append(_Edition(1, content, fetched_at))
        elif content != editions[-1].content:
            editions[-1].valid_to = fetched_at
            editions.append(_Edition(editions[-1].edition_no + 1, content, fetched_at))
        editions[-1].num_deliveries += 1
    state.update(astuple(editions[-1]))
    output_rows = np.array(
        [(*key, *astuple(edition)) for edition in editions], dtype=object
    )
    yield pd.DataFrame(output_rows, columns=_OUTPUT_COLUMNS, dtype=object)


def track_edition_changes(pages: DataFrame) -> DataFrame:
    """Emit the updated row of every edition that a micro-batch of pages opens, closes or redelivers."""
    documents = parse_feed_documents(
        pages, ["_id", *_TOP_LEVEL_FIELDS, "headline"]
    ).where(is_filled("_id"))
    content = F.to_json(
        F.struct(*_TOP_LEVEL_FIELDS, "headline.main"), {"ignoreNullFields": "true"}
    ).alias("content")
    fetched_micros = F.unix_micros("fetched_at").cast("string").alias("fetched")
    delivery_lists_ddl = (
        "poll_id_list array<long>, position_list array<int>, fetched_list array<string>"
    )
    bundles = documents.select(
        "_id", content, "poll_id", "position", fetched_micros
    ).mapInArrow(
        _group_deliveries_by_content,
        f"_id string, content string, {delivery_lists_ddl}",
    )
    bundle_json = F.to_json(
        F.struct("content", *(f"{name}_list" for name in _DELIVERY_FIELDS))
    ).alias("bundle")
    grouped_by_article = bundles.select("_id", bundle_json).groupBy("_id")
    editions = grouped_by_article.applyInPandasWithState(
        _update_edition_state,
        f"_id string, {_EDITION_SCHEMA}",
        _EDITION_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return editions.withColumn(
        "content", F.from_json("content", record(CONTENT_FIELDS, word_count=INT))
    ).select(
        "_id",
        "edition_no",
        "content.*",
        *(
            F.timestamp_micros(F.col(name).cast("long")).alias(name)
            for name in ("valid_from", "valid_to")
        ),
        "num_deliveries",
    )


def start_editions(
    results: Database,
    landing: str,
    checkpoint: str,
    max_bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Maintain the edition log, opening an edition when any of ``CONTENT_FIELDS`` differs from the previous delivery.

    A single task sorts all of an article's deliveries in a micro-batch. Set ``max_bytes_per_batch`` to bound that
    work when processing a large backlog.
    """
    pages = read_page_stream(
        results.spark, landing, max_bytes_per_batch=max_bytes_per_batch
    )
    return start_append_sink(
        track_edition_changes(pages), results, EDITION_LOG_TABLE, checkpoint
    )


def read_editions(results: Database) -> DataFrame:
    """Return one row per ``_id`` and ``edition_no``, valid from its first delivery until the next edition, if any."""
    editions = results.read(EDITION_LOG_TABLE).groupBy(
        "_id", "edition_no", *CONTENT_FIELDS, "valid_from"
    )
    return editions.agg(
        *(F.max(name).alias(name) for name in ("valid_to", "num_deliveries"))
    )


def stream_article_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edition of each feed article with its validity interval and delivery count."""
    results = Database.temporary(spark)
    replay_feed(spark, data_dir, partial(start_editions, results))
    return read_editions(results)

"""Shared helpers for the feed streams: deduplication across micro-batches and restart-safe sinks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newslake.functions.text import is_filled
from newslake.session import default_settings
from newslake.sources.database import Database, sequence_label
from newslake.sources.deliveries import read_deliveries
from newslake.sources.feed import parse_feed_documents, replay_in_batches
from newslake.sources.folders import Scratch, removing_scratch

# State grows with every article, so keep it off-heap in RocksDB and checkpoint only each batch's changelog.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_by_arrival(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit the row with the lowest ``arrival`` once per key, in the micro-batch where the key first appears.

    ``dropDuplicates`` would keep an arbitrary edition within a batch. This uses an aggregation instead and
    emits a key only while all its rows share the same batch timestamp. There is no watermark because late
    articles are never dropped. The state holds one row per key, so select only the required columns first.
    """
    value_columns = [name for name in stream.columns if name not in keys]
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min_by(F.struct(*value_columns), "arrival").alias("_first"),
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
        )
        .where("_is_new")
        .select(*keys, "_first.*")
    )


def extract_new_articles(
    pages: DataFrame,
    fields: Sequence[str],
    project: Callable[[DataFrame], DataFrame] = lambda documents: documents,
) -> DataFrame:
    """Return the first edition of each article in a stream of pages, with its ``_id`` and the given fields.

    ``project`` reduces large fields to the values the stream needs before they are written to the state store.
    """
    return deduplicate_by_arrival(
        project(parse_feed_documents(pages, ["_id", *fields]).where(is_filled("_id"))),
        ["_id"],
    )


def start_foreach_batch(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Pass each available micro-batch to ``handler``, then stop. The last batch may be replayed after a failure."""

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with removing_scratch():
            handler(batch, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_with_cleanup)
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_idempotent_sink(
    stream: DataFrame,
    results: Database,
    table: str,
    checkpoint: str,
    write_batch: Callable[[DataFrame, str, bool], None],
    after_batch: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Write each micro-batch to a table exactly once by calling ``write_batch(batch, label, is_first_batch)``.

    ``write_batch`` must commit the batch under the label, which identifies the query and the batch. A batch whose
    label is already committed goes to the ``noop`` sink instead, so that the stream's state is still updated.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = results.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        label = f"{query_id}-{sequence_label(batch_id)}"
        if label in results.batches(table):
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, label, batch_id == 0)
        after_batch()

    with default_settings(stream.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return start_foreach_batch(stream, checkpoint, process_batch)


def start_append_sink(
    stream: DataFrame, results: Database, table: str, checkpoint: str
) -> StreamingQuery:
    """Append each micro-batch to a table. Starting from a new checkpoint overwrites the table."""

    def write_batch(batch: DataFrame, label: str, is_first_batch: bool) -> None:
        (results.replace if is_first_batch else results.append)(table, batch, label)

    return start_idempotent_sink(stream, results, table, checkpoint, write_batch)


def replay_feed(
    spark: SparkSession,
    data_dir: str,
    *stream_starters: Callable[[str, str], StreamingQuery],
) -> None:
    """Replay the recorded polls in batches, running every stream from its checkpoint after each batch lands.

    Each starter is called as ``start(landing, checkpoint)``. State partitions are never coalesced, so the number
    of shuffle partitions defaults to one per core unless the session sets it.
    """
    scratch = Scratch(spark)
    landing = scratch.folder("pages")
    for _ in replay_in_batches(
        read_deliveries(spark, data_dir, "daily_pages"), landing
    ):
        with default_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        ):
            queries = [
                start(landing, scratch.folder(f"checkpoint-{n}"))
                for n, start in enumerate(stream_starters)
            ]
        for query in queries:
            query.awaitTermination()

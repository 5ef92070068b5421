"""Streaming alerts for editorial review: late-arriving articles and articles that may be in the wrong section."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from newslake.classifier.model import SectionModel, load_classifier, predict_section
from newslake.classifier.scoring import retrain, get_articles_with_sections
from newslake.functions.dates import iso_instant, utc_month
from newslake.operators.cleaning import (
    conform_to_schema,
    empty_dataframe,
    union_batches,
)
from newslake.operators.documents import deduplicate_documents
from newslake.operators.keys import filter_new_rows
from newslake.sources.database import Database
from newslake.sources.feed import parse_feed_documents, read_page_stream
from newslake.sources.folders import materialize
from newslake.sources.key_tables import KeyTable, get_key_table
from newslake.sources.store import Store
from newslake.streaming.batches import (
    extract_new_articles,
    replay_feed,
    start_append_sink,
    start_idempotent_sink,
)

MICROSECONDS_PER_HOUR = 3_600_000_000
_PREDICTION_SCHEMA = "_id string, poll_id bigint, section_name string, predicted_section_name string, probability double"


def start_late_articles(
    results: Database, landing: str, checkpoint: str, hours: int = 24
) -> StreamingQuery:
    """Append to ``late_articles`` each article that first arrives more than ``hours`` after publication."""
    articles = extract_new_articles(
        read_page_stream(results.spark, landing), ["pub_date"]
    )
    late_articles = (
        articles.withColumn("pub_date", iso_instant("pub_date"))
        .withColumn("delay", F.unix_micros("fetched_at") - F.unix_micros("pub_date"))
        .where(F.col("delay") > hours * MICROSECONDS_PER_HOUR)
        .select(
            "_id",
            "poll_id",
            "fetched_at",
            "pub_date",
            F.expr(f"delay div {MICROSECONDS_PER_HOUR}").alias("delay_hours"),
            (utc_month("pub_date") < utc_month("fetched_at")).alias("earlier_month"),
        )
    )
    return start_append_sink(late_articles, results, "late_articles", checkpoint)


def start_predictions(
    model: SectionModel, store: Store, results: Database, landing: str, checkpoint: str
) -> StreamingQuery:
    """Append to ``feed_predictions`` the predicted section of each feed article that is not in the store.

    The output table tracks which articles have been scored, so the stream is stateless. Duplicates and stored
    articles are filtered out before inference.
    """
    table = "feed_predictions"
    fields = ["_id", "abstract", "lead_paragraph", "news_desk", "section_name"]
    stored_keys = get_key_table(store, "articles")
    scored_keys = KeyTable(results, table)
    scored_keys.refresh()

    def write_batch(pages: DataFrame, label: str, is_first_batch: bool) -> None:
        key_tables = [stored_keys] if is_first_batch else [stored_keys, scored_keys]
        deduped_df = materialize(
            deduplicate_documents(parse_feed_documents(pages, fields), "arrival")
        )
        new_df = filter_new_rows(
            deduped_df,
            union_batches(keys.candidates(deduped_df) for keys in key_tables),
            "_id",
        )
        scored_df = conform_to_schema(
            predict_section(model, materialize(new_df)),
            StructType.fromDDL(_PREDICTION_SCHEMA),
        )
        (results.replace if is_first_batch else results.append)(table, scored_df, label)

    return start_idempotent_sink(
        read_page_stream(results.spark, landing),
        results,
        table,
        checkpoint,
        write_batch,
    )


def stream_late_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles that reached the feed over a day after publication and therefore affect existing reports."""
    results = Database.temporary(spark)
    replay_feed(spark, data_dir, partial(start_late_articles, results))
    return results.read("late_articles")


def stream_predict_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on the store, then return each new feed article's delivered and predicted sections."""
    store = Store(spark, data_dir)
    results = Database.temporary(spark)
    if not retrain(results, get_articles_with_sections(store)):
        return empty_dataframe(spark, _PREDICTION_SCHEMA)
    replay_feed(
        spark,
        data_dir,
        partial(start_predictions, load_classifier(results), store, results),
    )
    return results.read("feed_predictions")

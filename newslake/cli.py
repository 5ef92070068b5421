"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from newslake.classifier.scoring import retrain_and_score
from newslake.classifier.tagging import propose_keywords
from newslake.classifier.updating import update_classifier
from newslake.jobs import archive, corrections, discovery, exports, maintenance
from newslake.jobs.backfill import backfill_store
from newslake.jobs.catalog import publish_catalog
from newslake.jobs.handover import write_exports
from newslake.jobs.join_reports import update_join_reports
from newslake.jobs.lookups import publish_collated_authors
from newslake.jobs.monthly import load_all_months, load_previous_month
from newslake.jobs.refresh import refresh_all_reports
from newslake.jobs.sequences import run_month_end
from newslake.plans.audits import require_integrity
from newslake.schemas import DELIVERY_TABLES
from newslake.session import build_session
from newslake.sources.archive import Month, read_archive
from newslake.sources.database import Database
from newslake.sources.folders import removing_scratch
from newslake.sources.namespace import Namespace
from newslake.sources.store import Store
from newslake.streaming import alerts, totals
from newslake.streaming.daily import start_daily_load
from newslake.streaming.editions import start_editions


def _named_plan(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return resolve_name(f"newslake.plans.{name}")
    except (AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"newslake.plans has no {name}") from error


OPTIONS = {
    "store": {"required": True, "help": "the folder of the eight-table store"},
    "results": {
        "required": True,
        "help": "the folder of the database that receives the results",
    },
    "source": {
        "required": True,
        "help": "the file or folder in which the input has landed",
    },
    "target": {"required": True, "help": "the folder that receives the files"},
    "id_column": {"default": "_id", "help": "the header's name for the article id"},
    "quarantine": {
        "action": "store_true",
        "help": "set damaged records aside instead of failing",
    },
    "table": {"required": True, "help": "the name of the table to replace"},
    "namespace": {"required": True, "help": "the namespace in Spark's catalog"},
    "buckets": {"type": int, "help": "default: by the size of the largest table"},
    "cutoff": {
        "required": True,
        "type": date.fromisoformat,
        "help": "learn before this day, and measure from it on",
    },
    "checkpoint": {
        "required": True,
        "help": "the folder in which the stream records its progress",
    },
    "plan": {
        "required": True,
        "type": _named_plan,
        "help": "a module and function, such as keywords.keyword_pairs",
    },
    "run_date": {
        "type": date.fromisoformat,
        "default": datetime.now(UTC).date(),
        "help": "default: today in UTC",
    },
    "file_format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "how the pages are stored",
    },
    "multi_line": {
        "action": "store_true",
        "help": "each file is one response that may span lines",
    },
}


def backfill(
    spark: SparkSession, store: str, source: str, id_column: str, quarantine: bool
) -> None:
    """Load the history CSV."""
    backfill_store(spark, source, store, id_column, quarantine)


def load_csv(spark: SparkSession, results: str, source: str, table: str) -> None:
    """Load any CSV with a header, inferring each column's type."""
    discovery.load_typed_csv(Database(spark, results), table, source)


def import_exports(spark: SparkSession, store: str, results: str, source: str) -> None:
    """Import article.csv, section.csv and keywords.csv, and load their articles."""
    import_db = Database(spark, results)
    exports.import_exports(import_db, exports.Exports.from_files(spark, source))
    exports.load_imported_articles(Store.create_if_absent(spark, store), import_db)


def export(spark: SparkSession, store: str, target: str) -> None:
    """Write the store as article.csv, section.csv and keywords.csv."""
    write_exports(Store(spark, store), target)


def load_month(
    spark: SparkSession, store: str, source: str, run_date: date, multi_line: bool
) -> None:
    """Load the archive for the month before the run date."""
    load_previous_month(
        Store.create_if_absent(spark, store), source, run_date, multi_line
    )


def catch_up(spark: SparkSession, store: str, source: str, multi_line: bool) -> None:
    """Load every archive month in the landing directory."""
    load_all_months(Store.create_if_absent(spark, store), source, multi_line)


def ingest_archive(spark: SparkSession, results: str, source: str) -> None:
    """Ingest the documents and their positions from every landed monthly response, regardless of its size."""
    archive.ingest_responses(Database(spark, results), source)


def sync_months(
    spark: SparkSession,
    store: str,
    target: str,
    source: str,
    run_date: date,
    multi_line: bool,
) -> None:
    """Upsert the archive into a month-partitioned copy of the articles, starting with the month before the run date."""
    archive.sync_archive(
        Store(spark, store),
        Database(spark, target),
        source,
        Month.before(run_date),
        multi_line,
    )


def discover_feed(
    spark: SparkSession, results: str, source: str, file_format: str
) -> None:
    """List every field found in the feed pages and flatten their documents."""
    pages_df = spark.read.load(source, file_format, DELIVERY_TABLES["daily_pages"])
    discovery.discover_fields(Database(spark, results), pages_df)


def load_feed(
    spark: SparkSession, store: str, source: str, checkpoint: str, file_format: str
) -> None:
    """Load the feed pages that have landed since the checkpoint."""
    start_daily_load(
        Store.create_if_absent(spark, store), source, checkpoint, file_format
    ).awaitTermination()


def watch_feed(spark: SparkSession, results: str, source: str, checkpoint: str) -> None:
    """Update the feed's health metrics, aggregates, late articles and editions, and quarantine failed polls."""
    database = Database(spark, results)
    streams = {
        "health": partial(totals.start_feed_health, database),
        "quarantine": partial(
            totals.start_quarantine, spark, f"{results}/failed_polls.parquet"
        ),
        "sections": partial(totals.start_section_counts, database),
        "keywords": partial(totals.start_top_keywords, database),
        "authors": partial(totals.start_author_stats, database),
        "late": partial(alerts.start_late_articles, database),
        "editions": partial(start_editions, database),
    }
    for query in [
        start_stream(source, f"{checkpoint}/{name}")
        for name, start_stream in streams.items()
    ]:
        query.awaitTermination()


def refresh(spark: SparkSession, store: str, results: str) -> None:
    """Rebuild the nine report tables."""
    refresh_all_reports(Store(spark, store), Database(spark, results))


def update_reports(spark: SparkSession, store: str, results: str) -> None:
    """Incrementally update the section, author and top-author reports with the loads since the last run."""
    update_join_reports(Store(spark, store), Database(spark, results))


def suggest_keywords(
    spark: SparkSession, store: str, results: str, cutoff: date
) -> None:
    """Suggest keywords for untagged articles and evaluate the suggestions on recent articles."""
    propose_keywords(
        Store(spark, store),
        Database(spark, results),
        datetime.combine(cutoff, time(), UTC),
    )


def classify(spark: SparkSession, results: str) -> None:
    """Retrain and evaluate the classifier on the refreshed training table."""
    database = Database(spark, results)
    retrain_and_score(database, database.read("classification_input"))


def update_model(spark: SparkSession, store: str, results: str) -> None:
    """Incrementally update the classifier trained on all labelled articles with the loads since the last run."""
    update_classifier(Store(spark, store), Database(spark, results))


def month_end(
    spark: SparkSession,
    store: str,
    results: str,
    source: str,
    run_date: date,
    multi_line: bool,
) -> None:
    """Run load-month, refresh and classify in sequence."""
    run_month_end(
        Store.create_if_absent(spark, store),
        Database(spark, results),
        source,
        run_date,
        multi_line,
    )


def catalog(spark: SparkSession, store: str, results: str) -> None:
    """Publish the article catalog."""
    publish_catalog(Store(spark, store), Database(spark, results))


def publish(
    spark: SparkSession, store: str, namespace: str, target: str, buckets: int | None
) -> None:
    """Publish the eight store tables as bucketed tables in a Spark catalog namespace."""
    Namespace(spark, namespace, target).publish(Store(spark, store), buckets)


def update_published(
    spark: SparkSession, store: str, namespace: str, target: str
) -> None:
    """Append the loads since the last run to the published bucketed tables."""
    Namespace(spark, namespace, target).update(Store(spark, store))


def collate_authors(spark: SparkSession, store: str, results: str) -> None:
    """Write a copy of the authors table with a case- and accent-insensitive collation on names."""
    publish_collated_authors(Store(spark, store), Database(spark, results))


def analyse(
    spark: SparkSession,
    store: str,
    results: str,
    plan: Callable[[SparkSession, str], DataFrame],
) -> None:
    """Run an analysis from newslake.plans and overwrite the table with the same name."""
    Database(spark, results).replace(plan.__name__, plan(spark, store))


def repair(spark: SparkSession, store: str) -> None:
    """Deduplicate authors, keywords and sections, restore one fact row per article and clean the headlines."""
    for job in maintenance.ALL_REPAIRS:
        job(Store(spark, store))


def correct(spark: SparkSession, store: str, source: str, multi_line: bool) -> None:
    """Apply archive corrections to stored articles and sync their author links with the archive bylines."""
    corrections.correct_articles(Store(spark, store), source, multi_line)
    corrections.correct_bylines(
        Store(spark, store), read_archive(spark, source, multi_line)
    )


def merge_files(spark: SparkSession, store: str) -> None:
    """Compact tables that have accumulated small files over many loads."""
    maintenance.compact_batches(Store(spark, store))


def check(spark: SparkSession, store: str) -> None:
    """Fail if the store contains duplicate keys or orphaned rows."""
    require_integrity(Store(spark, store))


COMMANDS = (
    backfill,
    load_csv,
    import_exports,
    export,
    load_month,
    catch_up,
    ingest_archive,
    sync_months,
    discover_feed,
    load_feed,
    watch_feed,
    refresh,
    update_reports,
    suggest_keywords,
    classify,
    update_model,
    month_end,
    catalog,
    publish,
    update_published,
    collate_authors,
    analyse,
    repair,
    correct,
    merge_files,
    check,
)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Parse the arguments and run the selected job. Each job's options are derived from its function's parameters."""
    parser = argparse.ArgumentParser(
        prog="newslake", description="Load and analyse article metadata on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, settings in OPTIONS.items():
            if name in command.__annotations__:
                subparser.add_argument(f"--{name.replace('_', '-')}", **settings)
    options = vars(parser.parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("newslake").setLevel(logging.INFO)
    with removing_scratch():
        options.pop("command")(spark or build_session(), **options)

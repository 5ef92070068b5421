"""Load jobs for the monthly archive."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.dates import iso_instant, utc_text
from newslake.jobs.loader import (
    ALL_STEPS,
    MONTHLY,
    Load,
    add_authors,
    add_facts,
    add_keywords,
    load_documents,
)
from newslake.operators.cleaning import union_batches
from newslake.operators.documents import (
    explode_byline,
    explode_keywords,
    flatten_headline,
    project_articles,
)
from newslake.plans.loads import get_added_articles, read_snapshot
from newslake.schemas import AUTHOR_NAME_FIELDS, STORE_TABLES, TERM_FIELDS
from newslake.session import run_concurrently
from newslake.sources.archive import (
    Month,
    land_archive,
    list_landed_months,
    read_archive_month,
)
from newslake.sources.database import Database
from newslake.sources.deliveries import read_deliveries
from newslake.sources.folders import Scratch, make_folder, count_rows_per_file
from newslake.sources.store import Store

DEFAULT_RUN_DATE = date(2024, 5, 1)


def load_archive_documents(
    store: Store,
    documents: DataFrame,
    steps: Sequence[Callable[[Load], None]] = ALL_STEPS,
) -> str | None:
    """Load raw archive documents using the monthly key strategy. Returns the load label, if any."""
    return load_documents(
        store,
        documents.withColumn("pub_date", iso_instant("pub_date")),
        MONTHLY,
        steps=steps,
    )


def load_previous_month(
    store: Store, landing_dir: str, run_date: date, multi_line: bool = False
) -> str | None:
    """Load the archive for the month before ``run_date``. Runs on the first of the month and is idempotent."""
    return load_archive_documents(
        store,
        read_archive_month(
            store.spark, landing_dir, Month.before(run_date), multi_line
        ),
    )


def load_all_months(
    store: Store, landing_dir: str, multi_line: bool = False
) -> dict[Month, str | None]:
    """Incrementally load every landed month in order. Returns the load label for each month."""
    return {
        month: load_archive_documents(
            store, read_archive_month(store.spark, landing_dir, month, multi_line)
        )
        for month in list_landed_months(store.spark, landing_dir)
    }


def stage_documents(staging_db: Database, documents: DataFrame) -> None:
    """Overwrite the four staging tables with the flattened documents, keyed by ``doc_seq``. Duplicates are kept."""
    key_columns = ["doc_seq", "_id"]
    normalized_df = documents.withColumn("pub_date", utc_text(iso_instant("pub_date")))
    tables = {
        "staged_articles": project_articles(normalized_df, ["doc_seq"]),
        "staged_headlines": flatten_headline(documents, key_columns),
        "staged_keywords": explode_keywords(documents, key_columns),
        "staged_persons": explode_byline(documents, key_columns),
    }
    run_concurrently(
        staging_db.spark,
        [partial(staging_db.replace, table, df) for table, df in tables.items()],
    )


def read_recorded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all recorded archive documents as one batch, using ``doc_seq`` as the arrival order."""
    return read_deliveries(spark, data_dir, "monthly_docs").withColumn(
        "arrival", F.col("doc_seq")
    )


def land_recorded_archive(
    spark: SparkSession, data_dir: str, due_month: Month | None = None
) -> str:
    """Write the recorded archive documents as API responses to a temporary landing directory and return its path.

    ``due_month`` is treated as landed even if it has no recorded documents.
    """
    landing_dir = Scratch(spark).folder("archive")
    land_archive(read_deliveries(spark, data_dir, "monthly_docs"), landing_dir)
    if due_month:
        make_folder(spark, due_month.folder(landing_dir))
    return landing_dir


def monthly_load(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load the month before ``run_date`` and return each added article with its section, headline and link counts."""
    store = Store(spark, data_dir).working_copy()
    load_label = load_previous_month(
        store, land_recorded_archive(spark, data_dir, Month.before(run_date)), run_date
    )
    return get_added_articles(store, [load_label]).select(
        "_id",
        "pub_date",
        "word_count",
        "section_name",
        "news_desk",
        "main",
        "num_authors",
        "num_keywords",
    )


def monthly_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty store month by month and return each month's input count and rows added per table."""
    store = Store.temporary(spark)
    landing_dir = land_recorded_archive(spark, data_dir)
    month_columns = ["archive_year", "archive_month"]
    delivered_df = read_recorded_documents(spark, data_dir).select(
        *month_columns, F.lit(1).alias("delivered")
    )
    added_counts = [
        dict(zip(month_columns, month))
        | {
            f"added_{table}": sum(count_rows_per_file(df).values())
            for table, df in read_snapshot(store, [label]).items()
        }
        for month, label in load_all_months(store, landing_dir).items()
    ]
    added_columns = [f"added_{table}" for table in STORE_TABLES]
    schema = pa.schema(
        dict.fromkeys(month_columns, pa.int32())
        | dict.fromkeys(added_columns, pa.int64())
    )
    counts_df = union_batches(
        [
            delivered_df,
            spark.createDataFrame(pa.Table.from_pylist(added_counts, schema)),
        ]
    )
    sum_exprs = [
        F.sum(column).alias(column) for column in ("delivered", *added_columns)
    ]
    return (
        counts_df.groupBy(*month_columns)
        .agg(*sum_exprs)
        .fillna(0)
        .orderBy(*month_columns)
    )


def monthly_stage_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all archive documents and return each with its counts of staged keyword and person rows."""
    staging_db = Database.temporary(spark)
    stage_documents(staging_db, read_deliveries(spark, data_dir, "monthly_docs"))
    keyword_counts = (
        staging_db.read("staged_keywords")
        .groupBy("doc_seq")
        .agg(F.count("*").alias("keyword_rows"))
    )
    person_counts = (
        staging_db.read("staged_persons")
        .groupBy("doc_seq")
        .agg(F.count("*").alias("person_rows"))
    )
    return (
        staging_db.read("staged_articles")
        .select("doc_seq", "_id", "pub_date", "section_name", "news_desk", "word_count")
        .join(
            staging_db.read("staged_headlines").select("doc_seq", "main", "kicker"),
            "doc_seq",
        )
        .join(keyword_counts, "doc_seq", "left")
        .join(person_counts, "doc_seq", "left")
        .fillna(0, ["keyword_rows", "person_rows"])
    )


def monthly_load_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the author step and return the added article-author links with each author's existing ID, if any."""
    store = Store(spark, data_dir).working_copy()
    load_label = load_archive_documents(
        store, read_recorded_documents(spark, data_dir), [add_authors]
    )
    stored_id = F.when(~F.col("is_new"), F.col("authorid")).alias("stored_authorid")
    links = store.read("article_authors", [load_label]).join(
        _read_with_new_flag(store, "authors", load_label), "authorid"
    )
    return links.select(
        "articleid", *AUTHOR_NAME_FIELDS, "ranking", stored_id, "authorid"
    ).fillna("", AUTHOR_NAME_FIELDS)


def monthly_load_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the keyword step and return the added article-keyword links with their new or existing keywords."""
    store = Store(spark, data_dir).working_copy()
    load_label = load_archive_documents(
        store, read_recorded_documents(spark, data_dir), [add_keywords]
    )
    links = store.read("article_keywords", [load_label]).join(
        _read_with_new_flag(store, "keywords", load_label), "keyword_id"
    )
    return links.select("article_id", "keyword_id", *TERM_FIELDS, "major", "is_new")


def monthly_load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the fact step and return the added fact rows with their headlines and a ``new_section`` flag."""
    store = Store(spark, data_dir).working_copy()
    load_label = load_archive_documents(
        store, read_recorded_documents(spark, data_dir), [add_facts]
    )
    return (
        store.read("article_facts", [load_label])
        .join(_read_with_new_flag(store, "sections", load_label), "section_id")
        .join(
            store.read("headlines", [load_label]).select("highlight_id", "main"),
            "highlight_id",
        )
        .select(
            "article_id",
            "section_id",
            "highlight_id",
            F.col("is_new").alias("new_section"),
            "main",
        )
    )


def _read_with_new_flag(
    working_copy: Store, table: str, load_label: str | None
) -> DataFrame:
    """Read a table with ``is_new`` flagging the rows a load added. Assumes it is the working copy's only load."""
    existing_df = working_copy.base.read(table).withColumn("is_new", F.lit(False))
    return existing_df.unionByName(
        working_copy.read(table, [load_label]).withColumn("is_new", F.lit(True))
    )

"""Flattened views of the raw deliveries, for inspection before loading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.dates import iso_instant
from newslake.functions.numbers import finite_number, int_or_null, rounded_count
from newslake.operators.cleaning import union_batches
from newslake.operators.documents import explode_byline, flatten_documents
from newslake.schemas import PERSON_SCHEMA
from newslake.sources.deliveries import read_deliveries
from newslake.sources.feed import parse_feed_documents

ROUTES = ("monthly", "daily", "archive")


def union_deliveries(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Union all delivered documents, with their ``route``, position within that route and the scalar ``fields``."""
    monthly = read_deliveries(spark, data_dir, "monthly_docs")
    daily = parse_feed_documents(
        read_deliveries(spark, data_dir, "daily_pages"), fields
    )
    archive = read_deliveries(spark, data_dir, "archive_rows").withColumn(
        "word_count", rounded_count("word_count")
    )
    return union_batches(
        [
            daily.selectExpr(
                "'daily' as route",
                "poll_id as source_no",
                "position",
                *fields,
                "fetched_at"
            ),
            monthly.selectExpr(
                "'monthly' as route",
                "doc_seq as source_no",
                "1 as position",
                *fields,
                "archive_year",
                "archive_month"
            ),
            archive.selectExpr(
                "'archive' as route", "row_no as source_no", "1 as position", *fields
            ),
        ]
    )


def union_article_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the monthly, daily and archive deliveries into one typed table, keeping duplicates and missing ids."""
    deliveries = union_deliveries(
        spark, data_dir, ["_id", "section_name", "pub_date", "word_count"]
    )
    return deliveries.withColumn("pub_date", iso_instant("pub_date"))


def flatten_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per daily feed document, with nested objects flattened into ``parent_child`` columns."""
    documents = parse_feed_documents(read_deliveries(spark, data_dir, "daily_pages"))
    return flatten_documents(documents.drop("arrival", "fetched_at"))


def explode_bylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode monthly bylines to one row per person, with the role, title and organization that the store omits."""
    persons = explode_byline(
        read_deliveries(spark, data_dir, "monthly_docs"), ["doc_seq", "_id"]
    )
    return persons.select(
        "doc_seq",
        "position",
        "_id",
        *PERSON_SCHEMA.names,
        "original",
        "organization_byline"
    )


def coerce_archive_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive rows' numeric columns, using null if invalid. ``word_count`` is truncated toward zero."""
    parsed_count = finite_number(F.trim("word_count"))
    typed_df = read_deliveries(spark, data_dir, "archive_rows").select(
        "row_no",
        "_id",
        int_or_null(F.trim("print_page")).alias("print_page"),
        parsed_count.alias("word_count_number"),
    )
    return typed_df.withColumn("word_count", F.col("word_count_number").try_cast("int"))


def archive_preview(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return the first ``size`` raw archive rows in file order."""
    archive = read_deliveries(spark, data_dir, "archive_rows")
    preview = archive.select(
        "row_no", "_id", "pub_date", "section_name", "headline", "keywords", "byline"
    )
    return preview.orderBy("row_no").limit(size)

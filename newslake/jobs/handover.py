"""Export the store as the three positional CSV files that ``newslake.jobs.exports`` or a database can load."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake.functions.dates import utc_text
from newslake.functions.serialized import to_csv_record
from newslake.jobs.exports import (
    ARTICLE_EXPORT_COLUMNS,
    KEYWORD_EXPORT_COLUMNS,
    SECTION_EXPORT_COLUMNS,
)
from newslake.operators.cleaning import union_batches
from newslake.operators.keys import lookup
from newslake.operators.numbering import assign_sequential_ids
from newslake.plans import views
from newslake.session import run_concurrently
from newslake.sources.csv_files import bulk_load_csv
from newslake.sources.folders import Scratch
from newslake.sources.store import Store


class ExportFile(NamedTuple):
    """The format of an export file: its ``fields`` in file order, record id field, header flag and line terminator."""

    name: str
    fields: Sequence[str]
    id_field: str
    has_header: bool = False
    line_end: str = "\n"

    def write(self, df: DataFrame, folder: str) -> None:
        """Write the rows as a folder of text files. If there is a header, the first part file contains only that."""
        lines = df.select(to_csv_record(self.fields))
        if self.has_header:
            lines = (
                df.sparkSession.range(1, numPartitions=1)
                .select(F.lit(",".join(self.fields)))
                .union(lines)
            )
        lines.write.text(f"{folder}/{self.name}", lineSep=self.line_end)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read every record except the header, as ``file_name``, ``record_id`` and ``fields`` columns."""
        records = bulk_load_csv(spark, f"{folder}/{self.name}", self.fields).fillna(
            "", self.fields
        )
        return records.where(F.col(self.id_field) != self.id_field).select(
            F.lit(self.name).alias("file_name"),
            F.col(self.id_field).cast("bigint").alias("record_id"),
            F.array(*self.fields).alias("fields"),
        )


ARTICLES_EXPORT = ExportFile(
    "article.csv", ("snippet", "word_count", *ARTICLE_EXPORT_COLUMNS[2:]), "article_id"
)
SECTIONS_EXPORT = ExportFile("section.csv", SECTION_EXPORT_COLUMNS, "section_id")
KEYWORDS_EXPORT = ExportFile(
    "keywords.csv",
    KEYWORD_EXPORT_COLUMNS,
    "keyword_id",
    has_header=True,
    line_end="\r\n",
)


def _build_article_records(store: Store, scratch: Scratch) -> DataFrame:
    """Return the articles with sequential ids in ``_id`` order, each with the lowest known section id in its facts.

    Sections are attached by a union and window over the same range partitions used to assign the ids. A join would
    shuffle all article text a second time, and would run twice because a sort samples its input first.
    """
    facts = (
        views.facts_with_sections(store)
        .where(F.isnotnull("article_id"))
        .groupBy(F.col("article_id").alias("_id"))
    )
    stored = store.read("articles").withColumn("is_article", F.lit(True))
    partitioned = union_batches(
        [stored, facts.agg(F.min("section_id").alias("section_id"))]
    ).repartitionByRange("_id")
    min_section_id = F.min("section_id").over(Window.partitionBy("_id"))
    articles = (
        partitioned.withColumn("section_id", min_section_id)
        .where("is_article")
        .drop("is_article")
    )
    formatted = articles.withColumn(
        "pub_date", F.regexp_replace(utc_text("pub_date"), "T(.*)Z", " $1+00:00")
    )
    return assign_sequential_ids(formatted, "article_id", ["_id"], scratch)


def _build_keyword_records(store: Store, scratch: Scratch) -> DataFrame:
    """Return the distinct, non-orphaned article-keyword links with sequential ids in article and keyword id order."""
    links = store.read("article_keywords").select("article_id", "keyword_id").distinct()
    valid_links = lookup(
        links.join(views.articles(store), "article_id"),
        store.read("keywords"),
        ["keyword_id"],
    )
    return assign_sequential_ids(
        valid_links, "keyword_id", ["article_id", "keyword_id"], scratch
    )


def write_exports(store: Store, folder: str) -> None:
    """Write ``article.csv``, ``section.csv`` and ``keywords.csv`` below ``folder``. Fails if one of them exists."""
    with Scratch(store.spark) as scratch:
        write_tasks = [
            lambda: ARTICLES_EXPORT.write(
                _build_article_records(store, scratch), folder
            ),
            lambda: SECTIONS_EXPORT.write(store.read("sections"), folder),
            lambda: KEYWORDS_EXPORT.write(
                _build_keyword_records(store, scratch), folder
            ),
        ]
        run_concurrently(store.spark, write_tasks)


def export_store_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store to the three CSV files, and return their records as read back from the files."""
    folder = Scratch(spark).path
    write_exports(Store(spark, data_dir), folder)
    read_tasks = [
        partial(export.read, spark, folder)
        for export in (ARTICLES_EXPORT, SECTIONS_EXPORT, KEYWORDS_EXPORT)
    ]
    return union_batches(run_concurrently(spark, read_tasks))

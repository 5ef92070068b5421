"""Clean and import three positional CSV exports that contain bad records: articles, sections and keywords.

The imports accept records read from files by ``bulk_load_csv`` or parsed from recorded lines by ``split_records``.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.dates import leading_date, utc_date, utc_midnight
from newslake.functions.numbers import int_or_null, rounded_count
from newslake.functions.text import strip_last_character
from newslake.jobs.loader import (
    HISTORY,
    Load,
    add_articles,
    add_facts,
    add_keyword_uses,
    load_documents,
)
from newslake.operators.cleaning import (
    drop_blank_rows,
    is_blank_row,
    is_header_row,
    swap_columns,
    union_batches,
)
from newslake.operators.keys import (
    ConstraintResult,
    enforce_foreign_key,
    enforce_primary_key,
    lookup,
)
from newslake.operators.sizing import repartition_small_scan
from newslake.plans.loads import get_added_articles
from newslake.schemas import HEADLINE_SCHEMA, KEYWORD_FIELDS, SECTION_NAME_FIELDS
from newslake.session import run_concurrently
from newslake.sources.csv_files import bulk_load_csv, split_records
from newslake.sources.database import Database
from newslake.sources.deliveries import read_deliveries
from newslake.sources.folders import Scratch
from newslake.sources.store import Store

# The declared columns of each export. In the actual article file, the first two columns are swapped.
ARTICLE_EXPORT_COLUMNS = (
    "word_count",
    "snippet",
    "web_url",
    "print_section",
    "uri",
    "section_id",
    "article_id",
    "source",
    "document_type",
    "type_of_material",
    "lead_paragraph",
    "pub_date",
    "abstract",
    "_id",
    "print_page",
)
SECTION_EXPORT_COLUMNS = (*SECTION_NAME_FIELDS, "section_id")
KEYWORD_EXPORT_COLUMNS = ("keyword_id", *KEYWORD_FIELDS, "article_id")


class Exports(NamedTuple):
    """The raw records of the three exports."""

    articles: DataFrame
    sections: DataFrame
    keywords: DataFrame

    @classmethod
    def from_files(cls, spark: SparkSession, folder: str) -> "Exports":
        """Read ``article.csv``, ``section.csv`` and ``keywords.csv``, each a file or a folder of files."""
        return cls(
            bulk_load_csv(spark, f"{folder}/article.csv", ARTICLE_EXPORT_COLUMNS),
            bulk_load_csv(spark, f"{folder}/section.csv", SECTION_EXPORT_COLUMNS),
            bulk_load_csv(spark, f"{folder}/keywords.csv", KEYWORD_EXPORT_COLUMNS),
        )

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Exports":
        """Parse recorded lines into records, stripping the trailing carriage return from keyword export lines."""
        articles, sections, keywords = (
            lines.where(F.col("file_name") == name)
            for name in ("article.csv", "section.csv", "keywords.csv")
        )
        return cls(
            split_records(repartition_small_scan(articles), ARTICLE_EXPORT_COLUMNS),
            split_records(sections, SECTION_EXPORT_COLUMNS),
            split_records(
                repartition_small_scan(keywords),
                KEYWORD_EXPORT_COLUMNS,
                strip_last_character("line_text"),
            ),
        )


def _with_reject_reason(articles: DataFrame) -> DataFrame:
    """Add a ``reason`` column that flags malformed records, header rows and missing ids, and is null otherwise."""
    return articles.withColumn(
        "reason",
        F.when(F.col("malformed"), "malformed")
        .when(is_header_row(["web_url", "lead_paragraph"]), "header")
        .when(F.isnull("_id"), "blank_id"),
    )


def _to_quarantine_rows(*rejected_dfs: DataFrame) -> DataFrame:
    """Union rejected records into the quarantine schema. For a duplicate, ``kept_line_no`` is the retained record."""
    return union_batches(rejected_dfs).select(
        "line_no", "reason", "kept_line_no", "line_text"
    )


def _deduplicate_by_id(records: DataFrame, id_column: str) -> ConstraintResult:
    """Keep the first record for each numeric id, and reject the rest, including header rows, with a ``reason``."""
    parsed = records.withColumn(id_column, int_or_null(id_column, "bigint"))
    deduplicated, rejected = enforce_primary_key(parsed, [id_column], "line_no")
    reason = (
        F.when(F.col("malformed"), "malformed")
        .when(F.isnull(id_column), "unnumbered")
        .otherwise("repeated_id")
    )
    return ConstraintResult(deduplicated, rejected.withColumn("reason", reason))


def _validate_sections(records: DataFrame) -> ConstraintResult:
    deduplicated, rejected = _deduplicate_by_id(records, "section_id")
    blank_rows = deduplicated.where(is_blank_row(SECTION_NAME_FIELDS)).withColumn(
        "reason", F.lit("blank")
    )
    valid_rows = drop_blank_rows(deduplicated, SECTION_NAME_FIELDS).select(
        "section_id", *SECTION_NAME_FIELDS
    )
    return ConstraintResult(valid_rows, _to_quarantine_rows(rejected, blank_rows))


def import_articles(database: Database, exports: Exports) -> None:
    """Overwrite ``articles`` with the cleaned export, and ``article_rejects`` with the rejected records.

    Rejects malformed records, header rows, missing ids, references to sections that were not exported, and
    duplicate ids after the first. An invalid date or word count is set to null instead of rejecting the record,
    as is a reference to an exported section that the section import rejects.
    """
    with Scratch(database.spark) as scratch:
        records = scratch.save(
            _with_reject_reason(swap_columns(exports.articles, "word_count", "snippet"))
        )
        fk_result = enforce_foreign_key(
            records.where(F.isnull("reason")),
            "section_id",
            exports.sections,
            "section_id",
        )
        pk_result = enforce_primary_key(fk_result.kept, ["_id"], "line_no")
        rejects = _to_quarantine_rows(
            records.where(F.isnotnull("reason")),
            fk_result.rejected.withColumn("reason", F.lit("unknown_section")),
            pk_result.rejected.withColumn("reason", F.lit("repeated_id")),
        )
        fields = [
            name
            for name in ARTICLE_EXPORT_COLUMNS
            if name not in ("_id", "snippet", "article_id")
        ]
        cleaned = pk_result.kept.withColumns(
            {
                "word_count": rounded_count("word_count"),
                "pub_date": leading_date("pub_date"),
                "number": int_or_null("section_id", "bigint"),
            }
        )
        sections = _validate_sections(exports.sections).kept.selectExpr(
            "section_id as number", "section_id"
        )
        articles = lookup(
            cleaned.drop("section_id"), sections, ["number"], "left"
        ).select("_id", "snippet", *fields)
        run_concurrently(
            database.spark,
            [
                lambda: database.replace("article_rejects", rejects),
                lambda: database.replace("articles", articles),
            ],
        )


def import_sections(database: Database, exports: Exports) -> None:
    """Overwrite ``sections`` with each id's first record, unless blank, and ``section_rejects`` with the rest."""
    sections, rejects = _validate_sections(exports.sections)
    database.replace("section_rejects", rejects)
    database.replace("sections", sections)


def import_keywords(database: Database, exports: Exports) -> None:
    """Overwrite ``keywords`` with each id's first record, and ``keyword_rejects`` with the rest.

    Also overwrites ``article_keywords`` with links for the keywords whose article was exported.
    """
    with Scratch(database.spark) as scratch:
        deduplicated, rejected = _deduplicate_by_id(
            scratch.save(exports.keywords), "keyword_id"
        )
        database.replace("keyword_rejects", _to_quarantine_rows(rejected))
        keywords = deduplicated.select(*KEYWORD_EXPORT_COLUMNS).withColumn(
            "keyword_rank", int_or_null("keyword_rank")
        )
        links = database.replace("keywords", keywords).select(
            "article_id", "keyword_id"
        )
    article_ids = (
        _with_reject_reason(exports.articles)
        .where(F.isnull("reason"))
        .select(F.col("_id").alias("article_id"))
    )
    database.replace(
        "article_keywords", lookup(links, article_ids.distinct(), ["article_id"])
    )


def import_exports(database: Database, exports: Exports) -> None:
    """Run all three imports concurrently."""
    import_jobs = (import_articles, import_sections, import_keywords)
    run_concurrently(
        database.spark, [partial(job, database, exports) for job in import_jobs]
    )


def load_imported_articles(store: Store, import_db: Database) -> str | None:
    """Load imported articles into the store, making them available to reports. Returns the load's label, if any.

    The exports' numeric ids are unrelated to the store's, so sections are matched by name and keywords get new ids,
    as in the history load. The exports have no bylines, and each article gets an empty headline.
    """
    articles = import_db.read("articles").join(
        import_db.read("sections"), "section_id", "left"
    )
    documents = articles.withColumns(
        {
            "arrival": F.col("_id"),
            "pub_date": utc_midnight("pub_date"),
            "headline": F.lit(None).cast(HEADLINE_SCHEMA),
        }
    )

    def add_imported_keywords(load: Load) -> None:
        keywords = import_db.read("keywords").withColumnRenamed("keyword_id", "arrival")
        add_keyword_uses(
            load,
            keywords.join(load.documents.selectExpr("_id as article_id"), "article_id"),
        )

    return load_documents(
        store,
        documents,
        HISTORY,
        steps=[add_articles, add_facts, add_imported_keywords],
    )


def _read_recorded_exports(spark: SparkSession, data_dir: str) -> Exports:
    return Exports.from_lines(read_deliveries(spark, data_dir, "export_lines"))


def import_article_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article export, cleaned and deduplicated by id."""
    database = Database.temporary(spark)
    import_articles(database, _read_recorded_exports(spark, data_dir))
    return database.read("articles")


def article_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records rejected by the article import, each with the first reason that applies."""
    database = Database.temporary(spark)
    import_articles(database, _read_recorded_exports(spark, data_dir))
    return database.read("article_rejects")


def import_section_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the section export, deduplicated by id and with blank rows removed."""
    database = Database.temporary(spark)
    import_sections(database, _read_recorded_exports(spark, data_dir))
    return database.read("sections")


def section_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records rejected or dropped by the section import, each with the first reason that applies."""
    database = Database.temporary(spark)
    import_sections(database, _read_recorded_exports(spark, data_dir))
    return database.read("section_rejects")


def keyword_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records rejected by the keyword import, each with the first reason that applies."""
    database = Database.temporary(spark)
    import_keywords(database, _read_recorded_exports(spark, data_dir))
    return database.read("keyword_rejects")


def import_keyword_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported keywords that could be linked to an exported article."""
    database = Database.temporary(spark)
    import_keywords(database, _read_recorded_exports(spark, data_dir))
    return database.read("article_keywords").join(
        database.read("keywords").drop("article_id"), "keyword_id"
    )


def load_exports_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exports into the store, and return the added articles with their sections and keyword counts."""
    store = Store(spark, data_dir).working_copy()
    import_db = Database.temporary(spark)
    import_exports(import_db, _read_recorded_exports(spark, data_dir))
    added = get_added_articles(store, [load_imported_articles(store, import_db)])
    return added.select(
        "_id",
        utc_date("pub_date").alias("pub_date"),
        "word_count",
        *SECTION_NAME_FIELDS,
        "num_keywords",
    )

"""One-off backfills from the history CSV, whose nested fields are serialized as Python literals."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.dates import utc_date
from newslake.jobs.loader import HISTORY, load_documents
from newslake.operators.cleaning import drop_incomplete_rows, union_batches
from newslake.operators.dimensions import generate_author_id
from newslake.operators.documents import (
    explode_keywords,
    deduplicate_documents,
    flatten_headline,
)
from newslake.operators.history import (
    decode_cells,
    history_documents,
    get_undecodable_cells,
)
from newslake.operators.keys import (
    ConstraintResult,
    enforce_foreign_key,
    enforce_primary_key,
)
from newslake.operators.numbering import assign_sequential_ids
from newslake.operators.sizing import repartition_small_scan
from newslake.plans.audits import require_integrity
from newslake.plans.loads import get_added_articles
from newslake.schemas import (
    AUTHOR_NAME_FIELDS,
    DOCUMENT_FIELDS,
    HEADLINE_FIELDS,
    KEYWORD_FIELDS,
    SECTION_NAME_FIELDS,
)
from newslake.sources.csv_files import (
    HeadedCsv,
    parse_history_rows,
    read_history_csv,
    write_history_csv,
)
from newslake.sources.database import Database
from newslake.sources.deliveries import read_deliveries
from newslake.sources.folders import Scratch
from newslake.sources.store import Store

log = logging.getLogger(__name__)


def load_history(store: Store, history_df: DataFrame) -> str | None:
    """Load history rows into all eight tables. Undecodable cells are skipped, but their articles are still loaded."""
    return load_documents(
        store,
        history_df.withColumn("arrival", F.col("row_no")),
        HISTORY,
        save=history_documents,
    )


def backfill_store(
    spark: SparkSession,
    csv_path: str,
    store_path: str,
    id_column: str = "_id",
    quarantine: bool = False,
) -> Store:
    """Create the store if needed, load the history CSV keyed by ``id_column``, and run integrity checks.

    Malformed records fail the job unless ``quarantine`` is set, in which case they are written to a
    ``history_rejects`` table alongside the store's tables.
    """
    store = Store.create_if_absent(spark, store_path)
    csv = HeadedCsv.read(spark, csv_path)
    if quarantine:
        log.info(
            "set aside %d records of %s",
            store.replace("history_rejects", csv.damaged()).count(),
            csv_path,
        )
    load_id = load_history(
        store, parse_history_rows(csv, id_column, skip_damaged=quarantine)
    )
    require_integrity(store, [load_id])
    return store


def create_author_tables(
    database: Database, history_df: DataFrame, articles: DataFrame | None = None
) -> None:
    """Create ``authors`` and ``article_authors`` from each article's first row. Fails if either table exists.

    Rejected links are written to ``article_author_rejects`` with a ``reason``: ``unknown_article`` if ``articles`` is
    given and does not contain the article, otherwise ``repeated_link`` for a duplicate name within a byline.
    Authors of rejected links are still created.
    """
    database.require_absent("authors", "article_authors")
    bylines_df = decode_cells(
        deduplicate_documents(history_df.select("row_no", "_id", "byline"), "row_no"),
        ["byline"],
    )
    persons_df = HISTORY.credited_persons(bylines_df, ["row_no"]).withColumnsRenamed(
        {"_id": "articleid", "rank": "ranking"}
    )
    with Scratch(database.spark) as scratch:
        persons_df = scratch.save(
            persons_df.withColumn("authorid", generate_author_id())
        )
        fk_result = ConstraintResult(persons_df, persons_df.limit(0))
        if articles is not None:
            fk_result = enforce_foreign_key(persons_df, "articleid", articles, "_id")
        pk_result = enforce_primary_key(
            fk_result.kept, ["articleid", "authorid"], "position"
        )
        rejects_by_reason = {
            "unknown_article": fk_result.rejected,
            "repeated_link": pk_result.rejected,
        }
        combined_df = union_batches(
            df.withColumn("reason", F.lit(reason))
            for reason, df in rejects_by_reason.items()
        )
        rejects_df = combined_df.select(
            "row_no", "position", "articleid", *AUTHOR_NAME_FIELDS, "ranking", "reason"
        )
        rejects_df = database.replace("article_author_rejects", rejects_df)
        database.create(
            "authors", persons_df.select("authorid", *AUTHOR_NAME_FIELDS).distinct()
        )
        database.create(
            "article_authors", pk_result.kept.select("articleid", "authorid", "ranking")
        )
    log.info("set aside %d author links in %s", rejects_df.count(), database.path)


def replace_keyword_uses(database: Database, history_df: DataFrame) -> DataFrame:
    """Overwrite ``keywords`` with one row per keyword occurrence, assigning sequential IDs from 1 in file order."""
    with Scratch(database.spark) as scratch:
        keywords_df = explode_keywords(
            _decode_and_quarantine(database, history_df, "keywords", scratch),
            ["row_no", "_id"],
        )
        numbered_df = assign_sequential_ids(
            keywords_df, "keyword_id", ["row_no", "position"], scratch
        )
        return database.replace(
            "keywords",
            numbered_df.selectExpr("keyword_id", *KEYWORD_FIELDS, "_id as article_id"),
        )


def replace_headlines(
    database: Database, history_df: DataFrame, none_as: str | None = None
) -> DataFrame:
    """Overwrite ``headlines`` with one row per decodable cell, assigning sequential IDs from 1 in file order.

    Missing fields are null, or are filled with ``none_as`` for consumers that expect a placeholder such as ``'None'``.
    """
    with Scratch(database.spark) as scratch:
        decoded_df = _decode_and_quarantine(
            database, history_df, "headline", scratch
        ).where(F.isnotnull("headline"))
        headlines_df = flatten_headline(decoded_df, ["row_no", "_id"])
        if none_as is not None:
            headlines_df = headlines_df.fillna(none_as, HEADLINE_FIELDS)
        numbered_df = assign_sequential_ids(
            headlines_df, "highlight_id", ["row_no"], scratch
        )
        return database.replace(
            "headlines",
            numbered_df.selectExpr(
                "highlight_id", *HEADLINE_FIELDS, "_id as article_id"
            ),
        )


def _decode_and_quarantine(
    database: Database, history_df: DataFrame, cell: str, scratch: Scratch
) -> DataFrame:
    """Decode a column once and write its undecodable cells to the ``<cell>_cell_rejects`` table."""
    decoded_df = decode_cells(
        repartition_small_scan(history_df.select("row_no", "_id", cell)),
        [cell],
        scratch,
    )
    database.replace(f"{cell}_cell_rejects", get_undecodable_cells(decoded_df))
    return decoded_df


def quarantine_undecodable_cells(
    database: Database, history_df: DataFrame
) -> DataFrame:
    """Overwrite ``cell_rejects`` with every headline, keywords or byline cell that cannot be decoded."""
    return database.replace(
        "cell_rejects",
        get_undecodable_cells(decode_cells(repartition_small_scan(history_df))),
    )


def replace_complete_rows(database: Database, history_df: DataFrame) -> DataFrame:
    """Overwrite ``complete_rows`` with the first occurrence of each record that has no missing values.

    ``copies`` counts each record's occurrences and is preserved when the output is deduplicated again.
    """
    copies = F.sum("copies") if "copies" in history_df.columns else F.count("*")
    grouped = drop_incomplete_rows(history_df, DOCUMENT_FIELDS).groupBy(
        *DOCUMENT_FIELDS
    )
    deduplicated_df = grouped.agg(
        F.min("row_no").alias("row_no"), copies.alias("copies")
    )
    return database.replace(
        "complete_rows", deduplicated_df.select("row_no", *DOCUMENT_FIELDS, "copies")
    )


def create_article_sections(database: Database, history_df: DataFrame) -> DataFrame:
    """Create ``article_sections`` with the section name from each article's first row. Fails if the table exists."""
    deduplicated_df = deduplicate_documents(
        history_df.select("row_no", "_id", "section_name"), "row_no"
    )
    return database.create("article_sections", deduplicated_df.drop("row_no"))


def _read_recorded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries(spark, data_dir, "archive_rows")


def _land_recorded_rows(spark: SparkSession, data_dir: str) -> str:
    csv_path = Scratch(spark).folder("history")
    write_history_csv(_read_recorded_rows(spark, data_dir), csv_path)
    return csv_path


def backfill_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store from the history CSV and return each article with its section, headline and link counts."""
    store = backfill_store(
        spark, _land_recorded_rows(spark, data_dir), Scratch(spark).path
    )
    pub_date = utc_date("pub_date").alias("pub_date")
    return get_added_articles(store).select(
        "_id",
        pub_date,
        "word_count",
        *SECTION_NAME_FIELDS,
        "main",
        "num_authors",
        "num_keywords",
    )


def backfill_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the author tables from historical bylines and return each article-author link with the author's names."""
    database = Database.temporary(spark)
    create_author_tables(database, _read_recorded_rows(spark, data_dir))
    links_df = database.read("article_authors").join(
        database.read("authors"), "authorid"
    )
    return links_df.select("articleid", *AUTHOR_NAME_FIELDS, "ranking", "authorid")


def backfill_author_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical author links rejected for referencing an unknown article or being duplicated in a byline."""
    database = Database.temporary(spark)
    create_author_tables(
        database,
        _read_recorded_rows(spark, data_dir),
        Store(spark, data_dir).read("articles"),
    )
    return database.read("article_author_rejects")


def backfill_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical keywords with one row per occurrence and sequential IDs."""
    return replace_keyword_uses(
        Database.temporary(spark), _read_recorded_rows(spark, data_dir)
    )


def backfill_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical headlines with sequential IDs."""
    return replace_headlines(
        Database.temporary(spark), _read_recorded_rows(spark, data_dir)
    )


def archive_cell_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undecodable history cells so they can be fixed at the source."""
    return quarantine_undecodable_cells(
        Database.temporary(spark), _read_recorded_rows(spark, data_dir)
    )


def complete_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct history records with no missing values, each with its occurrence count."""
    complete_df = replace_complete_rows(
        Database.temporary(spark), _read_recorded_rows(spark, data_dir)
    )
    return complete_df.select("row_no", "_id", "copies")


def archive_article_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article in the history CSV with its section name."""
    history_df = read_history_csv(spark, _land_recorded_rows(spark, data_dir))
    return create_article_sections(Database.temporary(spark), history_df)

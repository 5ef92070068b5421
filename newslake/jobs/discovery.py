"""Infer schemas for deliveries that declare none: the JSON feed with arbitrary keys, and any CSV with a header."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.serialized import parse_variant_strict
from newslake.functions.text import make_unique_column_names
from newslake.operators.inference import cast_cells, compute_column_stats, infer_types
from newslake.operators.sizing import repartition_small_scan
from newslake.operators.variants import (
    ARRAY_ELEMENT_STEP,
    Shape,
    count_values_by_path,
    json_type,
)
from newslake.session import default_settings
from newslake.sources.csv_files import HeadedCsv, write_history_csv
from newslake.sources.database import Database
from newslake.sources.deliveries import read_deliveries
from newslake.sources.folders import Scratch

log = logging.getLogger(__name__)

FIELDS_TABLE = "feed_fields"
FLAT_DOCUMENTS_TABLE = "feed_flat_documents"
_DOCUMENT_PATH = [".response", ".docs", ARRAY_ELEMENT_STEP]


def _summarize_fields(path_counts: DataFrame) -> DataFrame:
    path = F.concat(F.lit("$"), F.array_join("steps", "")).alias("path")
    return path_counts.groupBy(path, json_type("kind").alias("json_type")).agg(
        F.sum("num_values").alias("num_values"),
        F.count_distinct("poll_id").alias("num_polls"),
        F.min("poll_id").alias("first_poll_id"),
        F.max("poll_id").alias("last_poll_id"),
    )


def _flatten_documents(
    bodies: DataFrame, path_counts: DataFrame, max_fields: int
) -> DataFrame:
    depth = len(_DOCUMENT_PATH)
    doc_path_counts = path_counts.where(
        F.slice("steps", 1, depth) == F.lit(_DOCUMENT_PATH)
    )
    fields = doc_path_counts.groupBy("steps").agg(
        F.collect_set("kind"), F.count_distinct("poll_id").alias("polls")
    )
    top_fields = fields.orderBy(F.desc("polls"), F.size("steps"), "steps").take(
        max_fields + 1
    )
    shape = Shape.of(
        (steps[depth:], kinds) for steps, kinds, _ in top_fields[:max_fields]
    )
    columns = dict(shape.flatten(F.col("entry"))) if shape.kinds else {}
    if len(top_fields) > max_fields:
        log.warning(
            "the feed has over %d fields; the rarer ones are only in the column entry",
            max_fields,
        )
        columns[()] = F.col("entry")

    entries = F.posexplode(
        F.try_variant_get("body", "$.response.docs", "array<variant>")
    ).alias("offset", "entry")
    flattened = bodies.select("*", entries).select(
        "poll_id", "fetched_at", F.col("offset") + 1, *columns.values()
    )
    column_names = ("_".join(keys) if keys else "entry" for keys in columns)
    return flattened.toDF(
        *make_unique_column_names(["poll_id", "fetched_at", "position", *column_names])
    )


def discover_fields(
    results_db: Database, pages: DataFrame, max_fields: int = 1000
) -> DataFrame:
    """Overwrite ``feed_fields`` and ``feed_flat_documents`` from all valid JSON bodies, and return ``feed_fields``.

    ``feed_fields`` has one row per path, such as ``$.response.docs[].headline.main``, and JSON type, with the first
    and last poll it appeared in. ``feed_flat_documents`` has one row per element of ``response.docs`` and one column
    per field, named like ``headline_main``. Mixed-type fields become variants, and colliding names are numbered.
    If there are more than ``max_fields`` fields, only the most frequent get columns, and ``entry`` holds the full
    document. If an object has duplicate keys, the last value is used.
    """
    parsed = repartition_small_scan(pages).select(
        "poll_id", "fetched_at", parse_variant_strict("body").alias("body")
    )
    with Scratch(results_db.spark) as scratch:
        with default_settings(
            results_db.spark, {"spark.sql.variant.allowDuplicateKeys": "true"}
        ):
            bodies = scratch.save(parsed)
        path_counts = count_values_by_path(bodies, "poll_id", "body", scratch)
        results_db.replace(
            FLAT_DOCUMENTS_TABLE, _flatten_documents(bodies, path_counts, max_fields)
        )
        return results_db.replace(FIELDS_TABLE, _summarize_fields(path_counts))


def load_typed_csv(results_db: Database, table: str, path: str) -> DataFrame:
    """Overwrite a table with all records and columns of CSV files that have a header, typed by ``infer_types``.

    Also writes and returns ``<table>_columns``, which holds each column's inferred type and stored-value statistics.
    """
    csv = HeadedCsv.read(results_db.spark, path)
    if not csv.header:
        raise ValueError(f"{path} has no header")
    raw_df = csv.table()
    with Scratch(results_db.spark) as scratch:
        inferred = scratch.save(infer_types(raw_df))
        column_types = dict(inferred.select("column_name", "inferred_type").collect())
        typed_df = results_db.replace(table, cast_cells(raw_df, column_types))
        return results_db.replace(
            f"{table}_columns",
            inferred.join(compute_column_stats(typed_df), "column_name"),
        )


def discover_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the feed using an inferred schema, and return every field with its types and first poll."""
    return discover_fields(
        Database.temporary(spark), read_deliveries(spark, data_dir, "daily_pages")
    )


def infer_archive_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history CSV without a schema, and return each column's inferred type and per-type mismatch counts."""
    with Scratch(spark) as scratch:
        write_history_csv(
            read_deliveries(spark, data_dir, "archive_rows").drop("row_no"),
            scratch.folder("history"),
        )
        return load_typed_csv(
            Database.temporary(spark), "history", scratch.folder("history")
        )

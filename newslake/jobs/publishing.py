"""Publish the store to the SQL catalog, build its data dictionary, and update the catalog after a load."""

import re
from itertools import starmap
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.text import quote_identifier
from newslake.jobs.monthly import load_archive_documents, read_recorded_documents
from newslake.operators.cleaning import count_rows, union_batches
from newslake.sources.folders import Scratch, materialize
from newslake.sources.namespace import Namespace
from newslake.sources.store import Store


def _to_canonical_string(name: str, data_type: str) -> Column:
    """Cast a column to string losslessly. Timestamps use epoch microseconds, as DST makes local times ambiguous."""
    column = F.col(quote_identifier(name))
    return (F.unix_micros(column) if data_type == "timestamp" else column).cast(
        "string"
    )


def build_data_dictionary(namespace: Namespace) -> DataFrame:
    """Profile every column in the namespace: data type, and row, null, empty-string and distinct counts.

    Each table is scanned once, and the distinct values of all columns are aggregated in a single shuffle.
    """
    tables = {table: namespace.read(table) for table in namespace.tables()}

    def unpivot(table: str, df: DataFrame) -> DataFrame:
        values = F.array(
            *(_to_canonical_string(*name_and_type) for name_and_type in df.dtypes)
        )
        return df.select(
            F.lit(table).alias("table_name"),
            F.posexplode(values).alias("offset", "value"),
        )

    value_counts = (
        union_batches(starmap(unpivot, tables.items()))
        .groupBy("table_name", "offset", "value")
        .count()
    )
    column_stats = value_counts.groupBy(
        "table_name", (F.col("offset") + 1).alias("position")
    ).agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(count) filter (where value is null) as null_count"),
        F.expr("sum(count) filter (where value = '') as empty_count"),
        F.count("value").alias("distinct_count"),
    )
    column_metadata = [
        (table, name, position, data_type)
        for table, df in tables.items()
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    schema = "table_name string, column_name string, position int, data_type string"
    metadata_df = namespace.spark.createDataFrame(column_metadata, schema).coalesce(1)
    profile_df = metadata_df.join(column_stats, ["table_name", "position"], "left")
    return profile_df.select(*metadata_df.columns, *column_stats.columns[2:]).fillna(0)


def _create_temp_namespace(
    spark: SparkSession, prefix: str, data_dir: str
) -> Namespace:
    return Namespace(
        spark,
        re.sub(r"(?a)\W", "_", f"{prefix}_{PurePosixPath(data_dir).name}"),
        Scratch(spark).path,
    )


def publish_store_catalog(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Publish the eight store tables to the namespace ``name`` and return their data dictionary.

    If ``name`` is omitted, use a temporary namespace named after ``data_dir``, with its files in a scratch directory.
    """
    namespace = (
        Namespace(spark, name)
        if name
        else _create_temp_namespace(spark, "trial", data_dir)
    )
    namespace.publish(Store(spark, data_dir))
    return materialize(build_data_dictionary(namespace))


def update_store_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the store, load the archive, update the catalog, and count the rows added to each catalog table."""
    store = Store(spark, data_dir).working_copy()
    namespace = _create_temp_namespace(spark, "updated", data_dir)

    def count_table_rows(count_column: str) -> DataFrame:
        return materialize(
            count_rows(
                {table: namespace.read(table) for table in namespace.tables()},
                count_column,
            )
        )

    namespace.publish(store)
    counts_before = count_table_rows("rows_before")
    load_archive_documents(store, read_recorded_documents(spark, data_dir))
    namespace.update(store)
    comparison_df = counts_before.join(count_table_rows("rows_after"), "table_name")
    return comparison_df.selectExpr(
        "table_name", "rows_before", "rows_after - rows_before as rows_added"
    )

"""Type inference for string columns, based on a full scan rather than a sample.

Each column is summarized by the number of values that fail to parse as each type. These counts can be merged across
tasks in any order, and the inferred type is the narrowest one with no failures.
"""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.functions.text import quote_identifier

# Strings treated as missing values, in addition to null.
MISSING_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "None", "NULL", "null")
# Regex for each candidate type, narrowest first. Values that match none are strings.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
}


def try_cast_cell(cell: Column, data_type: str) -> Column:
    """Cast a string to ``bigint``, finite ``double`` or ``boolean``, ignoring surrounding spaces; null on failure."""
    value = F.when(
        cell.rlike(rf"\A *+{_TYPE_PATTERNS[data_type]} *+\z"),
        F.trim(cell).try_cast(data_type),
    )
    return F.when(F.abs(value) < math.inf, value) if data_type == "double" else value


def _aggregate_per_column(
    df: DataFrame, values: Iterable[Column], *aggregates: Column
) -> DataFrame:
    """Unpivot to ``value`` and aggregate per ``column_name`` and ``position``, even if ``df`` is empty."""
    unpivoted_df = df.select(
        F.posexplode(F.array(*values)).alias("offset", "value"),
        F.lit(True).alias("is_cell"),
    )
    placeholder_df = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id)", "null", "false"
    )
    summary_df = unpivoted_df.union(placeholder_df).groupBy("offset").agg(*aggregates)
    name = F.lit(df.columns)[F.col("offset")]
    position = F.col("offset") + 1
    return summary_df.select(
        name.alias("column_name"), position.alias("position"), *summary_df.columns[1:]
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Return each column's ``missing_count``, cast failures per type (excluding missing values) and ``inferred_type``.

    The type is the first of bigint, double and boolean with no failures. Otherwise, or if the column has no values,
    it is string.
    """
    cell = F.col("value")
    has_value = cell.isNotNull() & ~cell.isin(*MISSING_VALUES)
    failure_counts = {
        name: F.count_if(has_value & try_cast_cell(cell, name).isNull())
        for name in _TYPE_PATTERNS
    }
    candidate_types = (
        F.when(F.bool_or(has_value) & (count == 0), name)
        for name, count in failure_counts.items()
    )
    return _aggregate_per_column(
        df,
        (F.col(quote_identifier(name)) for name in df.columns),
        F.count_if(F.col("is_cell") & ~has_value).alias("missing_count"),
        *(count.alias(f"{name}_misfits") for name, count in failure_counts.items()),
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
    )


def cast_cells(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast each column to its type. Missing values become null, but string columns keep all non-empty values."""

    def cast_column(name: str) -> Column:
        cell = F.col(quote_identifier(name))
        return (
            F.when(cell != "", cell)
            if types[name] == "string"
            else try_cast_cell(cell, types[name])
        )

    return df.select(*(cast_column(name).alias(name) for name in df.columns))


def compute_column_stats(df: DataFrame) -> DataFrame:
    """Return ``stored_nulls`` per ``column_name``, plus ``min_value`` and ``max_value`` for numeric columns."""

    def build_stats_input(name: str, data_type: str) -> Column:
        value = F.col(quote_identifier(name))
        numeric_value = value if data_type in ("bigint", "double") else F.lit(None)
        return F.struct(
            value.isNull().alias("is_null"),
            numeric_value.cast("double").alias("number"),
        )

    return _aggregate_per_column(
        df,
        (build_stats_input(*name_and_type) for name_and_type in df.dtypes),
        F.count_if("value.is_null").alias("stored_nulls"),
        F.min("value.number").alias("min_value"),
        F.max("value.number").alias("max_value"),
    ).drop("position")

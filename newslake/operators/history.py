"""Parse the string columns of the history CSV into typed, nested documents."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from newslake.functions.dates import leading_date, utc_midnight
from newslake.functions.numbers import rounded_count
from newslake.functions.serialized import any_literal, plain_literal
from newslake.functions.text import all_of, any_of
from newslake.operators.cleaning import empty_to_null
from newslake.schemas import (
    BYLINE_SCHEMA,
    DOCUMENT_FIELDS,
    HEADLINE_SCHEMA,
    KEYWORD_SCHEMA,
)
from newslake.session import default_settings
from newslake.sources.folders import Scratch

SERIALIZED_CELLS = ("headline", "keywords", "byline")
# Decoding is expensive per byte, so allow smaller partitions than usual.
_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k"
}


def _get_decode_strategies(name: str) -> dict[str, tuple[str, DataType]]:
    """Return the ways to decode a serialized column, as ``{temporary column: (input expression, schema)}``."""
    raw_column = f"undecodable_{name}"
    if name != "byline":
        return {
            f"_{name}": (
                raw_column,
                HEADLINE_SCHEMA if name == "headline" else ArrayType(KEYWORD_SCHEMA),
            )
        }
    return {
        "_byline": (
            f"if(startswith({raw_column}, '['), null, {raw_column})",
            BYLINE_SCHEMA,
        ),
        "_bylines": (
            f"if(startswith({raw_column}, '{{'), null, {raw_column})",
            ArrayType(BYLINE_SCHEMA),
        ),
    }


def _try_decode(
    rows: DataFrame, columns: Sequence[str], decoder: Callable[[str, DataType], Column]
) -> DataFrame:
    """Decode each ``undecodable_<column>`` into ``<column>``, clearing the raw value where ``decoder`` succeeds."""
    attempts = {
        alias: decoder(*args)
        for name in columns
        for alias, args in _get_decode_strategies(name).items()
    }
    updates = {}
    for name in columns:
        updates[name] = F.coalesce(
            name, f"_{name}", *([F.get("_bylines", 0)] if name == "byline" else [])
        )
        updates[f"undecodable_{name}"] = F.when(
            all_of(map(F.isnull, _get_decode_strategies(name))),
            F.col(f"undecodable_{name}"),
        )
    return rows.withColumns(attempts).withColumns(updates).drop(*attempts)


def decode_cells(
    rows: DataFrame,
    columns: Sequence[str] = SERIALIZED_CELLS,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Decode serialized columns into nested types and materialize the result. Only the first byline of a list is kept.

    A cell that cannot be decoded becomes null; the row is kept, with the raw value in ``undecodable_<column>``. Nearly
    all cells are decoded in the JVM. Only rows with a cell that fails there fall back to a second pass in Python.
    """
    scratch = scratch or Scratch(rows.sparkSession)
    raw_columns = {
        f"undecodable_{name}": F.expr(f"nullif({name}, '')") for name in columns
    }
    pending_df = rows.withColumns(raw_columns | dict.fromkeys(columns, F.lit(None)))
    with default_settings(rows.sparkSession, _SMALL_PARTITION_CONF):
        first_pass_df = scratch.save(_try_decode(pending_df, columns, plain_literal))
    has_failure = any_of(map(F.isnotnull, raw_columns))
    failed_df = first_pass_df.where(has_failure).hint("rebalance")
    return first_pass_df.where(~has_failure).union(
        scratch.save(_try_decode(failed_df, columns, any_literal))
    )


def get_undecodable_cells(decoded_df: DataFrame) -> DataFrame:
    """Return ``row_no``, ``column_name``, ``_id`` and ``cell`` for each cell that ``decode_cells`` could not decode."""
    columns = [
        name for name in SERIALIZED_CELLS if f"undecodable_{name}" in decoded_df.columns
    ]
    raw_by_column = F.map_from_arrays(
        F.lit(columns), F.array(*(f"undecodable_{name}" for name in columns))
    )
    exploded_df = decoded_df.select(
        "row_no", "_id", F.explode(raw_by_column).alias("column_name", "cell")
    )
    return exploded_df.where(F.isnotnull("cell")).select(
        "row_no", "column_name", "_id", "cell"
    )


def history_documents(scratch: Scratch, rows: DataFrame) -> DataFrame:
    """Materialize history rows as documents ready to load. Rows have no time of day, so they use midnight UTC."""
    typed_columns = {
        "pub_date": utc_midnight(leading_date("pub_date")),
        "word_count": rounded_count("word_count"),
    }
    return decode_cells(
        empty_to_null(rows, DOCUMENT_FIELDS).withColumns(typed_columns), scratch=scratch
    )

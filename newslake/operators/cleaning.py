"""Row filters and column cleanup."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newslake.functions.text import all_of, any_of, is_filled


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types. Missing columns are filled with null."""
    quoted_names = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"cast({quoted_names.get(f.name, 'null')} as {f.dataType.simpleString()}) as `{f.name}`"
            for f in schema
        )
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    return conform_to_schema(
        spark.range(0).limit(0),
        StructType.fromDDL(schema) if isinstance(schema, str) else schema,
    )


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union the batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def count_rows(
    tables: Mapping[str, DataFrame], count_column: str = "row_count"
) -> DataFrame:
    """Return the ``table_name`` and row count of each table, including empty tables."""
    return union_batches(
        df.select(F.lit(table).alias("table_name"), F.count("*").alias(count_column))
        for table, df in tables.items()
    )


def empty_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings with null. Values such as ``'None'`` or a space are left unchanged."""
    return df.withColumns({name: F.expr(f"nullif(`{name}`, '')") for name in columns})


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the given string columns is null or empty."""
    return df.where(all_of(map(is_filled, columns)))


def is_blank_row(columns: Sequence[str]) -> Column:
    """Return a predicate matching rows where all of the given string columns are null or empty."""
    return ~any_of(map(is_filled, columns))


def drop_blank_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where all of the given string columns are null or empty."""
    return df.where(~is_blank_row(columns))


def is_header_row(columns: Sequence[str]) -> Column:
    """Return a predicate matching header lines read as data, where each column's value equals its name."""
    return all_of(F.col(name).eqNullSafe(name) for name in columns)


def swap_columns(df: DataFrame, first: str, second: str) -> DataFrame:
    """Swap the values of two columns."""
    return df.withColumns({first: F.col(second), second: F.col(first)})

"""Skew-tolerant deduplication, lookups and key constraints."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.functions.text import any_of, quote_identifier
from newslake.operators.sizing import estimated_bytes, find_hot_key_threshold

MAX_BROADCAST_ROWS = 1_000_000
_PREFILTER_SIZE_RATIO = 20
_PREFILTER_MIN_BYTES = 1 << 19
_MAX_PUSHDOWN_VALUES = 500


class ConstraintResult(NamedTuple):
    """The rows that pass and fail a constraint. Every input row is in exactly one of the two."""

    kept: DataFrame
    rejected: DataFrame


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table with one row per key. The join is null-safe: null matches null, but not ``''``.

    Also use this when ``table`` is an aggregate over the same keys. A plain equi-join would reuse the
    aggregate's partitioning, which prevents adaptive query execution from splitting a hot key. The null-safe
    join gives each side its own exchange, so skew handling applies.
    """
    aliases = {key: f"_matched_{key}" for key in keys}
    condition = F.expr(
        " and ".join(
            f"{quote_identifier(key)} <=> {quote_identifier(alias)}"
            for key, alias in aliases.items()
        )
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_with_hot_key_broadcast(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    frequency_column: str,
    table_size: int,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join to a narrow table of at most ``table_size`` rows, using ``frequency_column`` to identify hot keys.

    The table's rows for the most frequent keys are broadcast, up to ``max_broadcast_rows``. Only the ``rows``
    with other keys are shuffled; they are few and contain no hot keys.
    """
    if table_size <= max_broadcast_rows:
        return rows.join(F.broadcast(table), key)
    is_hot = F.col(frequency_column) >= find_hot_key_threshold(
        table, frequency_column, max_broadcast_rows
    )
    hot_df = F.broadcast(table.where(is_hot))
    return rows.join(hot_df, key).union(
        rows.join(hot_df, key, "left_anti").join(table.where(~is_hot), key)
    )


def with_group_size(
    rows: DataFrame, keys: Sequence[str], size_column: str
) -> DataFrame:
    """Add the row count of each key as ``size_column``, without shuffling a whole group to one task."""
    return lookup(rows, rows.groupBy(*keys).agg(F.count("*").alias(size_column)), keys)


def first_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. Partial aggregation reduces duplicates before the shuffle."""
    value_columns = ", ".join(
        quote_identifier(name) for name in rows.columns if name not in keys
    )
    return (
        rows.groupBy(*keys)
        .agg(F.expr(f"min_by(struct({value_columns}), {order_by}) as _first"))
        .select(*keys, "_first.*")
    )


def _should_prefilter(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> bool:
    size = estimated_bytes(stored_df.select(*keys))
    return (
        size > _PREFILTER_MIN_BYTES
        and size > _PREFILTER_SIZE_RATIO * estimated_bytes(batch_df.select(*keys))
    )


def push_down_batch_filter(
    stored_df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Filter ``stored_df`` to the batch's values of a string column, if there are few. Null is treated as ``''``.

    The filter is pushed down to the scan, so Parquet Bloom filters and page statistics skip nearly all of a
    large table. With more distinct values little would be skipped, so the table is returned unfiltered.
    """
    if not _should_prefilter(stored_df, batch_df, [column]):
        return stored_df
    values = [
        row[0] or ""
        for row in batch_df.select(column).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(values) > _MAX_PUSHDOWN_VALUES:
        return stored_df
    return stored_df.where(
        F.col(column).isin(values) | (F.isnull(column) & ("" in values))
    )


def prefilter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``stored_df`` to the batch's keys if it is much larger than the batch; otherwise return it unchanged.

    An anti-join or outer join cannot broadcast its preserved side, so even a tiny batch would shuffle the
    whole stored table. The semi-join reads the batch again, but lets Spark broadcast it if it is small enough
    and scan the stored table without a shuffle.
    """
    return (
        lookup(stored_df, batch_df.select(*keys), keys, "left_semi")
        if _should_prefilter(stored_df, batch_df, keys)
        else stored_df
    )


def filter_new_rows(batch_df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``batch_df`` whose ``key``, a string column, is not in ``stored_df``."""
    return batch_df.join(
        prefilter_by_batch_keys(
            push_down_batch_filter(stored_df, batch_df, key), batch_df, [key]
        ).select(key),
        key,
        "left_anti",
    )


def enforce_primary_key(
    rows: DataFrame, keys: Sequence[str], order_by: str
) -> ConstraintResult:
    """Keep the first row per key by ``order_by``, which must be unique within a key.

    Later duplicates are rejected, with the kept row's ``order_by`` value in ``kept_<order_by>``. Rows with a
    null in the key are also rejected, with null in that column.
    """
    non_null_df = rows.where(~any_of(map(F.isnull, keys)))
    min_order_df = non_null_df.groupBy(*keys).agg(
        F.min(order_by).alias(f"kept_{order_by}")
    )
    rejected_df = lookup(rows, min_order_df, keys, "left").where(
        ~F.col(order_by).eqNullSafe(F.col(f"kept_{order_by}"))
    )
    return ConstraintResult(first_per_key(non_null_df, keys, order_by), rejected_df)


def enforce_foreign_key(
    rows: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> ConstraintResult:
    """Reject rows whose ``column`` has no match in the parent table. Null foreign keys are allowed."""
    parent_keys_df = (
        parent_df.select(F.col(parent_key).alias(column))
        .distinct()
        .withColumn("_has_parent", F.lit(True))
    )
    joined_df = lookup(rows, parent_keys_df, [column], "left")
    is_valid = F.isnull(column) | F.isnotnull("_has_parent")
    return ConstraintResult(
        joined_df.where(is_valid).drop("_has_parent"),
        joined_df.where(~is_valid).drop("_has_parent"),
    )

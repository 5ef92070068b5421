"""Incremental joins between append-only tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Growth(NamedTuple):
    """A table's rows ``before`` an incremental update, and the rows ``added`` by it."""

    before: DataFrame
    added: DataFrame

    @property
    def after(self) -> DataFrame:
        """The full table after the update."""
        return self.before.unionByName(self.added)

    def select(self, *exprs: str) -> "Growth":
        """Project both the existing and the added rows using SQL expressions."""
        return Growth(*(df.selectExpr(*exprs) for df in self))


def _join_with_counts(added_df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Aggregate duplicate rows into counts before joining, so their cross product is never materialized."""
    affected_df = other_df.join(added_df.select(key), key, "left_semi")
    sides = {"own": added_df, "theirs": affected_df}
    added_counts, other_counts = (
        df.groupBy(*df.columns).agg(F.count("*").alias(name))
        for name, df in sides.items()
    )
    return (
        added_counts.join(other_counts, key)
        .withColumn("copies", F.col("own") * F.col("theirs"))
        .drop(*sides)
    )


def inner_join_delta(left: Growth, right: Growth, key: str) -> DataFrame:
    """Return the rows that an update adds to an inner join, with their multiplicity in ``copies``.

    New left rows are joined to all right rows, and new right rows to the existing left rows. Existing rows are only
    scanned for the join keys of the new rows, which Spark broadcasts if they are few enough.
    """
    return _join_with_counts(left.added, right.after, key).unionByName(
        _join_with_counts(right.added, left.before, key)
    )

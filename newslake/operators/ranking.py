"""Top-N per group and row replication, without processing a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.operators.keys import lookup

_MAX_COPIES_PER_CHUNK = 100_000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_by``, numbered from 1 in ``rank_column``.

    Spark applies limits of up to 1,000 within each task before the shuffle, so a large group shuffles at most
    ``limit`` rows per task.
    """
    ranked_df = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(F.col(rank_column) <= limit)


def top_n_with_ties(
    df: DataFrame,
    keys: Sequence[str],
    count_column: str,
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the rows ranked in their group's top ``limit`` by descending ``count_column``. Ties share a rank.

    Ranks are computed over each group's distinct counts, of which there are few, so even a group in which
    every row ties stays distributed across the cluster.
    """
    running_window = Window.partitionBy(*keys).orderBy(F.desc(count_column))
    ranks_df = (
        df.groupBy(*keys, count_column)
        .agg(F.count("*").alias("_tied"))
        .select(
            *keys,
            count_column,
            (F.sum("_tied").over(running_window) - F.col("_tied") + 1).alias(
                rank_column
            ),
        )
        .where(F.col(rank_column) <= limit)
    )
    return lookup(df, ranks_df, [*keys, count_column]).withColumn(
        rank_column, F.col(rank_column).cast("int")
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``. Large counts are split across tasks."""
    chunks_df = df.where(F.col(count_column) > 0).withColumn(
        "_first",
        F.explode(
            F.sequence(F.lit(1), F.col(count_column), F.lit(_MAX_COPIES_PER_CHUNK))
        ),
    )
    chunk_end = F.least(
        F.col(count_column), F.col("_first") + _MAX_COPIES_PER_CHUNK - 1
    )
    copies_df = chunks_df.repartition(*chunks_df.columns).withColumn(
        "_copy", F.explode(F.sequence("_first", chunk_end))
    )
    return copies_df.drop(count_column, "_first", "_copy")

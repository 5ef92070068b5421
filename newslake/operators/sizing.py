"""Size estimates and size-based partitioning and broadcast heuristics."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a scan, this is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_scan(df: DataFrame, min_task_kb: int = 160) -> DataFrame:
    """Repartition a scan of only a few files to increase parallelism before expensive per-row work.

    A Parquet row group or a multiline CSV file is read by a single task, however long it takes to parse.
    Streams and inputs with at least one file per core are returned unchanged.
    ``min_task_kb`` is the minimum compressed input size that justifies a separate task.
    """
    core_count = df.sparkSession.sparkContext.defaultParallelism
    file_count = 0 if df.isStreaming else len(df.inputFiles())
    if not 0 < file_count < core_count:
        return df
    partition_count = min(
        core_count, math.ceil(estimated_bytes(df) / 1024 / min_task_kb)
    )
    return df.repartition(partition_count) if partition_count > file_count else df


def find_hot_key_threshold(df: DataFrame, count_column: str, max_rows: int) -> int:
    """Return the smallest power of two such that at most ``max_rows`` rows have ``count_column`` at or above it.

    Counts must be positive. The threshold selects a table's most frequent keys for a broadcast of bounded size.
    Only a histogram with one bucket per power of two is collected to the driver.
    """
    for bit_length, row_count in sorted(
        df.groupBy(F.length(F.bin(count_column))).count().collect(), reverse=True
    ):
        max_rows -= row_count
        if max_rows < 0:
            return 1 << bit_length
    return 1

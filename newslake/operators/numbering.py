"""Assign sequential integer ids to tables of any size."""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.sources.folders import Scratch, count_rows_per_file

# ``monotonically_increasing_id`` stores the record number in this many low bits, and the partition id above them.
_RECORD_BITS = 33
# Spark names each output file after the partition that wrote it.
_PART_FILE_PATTERN = re.compile(r"part-(\d+)[^/]*$")


def _count_rows_per_partition(saved_df: DataFrame) -> Counter[int]:
    """Count the rows written by each partition, summed across its output files."""
    row_counts: Counter[int] = Counter()
    for file, count in count_rows_per_file(saved_df).items():
        row_counts[int(_PART_FILE_PATTERN.search(file)[1])] += count
    return row_counts


def assign_sequential_ids(
    df: DataFrame,
    id_column: str,
    order_by: Sequence[Column | str],
    scratch: Scratch,
    after: int = 0,
) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1``, sorted by ``order_by``, which must have no ties.

    An unpartitioned window would run in a single task. Instead, each range partition of a distributed sort is
    numbered separately, and the result is materialized so that losing an executor cannot change it. If there are
    several partitions, the offset of each is then computed from the row counts of their files.
    """
    sorted_df = scratch.save(
        df.orderBy(*order_by).withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_slot", _RECORD_BITS).cast("int")
    row_index = F.col("_slot") % (1 << _RECORD_BITS)
    sizes = (
        _count_rows_per_partition(sorted_df) if len(sorted_df.inputFiles()) > 1 else {}
    )
    partition_offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    offset = F.lit(partition_offsets)[partition_id] if sizes else 0
    return sorted_df.withColumn(id_column, row_index + offset + after + 1).drop("_slot")

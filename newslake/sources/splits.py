"""Parallel reading of file formats in which the parser state at any byte depends on all preceding bytes.

Spark divides the files into input splits, and each split into chunks at a separator. A reader then makes multiple
passes: first to compute how each split changes a small parser state, such as being inside quotes, and then to parse
each split from its known start state. No text is shuffled or persisted, and only one small row per split is collected.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Blocks = Iterator[Sequence[bytes]]
_ROWS_PER_BATCH = 2048


class Split(NamedTuple):
    """An input split of ``file``, beginning at byte offset ``start`` and read by one task. Sorts by file and offset."""

    file: str
    start: int
    file_size: int


def read_delimited_chunks(
    spark: SparkSession, paths: str | list[str], separator: str
) -> DataFrame:
    """Read each separator-delimited chunk into a binary ``piece`` column, along with the fields of its ``Split``.

    Spark normally replans splits for every query from the current settings and core count. This pins the boundaries.
    """
    split_exprs = [
        "_metadata.file_path as file",
        "_metadata.file_block_start as start",
        "_metadata.file_size",
    ]
    scan_df = spark.read.text(paths, lineSep=separator).selectExpr(
        *split_exprs, "binary(value) as piece"
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan_df._jdf.rdd(), scan_df._jdf.schema()),
        spark,
    )


def _iter_split_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, Sequence[bytes]]]:
    for batch in filter(len, batches):
        is_boundary = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "start")
            )
        )
        for start, end in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(batch)]):
            split = Split(*(batch[name][start].as_py() for name in Split._fields))
            yield split, batch["piece"][start:end].to_numpy(zero_copy_only=False)


def map_splits(
    chunks_df: DataFrame,
    read_split: Callable[[Split, Blocks], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``read_split`` to each split and return the rows it yields. Chunks are passed in order, a block at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, blocks in groupby(_iter_split_blocks(batches), itemgetter(0)):
            rows = read_split(split, map(itemgetter(1), blocks))
            while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.record_batch(list(zip(*batch_rows)), arrow_schema)

    return chunks_df.mapInArrow(read_partition, schema)


def summarize_splits(
    chunks_df: DataFrame, summarize: Callable[[Split, Blocks], Sequence[int]]
) -> dict[Split, list[int]]:
    """Apply ``summarize`` to each split and collect the small integer summaries to the driver, in split order."""
    schema = "file string, start long, file_size long, numbers array<long>"
    rows = map_splits(
        chunks_df,
        lambda split, blocks: iter([(*split, summarize(split, blocks))]),
        schema,
    ).collect()
    return dict(
        sorted((Split(*split_fields), summary) for *split_fields, summary in rows)
    )


def concat_ordered_text(
    order_by: str, text: Column | str, separator: str = ""
) -> Column:
    """Return an aggregate expression that concatenates a group's ``text`` values, sorted by ``order_by``."""
    parts = F.collect_list(
        F.named_struct(F.lit("order"), F.col(order_by), F.lit("text"), text)
    )
    return F.array_join(F.sort_array(parts)["text"].cast("array<string>"), separator)

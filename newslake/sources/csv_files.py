"""CSV sources: files with a header, such as the history, and positional exports from a legacy system.

Fields may contain newlines, and Spark's multiline CSV reader assigns each file to a single task. This module
instead reads plain lines in regular input splits and reassembles multiline records. Whether a line continues a
record depends on all preceding lines, but only through one bit of parser state: inside or outside quotes. Records
in each split are therefore counted for both initial states, and the results determine each split's actual initial
state. Only records that cross a split boundary are shuffled.
"""

import csv
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.serialized import split_csv_fields, parse_csv_strict
from newslake.functions.text import make_unique_column_names, strip_last_character
from newslake.operators.sizing import repartition_small_scan
from newslake.schemas import DELIVERY_TABLES
from newslake.sources.splits import (
    Blocks,
    Split,
    concat_ordered_text,
    map_splits,
    summarize_splits,
    read_delimited_chunks,
)

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MAX_HEADER_LINES = 64

_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'
_ENDS_IN_QUOTES_PATTERN = rf'(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}'
_OPENS_QUOTES = re.compile(_ENDS_IN_QUOTES_PATTERN.encode())
# For a line that starts inside quotes, match whether it also ends inside quotes or validly terminates the record.
_STAYS_IN_QUOTES = re.compile(
    rf'{_QUOTED_TEXT_PATTERN}(?:",{_ENDS_IN_QUOTES_PATTERN})?'.encode()
)
_CLOSES_RECORD = re.compile(
    rf'{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?'.encode()
)


def _closes_record(line: bytes) -> bool | None:
    """Return ``True`` if the line closes an open record, ``None`` if it continues it, or ``False`` if invalid there."""
    return (
        None
        if _STAYS_IN_QUOTES.fullmatch(line)
        else bool(_CLOSES_RECORD.fullmatch(line))
    )


@dataclass
class _RecordAssembler:
    """Assemble lines into records. ``records`` counts completed ones; ``held`` buffers the lines of an open one."""

    records: int = 0
    held: list[bytes] = field(default_factory=list)

    def add(self, line: bytes) -> list[bytes]:
        """Return the records completed by this line. Buffered lines it cannot continue become one record each."""
        closes = _closes_record(line) if self.held else False
        if closes is None:
            completed = []
            self.held.append(line)
        elif closes:
            completed, self.held = [b"\n".join([*self.held, line])], []
        elif _OPENS_QUOTES.fullmatch(line):
            completed, self.held = self.held, [line]
        else:
            completed, self.held = [*self.held, line], []
        self.records += len(completed)
        return completed


class _Outline(NamedTuple):
    """Summary of a split, with record counts for both initial states (outside and inside quotes).

    ``closes`` indicates whether the first ``head`` lines would close a record left open by an earlier split.
    """

    lines: int
    head: int
    closes: int | None
    records: int
    held: int
    records_after_head: int
    held_after_head: int

    @classmethod
    def of(cls, _: Split, blocks: Blocks) -> "_Outline":
        from_start = _RecordAssembler()
        after_head = _RecordAssembler()
        line_count = 0
        head = 0
        closes = None
        for line_count, line in enumerate(chain.from_iterable(blocks), start=1):
            from_start.add(line)
            if closes is None:
                head, closes = line_count, _closes_record(line)
            elif closes:
                after_head.add(line)
        closes_flag = None if closes is None else int(closes)
        return cls(
            line_count,
            head,
            closes_flag,
            from_start.records,
            len(from_start.held),
            after_head.records,
            len(after_head.held),
        )


class _SplitRanges(NamedTuple):
    """The ``numbers`` of records starting in a split, its count of ``lines``, and the line range of ``whole`` records."""

    numbers: range
    lines: int
    whole: range


def _compute_split_ranges(lines: DataFrame) -> dict[Split, _SplitRanges]:
    summaries = {
        split: _Outline(*stats)
        for split, stats in summarize_splits(lines, _Outline.of).items()
    }
    closed_later, closes = {}, False
    for split, summary in reversed(summaries.items()):
        closed_later[split] = closes
        closes = split.start > 0 and (
            closes if summary.closes is None else summary.closes
        )

    split_ranges = {}
    next_record_no = 1
    in_quotes = False
    for split, summary in summaries.items():
        continuation_counts = (
            summary.head,
            summary.records_after_head,
            summary.held_after_head,
        )
        head, record_count, buffered_count = (
            continuation_counts if in_quotes else (0, summary.records, summary.held)
        )
        tail = buffered_count if closed_later[split] else 0
        record_numbers = range(
            next_record_no,
            next_record_no + record_count + (1 if tail else buffered_count),
        )
        split_ranges[split] = _SplitRanges(
            record_numbers, summary.lines, range(head, summary.lines - tail)
        )
        next_record_no = record_numbers.stop
        in_quotes = tail > 0 or (in_quotes and summary.closes is None)
    return split_ranges


def _assemble_records(lines: Iterator[bytes]) -> Iterator[bytes]:
    assembler = _RecordAssembler()
    for line in lines:
        yield from assembler.add(line)
    yield from assembler.held


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV records from a file or folder, with a 1-based ``line_no`` ordered by file name and position.

    ``line_text`` is the verbatim record without its trailing line feed. ``is_first`` flags each file's first
    record. A line with an unterminated quote becomes its own record and does not consume the following lines.
    """
    lines = read_delimited_chunks(spark, path, "\n")
    split_ranges = _compute_split_ranges(lines)
    broadcast_ranges = spark.sparkContext.broadcast(split_ranges)

    def extract_complete_records(split: Split, blocks: Blocks) -> Iterator[tuple]:
        record_numbers, _, complete_range = broadcast_ranges.value[split]
        for record_no, text in zip(
            record_numbers,
            _assemble_records(
                islice(
                    chain.from_iterable(blocks),
                    complete_range.start,
                    complete_range.stop,
                )
            ),
        ):
            yield record_no, split.start == 0 and record_no == record_numbers.start, text

    def extract_boundary_fragments(split: Split, blocks: Blocks) -> Iterator[tuple]:
        (record_numbers, _, complete_range), split_lines = broadcast_ranges.value[
            split
        ], chain.from_iterable(blocks)
        if complete_range.start:
            yield record_numbers.start - 1, False, b"\n".join(
                islice(split_lines, complete_range.start)
            ), split.start
        if tail := list(islice(split_lines, len(complete_range), None)):
            yield record_numbers[-1], split.start == 0 and len(
                record_numbers
            ) == 1, b"\n".join(tail), split.start

    schema = "line_no long, is_first boolean, line_text binary"
    records = map_splits(lines, extract_complete_records, schema).withColumn(
        "line_text", F.col("line_text").cast("string")
    )
    if start_offsets := {
        split.start
        for split, ranges in split_ranges.items()
        if len(ranges.whole) < ranges.lines
    }:
        boundary_splits = lines.where(
            f"start in ({', '.join(map(str, start_offsets))})"
        )
        fragments = map_splits(
            boundary_splits, extract_boundary_fragments, f"{schema}, start long"
        ).groupBy("line_no", "is_first")
        records = records.union(
            fragments.agg(concat_ordered_text("start", "line_text", "\n"))
        )
    return records


def _strip_carriage_return(line_col: str) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(
        F.col(line_col).endswith("\r"), strip_last_character(line_col)
    ).otherwise(F.col(line_col))


@dataclass(frozen=True)
class HeadedCsv:
    """CSV files that share a ``header``. ``records`` contains every record, with its parsed fields in ``cells``."""

    path: str
    header: list[str | None]
    records: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "HeadedCsv":
        """Read the CSV files at ``path``. The header is empty if there are no records."""
        lines = spark.read.text(path, lineSep="\n").take(_MAX_HEADER_LINES)
        first_record = islice(_assemble_records(line.encode() for [line] in lines), 1)
        header = [
            name or None
            for name in next(csv.reader(map(bytes.decode, first_record)), [])
        ]
        # The generator blocks predicate pushdown, which would parse the line again for every filter.
        cells = F.explode(
            F.array(split_csv_fields(_strip_carriage_return("line_text")))
        ).alias("cells")
        return cls(path, header, read_records(spark, path).select("*", cells))

    @property
    def columns(self) -> dict[str, Column]:
        """Column expressions keyed by header name. Blank and duplicate names are made unique."""
        return {
            name: F.get("cells", index)
            for index, name in enumerate(make_unique_column_names(self.header))
        }

    def damaged(self) -> DataFrame:
        """Return ``line_no`` and ``line_text`` of malformed records: invalid CSV, or more fields than the header."""
        return self.records.where(~self._fits()).select("line_no", "line_text")

    def rows(self, skip_damaged: bool = False) -> DataFrame:
        """Return the data records. A header mismatch fails the read, as does a malformed record unless skipped."""
        is_first = F.col("is_first")
        matches_header = F.col("cells") == F.lit(self.header).cast("array<string>")
        mismatch_error = F.raise_error(
            F.format_string(
                "record %d of %s does not fit the header", "line_no", F.lit(self.path)
            )
        )
        passes_validation = F.when(is_first, matches_header).otherwise(
            self._fits() | skip_damaged
        )
        return self.records.where(
            F.when(passes_validation, ~is_first & self._fits()).otherwise(
                mismatch_error
            )
        )

    def table(self) -> DataFrame:
        """Return the data records with one string column per header name. Empty and missing fields are null."""
        return self.rows().select(
            *(column.alias(name) for name, column in self.columns.items())
        )

    def _fits(self) -> Column:
        return F.coalesce(F.array_size("cells") <= len(self.header), F.lit(False))


def parse_history_rows(
    csv_source: HeadedCsv,
    id_column: str = "_id",
    keep_undeclared: bool = False,
    skip_damaged: bool = False,
) -> DataFrame:
    """Select the history schema's columns by name as strings, followed by any extras if ``keep_undeclared`` is set.

    ``row_no`` comes from the source column of that name if present; otherwise it increases from 1 in file order.
    """
    source_columns = {"row_no": F.col("line_no") - 1} | csv_source.columns
    if csv_source.header and id_column not in source_columns:
        raise ValueError(f"the header of {csv_source.path} has no column {id_column}")
    declared_columns = {"_id": source_columns.pop(id_column, F.lit(None))}
    schema = DELIVERY_TABLES["archive_rows"]
    declared_columns |= {
        name: source_columns.pop(name, F.lit(None))
        for name in schema.names
        if name != "_id"
    }
    extra_columns = source_columns if keep_undeclared else {}
    columns = [
        *(declared_columns[column.name].cast(column.dataType) for column in schema),
        *extra_columns.values(),
    ]
    return (
        csv_source.rows(skip_damaged)
        .select(*columns)
        .toDF(*make_unique_column_names([*schema.names, *extra_columns]))
    )


def read_history_csv(
    spark: SparkSession,
    path: str,
    id_column: str = "_id",
    keep_undeclared: bool = False,
) -> DataFrame:
    """Read ``path`` with ``parse_history_rows``. A malformed record fails the read so that no article is dropped."""
    return parse_history_rows(HeadedCsv.read(spark, path), id_column, keep_undeclared)


def write_history_csv(df: DataFrame, path: str) -> None:
    """Write recorded history rows as CSV files with a header."""
    repartition_small_scan(df).write.options(**_CSV_OPTIONS).csv(
        path, header=True, quoteAll=True
    )


def split_records(
    lines: DataFrame, field_names: Sequence[str], record: Column | str = "line_text"
) -> DataFrame:
    """Parse each ``record`` positionally into ``field_names`` columns, keeping ``line_no`` and ``line_text``.

    A record that is not valid CSV with exactly those fields is flagged as ``malformed``, and its fields are null.
    """
    # The generator blocks predicate pushdown, which would parse the line again for every filter.
    fields = F.explode(F.array(parse_csv_strict(record, field_names))).alias("fields")
    parsed = lines.select("line_no", "line_text", fields)
    return parsed.select(
        "line_no", "line_text", F.isnull("fields").alias("malformed"), "fields.*"
    )


def bulk_load_csv(
    spark: SparkSession,
    path: str,
    field_names: Sequence[str],
    skip_header: bool = False,
) -> DataFrame:
    """Read export files with LF or CRLF line endings and parse them with ``split_records``."""
    records = read_records(spark, path).where(~(F.col("is_first") & skip_header))
    return split_records(records, field_names, _strip_carriage_return("line_text"))

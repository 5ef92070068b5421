"""Parallel reader for JSON responses of any size.

Whether a comma separates two documents depends on the parser state at that point: the nesting depth and whether a
string is open. A first pass computes how each split changes that state, which gives the start state of every split.

The text is then divided into *segments*: the entries of each container at the depth of ``response.docs``, and the
envelope around those containers. With each array's entries replaced by their range of segment numbers, the envelope is
a small JSON value that identifies which entries are documents. The envelope and the few entries that span a split
boundary are the *anchors*, which are shuffled and numbered. All other entries are parsed in the task that reads them.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newslake.functions.serialized import parse_json_strict
from newslake.schemas import LONG, record, response_schema
from newslake.sources.folders import Scratch, list_file_sizes
from newslake.sources.splits import (
    Blocks,
    Split,
    concat_ordered_text,
    map_splits,
    summarize_splits,
    read_delimited_chunks,
)

# Occurs in every document but in no escape sequence, so chunks stay short and never start inside an escape.
_SEPARATOR = "{"
_ENTRY_DEPTH = 3
# At two position rows per split, this covers about 16 TB of input. Larger inputs fall back to a shuffle join.
_MAX_BROADCAST_POSITIONS = 250_000
_IS_STRUCTURAL_BYTE = np.array([byte in b'"{}[],' for byte in range(256)])
_DEPTH_DELTA = np.array([(byte in b"{[") - (byte in b"}]") for byte in range(256)])
# Segment kinds, by where they start: a split, a response, or a container's opening bracket, comma or closing bracket.
_CONTINUED, _RESPONSE, _FIRST_ENTRY, _NEXT_ENTRY, _REST = range(5)


def _iter_split_text(split: Split, blocks: Blocks) -> Iterator[bytes]:
    """Yield the split's text, restoring the separator before every chunk except the first in the file."""
    for block_index, chunks in enumerate(blocks):
        yield _SEPARATOR.encode().join(
            chunks if split.start == block_index == 0 else [b"", *chunks]
        )


def _find_structural_bytes(
    text: bytes, in_string: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """Return the offsets, bytes and in-string mask of all brackets, commas and unescaped quotes, plus the final state."""
    data = np.frombuffer(text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[data])
    in_string_states = np.logical_xor.accumulate(
        np.append(in_string, data[offsets] == ord('"'))
    )
    return offsets, data[offsets], in_string_states[:-1], bool(in_string_states[-1])


def _summarize_split(split: Split, blocks: Blocks) -> list[int]:
    """Return a split's size, quote parity, and depth change if it starts outside and if it starts inside a string."""
    size = 0
    quote_parity = False
    delta_if_outside = 0
    delta_if_inside = 0
    for text in _iter_split_text(split, blocks):
        _, tokens, is_quoted, quote_parity = _find_structural_bytes(text, quote_parity)
        size += len(text)
        delta_if_outside += _DEPTH_DELTA[tokens[~is_quoted]].sum()
        delta_if_inside += _DEPTH_DELTA[tokens[is_quoted]].sum()
    return [size, int(quote_parity), delta_if_outside, delta_if_inside]


def _compute_split_start_states(
    chunks_df: DataFrame,
) -> dict[Split, tuple[int, bool, int]]:
    """Return each split's index, initial in-string flag and initial depth. Raises ``ValueError`` for a truncated file."""
    summaries = summarize_splits(chunks_df, _summarize_split)
    start_states = {}
    for (file, remaining_bytes), splits in groupby(
        summaries, lambda split: (split.file, split.file_size)
    ):
        in_string, depth = False, 0
        for split in splits:
            start_states[split] = len(start_states), in_string, depth
            size, quote_parity, *depth_deltas = summaries[split]
            remaining_bytes, in_string, depth = (
                remaining_bytes - size,
                in_string != quote_parity,
                depth + depth_deltas[in_string],
            )
        if in_string or depth or remaining_bytes == len(_SEPARATOR):
            raise ValueError(f"the response in {file} is cut off")
    return start_states


def _iter_segments(
    texts: Iterator[bytes], in_string: bool, depth: int
) -> Iterator[tuple[int, bytes, bool]]:
    """Yield each segment's kind, its text, and whether it is an entry fully contained in the split."""
    kind, buffer = _CONTINUED, []
    for text in texts:
        offsets, tokens, is_quoted, in_string = _find_structural_bytes(text, in_string)
        offsets = offsets[~is_quoted]
        tokens = tokens[~is_quoted]
        depth_deltas = _DEPTH_DELTA[tokens]
        depths = depth + np.cumsum(depth_deltas)
        start_masks = {
            _RESPONSE: (depth_deltas > 0) & (depths == 1),
            _FIRST_ENTRY: (depth_deltas > 0) & (depths == _ENTRY_DEPTH),
            _NEXT_ENTRY: (tokens == ord(",")) & (depths == _ENTRY_DEPTH),
            _REST: (depth_deltas < 0) & (depths == _ENTRY_DEPTH - 1),
        }
        kinds = np.select(list(start_masks.values()), list(start_masks))
        start = 0
        for boundary, next_kind in zip(
            offsets[kinds > 0].tolist(), kinds[kinds > 0].tolist()
        ):
            yield kind, b"".join([*buffer, text[start:boundary]]), kind in (
                _FIRST_ENTRY,
                _NEXT_ENTRY,
            )
            kind, buffer, start = next_kind, [], boundary
        buffer.append(text[start:])
        depth += depth_deltas.sum()
    yield kind, b"".join(buffer), False


def _add_segment_numbers(anchors_df: DataFrame) -> DataFrame:
    """Add each anchor's segment ``number`` within its file and the segment number at which its ``response`` starts."""
    file_window = Window.partitionBy("file").orderBy("split", "part")
    return (
        anchors_df.withColumn(
            "number",
            F.greatest(F.col("part") - F.lag("part").over(file_window), F.lit(0)),
        )
        .withColumn("number", F.sum("number").over(file_window))
        .withColumn(
            "response",
            F.max(F.when(F.col("kind") == _RESPONSE, F.col("number"))).over(
                file_window
            ),
        )
        .fillna(1, ["response"])
        .withColumn("text", F.col("text").cast("string"))
    )


def _compute_document_ranges(anchors_df: DataFrame) -> DataFrame:
    """Return the segment number range of each response's documents, from ``first`` (inclusive) to ``end`` (exclusive)."""
    segments_df = anchors_df.groupBy("file", "response", "number").agg(
        F.max("kind").alias("kind"), concat_ordered_text("split", "text").alias("text")
    )
    envelope_text = (
        F.when(
            F.col("kind") == _FIRST_ENTRY,
            F.expr("if(startswith(text, '['), '[' || number || ',', '{')"),
        )
        .when(
            F.col("kind") == _REST,
            F.expr("if(startswith(text, ']'), number || text, text)"),
        )
        .otherwise(F.col("text"))
    )
    envelope_groups = segments_df.where(F.col("kind") != _NEXT_ENTRY).groupBy(
        "file", "response"
    )
    malformed_error = F.raise_error(
        F.format_string("a response in %s is damaged", "file")
    )
    bounds = F.coalesce(
        parse_json_strict("text", response_schema(LONG), mistyped=F.lit(None)),
        malformed_error,
    )["response"]["docs"]
    return envelope_groups.agg(
        concat_ordered_text("number", envelope_text).alias("text")
    ).select("file", "response", bounds[0].alias("first"), bounds[1].alias("end"))


def read_responses(
    spark: SparkSession, folders: list[str], document_schema: StructType
) -> DataFrame:
    """Read each entry of ``response.docs`` as ``doc``, with its ``file``, ``response`` and 1-based ``position``.

    A file may contain one or more responses in any layout; ``response`` increases within a file. A truncated file or
    malformed envelope fails this call, while a malformed document fails the query that reads it.
    """
    for path, size in list_file_sizes(spark, folders).items():
        if not size:
            raise ValueError(f"the response in {path} is cut off")
    chunks_df = read_delimited_chunks(spark, folders, _SEPARATOR)
    start_states = spark.sparkContext.broadcast(_compute_split_start_states(chunks_df))

    def extract_anchors(split: Split, blocks: Blocks) -> Iterator[tuple]:
        """Yield all segments except complete entries. For a complete first entry, yield only the container's bracket."""
        split_index, *state = start_states.value[split]
        for segment_index, (kind, text, is_complete) in enumerate(
            _iter_segments(_iter_split_text(split, blocks), *state)
        ):
            if not is_complete or kind == _FIRST_ENTRY:
                yield split.file, split_index, segment_index, kind, is_complete, (
                    text[:1] if is_complete else text
                )

    def extract_complete_entries(split: Split, blocks: Blocks) -> Iterator[tuple]:
        """Yield each complete entry with the index of the most recent anchor and its offset from that anchor."""
        split_index, *state = start_states.value[split]
        anchor_index = 0
        for segment_index, (kind, text, is_complete) in enumerate(
            _iter_segments(_iter_split_text(split, blocks), *state)
        ):
            anchor_index = segment_index if kind == _FIRST_ENTRY else anchor_index
            if is_complete:
                yield split_index, anchor_index, segment_index - anchor_index, text

    scratch = Scratch(spark)
    join_keys = ["split", "part"]
    anchor_schema = (
        "file string, split long, part long, kind int, is_whole boolean, text binary"
    )
    anchors_df = scratch.save(
        _add_segment_numbers(map_splits(chunks_df, extract_anchors, anchor_schema))
    )
    doc_anchors_df = anchors_df.join(
        _compute_document_ranges(anchors_df), ["file", "response"]
    ).where("first <= number and number < end")
    position_exprs = [
        "file",
        "response",
        "number - first + 1 as position",
        "end - first as entries",
    ]
    positions_df = scratch.save(doc_anchors_df.selectExpr(*join_keys, *position_exprs))
    positions_df = (
        F.broadcast(positions_df)
        if positions_df.count() <= _MAX_BROADCAST_POSITIONS
        else positions_df
    )

    complete_df = map_splits(
        chunks_df,
        extract_complete_entries,
        "split long, part long, distance long, text binary",
    )
    complete_df = complete_df.join(positions_df, join_keys).selectExpr(
        "file", "response", "position + distance", "entries", "string(text)"
    )
    fragments_df = (
        anchors_df.where("not is_whole")
        .select(*join_keys, "text")
        .join(positions_df, join_keys)
    )
    reassembled_df = fragments_df.groupBy(
        "file", "response", "position", "entries"
    ).agg(concat_ordered_text("split", "text").alias("text"))
    entries_df = reassembled_df.union(complete_df)

    wrapped_json = F.expr("""'{"doc":' || substring(text, 2) || '}'""")
    doc = F.from_json(
        wrapped_json, record(["doc"], doc=document_schema), {"mode": "FAILFAST"}
    )["doc"]
    # An empty array still yields one segment, so drop it. The explode keeps pushed-down filters from re-parsing documents.
    documents_df = entries_df.where(
        (F.col("entries") > 1) | ~F.col("text").rlike(r"\A\[\s*+\z")
    )
    return documents_df.select(
        "file", "response", "position", F.explode(F.array(doc)).alias("doc")
    )

"""Exact substring deduplication across documents, using super-k-mer partitioning.

A *window* is a fixed number of consecutive words. Its *minimiser* is the lowest hash of its word trigrams, so equal
windows have equal minimisers and neighbouring ones usually do. A *run* of consecutive windows with the same
minimiser (a super-k-mer) is shuffled to that minimiser's bucket as a single string. For 13-word windows each word is
therefore shuffled three times rather than thirteen, and each bucket has the original words for exact comparison.

Runs are shuffled in compressed *blocks*. If every task wrote to every bucket, a large corpus would produce blocks
with a single run and nothing to compress. Runs are therefore partitioned in stages, as in a radix sort: each shuffle
has a bounded fan-out, and the final task splits its runs once more, into buckets that it deduplicates one at a time.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.ragged import (
    Ragged,
    split_batches_by_size,
    concat_ranges,
    release_memory,
)
from newslake.llm.tables import (
    stepwise,
    total_text_bytes,
    unique_column_name,
    replace_text,
)
from newslake.llm.words import Words, is_white_space, mix64, rolling_hashes
from newslake.operators.keys import lookup
from newslake.session import default_settings
from newslake.sources.folders import materialize

_MINIMISER_WORDS = 3
_BATCH_BYTES = 2 << 20
_POOL_BYTES = 8 << 20
_BUCKETS_PER_TASK = 16
# About 100 kB compressed. Much larger rows would put pressure on the JVM heap and barely improve compression.
_MAX_RUNS_PER_BLOCK = 2048
# Bytes of text sampled per bucket to detect hot minimisers, which yields about 250 runs. A minimiser with
# _HOT_RUN_THRESHOLD distinct runs in the sample would therefore fill a quarter of a bucket.
_SAMPLE_BYTES_PER_BUCKET = 10_000
_HOT_RUN_THRESHOLD = 64
_MAX_HOT_MINIMISERS = 1 << 20
_SPAN_COLUMNS = ["doc_id", "version", "start", "end"]
_BLOCK_SCHEMA = "address long, fields binary, words binary"
# Blocks are large rows, so cap the Arrow batch size. Spark would otherwise send thousands to Python at once.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


class _Runs(NamedTuple):
    """A batch of runs, each with its span (a row of ``_SPAN_COLUMNS``), its words and its partition key.

    Each word is followed by a space, and a run without words is a known duplicate. ``version`` distinguishes the
    texts of rows that share an id.
    """

    spans: np.ndarray
    words: Ragged
    keys: np.ndarray

    @classmethod
    def stacked(cls, parts: Iterable["_Runs"]) -> "_Runs":
        spans, words, keys = zip(*parts)
        return cls(np.concatenate(spans), Ragged.stacked(words), np.concatenate(keys))

    @classmethod
    def unpacked(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["_Runs"]:
        codec = zstandard.ZstdDecompressor()
        for batch in batches:
            for block in zip(batch["fields"], batch["words"]):
                fields, words = (codec.decompress(part.as_buffer()) for part in block)
                fields = np.frombuffer(fields, "<i8").reshape(
                    len(_SPAN_COLUMNS) + 2, -1
                )
                yield cls(
                    fields[:-2].T,
                    Ragged.of_lengths(np.frombuffer(words, np.uint8), fields[-2]),
                    fields[-1],
                )

    def packed(
        self, start: int, end: int, codec: zstandard.ZstdCompressor
    ) -> tuple[bytes, bytes]:
        bounds = self.words.offsets[start : end + 1]
        fields = np.vstack(
            [self.spans[start:end].T, np.diff(bounds), self.keys[start:end]]
        ).astype("<i8")
        return codec.compress(fields.tobytes()), codec.compress(
            self.words.values[bounds[0] : bounds[-1]]
        )

    def take(self, indices: np.ndarray) -> "_Runs":
        return _Runs(self.spans[indices], self.words.take(indices), self.keys[indices])

    def without_copies(self) -> tuple["_Runs", np.ndarray]:
        """Return the runs that still need window-level comparison, and the spans of fully duplicated runs."""
        is_duplicate = (self.words.lengths == 0) | _has_earlier_copy(
            self.words, self.spans[:, 0]
        )
        return self.take(np.flatnonzero(~is_duplicate)), self.spans[is_duplicate]


def _has_earlier_copy(strings: Ragged, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the strings that also occur, byte for byte, in a document with a smaller id."""
    distinct, codes = strings.distinct()
    min_doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _distinct_span_indices(spans: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct span."""
    _, codes = Ragged.of_lengths(
        spans.ravel(), np.full(len(spans), len(_SPAN_COLUMNS))
    ).distinct()
    return np.unique(codes, return_index=True)[1]


def _find_consecutive_ranges(
    positions: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each range of consecutive positions with the same key."""
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (np.diff(positions) != 1) | (keys[1:] != keys[:-1])
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - 1


def _extract_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each window's first word and the index of the text that contains it."""
    counts = np.maximum(words.counts - window + 1, 0)
    return concat_ranges(words.offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def _split_into_runs(batch: pa.RecordBatch, window: int, hot_keys: np.ndarray) -> _Runs:
    """Split texts into runs keyed by minimiser. Each text must end in whitespace.

    Windows whose minimiser is in ``hot_keys`` are emitted individually and keyed by their own hash to avoid skew.
    """
    words = Words.of(Ragged.of_binary(batch["text"]))
    hashes = words.hashes()
    ngram_size = min(_MINIMISER_WORDS, window)
    windows, rows = _extract_windows(words, window)
    minimisers = rolling_hashes(hashes, ngram_size)
    for _ in range(window - ngram_size):
        minimisers = np.minimum(minimisers[:-1], minimisers[1:])
    keys = minimisers[windows]
    if len(hot_keys):
        is_hot = hot_keys[np.searchsorted(hot_keys, keys) % len(hot_keys)] == keys
        keys[is_hot] = rolling_hashes(hashes, window)[windows[is_hot]]

    first, last = _find_consecutive_ranges(windows + rows, keys)
    start = windows[first]
    end = windows[last] + window
    row = rows[first]
    doc_keys = [batch[name].to_numpy()[row] for name in ("doc_id", "version")]
    spans = np.column_stack(
        [*doc_keys, start - words.offsets[row], end - words.offsets[row]]
    )

    keep = ~is_white_space(words.data)
    keep[words.ends] = True
    normalized = Ragged.of_lengths(words.data[keep], words.ends - words.starts + 1)
    normalized.values[normalized.offsets[1:] - 1] = ord(" ")
    offsets = normalized.offsets
    return _Runs(
        spans,
        Ragged.of_slices(
            normalized.values, offsets[start], offsets[end] - offsets[start]
        ),
        keys[first],
    )


def _find_hot_minimisers(
    texts_df: DataFrame, window: int, fraction: float
) -> np.ndarray:
    """Return the minimisers with enough distinct runs to overload a bucket, in ascending order.

    A sample is sufficient because they only affect partitioning, never the result. The list is sent to every task,
    so it is capped at the million most frequent; any other minimiser has under a millionth of the runs.
    """

    def extract_keyed_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            runs = _split_into_runs(batch, window, np.empty(0, np.uint64))
            yield pa.record_batch(
                {"key": runs.keys.view(np.int64), "words": runs.words.to_strings()}
            )

    sample_df = texts_df.sample(fraction, seed=0).mapInArrow(
        extract_keyed_runs, "key long, words string"
    )
    counts_df = sample_df.groupBy("key").agg(
        F.count_distinct(F.xxhash64("words")).alias("runs")
    )
    hot_df = (
        counts_df.where(F.col("runs") >= _HOT_RUN_THRESHOLD)
        .orderBy(F.desc("runs"), "key")
        .limit(_MAX_HOT_MINIMISERS)
    )
    return np.sort(hot_df.toArrow()["key"].to_numpy().view(np.uint64))


def _coalesce_runs(parts: Iterable[_Runs]) -> Iterator[_Runs]:
    buffer, buffer_bytes = [], 0
    for part in parts:
        buffer.append(part)
        buffer_bytes += part.words.values.nbytes + part.spans.nbytes
        if buffer_bytes >= _POOL_BYTES:
            merged = _Runs.stacked(buffer)
            buffer = []
            buffer_bytes = 0
            yield merged
    if buffer:
        yield _Runs.stacked(buffer)


def _hash_mod(values: np.ndarray, modulus: int) -> np.ndarray:
    return (mix64(values.astype(np.uint64)) % modulus).view(np.int64)


def _pack_shuffle_blocks(
    parts: Iterable[_Runs], num_in: int, num_out: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Repartition runs from ``num_in`` addresses to ``num_out``, a multiple of it, and pack them into blocks.

    A run's key is its bucket, and its address is the key modulo ``num_out``. Among identical runs in a coalesced
    batch, only those of the earliest document keep their words. The rest need no comparison and are spread over the
    reachable buckets, so even a passage found in a third of all documents adds load to its own bucket only once per
    coalesced batch. The same holds for duplicate rows with the same id.
    """
    codec = zstandard.ZstdCompressor()
    for runs in _coalesce_runs(parts):
        doc_ids = runs.spans[:, 0]
        is_duplicate = _has_earlier_copy(runs.words, doc_ids)
        keys = np.where(
            is_duplicate,
            runs.keys % num_in + num_in * _hash_mod(doc_ids, num_buckets // num_in),
            runs.keys,
        )
        distinct = _distinct_span_indices(runs.spans)
        order = distinct[np.argsort(keys[distinct] % num_out, kind="stable")]
        words = Ragged.of_binary(
            runs.words.to_binary().take(pa.array(order, mask=is_duplicate[order]))
        )
        runs = _Runs(runs.spans[order], words, keys[order])
        address = runs.keys % num_out
        starts = np.flatnonzero(
            (np.arange(len(order)) - np.searchsorted(address, address))
            % _MAX_RUNS_PER_BLOCK
            == 0
        )
        blocks = [
            runs.packed(start, end, codec)
            for start, end in pairwise([*starts, len(order)])
        ]
        payloads = [
            pa.array([block[i] for block in blocks], pa.binary()) for i in (0, 1)
        ]
        yield pa.record_batch(
            [address[starts], *payloads], ["address", "fields", "words"]
        )


def _plan_shuffle_stages(num_tasks: int, max_fan_out: int) -> list[int]:
    """Return the number of addresses after each shuffle, using the fewest shuffles that reach ``num_tasks``."""
    num_stages = next(n for n in count(1) if max_fan_out**n >= num_tasks)
    fan_out = next(n for n in count(1) if n**num_stages >= num_tasks)
    return [fan_out**stage for stage in range(1, num_stages + 1)]


def _shuffle_blocks(
    blocks_df: DataFrame, num_addresses: int, num_tasks: int
) -> DataFrame:
    """Repartition blocks so that each address gets an equally sized, disjoint set of partitions."""
    partition_id = F.col("address") + num_addresses * F.pmod(
        F.xxhash64("fields"), F.lit(num_tasks // num_addresses)
    )
    return blocks_df.repartitionById(num_tasks, partition_id.cast("int"))


def _repack_blocks(
    blocks_df: DataFrame, num_in: int, num_out: int, num_buckets: int
) -> DataFrame:
    return blocks_df.mapInArrow(
        lambda batches: _pack_shuffle_blocks(
            _Runs.unpacked(batches), num_in, num_out, num_buckets
        ),
        _BLOCK_SCHEMA,
    )


def _find_duplicate_windows(runs: _Runs, window: int) -> np.ndarray:
    """Return the spans of windows that also occur in a document with a smaller id.

    Windows are grouped by sorting on their hash. Those whose hash occurs in several documents are compared as text.
    """
    words = Words.of(runs.words)
    windows, run_ids = _extract_windows(words, window)
    hashes = rolling_hashes(words.hashes(), window)[windows]
    doc_ids = runs.spans[run_ids, 0]

    order = np.argsort(hashes)
    first, last = _find_consecutive_ranges(np.arange(len(order)), hashes[order])
    sorted_ids = doc_ids[order]
    is_shared = np.minimum.reduceat(sorted_ids, first) < np.maximum.reduceat(
        sorted_ids, first
    )
    candidates = np.sort(order[np.repeat(is_shared, last - first + 1)])
    starts = words.starts[windows[candidates]]
    ends = words.ends[windows[candidates] + window - 1]
    duplicates = candidates[
        _has_earlier_copy(
            Ragged.of_slices(words.data, starts, ends - starts), doc_ids[candidates]
        )
    ]

    first, last = (
        duplicates[index]
        for index in _find_consecutive_ranges(windows[duplicates], run_ids[duplicates])
    )
    spans = runs.spans[run_ids[first]]
    shift = spans[:, 2] - words.offsets[run_ids[first]]
    return np.column_stack(
        [spans[:, :2], windows[first] + shift, windows[last] + window + shift]
    )


def _find_duplicates_per_bucket(
    batches: list[pa.RecordBatch], window: int
) -> Iterator[np.ndarray]:
    """Yield the duplicate spans in blocks addressed by bucket, decompressing only one bucket at a time."""
    for bucket in {
        address for batch in batches for address in batch["address"].to_pylist()
    }:
        bucket_batches = (
            batch.filter(pc.equal(batch["address"], bucket)) for batch in batches
        )
        runs, duplicate_spans = _Runs.stacked(
            _Runs.unpacked(bucket_batches)
        ).without_copies()
        yield duplicate_spans
        yield _find_duplicate_windows(runs, window)


def find_repeated_spans(
    docs: DataFrame,
    window: int = 13,
    bucket_bytes: int = 2 << 20,
    max_fan_out: int = 2048,
) -> DataFrame:
    """Return the word spans of each ``doc_id`` covered by windows that also occur in a document with a smaller id.

    ``start`` is zero-based and ``end`` is exclusive. Spans may overlap. ``version`` is ``hash(text)``. There is one
    bucket per ``bucket_bytes`` of text, which bounds task memory, and each task writes to at most ``max_fan_out``
    partitions. With the defaults, one shuffle handles 64 GB of text and two handle 128 TB. Neither setting
    affects which words the spans cover.
    """
    if window < 1 or max_fan_out < 2:
        raise ValueError(
            "a window needs at least one word, and max_fan_out must be at least 2"
        )
    texts_df = docs.where("doc_id is not null and text is not null").selectExpr(
        "cast(doc_id as long) as doc_id",
        "cast(hash(text) as long) as version",
        "text || ' ' as text",
    )
    total_bytes = total_text_bytes(docs)
    min_tasks = max(
        math.ceil(total_bytes / bucket_bytes / _BUCKETS_PER_TASK),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    address_counts = _plan_shuffle_stages(min_tasks, max_fan_out)
    num_tasks = address_counts[-1]
    num_buckets = num_tasks * _BUCKETS_PER_TASK
    hot_keys = _find_hot_minimisers(
        texts_df,
        window,
        min(1.0, num_buckets * _SAMPLE_BYTES_PER_BUCKET / max(total_bytes, 1)),
    )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_batches = (
            _split_into_runs(batch, window, hot_keys)
            for batch in split_batches_by_size(batches, _BATCH_BYTES)
        )
        bucketed_runs = (
            runs._replace(keys=_hash_mod(runs.keys, num_buckets))
            for runs in run_batches
        )
        return _pack_shuffle_blocks(bucketed_runs, 1, address_counts[0], num_buckets)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans in _find_duplicates_per_bucket(
            list(
                _pack_shuffle_blocks(
                    _Runs.unpacked(batches), num_tasks, num_buckets, num_buckets
                )
            ),
            window,
        ):
            yield pa.record_batch(list(spans.T), _SPAN_COLUMNS)
        release_memory()

    blocks_df = _shuffle_blocks(
        texts_df.mapInArrow(build_blocks, _BLOCK_SCHEMA), address_counts[0], num_tasks
    )
    for num_in, num_out in pairwise(address_counts):
        blocks_df = _shuffle_blocks(
            _repack_blocks(blocks_df, num_in, num_out, num_buckets), num_out, num_tasks
        )
    return blocks_df.mapInArrow(
        find_duplicates, ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.StructArray:
    """Remove the words in each text's spans, along with the whitespace that follows them."""
    texts = Ragged.of_binary(batch["text"])
    spans = batch["spans"].flatten()
    words = Words.of(texts)
    shift = np.repeat(
        words.offsets[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(shift + bound.to_numpy(), minlength=len(words.starts) + 1)
        for bound in spans.flatten()
    )
    removed = np.flatnonzero(np.cumsum(start_counts - end_counts))
    row = np.searchsorted(words.offsets, removed, side="right") - 1
    next_starts = np.minimum(
        np.append(words.starts, len(words.data))[removed + 1], texts.offsets[row + 1]
    )
    keep = np.ones(len(words.data), bool)
    keep[concat_ranges(words.starts[removed], next_starts - words.starts[removed])] = (
        False
    )
    fields = [
        texts.where(keep).to_strings(),
        words.counts,
        np.bincount(row, minlength=len(texts)),
    ]
    return pa.StructArray.from_arrays(fields, ["text", "n_words", "n_removed"])


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    with_counts: bool = False,
    bucket_bytes: int = 2 << 20,
    max_fan_out: int = 2048,
) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs in a document with a smaller ``doc_id``.

    Windows are matched exactly against the original input, and the remaining words keep their whitespace.
    ``with_counts`` adds ``n_words`` (before removal) and ``n_removed``, overwriting columns with those names. Other
    columns pass through.

    Every row is returned. Null, empty and short texts are unchanged, and long texts are processed in full. Rows with
    a null id are unchanged and cause no removals elsewhere. Rows that share an id are processed independently and
    are not deduplicated against each other. Empty input produces empty output.
    """
    with stepwise(docs.sparkSession), default_settings(
        docs.sparkSession, _SMALL_ARROW_BATCH_CONF
    ):
        doc_spans = find_repeated_spans(
            docs, window, bucket_bytes, max_fan_out
        ).groupBy("doc_id", "version")
        doc_spans = materialize(
            doc_spans.agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        )

    @F.arrow_udf("text string, n_words long, n_removed long")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts, "spans": spans})
        result = pa.concat_arrays(
            [
                _remove_spans(part)
                for part in split_batches_by_size([batch], _BATCH_BYTES)
            ]
        )
        release_memory()
        return result

    version_col = unique_column_name(docs, "version")
    dedup_col = unique_column_name(docs, "cut")
    versioned_df = docs.withColumn(version_col, F.hash("text").cast("long"))
    joined_df = lookup(
        versioned_df,
        doc_spans.toDF("doc_id", version_col, dedup_col),
        ["doc_id", version_col],
        "left",
    )
    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for a downstream filter on the text.
    deduped_df = joined_df.withColumn(
        dedup_col, remove_spans_udf.asNondeterministic()("text", dedup_col)
    )
    if with_counts:
        deduped_df = deduped_df.withColumns(
            {name: F.col(dedup_col)[name] for name in ("n_words", "n_removed")}
        )
    return replace_text(
        deduped_df, F.when(F.isnotnull("text"), F.col(dedup_col)["text"])
    ).drop(version_col, dedup_col)

"""Pack tokenized documents into training sequences with best-fit decreasing bin packing (Ding et al., 2024).

Only documents longer than the sequence capacity are split, into full-length chunks plus a remainder. Chunks are never
split further. They are placed longest first, each into the sequence with the least free space that still fits it.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.byte_bpe import BatchTokenizer
from newslake.llm.ragged import Ragged, concat_ranges
from newslake.llm.tables import total_text_bytes

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# Fixed per-row overhead, so that rows with empty text still count toward the pool size.
_ROW_BYTES = 32
_POOLS_PER_TASK = 4


class OpenSequences:
    """Segment tree of partially filled sequences, indexed by free space.

    Each node stores the maximum free space in its range, so the best fit is found in one root-to-leaf traversal.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence_id: int, free_space: int) -> None:
        """Register a sequence with its remaining free space."""
        self._with_room[free_space].append(sequence_id)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return its id and free space, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        sequence_id = self._with_room[free_space].pop()
        self._refresh(free_space)
        return sequence_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-based sequence id and offset. Chunks of equal length are placed in input order."""
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    num_sequences = np.count_nonzero(lengths == capacity)
    sequence_ids[order[:num_sequences]] = np.arange(num_sequences)
    open_sequences = OpenSequences(capacity)
    for chunk_idx, length in zip(
        order[num_sequences:].tolist(), lengths[order[num_sequences:]].tolist()
    ):
        sequence_id, free_space = open_sequences.take_tightest(length) or (
            num_sequences,
            capacity,
        )
        num_sequences += sequence_id == num_sequences
        sequence_ids[chunk_idx], offsets[chunk_idx] = sequence_id, capacity - free_space
        if free_space > length:
            open_sequences.add(sequence_id, free_space - length)
    return sequence_ids, offsets


def _pack_pool(
    doc_ids: pa.Array, tokens: Ragged, capacity: int, base_sequence_id: int
) -> pa.RecordBatch:
    counts = -(-tokens.lengths // capacity)
    doc_idx = np.repeat(np.arange(len(tokens)), counts)
    start = capacity * concat_ranges(np.zeros_like(counts), counts)
    doc_tokens = tokens.lengths[doc_idx]
    lengths = np.minimum(doc_tokens - start, capacity)
    sequence_ids, offsets = best_fit_decreasing(lengths, capacity)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "start": start,
        "length": lengths,
        "doc_tokens": doc_tokens,
        "sequence_id": base_sequence_id + sequence_ids,
        "offset": offsets,
        "ids": Ragged.of_lengths(tokens.values, lengths).to_binary().cast(pa.binary()),
    }
    return pa.record_batch(columns)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the chunks into sequences of ``capacity`` tokens.

    Returns one row per chunk: its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` encoded as little-endian uint32.

    Documents are hash-partitioned into pools of about ``pool_bytes``, which are packed independently. This bounds
    task memory, shuffles the text once without ever shuffling the larger token ids, and makes the output independent
    of input partitioning. Sequence ids are unique but not consecutive.

    Null or empty text yields only ``end_id``, and long text is not truncated. All rows are packed, including
    duplicates and rows with a null id. Chunks of equal length are placed in ``doc_id`` order. Empty input returns
    no rows. Only ``doc_id`` and ``text`` are read.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    num_pools = max(1, math.ceil(total_text_bytes(docs, _ROW_BYTES) / pool_bytes))
    tokenizer_cache: list[BatchTokenizer] = []

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if not tokenizer_cache:
            tokenizer_cache.append(BatchTokenizer(tokenizer_json))
        rows = pa.concat_batches(list(batches)).sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        ids = tokenizer_cache[0].encode(Ragged.of_binary(rows["text"]))
        ids_with_eos = Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )
        yield _pack_pool(rows["doc_id"], ids_with_eos, capacity, key[0].as_py() << 32)

    text_df = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    pooled_df = text_df.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_pools)).cast("int")
    )
    num_partitions = max(
        math.ceil(num_pools / _POOLS_PER_TASK),
        min(num_pools, docs.sparkSession.sparkContext.defaultParallelism),
    )
    return (
        pooled_df.repartitionById(num_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(pack_group, _PIECES_SCHEMA)
    )


def assemble_sequences(
    chunks_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` padded to ``capacity`` and its ordered chunk ``lengths``.

    The lengths define the attention mask boundaries for training. Expects the output of ``pack_documents`` for the
    same ``capacity``, with no duplicate rows and a unique ``offset`` within each sequence. Only ``sequence_id``,
    ``offset``, ``length`` and ``ids`` are read, none of which can be null. Empty input returns no rows.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        sorted_chunks["ids"], F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padded_ids = F.rpad(
        concatenated_ids, F.lit(4 * capacity), F.lit(pad_id.to_bytes(4, "little"))
    )
    return chunks_df.groupBy("sequence_id").agg(
        padded_ids.alias("ids"), sorted_chunks["length"].alias("lengths")
    )

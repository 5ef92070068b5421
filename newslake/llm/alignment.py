"""Align the tokens of two tokenizers to transfer labels, logits or embeddings between vocabularies.

Two tokens are *linked* if their byte ranges overlap, and a *group* ends at each token boundary the tokenizers share.
Each document's alignment is stored in one row. Links are counted and looked up map-side to avoid a per-link shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslake.llm.diagonals import (
    NEXT_B,
    NEXT_BOTH,
    compute_link_steps,
    steps_to_token_indices,
)
from newslake.llm.ragged import Ragged, split_batches_by_size
from newslake.llm.vocabularies import TokenizerFile, Vocabulary, load_vocabulary
from newslake.operators.sizing import find_hot_key_threshold
from newslake.sources.folders import materialize

SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_BATCH_BYTES = 2 << 20
_BATCH_LINKS = 1 << 19
_PAIR_KEY_SQL = "shiftleft(b_id, 32) + a_id"


class Alignments(NamedTuple):
    """A batch of aligned documents: the token IDs from both tokenizers and the steps between consecutive links."""

    a_ids: Ragged
    b_ids: Ragged
    steps: Ragged

    @classmethod
    def of_texts(
        cls, texts: Ragged, vocab_a: Vocabulary, vocab_b: Vocabulary
    ) -> "Alignments":
        """Tokenize and align texts. A text gets no tokens unless it round-trips exactly through both tokenizers."""
        a_ids, b_ids = vocab_a.encode(texts), vocab_b.encode(texts)
        is_lossless = vocab_a.spells(a_ids, texts) & vocab_b.spells(b_ids, texts)
        a_ids, b_ids = (
            ids.where(np.repeat(is_lossless, ids.lengths)) for ids in (a_ids, b_ids)
        )
        steps = compute_link_steps(vocab_a.ends(a_ids), vocab_b.ends(b_ids))
        first_link_indices = np.append(np.flatnonzero(steps != NEXT_B), len(steps))
        return cls(a_ids, b_ids, Ragged(steps, first_link_indices[a_ids.offsets]))

    @classmethod
    def of_rows(cls, batch: pa.RecordBatch) -> "Alignments":
        """Deserialize a record batch of ``align_tokens`` output."""
        a_ids, b_ids = (
            Ragged.of_binary(batch[name], "<u4") for name in ("a_ids", "b_ids")
        )
        return cls(a_ids, b_ids, Ragged.of_binary(batch["steps"]))

    def pairs(self) -> np.ndarray:
        """Pack each link's two token IDs into a 64-bit key, with the B ID in the upper 32 bits."""
        a_indices, b_indices = steps_to_token_indices(self.steps.values)
        return (
            self.b_ids.values[b_indices].astype(np.int64) << 32
            | self.a_ids.values[a_indices]
        )

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-link ``values`` by document."""
        return np.diff(np.append(0, np.cumsum(values))[self.steps.offsets])

    def spelled(self) -> pa.Array:
        """Format each document's groups as a string such as ``a1,a2|b1;a3|b2,b3``."""
        a_ids = self.a_ids.values
        b_ids = self.b_ids.values
        a_starts, b_starts = (
            indices[self.steps.values == NEXT_BOTH]
            for indices in steps_to_token_indices(self.steps.values)
        )
        group_sizes = np.column_stack(
            [np.diff(a_starts, append=len(a_ids)), np.diff(b_starts, append=len(b_ids))]
        )
        is_from_a = np.repeat(
            np.tile([True, False], len(group_sizes)), group_sizes.ravel()
        )
        ids = np.empty(len(is_from_a), np.uint32)
        ids[is_from_a], ids[~is_from_a] = a_ids, b_ids

        id_strings = pc.binary_join_element_wise(
            "", pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string()), ","
        )
        tokens = Ragged.of_binary(id_strings.take(ids))
        text = tokens.values.copy()
        text[tokens.offsets[a_starts + b_starts]] = ord(";")
        text[tokens.offsets[a_starts + b_starts + group_sizes[:, 0]]] = ord("|")
        return pc.ascii_ltrim(
            Ragged(
                text, tokens.offsets[self.a_ids.offsets + self.b_ids.offsets]
            ).to_strings(),
            ";",
        )


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Tokenize each space-prefixed ``text`` with two tokenizer files, align the tokens, and materialize the result.

    Each output row has ``doc_id``, a unique ``alignment_id``, the ``SIZE_COLUMNS``, ``a_ids`` and ``b_ids`` packed as
    little-endian uint32, and ``steps``, one byte per link, which ``diagonals.steps_to_token_indices`` decodes.

    Special token strings are treated as plain text. A text gets no tokens if it is null, empty or invalid UTF-8, or if
    it does not round-trip exactly through both tokenizers. Long texts are not truncated. All rows are kept, including
    duplicates and rows with a null ID. Empty input returns no rows. Only ``doc_id`` and ``text`` are read.
    """
    tokenizer_files = TokenizerFile.read(a_path), TokenizerFile.read(b_path)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            aligned = Alignments.of_texts(
                Ragged.of_binary(batch["text"]), *map(load_vocabulary, tokenizer_files)
            )
            n_a, n_b, n_links = (field.lengths for field in aligned)
            binary_columns = [field.to_binary().cast(pa.binary()) for field in aligned]
            columns = [
                batch["doc_id"],
                n_a,
                n_b,
                n_a + n_b - n_links,
                n_links,
                *binary_columns,
            ]
            yield pa.record_batch(columns, ["doc_id", *SIZE_COLUMNS, *aligned._fields])

    texts = docs.selectExpr(
        "cast(doc_id as long) as doc_id",
        "' ' || nullif(try_validate_utf8(text), '') as text",
    )
    schema = [
        *(f"{name} long" for name in ("doc_id", *SIZE_COLUMNS)),
        *(f"{name} binary" for name in Alignments._fields),
    ]
    aligned_df = texts.mapInArrow(align_batches, ", ".join(schema))
    return materialize(
        aligned_df.withColumn("alignment_id", F.monotonically_increasing_id()),
        compression="zstd",
    )


def format_groups(alignments: DataFrame) -> DataFrame:
    """Replace the token IDs and steps with a readable ``groups`` column, which is ``''`` if there are no tokens."""
    passthrough_df = alignments.drop(*Alignments._fields)
    passthrough_columns = passthrough_df.columns

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_LINKS, "steps"):
            yield batch.select(passthrough_columns).append_column(
                "groups", Alignments.of_rows(batch).spelled()
            )

    return alignments.mapInArrow(
        format_batches, passthrough_df.withColumn("groups", F.lit("")).schema
    )


def explode_links(alignments: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Explode ``align_tokens`` output into one row per link for token-level joins. Pass the same two tokenizer files.

    Each row has ``doc_id``, ``alignment_id``, the ``group``, ``a_index`` and ``b_index`` (zero-based within the
    document), the token IDs ``a_id`` and ``b_id``, and the ``start`` and ``end`` byte offsets of the overlap, where
    offset 0 is the prefixed space. Documents without tokens produce no rows. No shuffle is required.
    """
    tokenizer_files = TokenizerFile.read(a_path), TokenizerFile.read(b_path)
    key_columns = ["doc_id", "alignment_id"]
    link_columns = ["group", "a_index", "b_index", "a_id", "b_id", "start", "end"]

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_LINKS, "steps"):
            aligned, (vocab_a, vocab_b) = Alignments.of_rows(batch), map(
                load_vocabulary, tokenizer_files
            )
            (a_indices, b_indices), row_indices = (
                steps_to_token_indices(aligned.steps.values),
                aligned.steps.owners,
            )
            doc_starts, group_indices = aligned.steps.offsets[row_indices], np.cumsum(
                aligned.steps.values == NEXT_BOTH
            )
            byte_offsets = np.append(
                0,
                np.minimum(
                    vocab_a.ends(aligned.a_ids)[a_indices],
                    vocab_b.ends(aligned.b_ids)[b_indices],
                ),
            )
            columns = [
                *(
                    indices - indices[doc_starts]
                    for indices in (group_indices, a_indices, b_indices)
                ),
                aligned.a_ids.values[a_indices],
                aligned.b_ids.values[b_indices],
                byte_offsets[:-1] - byte_offsets[doc_starts],
                byte_offsets[1:] - byte_offsets[doc_starts],
            ]
            int64_columns = (column.astype(np.int64) for column in columns)
            yield pa.record_batch(
                [*batch.select(key_columns).take(row_indices).columns, *int64_columns],
                key_columns + link_columns,
            )

    schema = ", ".join(f"{name} long" for name in key_columns + link_columns)
    return alignments.select(*key_columns, *Alignments._fields).mapInArrow(
        explode_batches, schema
    )


def count_links(alignments: DataFrame) -> DataFrame:
    """Compute and materialize the link ``count`` for each (``a_id``, ``b_id``) pair.

    ``is_best`` flags the pairs with the highest count for their ``b_id``, including ties. Counts are pre-aggregated
    map-side, so each batch emits a pair only once, regardless of its frequency.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_LINKS, "steps"):
            pair_keys, link_counts = np.unique(
                Alignments.of_rows(batch).pairs(), return_counts=True
            )
            yield pa.record_batch(
                {
                    "a_id": pair_keys & 0xFFFFFFFF,
                    "b_id": pair_keys >> 32,
                    "links": link_counts,
                }
            )

    partial_counts = alignments.select(*Alignments._fields).mapInArrow(
        count_pairs, "a_id long, b_id long, links long"
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(F.sum("links").alias("count"))
    return materialize(
        counts.withColumn(
            "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )
    )


def compute_link_support(
    alignments: DataFrame, counts: DataFrame, max_broadcast_pairs: int = 1_000_000
) -> DataFrame:
    """Return each ``alignment_id``'s number of best links (``n_best``) and sum of link counts (``count_sum``).

    ``counts`` is the output of ``count_links`` for this or another corpus; pairs missing from it contribute zero. The
    most frequent pairs, up to ``max_broadcast_pairs``, are broadcast and looked up map-side. The remaining links go
    through a join, which therefore has no hot keys. The limit does not affect the result.
    """
    counts = counts.selectExpr(
        f"{_PAIR_KEY_SQL} as pair", "count", "cast(is_best as long) as best"
    )
    is_hot = F.col("count") >= find_hot_key_threshold(
        counts, "count", max_broadcast_pairs
    )
    broadcast_counts = alignments.sparkSession.sparkContext.broadcast(
        counts.where(is_hot).toArrow().combine_chunks()
    )

    def look_up_hot_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_counts = broadcast_counts.value
        column_names = ["alignment_id", "pair", "n_best", "count_sum"]
        for batch in split_batches_by_size(batches, _BATCH_LINKS, "steps"):
            aligned, ids = Alignments.of_rows(batch), batch["alignment_id"].to_numpy()
            pair_keys = aligned.pairs()
            hot_indices = pc.index_in(pair_keys, hot_counts["pair"])
            subtotals = [
                aligned.per_document(
                    hot_counts[name].take(hot_indices).fill_null(0).to_numpy()
                )
                for name in ("best", "count")
            ]
            # Give each document's subtotal a unique negative join key so it passes through the left join unmatched.
            yield pa.record_batch([ids, ~ids, *subtotals], column_names)
            misses = np.flatnonzero(hot_indices.is_null())
            yield pa.record_batch(
                [
                    ids[aligned.steps.owners[misses]],
                    pair_keys[misses],
                    *np.zeros((2, len(misses)), int),
                ],
                column_names,
            )

    ids_and_steps = alignments.select("alignment_id", *Alignments._fields)
    partial_sums = ids_and_steps.mapInArrow(
        look_up_hot_pairs, "alignment_id long, pair long, n_best long, count_sum long"
    )
    grouped = (
        partial_sums.join(counts.where(~is_hot), "pair", "left")
        .fillna(0)
        .groupBy("alignment_id")
    )
    return grouped.agg(
        F.expr("sum(n_best + best) as n_best"),
        F.expr("sum(count_sum + count) as count_sum"),
    )

"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

Text is segmented into the pieces with the highest total log score. It is first pre-tokenized into *words* by splitting
between any two bytes that are never adjacent in a piece, such as a letter followed by a space. Viterbi decoding then
runs once per distinct word in a batch, vectorized across words. The few longest words are finished in a scalar loop.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.ragged import Ragged, split_batches_by_size, concat_ranges
from newslake.llm.trie import DoubleArrayTrie

SPACE_MARKER = "▁"
# Out-of-vocabulary characters score this much below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0
_FALLBACK = -1
_BATCH_BYTES = 2 << 20
_DECODE_BATCH_ROWS = 1000
# Below this many elements, a vectorized operation is slower than a Python loop.
_MIN_IN_STEP = 48


def _is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _viterbi_forward(
    starts: np.ndarray,
    ends: np.ndarray,
    scores: np.ndarray,
    depth_offsets: np.ndarray,
    size: int,
) -> np.ndarray:
    """Return a backpointer for each of ``size`` positions: the last edge of the best path from the word start."""
    best_scores = np.full(size, -np.inf)
    backpointers = np.zeros(size, np.int64)
    vectorized_offsets = depth_offsets[
        : np.flatnonzero(np.diff(depth_offsets) >= _MIN_IN_STEP).max(initial=0) + 2
    ].tolist()
    for first, end in pairwise(vectorized_offsets):
        path_score = scores[first:end] + (
            best_scores[starts[first:end]] if first else 0.0
        )
        improved = np.flatnonzero(path_score > best_scores[ends[first:end]])
        improved_ends = ends[first:end][improved]
        best_scores[improved_ends], backpointers[improved_ends] = (
            path_score[improved],
            first + improved,
        )

    num_processed = max(vectorized_offsets, default=0)
    score_view = memoryview(best_scores)
    backpointer_view = memoryview(backpointers)
    remaining_edges = zip(
        *(memoryview(column[num_processed:]) for column in (starts, ends, scores))
    )
    for edge, (start, end, score) in enumerate(remaining_edges, start=num_processed):
        if (path_score := score + score_view[start]) > score_view[end]:
            score_view[end], backpointer_view[end] = path_score, edge
    return backpointers


def _viterbi_backtrack(
    starts: np.ndarray, backpointers: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Backtrack from the end of each word and return the edges of the best paths in order."""
    on_path = np.zeros(len(backpointers), bool)
    positions, word_starts = offsets[1:], offsets[:-1]
    while len(positions) >= _MIN_IN_STEP:
        on_path[positions] = True
        positions = starts[backpointers[positions]]
        positions, word_starts = (
            positions[positions > word_starts],
            word_starts[positions > word_starts],
        )
    for position, word_start in zip(positions, word_starts):
        while position > word_start:
            on_path[position] = True
            position = starts[backpointers[position]]
    return backpointers[on_path]


@dataclass(frozen=True)
class UnigramModel:
    """Unigram vocabulary: a ``trie`` of pieces, their log ``scores``, and id-to-bytes and byte-to-id lookup tables.

    ``scores`` has one extra trailing entry for characters that need byte fallback. ``cuts`` indicates, for each
    pair of bytes, whether there is a word boundary between them.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: Ragged
    byte_ids: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(
        cls, pieces: Sequence[str], scores: Sequence[float | None]
    ) -> "UnigramModel":
        """Build a model from pieces in id order. Control pieces and byte pieces such as ``<0x0A>`` have no score."""
        piece_to_byte = {f"<0x{byte:02X}>": byte for byte in range(256)}
        byte_ids = np.full(256, -1, np.int32)
        surfaces = [b""] * len(pieces)
        surface_to_id = {}
        for piece_id, (piece, score) in enumerate(zip(pieces, scores, strict=True)):
            if score is not None:
                surfaces[piece_id] = piece.replace(SPACE_MARKER, " ").encode()
                surface_to_id[surfaces[piece_id]] = piece_id
            elif piece in piece_to_byte:
                surfaces[piece_id], byte_ids[piece_to_byte[piece]] = (
                    bytes([piece_to_byte[piece]]),
                    piece_id,
                )
        if byte_ids.min() < 0:
            raise ValueError("the vocabulary needs a piece for every byte")
        is_boundary = np.tile(_is_utf8_char_start(np.arange(256)), (256, 1))
        for pair in {pair for surface in surface_to_id for pair in pairwise(surface)}:
            is_boundary[pair] = False
        min_score = min(
            (scores[piece_id] for piece_id in surface_to_id.values()), default=0.0
        )
        score_table = np.array(
            [score or 0.0 for score in scores] + [min_score - _FALLBACK_PENALTY]
        )
        return cls(
            DoubleArrayTrie.of(surface_to_id),
            score_table,
            Ragged.of_binary(pa.array(surfaces)),
            byte_ids,
            is_boundary,
        )

    @classmethod
    def load(cls, path: str) -> "UnigramModel":
        """Load the vocabulary of a SentencePiece model with byte fallback.

        BPE models store merge ranks instead of log probabilities. The ranks are converted to log probabilities using
        Zipf's law, so the ids decode normally but may differ from those produced by BPE merges.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(processor.get_piece_size()))
        type_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        is_unscored = np.any([check(ids) for check in type_checks], axis=0)
        scores = np.array(processor.get_score(ids))
        if (scores == np.round(scores)).all():
            ranks = np.argsort(np.argsort(-scores[~is_unscored], kind="stable")) + 1
            scores[~is_unscored] = -np.log(ranks * np.sum(1 / ranks))
        return cls.of(
            processor.id_to_piece(ids),
            [None if skip else score for skip, score in zip(is_unscored, scores)],
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Encode UTF-8 texts to ids. Non-empty texts get a space prefix so the first word is treated like the rest."""
        non_empty = texts.lengths > 0
        data = np.insert(texts.values, texts.offsets[:-1][non_empty], ord(" "))
        words, text_offsets = Ragged.of_lengths(data, texts.lengths + non_empty).cut(
            self.cuts[np.roll(data, 1), data]
        )
        unique_words, codes = words.distinct()
        return self._segment(unique_words).take(codes).joined(text_offsets)

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of ids to bytes, stripping the space prefix added by encoding and skipping control pieces."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self.surfaces)))
        texts = self.surfaces.take(ids.values.astype(np.int32)).joined(ids.offsets)
        has_prefix = texts.lengths > 0
        has_prefix[has_prefix] = texts.values[texts.offsets[:-1][has_prefix]] == ord(
            " "
        )
        return Ragged.of_lengths(
            np.delete(texts.values, texts.offsets[:-1][has_prefix]),
            texts.lengths - has_prefix,
        )

    def _lattice(
        self, words: Ragged
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return edge starts, ends and piece ids, sorted by depth (start offset in the word), and the depth offsets."""
        is_char_start = _is_utf8_char_start(words.values)
        is_char_start[words.offsets[:-1]] = True
        starts = np.flatnonzero(is_char_start)
        char_widths = np.diff(starts, append=len(words.values))
        word_idx = words.owners[starts]
        depth = starts - words.offsets[word_idx]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        starts = starts[order]
        char_widths = char_widths[order]
        word_idx = word_idx[order]
        depth = depth[order]

        edges, has_piece = [], np.zeros(len(starts), bool)
        for length, char_idx, piece_ids in self.trie.prefixes(
            words.values, starts, words.offsets[word_idx + 1]
        ):
            has_piece[char_idx[char_widths[char_idx] == length]] = True
            edges.append(
                np.array(
                    [char_idx, np.full(len(piece_ids), length), piece_ids], np.int32
                )
            )
        oov_idx = np.flatnonzero(~has_piece)
        edges.append(
            np.array(
                [oov_idx, char_widths[oov_idx], np.full(len(oov_idx), _FALLBACK)],
                np.int32,
            )
        )
        edges = np.hstack(edges)
        char_idx, length, piece_ids = edges.take(
            np.argsort(edges[0], kind="stable"), axis=1
        )
        depth_offsets = np.searchsorted(
            char_idx, np.flatnonzero(np.diff(depth, prepend=-1, append=-1))
        )
        edge_starts = starts[char_idx]
        return edge_starts, edge_starts + length, piece_ids, depth_offsets

    def _segment(self, words: Ragged) -> Ragged:
        """Return the ids on the best path through each word's lattice. Ties prefer the longer last piece."""
        starts, ends, piece_ids, depth_offsets = self._lattice(words)
        backpointers = _viterbi_forward(
            starts, ends, self.scores[piece_ids], depth_offsets, len(words.values) + 1
        )
        path = _viterbi_backtrack(starts, backpointers, words.offsets)
        counts = np.where(piece_ids[path] == _FALLBACK, ends[path] - starts[path], 1)
        ids = np.repeat(piece_ids[path], counts)
        ids = np.where(
            ids == _FALLBACK,
            self.byte_ids[words.values[concat_ranges(starts[path], counts)]],
            ids,
        )
        return Ragged.of_lengths(ids, counts).joined(
            np.searchsorted(starts[path], words.offsets)
        )


def encode_documents(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Encode each row's ``text``, returning its ``doc_id``, token ``ids`` and whether they round-trip (``lossless``).

    ``n_ids`` counts all tokens and ``n_byte_ids`` counts byte-fallback tokens. Text is not normalised; a literal
    U+2581 is encoded with byte fallback so that it does not decode to a space.

    Null or empty text yields no ids, and long text is not truncated. All rows are returned, including duplicates
    and rows with a null id, and empty input returns no rows. Ties between segmentations prefer the longer last
    piece. Other columns are not read, and no shuffle is needed.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            texts = Ragged.of_binary(batch["text"])
            ids = model.encode(texts)
            columns = {
                "doc_id": batch["doc_id"],
                "n_ids": ids.lengths,
                "n_byte_ids": ids.where(np.isin(ids.values, model.byte_ids)).lengths,
                "lossless": pc.equal(model.decode(ids).to_binary(), texts.to_binary()),
                "ids": ids.to_lists(),
            }
            yield pa.record_batch(columns)

    text_df = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    return text_df.mapInArrow(
        encode_batches,
        "doc_id long, n_ids long, n_byte_ids long, lossless boolean, ids array<int>",
    )


def decode_documents(encoded_df: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode each row's ``ids``, returning its ``doc_id`` and ``text``.

    Null, control and out-of-vocabulary ids are skipped, and a null or empty array decodes to an empty string.
    Invalid UTF-8 is replaced with U+FFFD. All rows are returned, and other columns are not read.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                sub_batch = batch.slice(start, _DECODE_BATCH_ROWS)
                texts = model.decode(Ragged.of_lists(sub_batch["ids"]))
                yield pa.record_batch(
                    {"doc_id": sub_batch["doc_id"], "text": texts.to_strings()}
                )

    ids_df = encoded_df.selectExpr(
        "cast(doc_id as long) as doc_id", "cast(ids as array<long>) as ids"
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string").withColumn(
        "text", F.make_valid_utf8("text")
    )

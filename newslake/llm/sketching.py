"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

import numpy as np

from newslake.llm.ragged import Ragged, concat_ranges
from newslake.llm.words import Words, mix64, rolling_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max


def build_shingle_sets(texts: Ragged, shingle_size: int) -> Ragged:
    """Return each text's distinct word shingles as sorted 64-bit hashes, after lowercasing ASCII letters.

    A text with fewer than ``shingle_size`` words yields a single shingle of all its words, or none if it has no words.
    """
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    words = Words.of(
        Ragged(texts.values | (is_upper.view(np.uint8) << 5), texts.offsets)
    )
    word_counts = words.counts
    padding = shingle_size - 1
    starts = words.offsets[:-1] + padding * np.arange(len(texts))
    padded_hashes = np.zeros(len(words.starts) + padding * len(texts), np.uint64)
    padded_hashes[concat_ranges(starts, word_counts)] = words.hashes()

    shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
    shingles = Ragged.of_lengths(
        rolling_hashes(padded_hashes, shingle_size)[
            concat_ranges(starts, shingle_counts)
        ],
        shingle_counts,
    )
    for row in shingles:
        row.sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets] = True
    return shingles.where(is_first_occurrence[:-1])


def compute_similarity_sketches(sets: Ragged, sketch_size: int) -> np.ndarray:
    """Compute a sketch per set. Two sketches match in a coordinate with probability equal to the Jaccard similarity.

    Each of the first ``sketch_size`` passes hashes every element into a bin, which keeps the minimum hash from the
    earliest pass that reached it. A set stops early once all its bins are filled, so a large set is hashed once
    rather than once per coordinate. One further pass per bin then sends all elements to that bin, guaranteeing that
    it is filled. The number of matching coordinates satisfies Chernoff bounds regardless of set size.
    """
    sketches = np.full((len(sets), sketch_size), _EMPTY_BIN)
    pass_bits = (2 * sketch_size).bit_length()

    def update_bins(
        row_indices: np.ndarray,
        bins: np.ndarray | int,
        hashes: np.ndarray,
        pass_index: int,
    ) -> None:
        values = np.uint64(pass_index << (64 - pass_bits)) | (hashes >> pass_bits)
        np.minimum.at(sketches.reshape(-1), row_indices * sketch_size + bins, values)

    elements, row_indices = sets.values, sets.owners
    has_empty_bins = sets.lengths > 0
    for pass_index in range(2 * sketch_size):
        if not len(elements):
            break
        hashes = mix64(elements, pass_index)
        bins = (
            ((hashes & 0xFFFFFFFF) * np.uint64(sketch_size) >> 32).view(np.int64)
            if pass_index < sketch_size
            else pass_index - sketch_size
        )
        update_bins(row_indices, bins, hashes, pass_index)
        has_empty_bins[has_empty_bins] = (
            sketches[has_empty_bins].max(axis=1) == _EMPTY_BIN
        )
        is_active = has_empty_bins[row_indices]
        elements, row_indices = elements[is_active], row_indices[is_active]
    return sketches


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute a signed 64-bit LSH key for each band of each sketch. Keys of different bands are independent."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(sketches), 1))
    for coordinates in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        keys = mix64(keys) + coordinates
    return keys.view(np.int64)

"""Vectorized tokenization and word hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np

from newslake.llm.ragged import Ragged, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values. Each seed selects an independent hash function."""
    mixed = values + np.uint64(int(_GOLDEN_GAMMA) * (seed + 1) % 2**64)
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values. The result is indexed by window start."""
    window_count = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:window_count].copy()
    for offset in range(1, window_size):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + window_count]
    return mix64(combined)


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Start and end positions of each word in ``data``. Text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, word_mask: np.ndarray | None = None) -> "Words":
        """Tokenize ``texts`` into runs of bytes where ``word_mask`` is true. Splits on whitespace by default."""
        word_mask = ~is_white_space(texts.values) if word_mask is None else word_mask
        continues = np.zeros(len(word_mask) + 1, bool)
        continues[1:-1] = word_mask[1:] & word_mask[:-1]
        continues[texts.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues[:-1])
        ends = np.flatnonzero(word_mask & ~continues[1:]) + 1
        return cls(texts.values, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        uint64_view = np.ndarray(
            len(self.data) + 1,
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - starts).view(np.uint64)
            return mix64(
                (uint64_view[starts] << 8 * (8 - np.minimum(remaining, 8)))
                + remaining * _GOLDEN_GAMMA
            )

        hashes = hash_blocks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        extra_blocks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        block_idx = concat_ranges(np.ones_like(long_words), extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(self.starts[word_idx] + 8 * block_idx, self.ends[word_idx]),
        )
        return hashes

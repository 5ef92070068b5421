"""Ragged arrays backed by a flat NumPy buffer, for vectorized processing of whole Arrow batches."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Copy in chunks to bound memory: Arrow has on the order of a hundred bytes of overhead per slice.
_SLICES_PER_CHUNK = 1 << 14


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> "Ragged":
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: str = "u1"
    ) -> "Ragged":
        """Build from a string or binary column, interpreting its bytes as ``dtype``. Nulls become empty rows."""
        if not len(column):
            return cls.of_lengths(np.empty(0, dtype), [])
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets_buffer, data_buffer = column.buffers()
        byte_offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ].view(dtype)
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from a numeric list column. Nulls become empty rows."""
        lengths = pc.list_value_length(column).fill_null(0)
        return cls.of_lengths(np.asarray(pc.list_flatten(column)), np.asarray(lengths))

    @classmethod
    def of_slices(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        """Copy slices of ``values`` into rows. The slices may overlap."""
        views = pa.LargeListViewArray.from_arrays(starts, lengths, pa.array(values))
        chunks = (
            views[i : i + _SLICES_PER_CHUNK].flatten()
            for i in range(0, len(views), _SLICES_PER_CHUNK)
        )
        return cls.of_lengths(np.concatenate([values[:0], *chunks]), lengths)

    @classmethod
    def stacked(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of several ragged arrays."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls.of_lengths(
            np.concatenate([array.values for array in arrays]), lengths
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at ``indices``, in that order."""
        return self.of_binary(self.to_binary().take(indices), self.values.dtype.str)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def cut(self, split_mask: np.ndarray) -> tuple["Ragged", np.ndarray]:
        """Split rows before each flagged value. Also return the bounds that ``joined`` needs to undo the split."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return Ragged(self.values, offsets), np.searchsorted(offsets, self.offsets)

    def joined(self, bounds: np.ndarray) -> "Ragged":
        """Merge the rows between each pair of consecutive bounds into a single row."""
        return Ragged(self.values, self.offsets[bounds])

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return the distinct rows and each original row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            self.of_binary(encoded.dictionary, self.values.dtype.str),
            encoded.indices.to_numpy(),
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> pa.Array:
        """Convert rows of UTF-8 bytes to an Arrow string array."""
        return self.to_binary().cast(pa.binary()).view(pa.string())

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds about ``max_bytes`` of ``column``. Individual values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, so an idle worker does not withhold it from the JVM."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

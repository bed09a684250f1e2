"""Ragged arrays: variable-length sequences stored in one flat NumPy array."""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


class Ragged:
    """Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The offsets start at 0."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        """Split ``values`` into consecutive sequences of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_lists(cls, lists: Sequence[Sequence], dtype: type) -> "Ragged":
        """Build a ragged array from Python sequences."""
        values = np.fromiter(chain.from_iterable(lists), dtype)
        return cls.from_lengths(
            values, np.fromiter(map(len, lists), np.int64, len(lists))
        )

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """Create a zero-copy view of the bytes of an Arrow string or binary array."""
        _, offsets, data = (array := array.cast(pa.large_binary())).buffers()
        if not len(array):
            return cls.from_lengths(np.empty(0, dtype), [])
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_list_array(cls, array: pa.Array) -> "Ragged":
        """Create a view of a numeric Arrow list array, treating null lists as empty."""
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls.from_lengths(array.flatten().to_numpy(zero_copy_only=False), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent sequence index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Compute per-sequence sums of an array aligned with ``self.values``."""
        totals = np.zeros(
            len(self), np.float64 if values.dtype.kind == "f" else np.int64
        )
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            values, self.offsets[:-1][is_nonempty], dtype=totals.dtype
        )
        return totals

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the sequences at ``indices``, in the given order."""
        return Ragged.from_binary(self.to_binary().take(indices), self.values.dtype)

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate the sequences in ``group_offsets[i]:group_offsets[i + 1]`` for each ``i``."""
        return Ragged(self.values, self.offsets[group_offsets])

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each sequence."""
        values = np.ascontiguousarray(self.values)
        offsets = self.offsets.astype(np.int64) * values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_list_array(self) -> pa.Array:
        """Convert to an Arrow list array with one list per sequence."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run over which all key arrays are constant."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two parallel arrays of 32-bit indices, in ascending order."""
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def index_in_run(*keys: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its run of equal keys."""
    return concat_ranges(0, np.diff(run_starts(*keys), append=len(keys[0])))

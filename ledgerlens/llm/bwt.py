"""Build the Burrows-Wheeler transform (BWT) and LCP array of a string collection column by column.

The strings are processed from their last column to their first. Each round inserts one more suffix
of every string into the sorted suffixes, which adds one symbol per string to the BWT (Bauer, Cox
and Rosone, 2013) and updates the longest common prefix (LCP) with both adjacent suffixes (Bauer,
Cox, Rosone and Sciortino, 2012). Both arrays are stored in files. A round scans them once and
writes new versions, keeping only one chunk and a few numbers per string in memory.

Every string has a unique end marker that sorts before all bytes, so no match crosses strings.
The end markers of longer strings sort first.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

from ledgerlens.llm.ragged import Ragged

CHUNK_SUFFIXES = 1 << 18

# A sort key packs a byte into the high bits and its position in the chunk into the low bits.
_POSITION_BITS = 24
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_LAST_KEYS = np.arange(256, dtype=np.uint32) << _POSITION_BITS | _POSITION_MASK


class Changes(NamedTuple):
    """Sparse array updates: new ``values`` at the ascending indices ``slots``."""

    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def sorted(cls, parts: list[tuple[np.ndarray, np.ndarray]]) -> "Changes":
        """Concatenate ``(slots, values)`` pairs and sort them by slot."""
        slots, values = map(np.concatenate, zip(*parts, strict=True))
        order = slots.argsort(kind="stable")
        return cls(slots[order], values[order])

    def within(self, start: int, end: int) -> "Changes":
        """Return the updates in ``[start, end)``, with slots relative to ``start``."""
        low, high = self.slots.searchsorted([start, end])
        return Changes(self.slots[low:high] - start, self.values[low:high])


class CollectionIndex(NamedTuple):
    """Index over a collection's sorted suffixes, with the empty suffix of each string first.

    ``bwt`` is the byte before each suffix, and ``lcp`` the length of its common prefix with the
    previous suffix. ``heads`` holds the slot of each full string, where ``bwt`` is undefined.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    heads: np.ndarray

    def longest_matches(self, strings: Ragged) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte position."""
        has_preceding_byte = np.ones(len(self.bwt), bool)
        has_preceding_byte[self.heads] = False
        # Sorting the BWT maps each suffix to the slot of the suffix that is one byte shorter.
        inverse_lf = self.bwt.argsort(kind="stable")
        inverse_lf = inverse_lf[has_preceding_byte[inverse_lf]]

        max_adjacent_lcp = np.maximum(
            self.lcp, np.append(self.lcp[1:], self.lcp.dtype.type(0))
        )
        match_lengths = np.zeros(len(strings.values), self.lcp.dtype)
        slots = self.heads
        positions = strings.offsets[:-1]
        while (is_active := slots >= len(strings)).any():
            slots = slots[is_active]
            positions = positions[is_active]
            match_lengths[positions] = max_adjacent_lcp[slots]
            slots = inverse_lf[slots - len(strings)]
            positions = positions + 1
        return match_lengths


def build_index(
    strings: Ragged, work_dir: str, chunk_size: int = CHUNK_SUFFIXES
) -> CollectionIndex:
    """Index one or more byte strings, using a temporary directory under the URI ``work_dir``."""
    lengths = strings.lengths
    lcp_type = np.min_scalar_type(-int(lengths.max()) - 2)
    byte_counts = np.zeros(256, np.int64)
    size = 0
    num_active = 0
    positions = np.arange(chunk_size, dtype=np.uint32)
    suffixes = []
    prefixes = []
    with _temp_index_files(work_dir, lcp_type) as files:
        for column in range(lengths.max(), -1, -1):
            # A string becomes active, with its empty suffix, when the column equals its length.
            new_strings = np.flatnonzero(lengths == column)
            markers = num_active + np.arange(len(new_strings))
            num_active += len(new_strings)
            inserted = Changes.sorted([(markers, new_strings), *suffixes])
            lcp_updates = Changes.sorted(
                [(markers, np.zeros(len(new_strings), lcp_type)), *prefixes]
            )

            symbols = np.zeros(num_active, np.uint8)
            if column:
                symbols = strings.values[strings.offsets[inserted.values] + column - 1]
            byte_counts += np.bincount(symbols, minlength=256)
            next_markers = np.count_nonzero(lengths >= column - 1)
            scanner = _RoundScanner(
                next_markers + np.cumsum(byte_counts) - byte_counts, positions, lcp_type
            )

            size += num_active
            bwt_inserts = Changes(inserted.slots, symbols)
            for start, bwt, lcp in files.advance(
                size, bwt_inserts, lcp_updates, chunk_size
            ):
                scanner.read(bwt, lcp, inserted.within(start, start + len(bwt)))
            suffixes, prefixes = scanner.suffixes, scanner.prefixes
        return CollectionIndex(
            *files.read_all(), inserted.slots[inserted.values.argsort()]
        )


class _RoundScanner:
    """Computes the next round's insertions and LCP updates in one streaming pass.

    Suffixes that begin with the same byte are ordered by that byte's occurrences in the BWT. The
    LCP of two adjacent ones is one more than the minimum LCP between their occurrences.
    """

    def __init__(
        self, first_slots: np.ndarray, positions: np.ndarray, lcp_type: np.dtype
    ):
        self.suffixes: list[tuple[np.ndarray, np.ndarray]] = []
        self.prefixes: list[tuple[np.ndarray, np.ndarray]] = []
        self._next_slots = first_slots
        self._places = positions
        # Minimum LCP since each byte's last occurrence; -1 before its first occurrence.
        self._least_since = np.full(256, -1, lcp_type)

    def read(self, bwt: np.ndarray, lcp: np.ndarray, inserted: Changes) -> None:
        """Process the next chunk. ``inserted`` maps its newly inserted slots to string indices."""
        keys = np.left_shift(bwt, _POSITION_BITS, dtype=np.uint32)
        keys |= self._places[: len(keys)]
        new_keys = keys[inserted.slots]
        keys.sort()
        ends = keys.searchsorted(_LAST_KEYS, "right")
        starts = np.concatenate([[0], ends[:-1]])
        present = np.flatnonzero(ends > starts)
        slot_offsets = self._next_slots - starts

        order = new_keys.argsort()
        ranks = keys.searchsorted(new_keys[order])
        self.suffixes.append(
            (
                ranks + slot_offsets[keys[ranks] >> _POSITION_BITS],
                inserted.values[order],
            )
        )

        # A new suffix's successor may be the first occurrence of its byte in a later chunk.
        affected = np.concatenate(
            [ranks, ranks[ranks + 1 < len(keys)] + 1, starts[present]]
        )
        symbols, positions = np.divmod(
            keys[affected].astype(np.int64), _POSITION_MASK + 1
        )
        is_first = affected == starts[symbols]
        lows = np.where(is_first, 0, (keys[affected - 1] & _POSITION_MASK) + 1)
        tail_starts = (keys[ends[present] - 1] & _POSITION_MASK) + 1
        highs = np.concatenate([positions + 1, np.full(len(tail_starts), len(lcp))])
        minima = _range_minima(lcp, np.concatenate([lows, tail_starts]), highs)
        min_lcp = minima[: len(affected)]
        min_lcp[is_first] = np.minimum(
            min_lcp[is_first], self._least_since[symbols[is_first]]
        )
        self.prefixes.append((affected + slot_offsets[symbols], min_lcp + 1))

        self._least_since = np.minimum(self._least_since, lcp.min())
        self._least_since[present] = minima[len(affected) :]
        self._next_slots = slot_offsets + ends


def _range_minima(
    values: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return each ``values[low:high].min()``, or the dtype's maximum for an empty trailing range."""
    padded = np.append(values, values.dtype.type(np.iinfo(values.dtype).max))
    # Descending order keeps reduceat from scanning the gaps between ranges.
    order = lows.argsort()[::-1]
    minima = np.empty(len(lows), values.dtype)
    minima[order] = np.minimum.reduceat(
        padded, np.column_stack([lows, highs])[order].ravel()
    )[::2]
    return minima


class _IndexFiles:
    """The current BWT and LCP files. Each round replaces them with extended versions."""

    def __init__(self, file_system: FileSystem, folder: str, lcp_type: np.dtype):
        self._file_system = file_system
        self._folder = folder
        self._lcp_type = lcp_type
        self._round = 0
        for path in self._paths():
            file_system.open_output_stream(path).close()

    def advance(
        self, size: int, bwt_inserts: Changes, lcp_updates: Changes, chunk_size: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Apply BWT inserts and LCP updates, yielding ``(start, bwt, lcp)`` for each new chunk."""
        read = self._file_system.open_input_stream
        write = self._file_system.open_output_stream
        old_paths = self._paths()
        self._round += 1
        new_paths = self._paths()
        with read(old_paths[0]) as old_bwt, read(old_paths[1]) as old_lcp:
            with write(new_paths[0]) as new_bwt, write(new_paths[1]) as new_lcp:
                for start in range(0, size, chunk_size):
                    end = min(start + chunk_size, size)
                    inserts, updates = bwt_inserts.within(
                        start, end
                    ), lcp_updates.within(start, end)
                    bwt = _read_with_gaps(
                        old_bwt, np.dtype(np.uint8), end - start, inserts.slots
                    )
                    lcp = _read_with_gaps(
                        old_lcp, self._lcp_type, end - start, inserts.slots
                    )
                    bwt[inserts.slots], lcp[updates.slots] = (
                        inserts.values,
                        updates.values,
                    )
                    new_bwt.write(bwt)
                    new_lcp.write(lcp)
                    yield start, bwt, lcp
        for path in old_paths:
            self._file_system.delete_file(path)

    def read_all(self) -> Iterator[np.ndarray]:
        """Yield the complete BWT and LCP arrays."""
        for path, dtype in zip(self._paths(), (np.uint8, self._lcp_type), strict=True):
            with self._file_system.open_input_stream(path) as file:
                yield np.frombuffer(file.read(), dtype)

    def _paths(self) -> list[str]:
        return [
            f"{self._folder}/{self._round}.{extension}" for extension in ("bwt", "lcp")
        ]


def _read_with_gaps(
    file: pa.NativeFile, dtype: np.dtype, size: int, gaps: np.ndarray
) -> np.ndarray:
    """Read the next values into an array of ``size``, inserting zeros at the indices ``gaps``."""
    values = np.frombuffer(file.read_buffer((size - len(gaps)) * dtype.itemsize), dtype)
    runs = Ragged(
        values, np.concatenate([[0], gaps - np.arange(len(gaps)), [len(values)]])
    )
    all_runs = pa.ListArray.from_arrays(
        [0, len(runs)], runs.to_binary().cast(pa.binary())
    )
    return np.frombuffer(
        pc.binary_join(all_runs, bytes(dtype.itemsize)).buffers()[2], dtype, size
    )


@contextmanager
def _temp_index_files(work_dir: str, lcp_type: np.dtype) -> Iterator[_IndexFiles]:
    """Yield index files in a directory that is unique to this attempt and deleted on exit."""
    file_system, root = FileSystem.from_uri(work_dir)
    temp_dir = f"{root}/bwt-{uuid.uuid4().hex}"
    file_system.create_dir(temp_dir)
    try:
        yield _IndexFiles(file_system, temp_dir, lcp_type)
    finally:
        file_system.delete_dir(temp_dir)

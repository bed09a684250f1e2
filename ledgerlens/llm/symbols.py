"""Represent texts as sequences of byte or word symbols for duplicate passage detection."""

import numpy as np
import pyarrow as pa

from ledgerlens.llm.ragged import Ragged, concat_ranges
from ledgerlens.llm.words import word_bounds

_DIGIT_BITS = 7
_FIRST_DIGIT = 1 << _DIGIT_BITS
_SPLITMIX_STEPS = (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)


class ByteSymbols:
    """Represents each byte as one symbol in ``strings``."""

    def __init__(self, texts: pa.Array):
        self.strings = Ragged.from_binary(texts)

    def locate(
        self, row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Convert symbol ranges to ``start`` and ``end`` byte offsets within each text."""
        return {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}

    @staticmethod
    def spell(strings: Ragged) -> tuple[Ragged, int]:
        """Return the strings as bytes, along with the number of bytes per symbol."""
        return strings, 1


class WordSymbols:
    """Represents each word, delimited by ASCII whitespace, as one symbol: its 64-bit hash."""

    def __init__(self, texts: pa.Array):
        data = Ragged.from_binary(texts)
        is_space = (data.values == 0x20) | (data.values >= 0x09) & (data.values <= 0x0D)
        self._starts, self._ends = word_bounds(data, ~is_space)
        self._origins = data.offsets
        hashes = _hash_words(data.values, self._starts, self._ends)
        self.strings = Ragged(hashes, self._starts.searchsorted(data.offsets))

    def locate(
        self, row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Convert word ranges to ``start`` and ``end`` byte offsets within each text."""
        first_word, last_word = self.strings.offsets[row_ids] + [starts, ends - 1]
        start, end = [self._starts[first_word], self._ends[last_word]] - self._origins[
            row_ids
        ]
        return {"start": start.astype(np.int32), "end": end.astype(np.int32)}

    @staticmethod
    def spell(strings: Ragged) -> tuple[Ragged, int]:
        """Dictionary-encode symbols as fixed-width byte codes; return the codes and their width.

        The first byte of each code has its high bit set, so a match that starts on a symbol
        boundary is aligned in both strings.
        """
        distinct, codes = np.unique(strings.values, return_inverse=True)
        symbol_size = -(-len(distinct).bit_length() // _DIGIT_BITS)
        digits = (codes[:, None] >> _DIGIT_BITS * np.arange(symbol_size)) % _FIRST_DIGIT
        digits[:, 0] += _FIRST_DIGIT
        return (
            Ragged(digits.astype(np.uint8).ravel(), strings.offsets * symbol_size),
            symbol_size,
        )


Symbols = ByteSymbols | WordSymbols


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each 8-byte chunk with its distance from the end of the word, then sum per word."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    chunk_counts = (ends - starts + 7) // 8
    chunk_offsets = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_offsets).view(np.uint64)
    chunks = uint64_view[chunk_offsets] << 64 - 8 * np.minimum(remaining_bytes, 8)
    prefix_sums = np.cumsum(
        _splitmix_finalize(_splitmix_finalize(chunks) + remaining_bytes)
    )
    return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))


def _splitmix_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection with full avalanche, in place."""
    for shift, factor in _SPLITMIX_STEPS:
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values

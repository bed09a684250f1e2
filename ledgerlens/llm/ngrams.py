"""Extract hashed byte n-gram features from the words of a text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.llm.batches import iter_slices
from ledgerlens.llm.characters import LETTER, CharacterClasses
from ledgerlens.llm.ragged import Ragged

NGRAM_ORDERS = (2, 3, 4)
FEATURE_BITS = 13
NUM_FEATURES = 1 << FEATURE_BITS
# Profiles are dense, so limit the rows per batch to bound memory use.
PROFILE_ROWS = 128

_PADDING = max(NGRAM_ORDERS) - 1
_HASH_FACTOR = 0x9E3779B1

SparseRow = tuple[np.ndarray, np.ndarray]


class NgramProfiler:
    """Builds profiles: the square roots of each full text's hashed n-gram relative frequencies.

    A profile has unit L2 norm, or is all zeros if the text has no letters. Text is lowercased, and
    any run of characters between two words is collapsed to a single space.
    """

    def __init__(self):
        self._classes = CharacterClasses()

    def dense(self, texts: pa.Array) -> np.ndarray:
        """Return a dense matrix with one profile row per text."""
        normalized = self._spaced_words(texts)
        windows = np.ndarray(
            len(normalized.values) - _PADDING, "<u4", normalized.values, strides=1
        ).copy()
        # Windows starting in a text's padding overlap the next text, so count them in a dummy row.
        row_indices = normalized.owners
        for shift in range(1, _PADDING + 1):
            row_indices[normalized.offsets[1:] - shift] = len(normalized)
        row_offsets = row_indices[: len(windows)] << FEATURE_BITS

        counts = np.zeros((len(normalized) + 1, NUM_FEATURES), np.float32)
        for order in NGRAM_ORDERS:
            ngrams = windows & np.uint32(256**order - 1)
            buckets = ngrams * np.uint32(_HASH_FACTOR) >> np.uint32(32 - FEATURE_BITS)
            np.add.at(counts.reshape(-1), row_offsets + buckets, np.float32(1))
        counts = counts[:-1]
        counts[normalized.lengths == 1 + _PADDING] = 0
        counts /= len(NGRAM_ORDERS) * (normalized.lengths[:, None] - _PADDING).astype(
            np.float32
        )
        return np.sqrt(counts, out=counts)

    def sparse(self, texts: pa.Array) -> list[SparseRow]:
        """Return the indices and values of each profile's non-zero features."""
        return [
            (np.flatnonzero(profile).astype(np.int16), profile[profile > 0])
            for batch in iter_slices(texts, PROFILE_ROWS)
            for profile in self.dense(batch)
        ]

    def _spaced_words(self, texts: pa.Array) -> Ragged:
        lowercased = pc.utf8_lower(texts.cast(pa.string()))
        padded = Ragged.from_binary(
            pc.binary_join_element_wise(" ", lowercased, " " * _PADDING, "")
        )
        is_letter = self._classes.of_bytes(padded.values) == LETTER
        keep_mask = is_letter | np.roll(is_letter, 1)
        for shift in range(_PADDING + 1):
            keep_mask[padded.offsets[:-1] - shift] = True
        letters_and_spaces = np.where(is_letter, padded.values, np.uint8(ord(" ")))
        return Ragged.from_lengths(
            letters_and_spaces[keep_mask], padded.sums(keep_mask)
        )

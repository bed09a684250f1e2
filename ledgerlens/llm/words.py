"""Vectorized word tokenization for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerlens.llm.ragged import Ragged


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``distinct`` values, per-text ``ids`` and byte ``starts``."""

    distinct: pa.Array
    ids: Ragged
    starts: np.ndarray

    @classmethod
    def find(cls, texts: Ragged, in_word: np.ndarray) -> "Words":
        """Extract words as the maximal runs of bytes within a text where ``in_word`` is true."""
        starts, ends = word_bounds(texts, in_word)
        words_and_gaps = Ragged(
            texts.values, np.append(0, np.column_stack([starts, ends]))
        )
        encoded = (
            words_and_gaps.to_binary()
            .take(2 * np.arange(len(starts)) + 1)
            .dictionary_encode()
        )
        ids = Ragged(encoded.indices.to_numpy(), starts.searchsorted(texts.offsets))
        return cls(encoded.dictionary.cast(pa.large_string()), ids, starts)


def word_bounds(texts: Ragged, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end byte offsets in the concatenated texts."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def split_after(texts: Ragged, is_end: np.ndarray) -> tuple[Ragged, Ragged]:
    """Split texts after each ``is_end`` byte. Return the spans and each text's span indices."""
    is_boundary = np.append(True, is_end)
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    spans_by_text = Ragged(
        np.arange(len(offsets) - 1), offsets.searchsorted(texts.offsets)
    )
    return Ragged(texts.values, offsets), spans_by_text

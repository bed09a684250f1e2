"""Pre-tokenize texts into the pieces that byte-level BPE encodes independently."""

import re
from collections.abc import Callable, Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.llm.characters import SPACE, CharacterClasses
from ledgerlens.llm.ragged import Ragged

# The byte-level BPE pre-tokenization regex. PreTokenizer implements it with vectorized operations.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

MAX_CACHE_BYTES = 24 << 20


class PreTokenizer:
    """Splits texts according to ``SPLIT_PATTERN``, keeping each special token as its own piece."""

    def __init__(self, special_tokens: Collection[bytes] = ()):
        self._classes = CharacterClasses()
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, Ragged]:
        """Return the distinct pieces, and each text as a sequence of indices into them."""
        texts = Ragged.from_binary(texts)
        special_spans = self._find_specials(texts)
        is_hard_boundary = np.zeros(len(texts.values) + 1, bool)
        is_hard_boundary[texts.offsets] = True
        for start, end in special_spans:
            is_hard_boundary[[start, end]] = True
        is_piece_start = self._cuts(texts.values, is_hard_boundary)
        for start, end in special_spans:
            is_piece_start[start + 1 : end] = False
        piece_offsets = np.flatnonzero(is_piece_start)
        dict_encoded = (
            Ragged(texts.values, piece_offsets).to_binary().dictionary_encode()
        )
        piece_indices = Ragged(
            dict_encoded.indices.to_numpy(), piece_offsets.searchsorted(texts.offsets)
        )
        return dict_encoded.dictionary, piece_indices

    def _find_specials(self, texts: Ragged) -> list[tuple[int, int]]:
        data = memoryview(texts.values)
        if not (self._specials and self._specials.search(data)):
            return []
        return [
            match.span()
            for start, end in pairwise(texts.offsets.tolist())
            for match in self._specials.finditer(data, start, end)
        ]

    def _cuts(self, data: np.ndarray, is_hard_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of piece start offsets. No piece or lookahead crosses a hard boundary."""
        classes = self._classes.of_bytes(data)
        is_piece_start = is_hard_boundary.copy()
        is_class_change = (classes[1:] != classes[:-1]) & ~is_hard_boundary[1:-1]
        is_piece_start[1:-1] |= is_class_change & (data[:-1] != ord(" "))

        # Split off the last whitespace character before a word. A plain space prefixes the word.
        is_last_space = is_class_change & (classes[:-1] == SPACE)
        is_ascii = data[:-1] < 0x80
        is_piece_start[: len(is_last_space)] |= is_last_space & is_ascii
        multibyte_ends = np.flatnonzero(is_last_space & ~is_ascii)
        is_piece_start[
            multibyte_ends - np.where(data[multibyte_ends - 1] >= 0xC0, 1, 2)
        ] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_piece_start[:-1])
        for contraction in CONTRACTIONS:
            match_starts = apostrophes
            for shift, byte in enumerate(contraction[1:], 1):
                match_starts = match_starts[~is_hard_boundary[match_starts + shift]]
                match_starts = match_starts[data[match_starts + shift] == byte]
            is_piece_start[match_starts + 1] = False
            is_piece_start[match_starts + len(contraction)] = True
        return is_piece_start


class PieceCache:
    """Encodes texts using cached token ids per piece, calling ``encode_pieces`` for cache misses.

    The cache is cleared whenever it exceeds ``max_bytes``.
    """

    def __init__(
        self,
        splitter: PreTokenizer,
        encode_pieces: Callable[[pa.Array], Ragged],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._splitter = splitter
        self._encode_pieces = encode_pieces
        self._max_bytes = max_bytes
        self._pieces = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the 32-bit token ids of each text."""
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._pieces = self._ids = pa.array([], pa.large_binary())
        pieces, piece_indices = self._splitter.split(texts)
        cache_slots = np.full(len(pieces), -1)
        hit_indices = pc.index_in(self._pieces, value_set=pieces)
        cache_slots[hit_indices.drop_null().to_numpy()] = np.flatnonzero(
            hit_indices.is_valid()
        )

        miss_indices = np.flatnonzero(cache_slots < 0)
        cache_slots[miss_indices] = len(self._pieces) + np.arange(len(miss_indices))
        uncached_pieces = pieces.take(miss_indices)
        self._pieces = pa.concat_arrays([self._pieces, uncached_pieces])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_pieces(uncached_pieces).to_binary()]
        )
        piece_token_ids = Ragged.from_binary(self._ids.take(cache_slots), np.int32)
        return piece_token_ids.take(piece_indices.values).joined(piece_indices.offsets)

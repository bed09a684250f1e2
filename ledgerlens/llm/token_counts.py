"""Count byte-level BPE tokens per document using vectorized merges over pre-tokens."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlens.llm.batches import Fields, Worker, add_worker_columns, text_or_empty
from ledgerlens.llm.pretokens import PreTokenizer
from ledgerlens.llm.ragged import Ragged, index_in_run
from ledgerlens.llm.vocabulary import NUM_BYTE_SYMBOLS, Merges, read_tokenizer_json

NO_MERGE = np.iinfo(np.int32).max

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, matching the ``tokenizers`` library's counts.

    No BOS or EOS token is added. A special token appearing in the text counts as one token. Null
    text is treated as empty. Rows are processed independently, so duplicates get the same counts.
    Long texts are never truncated, empty input produces empty output, and existing columns with
    the output names are overwritten.
    """
    schema = "n_bytes long, n_tokens long"
    return add_worker_columns(
        docs, text_or_empty(text), schema, make_token_counter(tokenizer_path)
    )


def make_token_counter(tokenizer_path: str) -> Worker:
    """Build the worker function that :func:`count_tokens` runs on executors."""
    merges = read_tokenizer_json(tokenizer_path)
    merger = ArrayMerger(merges)
    special_tokens = merges.specials

    def count_slice_tokens(slices: Iterator[pa.Array]) -> Iterator[Fields]:
        pre_tokenizer = PreTokenizer(special_tokens)
        for texts in slices:
            pieces, piece_ids = pre_tokenizer.split(texts)
            tokens_per_piece = merger.surviving_symbols(Ragged.from_binary(pieces))
            tokens_per_piece[
                np.flatnonzero(pc.is_in(pieces, pa.array(special_tokens, pieces.type)))
            ] = 1
            token_counts = piece_ids.sums(tokens_per_piece[piece_ids.values])
            yield {"n_bytes": pc.binary_length(texts), "n_tokens": token_counts}

    return count_slice_tokens


class ArrayMerger:
    """Applies vectorized BPE merges to a ragged array of sequences."""

    def __init__(self, merges: Merges):
        # Open-addressing hash table that maps each symbol pair to its merged symbol.
        self._bits = max(4 * len(merges.pairs), 1).bit_length()
        self._keys = np.append(_pair_keys(*merges.pairs.T), np.uint64(2**64 - 1))
        self._slots = np.full(1 << self._bits, -1, np.int32)
        for rank, slot in enumerate(self._home(self._keys[:-1]).tolist()):
            while self._slots[slot] >= 0:
                slot -= 1
            self._slots[slot] = rank

        self._joinable = np.zeros((NUM_BYTE_SYMBOLS, NUM_BYTE_SYMBOLS), bool)
        for left, right in merges.pairs.tolist():
            self._joinable[merges.tokens[left][-1], merges.tokens[right][0]] = True

    def surviving_symbols(self, pieces: Ragged) -> np.ndarray:
        """Return the number of tokens in each byte sequence after merging.

        Sequences are first split between bytes that no merge can join. This does not affect the
        result, but reduces the iterations needed for long text without spaces.
        """
        data = pieces.values
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[pieces.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        counts = self._merge(data.astype(np.int32), np.diff(bounds))
        return Ragged(counts, bounds.searchsorted(pieces.offsets)).sums(counts)

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply all merges and return the final length of each sequence.

        Each iteration merges every occurrence of each sequence's lowest-ranked pair. ``merged[i]``
        is the result of merging symbols ``i`` and ``i + 1``, and also serves as the pair's rank.
        """
        counts = lengths.copy()
        active = np.arange(len(lengths))
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(lengths) - 1] = True
        merged = np.full(len(symbols), NO_MERGE, np.int32)
        is_stale = np.ones(len(symbols), bool)
        while len(active):
            idx = np.flatnonzero(is_stale & ~is_last)
            merged[idx] = self._lookup(symbols[idx], symbols[idx + 1])
            starts = np.cumsum(lengths) - lengths
            min_ranks = np.minimum.reduceat(merged, starts)
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != NO_MERGE

            # Pairs overlap in runs such as "aaaa", so merge every other one, from the left.
            idx = np.flatnonzero(keep_mask & (merged == target_ranks))
            idx = idx[index_in_run(idx - np.arange(len(idx))) % 2 == 0]
            symbols[idx], is_last[idx] = merged[idx], is_last[idx + 1]
            merged[idx], keep_mask[idx + 1] = NO_MERGE, False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[idx] = is_stale[idx - 1] = True

            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            merged = merged[keep_idx]
            is_last = is_last[keep_idx]
            is_stale = is_stale[keep_idx]
            active = active[min_ranks != NO_MERGE]
            counts[active] = lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
        return counts

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        slots = self._home(keys)
        ranks = self._slots[slots]
        collisions = np.flatnonzero((ranks >= 0) & (self._keys[ranks] != keys))
        while len(collisions):
            slots[collisions] -= 1
            ranks[collisions] = probed = self._slots[slots[collisions]]
            collisions = collisions[
                (probed >= 0) & (self._keys[probed] != keys[collisions])
            ]
        return np.where(ranks >= 0, ranks + NUM_BYTE_SYMBOLS, NO_MERGE)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _HASH_FACTOR) >> np.uint64(64 - self._bits)).view(np.int64)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32 | right).view(np.uint64)

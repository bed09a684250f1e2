"""Byte-level BPE as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the
encoding of its own bytes (Berglund, Martens and van der Merwe, 2024). A nondeterministic transducer
can therefore walk the vocabulary trie, guess where a token ends and check it against the previous
token. A *thread* is one such hypothesis: its completed tokens and its position in the trie.

A state of the deterministic transducer is the set of threads that are still viable. A transition
emits their common token prefix and buffers the rest. The buffer size is bounded by the vocabulary,
not by the input (Berglund and van der Merwe, 2023). There are too many states to precompute, so
each transition is computed on first use and cached.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

from ledgerlens.llm.ragged import Ragged
from ledgerlens.llm.vocabulary import NUM_BYTE_SYMBOLS, Merges

MAX_TRANSITIONS = 250_000

_NO_MERGE = np.iinfo(np.int32).max

Tokens = tuple[int, ...]
Thread = tuple[Tokens, bytes]


class Successors:
    """Index of the valid successors of each token. Tokens are symbols, so they compare by rank.

    The trie is implicit: with the tokens sorted by their bytes, a prefix is a range of positions.
    """

    def __init__(self, merges: Merges):
        self.symbols = sorted(range(len(merges.tokens)), key=merges.tokens.__getitem__)
        self._sorted = [merges.tokens[symbol] for symbol in self.symbols]
        self._right = merges.pairs[:, 1].tolist()
        self._merges_after = defaultdict(list)
        for merged, (left, right) in enumerate(merges.pairs.tolist(), NUM_BYTE_SYMBOLS):
            self._merges_after[left << 8 | merges.tokens[right][0]].append(
                (merged, right)
            )
        self._begun_by, self._begun_until = _left_edges(
            merges.pairs[:, 0], np.array(self.symbols)
        )
        self._nodes: dict[bytes, tuple[bytes, int, int, int | None]] = {}
        self._allowed: dict[int, bytes] = {}

    def forget(self) -> None:
        """Clear the lookup caches."""
        self._nodes.clear()
        self._allowed.clear()

    def node(self, prefix: bytes) -> tuple[bytes, int, int, int | None]:
        """Return the prefix, its range among tokens sharing its first byte, and any exact match."""
        node = self._nodes.get(prefix)
        if node is None:
            base, (low, high) = bisect_left(self._sorted, prefix[:1]), self._range(
                prefix
            )
            token = (
                self.symbols[low]
                if low < high and self._sorted[low] == prefix
                else None
            )
            node = self._nodes[prefix] = (prefix, low - base, high - base, token)
        return node

    def allowed(self, token: int, byte: int) -> bytes:
        """Return a mask over tokens starting with ``byte``: 1 if it may follow ``token``, else 0.

        A successor is invalid if a merge applies across the token boundary at a rank where neither
        boundary symbol has been consumed by another merge. Rank ties go to the leftmost merge.
        """
        allowed = self._allowed.get(token << 8 | byte)
        if allowed is None:
            start, end = self._range(bytes([byte]))
            mask = np.ones(end - start, bool)
            edge, rank_limit = token, _NO_MERGE
            while edge is not None:
                for merged, right in self._merges_after.get(edge << 8 | byte, ()):
                    if merged < rank_limit:
                        invalid = self._begun_by[right][
                            self._begun_until[right] >= merged
                        ]
                        mask[invalid - start] = False
                edge, rank_limit = (
                    self._right[edge - NUM_BYTE_SYMBOLS]
                    if edge >= NUM_BYTE_SYMBOLS
                    else None
                ), edge
            allowed = self._allowed[token << 8 | byte] = mask.tobytes()
        return allowed

    def _range(self, prefix: bytes) -> tuple[int, int]:
        low = bisect_left(self._sorted, prefix)
        high = bisect_left(
            self._sorted, True, low, key=lambda token: not token.startswith(prefix)
        )
        return low, high


def _left_edges(left_symbols: np.ndarray, symbols: np.ndarray) -> tuple[Ragged, Ragged]:
    """Index tokens by the symbols on the left edge of their merge trees.

    For each symbol, returns the positions of those tokens and the merge that consumes it in each.
    """
    edges = [symbols]
    positions = [np.arange(len(symbols))]
    rank_limits = [np.full(len(symbols), _NO_MERGE)]
    while (is_merged := edges[-1] >= NUM_BYTE_SYMBOLS).any():
        rank_limits.append(edges[-1][is_merged])
        positions.append(positions[-1][is_merged])
        edges.append(left_symbols[rank_limits[-1] - NUM_BYTE_SYMBOLS])
    edges = np.concatenate(edges)
    order, sizes = edges.argsort(), np.bincount(edges)
    return (
        Ragged.from_lengths(np.concatenate(positions)[order], sizes),
        Ragged.from_lengths(np.concatenate(rank_limits)[order], sizes),
    )


class Transducer:
    """Encodes the bytes of a pre-token as token ids, with one table lookup per byte.

    The state cache is cleared and rebuilt once it reaches ``max_transitions`` transitions.
    """

    def __init__(self, merges: Merges, max_transitions: int = MAX_TRANSITIONS):
        self._successors = Successors(merges)
        self._ids = merges.ids
        self._max_transitions = max_transitions
        # State ids are multiples of 256, so state + byte is a unique transition key.
        self._transitions: dict[int, tuple[int, Tokens]] = {}
        self._states: dict[tuple[Thread, ...], int] = {}
        self._threads: list[tuple[Thread, ...]] = []
        self._endings: list[Tokens] = []
        self._state((), ())

    def encode(self, pre_tokens: Iterable[bytes]) -> Ragged:
        """Return the token ids of each pre-token."""
        symbols, offsets = [], [0]
        for pre_token in pre_tokens:
            state = self._run(0, pre_token, symbols)
            symbols += self._endings[state >> 8]
            offsets.append(len(symbols))
        return Ragged(self._ids[symbols], np.array(offsets))

    def stream(self, chunks: Iterable[bytes]) -> Iterator[list[int]]:
        """Encode one chunked pre-token, yielding the ids each chunk finalizes and then the rest."""
        state = 0
        for chunk in chunks:
            state = self._run(state, chunk, symbols := [])
            # Other calls may rebuild the tables while this generator is suspended.
            saved_state = self._threads[state >> 8], self._endings[state >> 8]
            yield self._ids[symbols].tolist()
            state = self._state(*saved_state)
        yield self._ids[list(self._endings[state >> 8])].tolist()

    def _run(self, state: int, data: bytes, output: list[int]) -> int:
        get_transition = self._transitions.get
        for byte in data:
            state, emitted = get_transition(state + byte) or self._determinise(
                state, byte
            )
            output += emitted
        return state

    def _determinise(self, state: int, byte: int) -> tuple[int, Tokens]:
        threads, final_tokens = self._threads[state >> 8], self._endings[state >> 8]
        if len(self._transitions) >= self._max_transitions:
            for table in (
                self._transitions,
                self._states,
                self._threads,
                self._endings,
            ):
                table.clear()
            self._successors.forget()
            self._state((), ())
            state = self._state(threads, final_tokens)

        threads, final_tokens = self._advance(
            (*threads, (final_tokens, b"")), bytes([byte])
        )
        emitted = _common_prefix(min(threads)[0], max(threads)[0])
        if emitted:
            threads = [(tokens[len(emitted) :], prefix) for tokens, prefix in threads]
        transition = self._state(tuple(threads), final_tokens[len(emitted) :]), emitted
        self._transitions[state + byte] = transition
        return transition

    def _advance(
        self, threads: Iterable[Thread], byte: bytes
    ) -> tuple[list[Thread], Tokens]:
        """Consume a byte and return the viable threads and the tokens of the only accepting one."""
        viable_threads, final_tokens = [], ()
        for tokens, prefix in threads:
            prefix, low, high, token = self._successors.node(prefix + byte)
            if low == high:
                continue
            first_allowed = low
            if tokens:
                first_allowed = self._successors.allowed(tokens[-1], prefix[0]).find(
                    1, low, high
                )
            if first_allowed >= 0:
                viable_threads.append((tokens, prefix))
            if first_allowed == low and token is not None:
                final_tokens = (*tokens, token)
        return viable_threads, final_tokens

    def _state(self, threads: tuple[Thread, ...], final_tokens: Tokens) -> int:
        state = self._states.setdefault(threads, len(self._threads) << 8)
        if state >> 8 == len(self._threads):
            self._threads.append(threads)
            self._endings.append(final_tokens)
        return state


def _common_prefix(first: Tokens, last: Tokens) -> Tokens:
    for index, token in enumerate(first):
        if token != last[index]:
            return first[:index]
    return first

"""An incremental UTF-8 state machine for byte streams split at arbitrary chunk boundaries."""

import numpy as np

REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

READY, NEED_1, NEED_2, NEED_3, AFTER_E0, AFTER_ED, AFTER_F0, AFTER_F4, BROKEN = range(9)

# Well-formed UTF-8 byte ranges from the Unicode standard: (low, high inclusive, next state).
_LEAD_BYTE_RANGES = (
    (0x00, 0x7F, READY),
    (0xC2, 0xDF, NEED_1),
    (0xE0, 0xE0, AFTER_E0),
    (0xE1, 0xEC, NEED_2),
    (0xED, 0xED, AFTER_ED),
    (0xEE, 0xEF, NEED_2),
    (0xF0, 0xF0, AFTER_F0),
    (0xF1, 0xF3, NEED_3),
    (0xF4, 0xF4, AFTER_F4),
)
_CONTINUATION_BYTE_RANGES = {
    NEED_1: (0x80, 0xBF, READY),
    NEED_2: (0x80, 0xBF, NEED_1),
    NEED_3: (0x80, 0xBF, NEED_2),
    AFTER_E0: (0xA0, 0xBF, NEED_1),
    AFTER_ED: (0x80, 0x9F, NEED_1),
    AFTER_F0: (0x90, 0xBF, NEED_2),
    AFTER_F4: (0x80, 0x8F, NEED_2),
}


def _build_transition_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the next-state and start-of-character lookup tables, indexed by state and byte."""
    next_state = np.full((BROKEN + 1, 256), BROKEN, np.uint8)
    is_char_start = np.ones(next_state.shape, bool)
    for low, high, target in _LEAD_BYTE_RANGES:
        next_state[:, low : high + 1] = target
    for state, (low, high, target) in _CONTINUATION_BYTE_RANGES.items():
        next_state[state, low : high + 1] = target
        is_char_start[state, low : high + 1] = False
    return next_state, is_char_start


_NEXT, _BEGINS = _build_transition_tables()


class Utf8Stream:
    """Emits complete characters and buffers an incomplete trailing one until the next chunk.

    Each maximal ill-formed sequence becomes U+FFFD, so the output is always valid UTF-8.
    """

    def __init__(self):
        self._held = b""

    def feed(self, chunk: bytes) -> bytes:
        """Consume a chunk and return the characters it completes."""
        data, self._held = self._held + chunk, b""
        codes = np.frombuffer(data, np.uint8)
        # An ASCII byte leads to READY from every state, so only non-ASCII bytes are processed.
        positions = np.flatnonzero(codes >= 0x80)
        if not len(positions):
            return data
        codes = codes[positions]
        is_adjacent = np.diff(positions) == 1

        # A state depends on at most three preceding bytes, so all states converge in three passes.
        prev_states = np.full(len(positions), READY, np.uint8)
        for _ in range(3):
            prev_states[1:] = np.where(
                is_adjacent, _NEXT[prev_states, codes][:-1], READY
            )
        first_idx = np.flatnonzero(_BEGINS[prev_states, codes])
        last_idx = np.append(first_idx[1:], len(positions)) - 1
        final_states = _NEXT[prev_states[last_idx], codes[last_idx]]

        output, cursor = [], 0
        for index in np.flatnonzero(final_states != READY).tolist():
            start = positions[first_idx[index]]
            end = positions[last_idx[index]] + 1
            output.append(data[cursor:start])
            if end == len(data) and final_states[index] != BROKEN:
                self._held = data[start:]
            else:
                output.append(REPLACEMENT)
            cursor = end
        return b"".join([*output, data[cursor:]])

    def finish(self) -> bytes:
        """End the stream. An incomplete trailing character becomes U+FFFD."""
        pending, self._held = self._held, b""
        return REPLACEMENT if pending else b""

"""Byte-aligned variable-length integers, with lengths stored separately in control bytes.

Each value takes one to four little-endian data bytes. A control byte holds the lengths of four
values, two bits each, least significant first (Stream VByte: Lemire, Kurz and Rupp, 2018).
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# For each control byte, a mask of which of its four values' 16 bytes are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode uint32 values as control and data bytes, zero-padding to a multiple of four values."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(length_codes[lane::4] << shift for lane, shift in enumerate(_SHIFTS))
    byte_mask = _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    return control.tobytes(), padded.view(np.uint8).compress(byte_mask).tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the first ``count`` values, placing data bytes with one lookup per control byte."""
    byte_mask = _STORED_BYTE_MASKS.take(
        np.frombuffer(control, np.uint8), axis=0
    ).ravel()
    padded = np.zeros(len(byte_mask), np.uint8)
    padded[np.flatnonzero(byte_mask)] = np.frombuffer(data, np.uint8)
    return padded.view("<u4")[:count]

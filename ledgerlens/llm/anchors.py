"""Split byte strings into overlapping pieces so that identical windows share an anchor.

A *window* is any substring of ``width`` bytes. It contains ``stride`` shorter substrings (n-grams),
and its *anchor* is their minimum hash, which depends only on the window's content (a minimizer;
Roberts et al., 2004). Adjacent windows usually share an anchor and are grouped into a *piece*.

Sequences of wider symbols, such as word hashes, are split the same way, with lengths in symbols.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from ledgerlens.llm.ragged import Ragged, concat_ranges

_DIGEST_BYTES = 16
_PIECE_BATCH_SIZE = 128
_WINDOW_BATCH_SIZE = 1 << 15
_MIX_FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


class Pieces(NamedTuple):
    """Piece ``i`` spans ``windows[i]`` windows from byte ``start[i]`` of string ``owner[i]``.

    A piece is ``periodic`` if its anchor recurs within it, which is always the case when it
    contains two identical windows.
    """

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def split_into_pieces(
    strings: Ragged, width: int, stride: int, aperiodic: bool = False
) -> Pieces:
    """Assign each window of the strings to exactly one piece of at most ``stride`` windows.

    With ``aperiodic``, a new piece starts wherever an anchor recurs, so all can be compressed.
    """
    anchors, recurs = _find_anchors(strings.values, width, stride)
    limits = np.maximum(strings.offsets[1:] - width + 1, strings.offsets[:-1])
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[strings.offsets] = is_boundary[limits] = True
    if aperiodic:
        is_boundary[:-1] |= recurs
    bounds = np.flatnonzero(is_boundary)
    string_ids = strings.offsets.searchsorted(bounds[:-1], "right") - 1

    piece_counts = np.where(
        bounds[:-1] < limits[string_ids], -(-np.diff(bounds) // stride), 0
    )
    starts = np.repeat(bounds[:-1], piece_counts) + stride * concat_ranges(
        0, piece_counts
    )
    ends = np.minimum(starts + stride, np.repeat(bounds[1:], piece_counts))
    string_ids = np.repeat(string_ids, piece_counts)
    repeats = np.flatnonzero(recurs & ~is_boundary[:-1])
    periodic = repeats.searchsorted(ends) > repeats.searchsorted(starts + 1)
    relative_starts = starts - strings.offsets[string_ids]
    return Pieces(string_ids, relative_starts, ends - starts, anchors[starts], periodic)


def compress_anchor_runs(
    pieces: Ragged, mask: np.ndarray, width: int, stride: int
) -> Ragged:
    """Replace the anchor n-gram of each piece selected by ``mask`` with its 128-bit digest.

    In a non-periodic piece, the last anchor n-gram of the first window is also the last one of
    every other window. Compressing all pieces that share an anchor therefore shortens their
    windows by the same amount and preserves exactly which windows are equal.
    """
    texts = pieces.to_binary().to_pylist()
    ngram_size = width - stride + 1
    itemsize = pieces.values.itemsize
    indices = np.flatnonzero(mask & (ngram_size * itemsize > _DIGEST_BYTES))
    for batch in np.array_split(indices, len(indices) // _PIECE_BATCH_SIZE + 1):
        first_windows = pieces.values[pieces.offsets[batch] + np.arange(width)[:, None]]
        starts = (
            stride - 1 - _rolling_hashes(first_windows, ngram_size)[::-1].argmin(axis=0)
        )
        for index, start in zip(
            batch.tolist(), (starts * itemsize).tolist(), strict=True
        ):
            text = texts[index]
            end = start + ngram_size * itemsize
            texts[index] = (
                text[:start] + xxhash.xxh3_128_digest(text[start:end]) + text[end:]
            )
    return Ragged.from_binary(pa.array(texts, pa.large_binary()), pieces.values.dtype)


def _rolling_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    # Pack n-grams that fit in 64 bits directly into integers, which is far cheaper than hashing.
    span = 1
    while data.itemsize < 8 and 2 * span <= ngram_size:
        widened = data.astype(f"u{2 * data.itemsize}")
        data = widened[:-span] << 8 * data.itemsize | widened[span:]
        span = 2 * span
    return _rolling_reduce(data + np.uint64(1), ngram_size, _mix_hashes, span)


def _find_anchors(
    data: np.ndarray, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window anchor at each offset, and whether it equals the last n-gram's hash."""
    anchors = np.zeros(len(data), np.uint64)
    recurs = np.zeros(len(data), bool)
    for start in range(0, len(data) - width + 1, _WINDOW_BATCH_SIZE):
        chunk = data[start : start + _WINDOW_BATCH_SIZE + width - 1]
        hashes = _rolling_hashes(chunk, width - stride + 1)
        min_hashes = _rolling_reduce(hashes, stride, np.minimum)
        anchors[start : start + len(min_hashes)] = min_hashes
        recurs[start : start + len(min_hashes)] = min_hashes == hashes[stride - 1 :]
    return anchors.view(np.int64), recurs


def _rolling_reduce(
    values: np.ndarray, length: int, combine: Callable, span: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by doubling the ``span`` of each element."""
    while span < length:
        step = min(span, length - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _MIX_FACTORS[0]
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= _MIX_FACTORS[1]
    return mixed

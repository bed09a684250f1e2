"""Find pairs of 64-bit fingerprints within a Hamming radius, with 64 comparisons per operation.

Fingerprints are bit-sliced in blocks of 64: word ``b`` of a block holds bit ``b`` of each
fingerprint, one per *lane*. Distance counters use the same layout, with one word per counter bit.
"""

from collections.abc import Iterator

import numpy as np

from ledgerlens.llm.ragged import concat_ranges, run_starts

LANES = 64

_ALL_LANES_MASK = np.uint64(2**64 - 1)
_PLANES_PER_CHECK = 8
_BLOCK_BATCH_SIZE = 1 << 14


def to_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into 64 bits along a new last axis, least significant bit first."""
    return np.unpackbits(
        words.view(np.uint8).reshape(*words.shape, 8), axis=-1, bitorder="little"
    )


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words; the inverse of :func:`to_bits`."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)[..., 0]


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into words indexed by ``[bit, block]``, zero-padding unused lanes."""
    blocks = np.pad(fingerprints, (0, -len(fingerprints) % LANES)).reshape(-1, LANES)
    return from_bits(to_bits(blocks).transpose(2, 0, 1))


def find_pairs_within_radius(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs within ``radius`` in each contiguous bucket."""
    planes = to_bit_planes(fingerprints)
    index = np.arange(len(fingerprints))
    bounds = np.append(run_starts(buckets), len(buckets))
    last_index = np.repeat(bounds[1:] - 1, np.diff(bounds))
    first_block = (index + 1) // LANES
    block_counts = np.where(
        index < last_index, last_index // LANES - first_block + 1, 0
    )
    all_queries = np.repeat(index, block_counts)
    all_blocks = concat_ranges(first_block, block_counts)
    for start in range(0, len(all_queries), _BLOCK_BATCH_SIZE):
        queries = all_queries[start : start + _BLOCK_BATCH_SIZE]
        blocks = all_blocks[start : start + _BLOCK_BATCH_SIZE]
        candidates = _lane_mask_from(queries + 1, blocks) & ~_lane_mask_from(
            last_index[queries] + 1, blocks
        )
        matched, masks = _match_within_radius(
            planes, fingerprints[queries], blocks, ~candidates, radius
        )
        rows, lanes = np.nonzero(to_bits(masks))
        yield queries[matched][rows], blocks[matched][rows] * LANES + lanes


def _lane_mask_from(index: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    return _ALL_LANES_MASK << np.clip(index - blocks * LANES, 0, LANES).astype(
        np.uint64
    )


def _match_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    rejected: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with one block and return the matching query indices and lane masks.

    The counters are initialized to overflow exactly when a distance exceeds the radius. A block is
    pruned once all of its lanes are rejected.
    """
    num_digits = max(radius.bit_length(), 1)
    initial = 2**num_digits - 1 - radius
    counters = [
        np.full(len(queries), _ALL_LANES_MASK * (initial >> digit & 1))
        for digit in range(num_digits)
    ]
    active = np.arange(len(queries))
    for bit in range(0, LANES, 2):
        diff0, diff1 = (
            planes[b][blocks] ^ _ALL_LANES_MASK * (queries >> b & 1)
            for b in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the lowest counter bit; only the carry propagates.
        partial_sum = diff0 ^ diff1
        counters[0], carry = (
            counters[0] ^ partial_sum,
            diff0 & diff1 | counters[0] & partial_sum,
        )
        for digit in range(1, num_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        rejected = rejected | carry

        if (bit + 2) % _PLANES_PER_CHECK == 0:
            remaining = np.flatnonzero(rejected != _ALL_LANES_MASK)
            arrays = (active, queries, blocks, rejected, *counters)
            active, queries, blocks, rejected, *counters = (
                array[remaining] for array in arrays
            )
    return active, ~rejected

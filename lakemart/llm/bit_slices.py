"""Bit-sliced Hamming distance search that compares against 64 fingerprints at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from lakemart.llm.batches import expand_ranges, run_starts

BITS = 64

_LANES = 64
_ALL_LANES_MASK = np.uint64(2**_LANES - 1)
_ONE = np.uint64(1)
_COMPARISONS_PER_BATCH = 1 << 13


def find_hamming_pairs(
    fingerprints: np.ndarray, mask: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose fingerprints differ in at most `radius` bits.

    All such pairs that match on the bits of `mask` are found. Other pairs within the radius may
    also be returned.
    """
    keys = fingerprints & np.uint64(mask)
    order = np.argsort(keys)
    keys = keys[order]
    fingerprints = fingerprints[order]
    planes = _to_bit_planes(fingerprints)
    # Rows with the same key have identical masked bits, so compare those bits last.
    bit_order = sorted(range(BITS), key=lambda bit: mask >> bit & 1)

    next_rows = np.arange(1, len(keys) + 1)
    key_ends = np.searchsorted(keys, keys, "right")
    first_blocks = next_rows // _LANES
    block_counts = np.where(
        key_ends > next_rows, (key_ends - 1) // _LANES - first_blocks + 1, 0
    )
    split_points = run_starts(np.cumsum(block_counts) // _COMPARISONS_PER_BATCH)[1:]
    for rows in np.split(np.arange(len(keys)), split_points):
        range_ids, blocks = expand_ranges(first_blocks[rows], block_counts[rows])
        queries = rows[range_ids]
        skipped_lanes = np.maximum(queries + 1 - blocks * _LANES, 0).astype(np.uint64)
        lane_masks = _lanes_within_radius(
            planes,
            bit_order,
            blocks,
            fingerprints[queries],
            _ALL_LANES_MASK << skipped_lanes,
            radius,
        )
        hits = np.flatnonzero(lane_masks)
        hit, lane = np.nonzero(_unpack_bits(lane_masks[hits]))
        left = queries[hits[hit]]
        right = blocks[hits[hit]] * _LANES + lane
        in_bounds = right < len(keys)
        yield order[left[in_bounds]], order[right[in_bounds]]


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: word [b, k] holds bit b of the 64 fingerprints in block k."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    columns = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(columns, axis=1, bitorder="little").view("<u8")


def _lanes_within_radius(
    planes: np.ndarray,
    bit_order: Sequence[int],
    blocks: np.ndarray,
    queries: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Return a mask of the candidate lanes within `radius` for each query and its block.

    Each counter word holds one bit of all 64 distances. The counters are initialized to overflow
    as soon as the distance exceeds the radius, and a block is pruned once all its lanes overflow.
    """
    width = max(radius.bit_length(), 1)
    initial_count = 2**width - 1 - radius
    counter_bits = [
        np.full(len(blocks), _ALL_LANES_MASK * np.uint64(initial_count >> d & 1))
        for d in range(width)
    ]
    result = np.zeros_like(lane_masks)
    active_rows = np.arange(len(blocks))
    for pair in zip(bit_order[::2], bit_order[1::2]):
        diff_a, diff_b = (
            planes[b, blocks] ^ (queries >> np.uint64(b) & _ONE) * _ALL_LANES_MASK
            for b in pair
        )
        # A carry-save adder sums two planes at once and propagates a single carry.
        parity = diff_a ^ diff_b
        carry, counter_bits[0] = (
            diff_a & diff_b | parity & counter_bits[0],
            parity ^ counter_bits[0],
        )
        for d in range(1, width):
            carry, counter_bits[d] = carry & counter_bits[d], carry ^ counter_bits[d]
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            remaining = np.flatnonzero(lane_masks)
            state = (active_rows, blocks, queries, lane_masks, *counter_bits)
            active_rows, blocks, queries, lane_masks, *counter_bits = (
                array[remaining] for array in state
            )
        if not len(lane_masks):
            break
    result[active_rows] = lane_masks
    return result

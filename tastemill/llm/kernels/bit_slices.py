"""Bit-sliced counting and comparison of 64-bit fingerprints."""

import numpy as np

from tastemill.llm.kernels.texts import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    reduce_segments,
)

_LANES = 64
_ALL_BITS = ~np.uint64(0)
_LOW_LANES = np.array([(1 << count) - 1 for count in range(_LANES + 1)], np.uint64)
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)

# Each step uses strided bit planes, because fingerprints in a bucket share contiguous bit ranges.
_PLANES_BY_STEP = np.arange(64).reshape(8, 8).T


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits that are set in more than half of the ``hashes`` in each segment."""
    # Each word packs eight one-byte counters, so sum at most 255 hashes at once to avoid overflow.
    chunk_offsets = np.union1d(offsets, np.arange(0, len(hashes), 255))
    segment_offsets = np.searchsorted(chunk_offsets, offsets)
    votes = np.empty((len(offsets) - 1, 8, 8), np.int64)
    for bit in range(8):
        masked = hashes >> np.uint64(bit) & _BYTE_LSB_MASK
        counters = reduce_segments(masked, chunk_offsets, dtype=np.uint64).view(
            np.uint8
        )
        votes[:, :, bit] = reduce_segments(counters.reshape(-1, 8), segment_offsets)
    majority = 2 * votes.reshape(-1, 64) > np.diff(offsets)[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()


def find_hamming_pairs(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of same-bucket pairs within Hamming distance ``radius``.

    Fingerprints are transposed into 64 bit planes, so one word holds the same bit for a block of
    64 rows. Each row is compared with every block containing earlier rows of its bucket. Carry-save
    adders compute 64 distances in parallel, and a block is pruned once all exceed the radius.
    """
    planes = _bit_planes(fingerprints)
    rows = np.arange(len(fingerprints))
    starts = bucket_offsets[offsets_to_segment_ids(bucket_offsets)]
    probe_offsets = sizes_to_offsets(
        np.where(rows > starts, (rows - 1) // _LANES - starts // _LANES + 1, 0)
    )
    row = offsets_to_segment_ids(probe_offsets)
    block = starts[row] // _LANES + np.arange(len(row)) - probe_offsets[row]

    def lane_mask_below(bound: np.ndarray) -> np.ndarray:
        return _LOW_LANES[np.clip(bound - block * _LANES, 0, _LANES)]

    rejected = lane_mask_below(starts[row]) | ~lane_mask_below(row)
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    n_digits = max(1, radius.bit_length())
    counters = np.zeros((n_digits, len(row)), np.uint64)
    counters[[not radius >> digit & 1 for digit in range(n_digits)]] = _ALL_BITS
    for bits in _PLANES_BY_STEP:
        query = fingerprints[row]
        diffs = [
            planes[bit][block] ^ -(query >> np.uint64(bit) & np.uint64(1))
            for bit in bits
        ]
        for a, b in zip(diffs[::2], diffs[1::2]):
            partial_sum = a ^ b
            carry = a & b | partial_sum & counters[0]
            counters[0] ^= partial_sum
            for digit in counters[1:]:
                digit ^= carry
                carry &= ~digit
            rejected |= carry
        active = rejected != _ALL_BITS
        row, block, rejected = row[active], block[active], rejected[active]
        counters = counters[:, active]
    probe, lane = np.nonzero(_unpack_bits(~rejected))
    return row[probe], block[probe] * _LANES + lane


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges (``left``, ``right``)."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )

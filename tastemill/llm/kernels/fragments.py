"""Minimizer-based string fragmentation, in which identical windows always share an anchor.

A window is a substring of fixed ``length``. Its minimizer is the position, among its first
``width``, whose eight bytes have the lowest hash. Its anchor is the ``length - width + 1`` bytes
starting there, so identical windows have identical anchors. Consecutive windows usually share a
minimizer and together form a fragment. Replacing the anchor with an eight-byte id preserves the
window count and window equality, while shortening each window to ``contracted_length(width)``.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem

from tastemill.functions.arrays import concat_ranges
from tastemill.llm.kernels.collection_bwt import sorted_suffixes
from tastemill.llm.kernels.texts import (
    Spans,
    PackedTexts,
    group_offsets,
    offsets_to_segment_ids,
    chunk_segments,
)

ANCHOR_ID_BYTES = 8

# BWT construction is quadratic in string length, so use a small width to keep its inputs short.
_SORTED_WIDTH = 16
_COLLECTION_STRINGS = 8192

_BLOCK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
# Fibonacci hashing constant: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Fragments:
    """Fragment ``i`` has ``count[i]`` windows starting at byte ``first[i]`` of string ``owner[i]``.

    Its anchor starts at byte offset ``lead[i]`` within the fragment and has hash ``anchor[i]``.
    """

    owner: np.ndarray
    first: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray

    def __getitem__(self, rows: np.ndarray | slice) -> Self:
        return type(self)(*(column[rows] for column in vars(self).values()))


def contracted_length(width: int) -> int:
    return width - 1 + ANCHOR_ID_BYTES


def max_fragment_width(length: int) -> int:
    return length - ANCHOR_ID_BYTES + 1


def cut(strings: PackedTexts, length: int, width: int) -> Fragments:
    """Split ``strings`` into fragments that cover every window exactly once."""
    boundaries, minimizers = _minimizers(strings.octets(), width)
    starts = np.sort(np.concatenate([boundaries, strings.offsets[:-1]]))
    string_ids = np.searchsorted(strings.offsets[:-1], starts, "right") - 1
    ends = np.append(starts, len(strings.data))[1:]
    counts = np.minimum(ends, strings.offsets[string_ids + 1] - length + 1) - starts
    starts = starts[counts > 0]
    string_ids = string_ids[counts > 0]
    counts = counts[counts > 0]
    minimizers = minimizers[np.searchsorted(boundaries, starts, "right") - 1]
    data = strings.data.tobytes()
    anchor_len = length - width + 1
    hashes = (
        xxhash.xxh3_64_intdigest(data[i : i + anchor_len])
        for i in memoryview(minimizers)
    )
    anchor_ids = np.fromiter(hashes, np.uint64, len(minimizers)).view(np.int64)
    return Fragments(
        string_ids,
        starts - strings.offsets[string_ids],
        counts,
        minimizers - starts,
        anchor_ids,
    )


def split_excess_copies(
    strings: PackedTexts, frags: Fragments, length: int
) -> tuple[Fragments, Spans]:
    """Return up to two copies of each fragment, and the window spans of any additional copies.

    Periodic text produces one fragment per period, or one per byte in the worst case. Two copies
    are enough for duplicate detection, and windows in the remaining copies are known duplicates.
    """
    starts = strings.offsets[frags.owner] + frags.first
    data = strings.data.tobytes()
    _, group_ids, group_sizes = np.unique(
        frags.anchor, return_inverse=True, return_counts=True
    )
    rows = np.flatnonzero(group_sizes[group_ids] > 2)
    bounds = zip(
        memoryview(starts[rows]),
        memoryview(starts[rows] + frags.count[rows] + length - 1),
    )
    digests = np.fromiter(
        (xxhash.xxh3_128_digest(data[a:b]) for a, b in bounds), "S16", len(rows)
    )
    order = np.argsort(digests, kind="stable")
    is_excess = np.zeros(len(starts), bool)
    is_excess[rows[order[2:]]] = digests[order[2:]] == digests[order[:-2]]
    repeated = np.zeros(len(strings.data), bool)
    repeated[concat_ranges(starts[is_excess], frags.count[is_excess])] = True
    return frags[~is_excess], strings.runs(repeated)


def contract_fragments(
    strings: PackedTexts, frags: Fragments, length: int, width: int
) -> pa.Array:
    """Return each fragment's bytes with the anchor replaced by its eight-byte id."""
    starts = strings.offsets[frags.owner] + frags.first
    anchors = starts + frags.lead
    bounds = (
        starts,
        anchors,
        anchors + length - width + 1,
        starts + frags.count + length - 1,
    )
    data = strings.data.tobytes()
    anchor_ids = frags.anchor.view((np.void, ANCHOR_ID_BYTES)).tolist()
    parts = zip(anchor_ids, *(bound.tolist() for bound in bounds))
    return pa.array(
        [data[a:b] + anchor_id + data[c:d] for anchor_id, a, b, c, d in parts],
        pa.binary(),
    )


def find_repeated_windows(
    strings: PackedTexts,
    copy_counts: np.ndarray,
    length: int,
    fs: FileSystem,
    spill_dir: str,
) -> Spans:
    """Return the spans of positions at which a repeated window starts.

    String ``i`` is counted ``copy_counts[i]`` times. Identical windows form a contiguous suffix
    array interval whose LCPs are at least the window length.
    """
    width = min(_SORTED_WIDTH, max_fragment_width(length))
    frags = cut(strings, length, width)
    frags = frags[np.argsort(frags.anchor)]
    frags = frags[_is_repeated(group_offsets(frags.anchor), copy_counts[frags.owner])]
    encoded = contract_fragments(strings, frags, length, width).dictionary_encode()
    uniques = PackedTexts.of(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    copy_counts = np.bincount(codes, copy_counts[frags.owner])
    anchor_groups = group_offsets(frags.anchor[np.unique(codes, return_index=True)[1]])

    repeat_masks = [np.zeros(0, bool)]
    for chunk in chunk_segments(anchor_groups, _COLLECTION_STRINGS):
        members = slice(anchor_groups[chunk.start], anchor_groups[chunk.stop])
        collection = uniques[members]
        rows = np.concatenate(list(sorted_suffixes(collection, fs, spill_dir)))
        intervals = np.append(
            np.flatnonzero(rows["lcp"] < contracted_length(width)), len(rows)
        )
        occurrences = copy_counts[members][
            offsets_to_segment_ids(collection.offsets)[rows["suffix"]]
        ]
        repeat_masks.append(np.empty(len(rows), bool))
        repeat_masks[-1][rows["suffix"]] = _is_repeated(intervals, occurrences)

    repeated = np.zeros(len(strings.data), bool)
    windows = concat_ranges(strings.offsets[frags.owner] + frags.first, frags.count)
    repeated[windows] = np.concatenate(repeat_masks)[
        concat_ranges(uniques.offsets[codes], frags.count)
    ]
    return strings.runs(repeated)


def _is_repeated(offsets: np.ndarray, copy_counts: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose group has at least two occurrences."""
    return np.repeat(np.add.reduceat(copy_counts, offsets[:-1]) > 1, np.diff(offsets))


def _minimizers(octets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window starts where the minimizer changes, and the new minimizer positions."""
    boundaries = [np.zeros(0, np.int64)]
    minimizers = [np.zeros(0, np.int64)]
    previous = -1
    for start in range(0, len(octets) - width + 1, _BLOCK_WINDOWS):
        keys = octets[start : start + _BLOCK_WINDOWS + width - 1] * _HASH_MULTIPLIER
        keys &= ~_POSITION_MASK
        keys |= np.arange(len(keys), dtype=np.uint64)
        current_width = 1
        while step := min(current_width, width - current_width):
            keys = np.minimum(keys[:-step], keys[step:])
            current_width += step
        positions = (keys & _POSITION_MASK).view(np.int64) + start
        change_idx = np.flatnonzero(np.diff(positions, prepend=previous) != 0)
        boundaries.append(change_idx + start)
        minimizers.append(positions[change_idx])
        previous = positions[-1]
    return np.concatenate(boundaries), np.concatenate(minimizers)

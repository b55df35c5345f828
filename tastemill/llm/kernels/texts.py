"""Vectorised text operations on Arrow string columns viewed as NumPy byte arrays."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

# Longer words are hashed individually instead of in vectorised 8-byte blocks.
_MAX_SHORT_WORD_BYTES = 32

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return offsets_to_segment_ids(self.offsets)


@dataclass(frozen=True)
class PackedTexts:
    """Texts in one contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build from an Arrow string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> Self:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return type(self)(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def pieces(self, max_bytes: int) -> Iterator[tuple[slice, Self]]:
        """Yield chunks of whole texts up to ``max_bytes``; a longer text gets its own chunk."""
        return ((rows, self[rows]) for rows in chunk_segments(self.offsets, max_bytes))

    def lower_ascii(self) -> Self:
        is_upper = self.data - np.uint8(ord("A")) < 26
        return type(self)(
            self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets
        )

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (0x09-0x0D or 0x20)."""
        return (self.data != 32) & (self.data - np.uint8(9) > 4)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask > continues_run[:-1])
        ends = np.flatnonzero(mask > continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def codes(self, spans: Spans) -> np.ndarray:
        """Dictionary-encode spans. Two spans share a code if and only if their bytes are equal."""
        if not len(spans.starts):
            return np.zeros(0, np.int64)
        boundaries = np.column_stack([spans.starts, spans.ends]).ravel()
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        strings = spans_and_gaps.take(np.arange(0, len(boundaries), 2))
        return strings.dictionary_encode().indices.to_numpy().astype(np.int64)

    def octets(self) -> np.ndarray:
        """Return the 8-byte window starting at each position as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes that is stable across batches."""
        windows = self.octets()
        lengths = spans.ends - spans.starts
        hashes = mix64(windows[spans.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for pos in range(8, _MAX_SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - pos
            blocks = (
                windows[spans.starts[pending] + pos]
                & _PREFIX_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(mix64(hashes[pending]) ^ blocks)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh64_intdigest(
                self.data[spans.starts[i] : spans.ends[i]]
            )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers."""
    values = values ^ values >> np.uint64(30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_segments(
    values: np.ndarray,
    offsets: np.ndarray,
    ufunc: np.ufunc = np.add,
    dtype: type = np.int64,
) -> np.ndarray:
    """Reduce each segment with ``ufunc`` (sum by default), returning 0 for empty segments."""
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        result[non_empty] = ufunc.reduceat(values, offsets[non_empty], dtype=dtype)
    return result


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting groups of consecutive rows with equal ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def chunk_segments(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of whole segments up to ``max_size`` elements, or one oversized segment."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]

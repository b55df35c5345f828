"""Burrows-Wheeler transform (BWT), LCP array and suffix array for a collection of short strings.

The arrays are built column by column, following Bauer, Cox, Rosone and Sciortino, "Lightweight LCP
construction for next-generation sequencing datasets" (2012). Each pass adds one symbol from every
string. It scans the previous pass's file sequentially and writes a new file with the new suffixes
inserted, so only a few values per string and one file chunk are held in memory.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from tastemill.llm.kernels.texts import PackedTexts

# One row per suffix: its preceding symbol, its LCP with the previous row, and its start offset.
ROW = np.dtype([("symbol", "u1"), ("lcp", "u1"), ("suffix", "<u4")], align=True)
MAX_LCP = 255

_PACKED_ROW_DTYPE = np.uint64
_ROW_BITS = 24
_ROW_MASK = (1 << _ROW_BITS) - 1
_SYMBOL_FLOORS = np.arange(256, dtype=np.uint32) << _ROW_BITS


def sorted_suffixes(
    strings: PackedTexts, fs: FileSystem, spill_dir: str, chunk_rows: int = 1 << 16
) -> Iterator[np.ndarray]:
    """Yield all non-empty suffixes in sorted order, as chunks of ``ROW`` records.

    ``suffix`` is an offset into ``strings.data``. LCPs stop at the end of a string and are capped
    at ``MAX_LCP``. A suffix spanning a whole string has symbol 0. Intermediate files are written
    to a temporary subdirectory of ``spill_dir`` that is deleted afterwards.
    """
    lengths = np.diff(strings.offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = strings.offsets[longest_first]
    lengths = lengths[longest_first]
    tmp_dir = f"{spill_dir}/{uuid.uuid4().hex}"
    fs.create_dir(tmp_dir)
    try:
        n_rows, prev_path = 0, None
        positions = lcp_above = lcp_below = np.zeros(0, np.int64)
        for column in range(lengths.max(initial=0), -1, -1):
            # A newly active string starts with its empty suffix, and empty suffixes sort first.
            n_active = np.count_nonzero(lengths >= column)
            newly_active = np.arange(len(positions), n_active)
            positions = np.concatenate([positions + n_active, newly_active])
            new_rows = np.zeros(n_active, ROW)
            new_rows["suffix"] = starts[:n_active] + column
            new_rows["lcp"][: len(lcp_above)] = lcp_above
            if column:
                new_rows["symbol"] = strings.data[new_rows["suffix"] - 1]
            lcp_below = np.concatenate([lcp_below, np.zeros_like(newly_active)])
            n_rows += n_active

            extender, path = _SuffixExtender(n_active), f"{tmp_dir}/{column}"
            source = (
                fs.open_input_stream(prev_path) if prev_path else pa.BufferReader(b"")
            )
            with source, fs.open_output_stream(path) as sink:
                for chunk, rows, string_ids in _insert_rows(
                    source, new_rows, positions, lcp_below, n_rows, chunk_rows
                ):
                    sink.write(chunk.view(np.uint8))
                    extender.scan(chunk, rows, string_ids)
            if prev_path:
                fs.delete_file(prev_path)
            prev_path = path
            positions, lcp_above, lcp_below = (
                extender.places(new_rows["symbol"]),
                extender.above,
                extender.below,
            )

        with fs.open_input_stream(prev_path) as source:
            source.read(len(strings) * ROW.itemsize)
            while block := source.read(chunk_rows * ROW.itemsize):
                yield np.frombuffer(block, ROW)
    finally:
        fs.delete_dir(tmp_dir)


def _insert_rows(
    source: pa.NativeFile,
    new_rows: np.ndarray,
    positions: np.ndarray,
    lcp_below: np.ndarray,
    n_rows: int,
    chunk_rows: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Stream ``source`` in chunks, inserting ``new_rows`` at ``positions``.

    The row after each inserted row takes its LCP from ``lcp_below``. Each chunk is yielded with
    the indices of its inserted rows and their string ids.
    """
    order = np.argsort(positions)
    positions = positions[order]
    new_rows = new_rows.view(_PACKED_ROW_DTYPE)[order]
    lcp_below = lcp_below[order]
    for start in range(0, n_rows, chunk_rows):
        chunk = np.empty(min(chunk_rows, n_rows - start), _PACKED_ROW_DTYPE)
        end = start + len(chunk)
        inserts = slice(*np.searchsorted(positions, [start, end]))
        rows = positions[inserts] - start
        is_existing = np.ones(len(chunk), bool)
        is_existing[rows] = False
        existing = source.read_buffer((len(chunk) - len(rows)) * ROW.itemsize)
        chunk[is_existing] = np.frombuffer(existing, _PACKED_ROW_DTYPE)
        chunk[rows] = new_rows[inserts]
        chunk = chunk.view(ROW)
        lcp_updates = slice(*np.searchsorted(positions, [start - 1, end - 1]))
        chunk["lcp"][positions[lcp_updates] + 1 - start] = lcp_below[lcp_updates]
        yield chunk, rows, order[inserts]


class _SuffixExtender:
    """Computes the position and LCPs of each string's next suffix while scanning the current BWT.

    The next suffix's rank among those with the same first symbol is the number of earlier rows
    with that symbol (LF mapping). Its neighbours extend the nearest such rows above and below,
    and its LCP with each is one more than the minimum LCP over the intervening range.
    """

    def __init__(self, n_strings: int) -> None:
        self.above = np.zeros(n_strings, np.int64)
        self.below = np.zeros(n_strings, np.int64)
        self._ranks = np.zeros(n_strings, np.int64)
        self._counts = np.zeros(256, np.int64)
        # State carried across chunks: the last row for each symbol, and which of those are new.
        self._symbols = self._lcps = np.zeros(0, np.uint8)
        self._rows = self._owners = np.zeros(0, np.int64)

    def scan(self, chunk: np.ndarray, rows: np.ndarray, string_ids: np.ndarray) -> None:
        symbols = np.concatenate([self._symbols, chunk["symbol"]])
        lcps = np.concatenate([self._lcps, chunk["lcp"], np.zeros(1, np.uint8)])
        rows = np.concatenate([self._rows, rows + len(self._symbols)])
        string_ids = np.concatenate([self._owners, string_ids])

        keys = symbols.astype(np.uint32)
        keys <<= _ROW_BITS
        keys |= np.arange(len(keys), dtype=np.uint32)
        query_keys = keys[rows]
        keys.sort()
        bounds = np.append(np.searchsorted(keys, _SYMBOL_FLOORS), len(keys))
        idx = np.searchsorted(keys, query_keys)
        symbol = symbols[rows].astype(np.int64)

        self._counts[self._symbols] -= 1
        self._ranks[string_ids] = self._counts[symbol] + idx - bounds[symbol]
        self._counts += np.diff(bounds)
        has_neighbour = idx > bounds[symbol]
        self.above[string_ids[has_neighbour]] = _extend_lcps(
            lcps, keys[idx[has_neighbour] - 1] & _ROW_MASK, rows[has_neighbour]
        )
        has_neighbour = idx + 1 < bounds[symbol + 1]
        self.below[string_ids[has_neighbour]] = _extend_lcps(
            lcps, rows[has_neighbour], keys[idx[has_neighbour] + 1] & _ROW_MASK
        )

        last_rows = np.sort(keys[bounds[1:][self._counts > 0] - 1] & _ROW_MASK).astype(
            np.int64
        )
        self._symbols = symbols[last_rows]
        self._lcps = np.minimum.reduceat(lcps[:-1], np.append(0, last_rows[:-1] + 1))
        self._rows, self._owners = (
            np.searchsorted(last_rows, rows[~has_neighbour]),
            string_ids[~has_neighbour],
        )

    def places(self, symbols: np.ndarray) -> np.ndarray:
        """Return the sorted positions of the next suffixes among all non-empty suffixes."""
        return (np.cumsum(self._counts) - self._counts)[symbols] + self._ranks


def _extend_lcps(
    lcps: np.ndarray, upper_rows: np.ndarray, lower_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of rows after prepending the same symbol to both."""
    # Reverse the pairs so that reduceat does not reduce the gaps between them.
    bounds = np.column_stack([upper_rows[::-1], lower_rows[::-1]]).ravel() + 1
    return np.minimum(np.minimum.reduceat(lcps, bounds)[-2::-2], MAX_LCP - 1) + 1

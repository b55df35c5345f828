"""Byte-level prediction by partial matching (PPM), with escape method C and full exclusion.

See Moffat, "Implementing the PPM data compression scheme" (1990). Each n-gram is packed into an
integer with the predicted byte lowest, so masking off high bytes shortens its context.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tastemill.llm.kernels.texts import PackedTexts, group_offsets

MAX_ORDER = 6


def byte_grams(texts: PackedTexts, order: int) -> np.ndarray:
    """Pack each byte with the previous ``order`` bytes, left-padded with 0xFF (unused in UTF-8)."""
    padded = np.concatenate([np.zeros(7, np.uint8), texts.data])
    ngrams = np.ndarray(len(texts.data), ">i8", padded, strides=(1,)).astype(np.int64)
    for prefix_len in range(1, order + 1):
        starts = texts.offsets[:-1][np.diff(texts.offsets) >= prefix_len]
        ngrams[starts + prefix_len - 1] |= ~_low_bytes_mask(prefix_len)
    ngrams &= _low_bytes_mask(order + 1)
    return ngrams


@dataclass(frozen=True)
class _TreeLevel:
    """Tree nodes for all contexts of a given length, with their next-byte counts."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    n_symbols: np.ndarray
    # Total count of each node's symbols in its parent context, which is excluded after an escape.
    excluded: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Static PPM model for one language, with levels from the empty context to the longest."""

    depths: list[_TreeLevel]

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray, order: int) -> Self:
        """Build a tree from counts of ``byte_grams`` output. Requires at least one n-gram."""
        levels = []
        for length in range(order + 1):
            truncated, inverse = np.unique(
                ngrams & _low_bytes_mask(length + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            parent_counts = np.zeros(len(truncated))
            if levels:
                parent = levels[-1]
                parent_counts = parent.counts[
                    parent.grams.searchsorted(truncated & _low_bytes_mask(length))
                ]
            offsets = group_offsets(truncated >> 8)
            totals, excluded = (
                np.add.reduceat(x, offsets[:-1]) for x in (level_counts, parent_counts)
            )
            contexts = truncated[offsets[:-1]] >> 8
            levels.append(
                _TreeLevel(
                    truncated,
                    level_counts,
                    contexts,
                    totals,
                    np.diff(offsets),
                    excluded,
                )
            )
        return cls(levels)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escape costs."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.depths))):
            queries = ngrams[pending] & _low_bytes_mask(length + 1)
            node, has_context = _search_sorted(level.contexts, queries >> 8)
            entry, has_ngram = _search_sorted(level.grams, queries)
            freq = np.where(has_ngram, level.counts[entry], level.n_symbols[node])[
                has_context
            ]
            rows = pending[has_context]
            node = node[has_context]
            total_freq = level.totals[node] + level.n_symbols[node] - excluded[rows]
            bits[rows] += np.log2(total_freq / freq)
            excluded[rows] = level.excluded[node]
            pending = pending[~has_ngram]
        bits[pending] += np.log2(max(1, 256 - len(self.depths[0].grams)))
        return bits


def _low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(keys.searchsorted(queries), len(keys) - 1)
    return indices, keys[indices] == queries

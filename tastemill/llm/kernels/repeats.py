"""Find repeated word sequences using suffix and longest common prefix (LCP) arrays."""

import numpy as np

from tastemill.llm.kernels.texts import group_offsets, offsets_to_segment_ids


def maximal_repeats(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of maximal sequences that occur at least twice in their text.

    Text ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``. The innermost LCP interval around a suffix
    gives the longest repeat starting at that position. The repeat is maximal unless it is contained
    in the repeat starting at the previous position.
    """
    # All texts share one suffix array: tag symbols with their text ID and end each text with a
    # unique sentinel.
    stride = symbols.max(initial=0) + 2
    text_ids = offsets_to_segment_ids(offsets)
    sentinels = np.arange(len(offsets) - 1) * stride
    order, lcp = suffix_array(
        np.insert(text_ids * stride + symbols + 1, offsets[1:], sentinels)
    )
    repeat_lengths = np.empty(len(order), np.int64)
    repeat_lengths[order] = np.maximum(lcp, np.append(lcp[1:], 0))
    repeat_lengths = repeat_lengths[np.arange(len(symbols)) + text_ids]
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP length with its predecessor.

    The last symbol must be unique. Prefix doubling is applied only to suffixes that are still tied,
    and the ranks from every round are retained to compute the LCP array.
    """
    size = len(symbols)
    order = np.arange(size)
    rank = np.zeros(size, np.int32)
    tied, keys, ranks = np.arange(size), symbols, []
    while len(tied):
        if ranks:
            suffixes = order[tied]
            keys = (
                rank[suffixes].astype(np.int64) * size
                + rank[suffixes + (1 << len(ranks) - 1)]
            )
        key_order = np.argsort(keys)
        suffixes = order[tied] = order[tied[key_order]]
        groups = group_offsets(keys[key_order])
        rank = rank.copy()
        rank[suffixes] = np.repeat(tied[groups[:-1]], np.diff(groups))
        ranks.append(rank)
        tied = tied[np.repeat(np.diff(groups) > 1, np.diff(groups))]

    lcp = np.zeros(size, np.int64)
    matches = [np.arange(1, size)]
    for rank in ranks:
        matches.append(
            matches[-1][rank[order[matches[-1]]] == rank[order[matches[-1] - 1]]]
        )
    for level in reversed(range(len(ranks))):
        rows, rank = matches[level + 1], ranks[level]
        same_rank = rank[order[rows] + lcp[rows]] == rank[order[rows - 1] + lcp[rows]]
        lcp[rows[same_rank]] += 1 << level
    return order, lcp

"""Row-wise top-k selection on a score matrix, for use inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tastemill.functions.arrays import SparseRows, concat_ranges, round_half_up
from tastemill.functions.vectors import SCORE_DECIMALS

# Columns per block, sized so scores are still in the CPU cache when they are scanned.
BLOCK_COLUMNS = 2048

# Presets for the minimum score threshold.
MIN_SCORE = np.finfo(np.float64).min
MIN_POSITIVE_SCORE = np.finfo(np.float64).tiny

_CANDIDATE_MULTIPLIER = 4

_Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


class ScoreBlocks(NamedTuple):
    """A score matrix as left-to-right column ``blocks``, which consumers may modify in place.

    The blocks may overestimate a score by up to ``excess``. In that case, ``exact`` returns the
    exact scores for arrays of row and column indices.
    """

    blocks: Iterable[np.ndarray]
    excess: float = 0.0
    exact: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None


def column_blocks(matrix: np.ndarray) -> Iterator[np.ndarray]:
    starts = range(0, matrix.shape[-1], BLOCK_COLUMNS)
    return (matrix[..., start : start + BLOCK_COLUMNS] for start in starts)


def top_k(
    scores: ScoreBlocks,
    k: np.ndarray,
    least: float | np.ndarray = MIN_SCORE,
    exclude: SparseRows | None = None,
    decimals: int = SCORE_DECIMALS,
) -> SparseRows:
    """Return each row's top ``k`` entries in descending score order.

    Entries below ``least`` or in ``exclude`` are skipped. Scores are rounded before comparison, and
    ties are broken by lowest column index. Each row has a threshold that rises with its running
    k-th best score. Only entries meeting it are sorted, so large numbers of ties add no cost.
    """
    resolution = 10.0**-decimals
    thresholds = np.full(len(k), least)
    candidates: list[_Entries] = []
    start = 0
    for block in scores.blocks:
        width = block.shape[1]
        if exclude is not None:
            in_block = (exclude.columns >= start) & (exclude.columns < start + width)
            block[exclude.rows[in_block], exclude.columns[in_block] - start] = -np.inf
        if start == 0 and (max_k := int(k.max())) < width:
            kth_best = np.partition(block, -max_k, axis=1)[:, -max_k].astype(np.float64)
            thresholds = np.maximum(
                thresholds, kth_best - scores.excess - 2 * resolution
            )

        rows, columns = np.divmod(np.flatnonzero(block >= thresholds[:, None]), width)
        values = (
            scores.exact(rows, columns + start)
            if scores.exact
            else block[rows, columns]
        )
        mask = values >= thresholds[rows]
        candidates.append(
            (rows[mask], columns[mask] + start, round_half_up(values[mask], decimals))
        )
        start += width

        if (
            sum(len(rows) for rows, _, _ in candidates)
            > _CANDIDATE_MULTIPLIER * k.sum()
        ):
            best = _first_k(candidates, k)
            candidates = [(best.rows, best.columns, best.values)]
            is_full = best.lengths == k
            thresholds[is_full] = (
                best.values[best.offsets[1:][is_full] - 1] + resolution / 4
            )
    return _first_k(candidates, k)


def top_k_by_row(
    score_rows: Iterable[np.ndarray],
    k: np.ndarray,
    least: float | np.ndarray = MIN_SCORE,
    exclude: SparseRows | None = None,
) -> SparseRows:
    """Like ``top_k``, but stream exact scores row by row without materializing the matrix."""
    thresholds = np.full(len(k), least)
    resolution = 10.0**-SCORE_DECIMALS
    columns, values = [], []
    for row, (scores, row_k) in enumerate(zip(score_rows, k.tolist())):
        if exclude is not None:
            scores[exclude.columns[exclude.offsets[row] : exclude.offsets[row + 1]]] = (
                -np.inf
            )
        if row_k < len(scores):
            kth_best = np.partition(scores[: row_k + BLOCK_COLUMNS], -row_k)[-row_k]
            thresholds[row] = max(thresholds[row], kth_best - 2 * resolution)
        candidates = np.flatnonzero(scores >= thresholds[row])
        candidate_scores = round_half_up(scores[candidates], SCORE_DECIMALS)
        top_indices = np.argsort(-candidate_scores, kind="stable")[:row_k]
        columns.append(candidates[top_indices])
        values.append(candidate_scores[top_indices])
    lengths = np.fromiter(map(len, columns), np.int64)
    return SparseRows(lengths, np.concatenate(columns), np.concatenate(values))


def _first_k(candidates: list[_Entries], k: np.ndarray) -> SparseRows:
    rows, columns, values = map(np.concatenate, zip(*candidates))
    counts = np.bincount(rows, minlength=len(k))
    lengths = np.minimum(counts, k)
    top_indices = np.lexsort((-values, rows))[
        concat_ranges(np.cumsum(counts) - counts, lengths)
    ]
    return SparseRows(lengths, columns[top_indices], values[top_indices])

"""Gradient-boosted trees for binary classification, stored as arrays for use in Python tasks."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_BINS = 32
_SHRINKAGE = 0.3
_RIDGE = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. The children of node ``n`` are ``2n`` and ``2n + 1``."""

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, n_trees: int = 50, depth: int = 5
    ) -> Self:
        """Fit by Newton boosting on logistic loss, choosing splits from quantile histograms."""
        n_rows, n_features = features.shape
        edges = np.quantile(
            features, np.linspace(0, 1, _BINS), axis=0, method="lower"
        ).T
        bins = np.column_stack(
            [col_edges.searchsorted(x) for col_edges, x in zip(edges, features.T)]
        )
        flat_bins = bins + np.arange(n_features) * _BINS
        shape = (n_trees, 1 << depth)
        trees = cls(np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape))
        margins = np.zeros(n_rows)
        for columns, thresholds, leaves in zip(trees.columns, trees.cuts, trees.leaves):
            probs = sigmoid(margins)
            grad_stats = (labels - probs, probs * (1 - probs))
            repeated_stats = [np.repeat(stat, n_features) for stat in grad_stats]
            node = np.zeros(n_rows, np.int64)
            for width in 1 << np.arange(depth):
                hist_idx = (flat_bins + node[:, None] * edges.size).ravel()
                hists = (
                    np.bincount(hist_idx, stat, width * edges.size)
                    for stat in repeated_stats
                )
                neg_grad, hess = (
                    hist.reshape(width, -1, _BINS).cumsum(axis=2) for hist in hists
                )
                gain = neg_grad**2 / (hess + _RIDGE)
                gain += (neg_grad[..., -1:] - neg_grad) ** 2 / (
                    hess[..., -1:] - hess + _RIDGE
                )
                column, edge = np.divmod(gain.reshape(width, -1).argmax(axis=1), _BINS)
                columns[width : 2 * width], thresholds[width : 2 * width] = (
                    column,
                    edges[column, edge],
                )
                node = 2 * node + (bins[np.arange(n_rows), column[node]] > edge[node])
            neg_grad, hess = (
                np.bincount(node, stat, len(leaves)) for stat in grad_stats
            )
            leaves[:] = _SHRINKAGE * neg_grad / (hess + _RIDGE)
            margins += leaves[node]
        return trees

    def margins(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        total = np.zeros(len(features))
        for columns, thresholds, leaves in zip(self.columns, self.cuts, self.leaves):
            node = np.ones(len(features), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + (features[rows, columns[node]] > thresholds[node])
            total += leaves[node - len(leaves)]
        return total


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that calibrate margins to probabilities (Platt, 1999)."""
    n_pos, n_neg = labels.sum(), (~labels).sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ coefs)
        hess = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefs += np.linalg.solve(hess, design.T @ (targets - probs))
    return coefs

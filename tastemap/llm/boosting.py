"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``l2`` regularizes leaf values, and a split needs ``min_leaf_rows`` on each side."""

    n_trees: int = 60
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class GradientBoostedTrees:
    """An ensemble of complete binary trees, one per array row; the children of node n are 2n + 1 and 2n + 2.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base_margin: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorized over rows and trees, one level at a time."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base_margin + self.leaves[trees, nodes - n_internal].sum(axis=1)
        )


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> GradientBoostedTrees:
    """Fit the ensemble by minimizing logistic loss with Newton steps. With no training rows, it predicts 0.5."""
    n_internal = 2**params.depth - 1
    features = np.zeros((params.n_trees, n_internal), np.int64)
    thresholds = np.full((params.n_trees, n_internal), np.inf)
    leaves = np.zeros((params.n_trees, n_internal + 1))
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))

    edges = np.array([_compute_bin_edges(column, params.n_bins) for column in rows.T])
    bins = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, rows.T)
        ]
    )
    margins = np.full(len(rows), base_margin)
    row_indices = np.arange(len(rows))
    for tree in range(params.n_trees):
        predicted = _sigmoid(margins)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        nodes = np.zeros(len(rows), np.int64)
        for level in range(params.depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, 2**level, gradients, hessians, params
            )
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            features[tree, level_nodes], thresholds[tree, level_nodes] = (
                feature,
                edges[feature, split_bin],
            )
            nodes = 2 * nodes + (bins[feature[nodes], row_indices] > split_bin[nodes])
        gradient, hessian = (
            np.bincount(nodes, weights, n_internal + 1)
            for weights in (gradients, hessians)
        )
        leaves[tree] = -params.learning_rate * gradient / (hessian + params.l2)
        margins += leaves[tree, nodes]
    return GradientBoostedTrees(features, thresholds, leaves, base_margin)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges: most at quantiles, and some in the widest gaps, where classes tend to separate."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 4]
    quantiles = np.searchsorted(
        np.cumsum(counts),
        np.linspace(0, len(values), n_bins - len(widest_gaps) + 1)[1:-1],
    )
    edges = midpoints[np.union1d(widest_gaps, quantiles)]
    return np.pad(edges, (0, n_bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a tree level."""
    n_bins = params.n_bins
    flat_bins = bins + nodes * n_bins

    def compute_split_sums(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        histograms = [
            np.bincount(bin_ids, weights, n_nodes * n_bins).reshape(n_nodes, n_bins)
            for bin_ids in flat_bins
        ]
        left = np.stack(histograms, axis=1).cumsum(axis=2)
        return left, left[..., -1:] - left

    def score_leaf(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + params.l2)

    gradient, hessian, n_rows = map(compute_split_sums, (gradients, hessians, None))
    gains = sum(map(score_leaf, gradient, hessian)) - score_leaf(
        sum(gradient), sum(hessian)
    )
    gains = np.where(np.minimum(*n_rows) >= params.min_leaf_rows, gains, 0).reshape(
        n_nodes, -1
    )
    return np.divmod(
        np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), n_bins - 1), n_bins
    )

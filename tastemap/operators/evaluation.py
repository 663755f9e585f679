"""Clustering evaluation: within-cluster error, silhouette score, convergence and adjusted Rand index.

Each function evaluates multiple center sets together in one or two passes over the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tastemap.functions.kernels import (
    sum_by_group,
    silhouette_distances,
    nearest_center,
    silhouette,
    sq_norms,
)
from tastemap.operators.centers import Centers
from tastemap.operators.points import Points


@dataclass(frozen=True, eq=False)
class ClusterStats:
    """Summary statistics of the points assigned to each center, as arrays with one row per center.

    ``errors`` holds the sum of squared distances to the center. ``scatter`` holds the per-feature
    sum of squared deviations from the cluster ``means``.
    """

    centers: Centers
    sizes: np.ndarray
    errors: np.ndarray
    means: np.ndarray
    scatter: np.ndarray

    @property
    def n_occupied(self) -> int:
        return int(np.count_nonzero(self.sizes))

    @property
    def wssse(self) -> float:
        """The within-set sum of squared errors, measured against the final centers."""
        return float(self.errors.sum())

    def between_shares(self) -> list[float | None]:
        """Return each feature's ratio of between-cluster to total variance, or None if the total is zero."""
        global_mean = np.average(self.means, axis=0, weights=self.sizes)
        between_ss = self.sizes @ (self.means - global_mean) ** 2
        total_ss = between_ss + self.scatter.sum(axis=0)
        return [
            float(between / total) if total else None
            for between, total in zip(between_ss, total_ss)
        ]


@dataclass(frozen=True, eq=False)
class SilhouetteScore:
    """Cluster statistics with each cluster's sum of silhouette scores and count of negative scores."""

    clusters: ClusterStats
    silhouette_sums: np.ndarray
    n_negative: np.ndarray

    @property
    def silhouette(self) -> float | None:
        """The mean silhouette score over all points, or None with fewer than two non-empty clusters."""
        if self.clusters.n_occupied < 2:
            return None
        return float(self.silhouette_sums.sum() / self.clusters.sizes.sum())


def compute_cluster_stats(
    points: Points, center_sets: Sequence[Centers]
) -> list[ClusterStats]:
    """Assign points to each center set and compute cluster statistics in one pass.

    Sums use offsets from the center, which keeps the scatter numerically stable for tight clusters.
    """
    center_matrices = [centers.coordinates for centers in center_sets]

    def sum_offsets(block: np.ndarray, centers: np.ndarray) -> np.ndarray:
        labels = nearest_center(block, centers)
        offsets = block - centers[labels]
        return sum_by_group(np.hstack([offsets, offsets**2]), labels, len(centers))

    def build_stats(centers: Centers, totals: np.ndarray) -> ClusterStats:
        sizes, sums, sq_sums = np.hsplit(totals, [1, 1 + points.width])
        mean_offsets = sums / np.maximum(sizes, 1)
        means = centers.coordinates + mean_offsets
        scatter = np.maximum(sq_sums - sums * mean_offsets, 0)
        return ClusterStats(
            centers, sizes[:, 0].astype(int), sq_sums.sum(axis=1), means, scatter
        )

    totals = points.total(
        lambda block: [sum_offsets(block, centers) for centers in center_matrices]
    )
    return list(map(build_stats, center_sets, totals))


def compute_silhouette_scores(
    points: Points, center_sets: Sequence[Centers]
) -> list[SilhouetteScore]:
    """Run ``compute_cluster_stats``, then compute every point's exact silhouette score in a second pass."""
    cluster_stats = compute_cluster_stats(points, center_sets)
    silhouette_args = [
        (stats.centers.coordinates, stats.sizes, stats.means, stats.scatter.sum(axis=1))
        for stats in cluster_stats
    ]

    def sum_silhouettes(
        block: np.ndarray, centers: np.ndarray, *moments: np.ndarray
    ) -> np.ndarray:
        labels = nearest_center(block, centers)
        scores = np.nan_to_num(
            silhouette(*silhouette_distances(block, labels, *moments))
        )
        return sum_by_group(np.column_stack([scores, scores < 0]), labels, len(centers))

    totals = points.total(
        lambda block: [sum_silhouettes(block, *args) for args in silhouette_args]
    )
    return [
        SilhouetteScore(stats, sums[:, 1], sums[:, 2].astype(int))
        for stats, sums in zip(cluster_stats, totals)
    ]


def trace_convergence(
    points: Points, history: Sequence[Centers]
) -> list[tuple[float, int, int]]:
    """Return the WSSSE, reassigned point count and non-empty cluster count for each iteration."""
    center_matrices = [centers.coordinates for centers in history]

    def compute_iteration_totals(block: np.ndarray) -> list[np.ndarray]:
        label_history = [nearest_center(block, centers) for centers in center_matrices]
        return [
            sum_by_group(
                np.column_stack(
                    [sq_norms(block - centers[labels]), labels != prev_labels]
                ),
                labels,
                len(centers),
            )
            for centers, labels, prev_labels in zip(
                center_matrices, label_history, label_history[:1] + label_history
            )
        ]

    return [
        (
            float(totals[:, 1].sum()),
            int(totals[:, 2].sum()),
            int(np.count_nonzero(totals[:, 0])),
        )
        for totals in points.total(compute_iteration_totals)
    ]


def agreement(
    points: Points, center_sets: Sequence[Centers], reference: Centers
) -> list[float]:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) of each clustering against ``reference``."""
    center_matrices = [centers.coordinates for centers in center_sets]
    reference_matrix = reference.coordinates

    def build_contingency_tables(block: np.ndarray) -> list[np.ndarray]:
        reference_labels = nearest_center(block, reference_matrix)
        flat_indices = [
            nearest_center(block, centers) * len(reference_matrix) + reference_labels
            for centers in center_matrices
        ]
        return [
            np.bincount(
                indices, minlength=len(centers) * len(reference_matrix)
            ).reshape(len(centers), len(reference_matrix))
            for centers, indices in zip(center_matrices, flat_indices)
        ]

    return [
        _adjusted_rand_index(contingency)
        for contingency in points.total(build_contingency_tables)
    ]


def _adjusted_rand_index(contingency: np.ndarray) -> float:
    def count_pairs(sizes: np.ndarray) -> int:
        return sum(int(size) * (int(size) - 1) // 2 for size in np.ravel(sizes))

    joint_pairs, row_pairs, col_pairs, total_pairs = map(
        count_pairs,
        (
            contingency,
            contingency.sum(axis=1),
            contingency.sum(axis=0),
            contingency.sum(),
        ),
    )
    denominator = (row_pairs + col_pairs) * total_pairs - 2 * row_pairs * col_pairs
    return (
        2 * (joint_pairs * total_pairs - row_pairs * col_pairs) / denominator
        if denominator
        else 1.0
    )

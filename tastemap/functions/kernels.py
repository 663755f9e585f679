"""NumPy kernels that process one Arrow batch of points inside a Spark task.

Spark SQL has no compiled function for the distance between arrays, and its higher-order functions
are interpreted element by element, so these computations use NumPy. ``points`` is always a
matrix with one row per vector, and all distances are squared Euclidean.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative tolerance below which differences are treated as floating-point error.
ROUNDING = 1e-12

# Maximum number of elements in the centers-by-points matrix that a task holds in memory.
MAX_CELLS = 1 << 21


def as_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists of doubles to a matrix."""
    return (
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), n_dims)
    )


def sq_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", points, points)


def _batch_slices(n_points: int, n_centers: int) -> Iterator[slice]:
    batch_size = max(1, MAX_CELLS // max(1, n_centers))
    return (
        slice(start, start + batch_size) for start in range(0, n_points, batch_size)
    )


def nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center, breaking ties by lowest index.

    A single matrix product resolves the unambiguous points. Where centers tie within its rounding
    error, distances are recomputed by direct subtraction so that tie-breaking is deterministic.
    """
    nearest = np.empty(len(points), dtype=np.intp)
    center_sq_norms = sq_norms(centers)
    for rows in _batch_slices(len(points), len(centers)):
        batch = points[rows]
        scores = center_sq_norms[:, None] - 2 * centers @ batch.T
        is_candidate = scores <= scores.min(axis=0) + ROUNDING * (
            center_sq_norms.max() + sq_norms(batch)
        )
        assignments = is_candidate.argmax(axis=0)
        is_tied = is_candidate.sum(axis=0) > 1
        if is_tied.any():
            tied_points = batch[is_tied]
            assignments[is_tied] = np.argmin(
                [sq_norms(tied_points - center) for center in centers], axis=0
            )
        nearest[rows] = assignments
    return nearest


def sum_by_group(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Return one row per group: its row count followed by the column sums of ``values``."""
    totals = np.zeros((n_groups, 1 + values.shape[1]))
    totals[:, 0] = np.bincount(groups, minlength=n_groups)
    for rows in _batch_slices(len(values), n_groups):
        membership = groups[rows] == np.arange(n_groups)[:, None]
        totals[:, 1:] += membership.astype(float) @ values[rows]
    return totals


def silhouette_distances(
    points: np.ndarray,
    labels: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    sse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's mean distance to the rest of its cluster and to the nearest other cluster.

    The mean distance to a cluster's members equals the distance to its centroid plus the members'
    mean distance to that centroid, so no pairwise distances are needed. ``labels`` indexes
    ``sizes``, ``means`` and ``sse``, with -1 for a point whose cluster is not in those arrays.
    Undefined distances are NaN.
    """
    variances = np.divide(sse, sizes, out=np.full(len(sizes), np.inf), where=sizes > 0)
    own, other = np.full((2, len(points)), np.nan)
    for rows in _batch_slices(len(points), len(sizes)):
        batch, cluster = points[rows], labels[rows]
        size = np.where(cluster >= 0, sizes[cluster], 0)
        np.divide(
            size * sq_norms(batch - means[cluster]) + sse[cluster],
            size - 1,
            out=own[rows],
            where=size > 1,
        )

        scores = (sq_norms(means) + variances)[:, None] - 2 * means @ batch.T
        scores[cluster == np.arange(len(sizes))[:, None]] = np.inf
        neighbor_cluster = scores.argmin(axis=0)
        distance = (
            sq_norms(batch - means[neighbor_cluster]) + variances[neighbor_cluster]
        )
        other[rows] = np.where(np.isfinite(scores.min(axis=0)), distance, np.nan)
    return own, other


def silhouette(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return ``(other - own) / max(own, other)``: 0 for a singleton or a tie, NaN if there is no other cluster."""
    diff, scale = other - own, np.maximum(own, other)
    score = np.divide(
        diff, scale, out=np.zeros(len(own)), where=np.abs(diff) > ROUNDING * scale
    )
    return np.where(np.isnan(other), np.nan, score)

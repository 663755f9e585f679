"""Compare the NumPy kernels with naive reference implementations, including on tied distances."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tastemap.functions import kernels
from tests.support import pairwise_silhouettes, sq_distances

# Use a coarse grid so that duplicate points and tied distances are common.
GRID_POINTS = arrays(
    float, st.tuples(st.integers(1, 12), st.just(3)), elements=st.integers(-2, 2)
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(GRID_POINTS, GRID_POINTS, st.sampled_from([0, 1e9]))
def test_nearest_center_breaks_ties_by_lowest_index(points, centers, offset):
    expected = sq_distances(points, centers).argmin(axis=1)
    assert (
        kernels.nearest_center(points + offset, centers + offset).tolist()
        == expected.tolist()
    )


@hypothesis_settings
@given(GRID_POINTS.filter(lambda points: len(points) > 2), st.integers(2, 3))
def test_moment_based_silhouettes_match_pairwise_silhouettes(points, n_groups):
    groups = np.arange(len(points)) % n_groups
    points_by_group = [points[groups == group] for group in range(n_groups)]
    sizes = np.array([len(rows) for rows in points_by_group])
    means = np.array([rows.mean(axis=0) for rows in points_by_group])
    scatter = np.array([rows.var(axis=0).sum() for rows in points_by_group]) * sizes
    scores = kernels.silhouette(
        *kernels.silhouette_distances(points, groups, sizes, means, scatter)
    )
    np.testing.assert_allclose(scores, pairwise_silhouettes(points, groups), atol=1e-9)


def test_chunking_does_not_change_results(monkeypatch):
    points, centers = np.split(np.random.default_rng(1).normal(size=(57, 4)), [50])
    monkeypatch.setattr(kernels, "MAX_CELLS", 21)
    nearest = kernels.nearest_center(points, centers)
    assert nearest.tolist() == sq_distances(points, centers).argmin(axis=1).tolist()
    expected = [
        [(nearest == i).sum(), *points[nearest == i].sum(axis=0)] for i in range(7)
    ]
    np.testing.assert_allclose(kernels.sum_by_group(points, nearest, 7), expected)


def test_as_matrix_respects_arrow_slice_bounds():
    vectors = pa.array([[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]])
    assert kernels.as_matrix(vectors.slice(1, 1), 2).tolist() == [[3.0, 4.0]]

"""Tests for randomly initialized jobs. With no fixed expected result, metrics are recomputed from the output."""

import numpy as np
import pytest

from tastemap.operators.model import SegmentModel
from tastemap.plans import (
    clustering,
    clustering_sql,
    evaluation,
    features_sql,
    segmentation,
)
from tests.support import (
    assert_same_rows,
    pairwise_silhouettes,
    reference_vectors,
    run_sql,
    sq_distances,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _collect_by_user(df, ids):
    pdf = df.toArrow().to_pandas().sort_values("user_id")
    assert pdf.user_id.tolist() == ids
    return pdf


def _check_convergence_and_get_wssse(matrix, labels):
    """Assert that most points are nearest their own cluster mean and return the within-cluster sum of squares."""
    cluster_ids, labels = np.unique(labels, return_inverse=True)
    distances = sq_distances(
        matrix,
        np.array([matrix[labels == i].mean(axis=0) for i in range(len(cluster_ids))]),
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.85
    return distances[np.arange(len(matrix)), labels].sum()


def _deterministic_fit_cost(data_dir):
    return sum(
        distance for *_, distance in run_sql(clustering_sql.KMEANS_SEEDED, data_dir)[1]
    )


def test_kmeans_fit_assigns_users_to_nearest_saved_center(spark, data_dir, output):
    ids, matrix = reference_vectors(features_sql.USER_FEATURES, data_dir)
    assignments = _collect_by_user(
        clustering.kmeans_fit(spark, data_dir, output.root.uri), ids
    )
    distances = sq_distances(matrix, SegmentModel.load(output).centers.coordinates)
    assert assignments.cluster.tolist() == distances.argmin(axis=1).tolist()
    np.testing.assert_allclose(
        assignments.sq_distance, distances.min(axis=1), atol=1e-9
    )

    cost = assignments.sq_distance.sum()
    assert output.read("training").first().wssse == pytest.approx(cost)
    assert cost <= min(
        1.1 * _check_convergence_and_get_wssse(matrix, assignments.cluster),
        1.75 * _deterministic_fit_cost(data_dir),
    )


def test_fit_on_sample_assigns_all_users(spark, data_dir):
    ids, matrix = reference_vectors(features_sql.USER_FEATURES, data_dir)
    assignments = _collect_by_user(
        clustering.kmeans_fit_on_sample(spark, data_dir), ids
    )
    expected_size = max(len(ids) / 10, min(len(ids), 1000))
    assert abs(assignments.in_sample.sum() - expected_size) <= 5 * np.sqrt(
        expected_size
    )
    cost = assignments.sq_distance.sum()
    assert cost <= min(
        1.1 * _check_convergence_and_get_wssse(matrix, assignments.cluster),
        1.75 * _deterministic_fit_cost(data_dir),
    )


def test_restarts_flag_lowest_wssse_fit_as_best(spark, data_dir):
    ids, matrix = reference_vectors(features_sql.USER_FEATURES, data_dir)
    result = clustering.kmeans_restarts(spark, data_dir)
    fits = result.drop("user_id", "cluster").distinct().orderBy("seed").collect()
    assert [fit.seed for fit in fits] == [42, 43, 44, 45, 46]
    for fit in fits:
        assignments = _collect_by_user(result.where(result.seed == fit.seed), ids)
        assert fit.wssse == pytest.approx(
            _check_convergence_and_get_wssse(matrix, assignments.cluster)
        )
    (best,) = [fit for fit in fits if fit.is_best]
    assert best.agreement == 1
    assert (
        best.wssse
        == min(fit.wssse for fit in fits)
        <= 1.25 * _deterministic_fit_cost(data_dir)
    )


def test_k_sweep_evaluates_and_saves_every_fit(spark, data_dir, output):
    ids, matrix = reference_vectors(features_sql.USER_FEATURES, data_dir)
    fits = evaluation.k_sweep(spark, data_dir, output.root.uri).collect()
    assert [fit.k for fit in fits] == [3, 5, 8]
    for fit in fits:
        distances = sq_distances(matrix, np.array(fit.centers))
        labels = distances.argmin(axis=1)
        assert (fit.n_users, fit.n_clusters) == (len(ids), len(set(labels)))
        assert fit.wssse == pytest.approx(distances.min(axis=1).sum())
        assert fit.wssse <= 1.1 * _check_convergence_and_get_wssse(matrix, labels)
        assert fit.silhouette == pytest.approx(
            pairwise_silhouettes(matrix, labels).mean()
        )
        assert fit.is_best == (
            fit.silhouette == max(other.silhouette for other in fits)
        )
        assert (
            _collect_by_user(
                output.read("assignments").where(f"k = {fit.k}"), ids
            ).cluster.tolist()
            == labels.tolist()
        )
        assert [
            row.center
            for row in sorted(output.read("centers").where(f"k = {fit.k}").collect())
        ] == fit.centers


@pytest.mark.parametrize(
    ("job", "features"),
    [
        (segmentation.segment_users, features_sql.USER_FEATURES),
        (segmentation.segment_users_dialect_a, features_sql.USER_FEATURES_DIALECT_A),
        (segmentation.segment_users_dialect_b, features_sql.USER_FEATURES_DIALECT_B),
    ],
    ids=["tables", "dialect_a", "dialect_b"],
)
def test_segmentation_silhouette_matches_pairwise_reference(
    spark, data_dir, job, features
):
    ids, matrix = reference_vectors(features, data_dir)
    assignments = _collect_by_user(job(spark, data_dir), ids)
    _check_convergence_and_get_wssse(matrix, assignments.cluster)
    np.testing.assert_allclose(
        assignments.silhouette, pairwise_silhouettes(matrix, assignments.cluster).mean()
    )
    assert assignments.cluster.between(0, assignments.best_k - 1).all()
    expected_rating_stats = [
        row[1:3] for row in sorted(run_sql(features, data_dir)[1]) if None not in row
    ]
    np.testing.assert_allclose(
        assignments[["num_ratings", "avg_rating"]], expected_rating_stats
    )


RANDOM_JOBS = [
    segmentation.segment_users,
    clustering.kmeans_fit,
    clustering.kmeans_fit_on_sample,
    clustering.kmeans_restarts,
    evaluation.k_sweep,
]


@pytest.mark.parametrize("job", RANDOM_JOBS)
def test_results_are_reproducible(spark, small_dir, job):
    assert_same_rows(job(spark, small_dir).collect(), job(spark, small_dir).collect())


@pytest.mark.parametrize("job", [*RANDOM_JOBS, segmentation.segment_users_dialect_a])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_k_sweep_handles_all_identical_users(spark, clones_dir):
    fits = evaluation.k_sweep(spark, clones_dir).select(
        "k", "n_clusters", "silhouette", "is_best"
    )
    assert fits.collect() == [(k, 1, None, False) for k in (3, 5, 8)]


def test_identical_users_are_assigned_to_same_cluster(spark, two_kinds_dir):
    rows = segmentation.segment_users(spark, two_kinds_dir).collect()
    assert (
        len({(row.user_id % 2, row.cluster) for row in rows})
        == len({row.cluster for row in rows})
        == 2
    )
    assert {(row.best_k, round(row.silhouette, 9)) for row in rows} == {(3, 1.0)}

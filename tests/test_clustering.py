"""Tests of k-means fits and metrics against NumPy and Spark ML references, using synthetic vectors."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector

from tastemap.operators import centers as centers_module
from tastemap.operators import evaluation, lloyd, online
from tastemap.operators import points as points_module
from tastemap.operators.centers import (
    Centers,
    CenterTable,
    log_invalid_centers,
    load_valid_centers,
)
from tastemap.operators.kmeans import DEFAULT_SEED, RANDOM, REPEATABLE, TOLERANCE
from tastemap.operators.model import SegmentModel
from tastemap.operators.points import cached_points
from tastemap.operators.scaling import assemble, standardize
from tastemap.operators.selection import compare_fits, sweep_k
from tastemap.operators.silhouettes import with_silhouettes
from tastemap.runtime import create_small_df
from tests.support import (
    as_vectors,
    pairwise_silhouettes,
    reference_lloyd,
    session_settings,
    sq_distances,
)

RANDOM_POINTS = np.random.default_rng(3).normal(size=(90, 4))
BLOBS = RANDOM_POINTS + 20 * np.eye(4)[np.arange(90) // 30]
both_methods = pytest.mark.parametrize(
    "method", [RANDOM, REPEATABLE], ids=lambda method: method.name
)


@pytest.mark.parametrize("collected_values", [0, points_module.MAX_COLLECTED_VALUES])
def test_batched_fits_match_reference_lloyd(spark, monkeypatch, collected_values):
    monkeypatch.setattr(points_module, "MAX_COLLECTED_VALUES", collected_values)
    small_arrow_batches = session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    with small_arrow_batches, cached_points(
        as_vectors(spark, RANDOM_POINTS, n_partitions=3)
    ) as points:
        fits = dict(REPEATABLE.fit_each(points, [1, 4]))
    for k, seed_indices in {1: [0], 4: [0, 23, 45, 68]}.items():
        np.testing.assert_allclose(
            fits[k].centers.coordinates,
            reference_lloyd(RANDOM_POINTS, RANDOM_POINTS[seed_indices], 20),
        )


def test_lloyd_matches_spark_ml_from_same_initial_centers(spark):
    vectors = as_vectors(spark, RANDOM_POINTS)
    ml_df = vectors.frame.select(array_to_vector("features").alias("features"))
    initial_centers, final_centers = (
        KMeans(k=4, seed=DEFAULT_SEED, maxIter=n).fit(ml_df).clusterCenters()
        for n in (0, 20)
    )
    with cached_points(vectors) as points:
        history = lloyd.fit_centers(
            points, Centers.numbered(initial_centers), TOLERANCE
        )
    np.testing.assert_allclose(history[-1].coordinates, final_centers)


def test_fit_recovers_from_cache_eviction(spark):
    with cached_points(as_vectors(spark, RANDOM_POINTS, n_partitions=3)) as points:
        fits = lloyd.run_iterations(
            points,
            {k: Centers.numbered(RANDOM_POINTS[:k]) for k in (1, 4)},
            tolerance=0,
        )
        assert next(fits)[0] == 1
        points.blocks.unpersist(blocking=True)
        _, history = next(fits)
    np.testing.assert_allclose(
        history[-1].coordinates, reference_lloyd(RANDOM_POINTS, RANDOM_POINTS[:4], 20)
    )


def test_empty_cluster_keeps_its_center(spark):
    with cached_points(as_vectors(spark, [[0.0], [2.0]])) as points:
        history = lloyd.fit_centers(
            points, Centers.numbered([[0.5], [99.0]]), tolerance=0
        )
    assert history[-1].coordinates.tolist() == [[1.0], [99.0]]


@both_methods
def test_sweep_k_recovers_synthetic_clusters(spark, method):
    comparison = sweep_k(as_vectors(spark, BLOBS), method, [2, 3, 5])
    assert comparison.best_k == 3
    assert comparison.scores[3].clusters.sizes.tolist() == [30, 30, 30]


@both_methods
def test_segmentation_supports_arbitrary_id_and_numeric_columns(spark, method):
    rows = [(f"customer {i}", i % 2 * 40 + i % 3, i % 2 * 9.5) for i in range(12)]
    rows += [(f"odd {spend}", 1, spend) for spend in (None, np.nan, np.inf)]
    customers_df = create_small_df(
        spark, rows, "customer_id STRING, visits INT, spend DOUBLE"
    )
    vectors = standardize(
        assemble(customers_df, ["visits", "spend"]), "customer_id", ["visits", "spend"]
    )
    assignments_df = sweep_k(vectors, method, k_values=[2]).assign(vectors.frame)
    assert (
        assignments_df.select("cluster", "spend").distinct().count()
        == assignments_df.select("cluster").distinct().count()
        == 2
    )


@both_methods
def test_fit_is_independent_of_row_order_and_partitioning(spark, method):
    order = np.random.default_rng(5).permutation(len(RANDOM_POINTS))
    fitted_centers = []
    for vectors in (
        as_vectors(spark, RANDOM_POINTS),
        as_vectors(spark, RANDOM_POINTS[order], order, n_partitions=5),
    ):
        with cached_points(vectors) as points:
            fitted_centers.append(method.fit(points, 4).centers.coordinates)
    np.testing.assert_allclose(*fitted_centers)


@both_methods
def test_too_few_distinct_points_yield_fewer_clusters_and_select_smaller_k(
    spark, method
):
    comparison = sweep_k(
        as_vectors(spark, [[0.1, 0.3]] * 4 + [[0.7, 0.9]] * 3), method, [5, 3]
    )
    assert [score.clusters.n_occupied for score in comparison.scores.values()] == [2, 2]
    assert comparison.best_k == 3


@both_methods
def test_single_cluster_fit_is_never_selected(spark, method):
    vectors = as_vectors(spark, [[0.1, 0.3]])
    comparison = sweep_k(vectors, method, [3])
    assert comparison.to_table(spark).select("silhouette", "is_best").collect() == [
        (None, False)
    ]
    assert comparison.assign(vectors.frame).collect() == []


@both_methods
def test_sweep_k_rejects_invalid_k(spark, method):
    with pytest.raises(ValueError, match="at least"):
        sweep_k(as_vectors(spark, RANDOM_POINTS), method, [3, 0])


def test_scores_match_pairwise_reference_and_spark_ml(spark):
    vectors = as_vectors(spark, RANDOM_POINTS)
    centers = Centers.numbered(RANDOM_POINTS[:5])
    with cached_points(vectors) as points:
        score = compare_fits(points, {5: centers}).scores[5]
    distances = sq_distances(RANDOM_POINTS, RANDOM_POINTS[:5])
    assert score.clusters.wssse == pytest.approx(distances.min(axis=1).sum())
    assert score.silhouette == pytest.approx(
        pairwise_silhouettes(RANDOM_POINTS, distances.argmin(axis=1)).mean()
    )
    assignments_df = centers.assign(vectors.frame).withColumn(
        "features", array_to_vector("features")
    )
    assert score.silhouette == pytest.approx(
        ClusteringEvaluator(predictionCol="cluster").evaluate(assignments_df)
    )


@pytest.mark.parametrize("page_size", [None, 3])
def test_silhouettes_match_reference_for_arbitrary_labels(spark, page_size):
    labels = [100] + [i % 6 - 2 for i in range(len(RANDOM_POINTS) - 1)]
    df = create_small_df(
        spark,
        zip(range(len(RANDOM_POINTS)), labels, RANDOM_POINTS),
        "id INT, label INT, features ARRAY<DOUBLE>",
    )
    scored_rows = with_silhouettes(df, "label", 4, page_size).orderBy("id").collect()
    np.testing.assert_allclose(
        [row.silhouette for row in scored_rows],
        pairwise_silhouettes(RANDOM_POINTS, labels),
    )


def test_agreement_equals_adjusted_rand_index(spark):
    center_sets = [RANDOM_POINTS[:3], RANDOM_POINTS[2::-1], RANDOM_POINTS[3:7]]
    with cached_points(as_vectors(spark, RANDOM_POINTS)) as points:
        ari_scores = evaluation.agreement(
            points,
            list(map(Centers.numbered, center_sets)),
            Centers.numbered(center_sets[0]),
        )
    same_cluster_a, _, same_cluster_b = (
        np.array(
            [
                a == b
                for a, b in combinations(
                    sq_distances(RANDOM_POINTS, centers).argmin(axis=1), 2
                )
            ]
        )
        for centers in center_sets
    )
    chance_agreement = same_cluster_a.mean() * same_cluster_b.mean()
    expected = ((same_cluster_a & same_cluster_b).mean() - chance_agreement) / (
        (same_cluster_a.mean() + same_cluster_b.mean()) / 2 - chance_agreement
    )
    assert ari_scores == pytest.approx([1, 1, expected])


def test_logs_invalid_centers_and_breaks_ties_by_lowest_id(spark, caplog):
    rows = [(9, [1.0]), (4, [-1.0]), (1, None), (2, [0.0, 0.0]), (3, [float("nan")])]
    centers_df = create_small_df(
        spark, [*rows, (12, None)], "cluster BIGINT, center ARRAY<DOUBLE>"
    )
    log_invalid_centers(centers_df, 1)
    expected_log_args = [
        ("missing", 2, 1, 12),
        ("not_finite", 1, 3, 3),
        ("wrong_length", 1, 2, 2),
    ]
    assert [record.args for record in caplog.records] == expected_log_args
    assignments_df = load_valid_centers(centers_df, 1).assign(
        as_vectors(spark, [[0.0]]).frame
    )
    assert assignments_df.select("cluster", "sq_distance").collect() == [(4, 1.0)]


def test_model_exceeding_max_coordinates_loads_as_table_and_assigns(
    spark, output, monkeypatch
):
    vectors = as_vectors(spark, RANDOM_POINTS)
    SegmentModel(None, vectors.scaler, Centers.numbered(RANDOM_POINTS[:5])).save(output)
    monkeypatch.setattr(centers_module, "MAX_COORDINATES", 8)
    centers = SegmentModel.load(output).centers
    assert isinstance(centers, CenterTable)
    clusters = [
        row.cluster for row in centers.assign(vectors.frame).orderBy("id").collect()
    ]
    assert (
        clusters
        == sq_distances(RANDOM_POINTS, RANDOM_POINTS[:5]).argmin(axis=1).tolist()
    )


def test_online_centers_update_to_exponentially_decayed_mean(spark):
    centers = online.init_centers(Centers.numbered([[0.0], [50.0]]).to_table(spark))
    for batch in ([[2.0], [3.0]], [[11.0]]):
        centers = online.update_centers(
            centers, as_vectors(spark, batch).frame, 1, decay=0.5
        )
    assert sorted(online.with_drift(centers).collect()) == [
        (0, [6.0], 2.25, 3, 6.0),
        (1, [50.0], 0.25, 0, 0.0),
    ]

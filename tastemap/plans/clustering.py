"""Jobs that fit K-Means to standardized user features. Distances are squared Euclidean."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tastemap.functions.numbers import uniform_from_id
from tastemap.operators import evaluation, lloyd, profiles
from tastemap.operators.centers import (
    CenterTable,
    assign_to_center_sets,
    compute_cluster_sums,
)
from tastemap.operators.demographics import OccupationIndex
from tastemap.operators.kmeans import (
    DEFAULT_K,
    DEFAULT_SEED,
    RANDOM,
    REPEATABLE,
    TOLERANCE,
    fit_per_seed,
)
from tastemap.operators.model import SegmentModel
from tastemap.operators.points import cached_points
from tastemap.plans.features import build_user_vectors
from tastemap.plans.stored_segments import read_input_centers
from tastemap.runtime import run_concurrently, create_small_df
from tastemap.sources.tables import read_rating_data
from tastemap.storage.folders import TableFolder

log = logging.getLogger(__name__)

RESTART_SEEDS = tuple(range(DEFAULT_SEED, DEFAULT_SEED + 5))

# Fraction of users to sample, increased if the expected sample size would be below MIN_SAMPLE_SIZE.
SAMPLE_SHARE = 0.1
MIN_SAMPLE_SIZE = 1_000


def kmeans_seeded(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Cluster users deterministically, using evenly spaced users as the initial centers.

    Returns one row per user with complete features: the nearest ``cluster`` after at most 20 iterations
    (ties go to the lowest id) and the ``sq_distance`` to its center.
    """
    return _fit_and_assign_clusters(spark, data_dir, k).select(
        "user_id", "cluster", "sq_distance"
    )


def cluster_exemplars_and_outliers(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Return the ten nearest and ten farthest users in each ``kmeans_seeded`` cluster, by distance to its center.

    The result has one row per cluster, ``kind`` (exemplar or outlier) and rank (``place``).
    """
    return profiles.get_exemplars_and_outliers(
        _fit_and_assign_clusters(spark, data_dir, k)
    )


def kmeans_centers(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Report the ``kmeans_seeded`` center coordinates in standardized and original units.

    Returns one row per cluster and feature, including empty clusters, with ``center``, ``center_raw`` and
    the cluster's ``n_users``.
    """
    vectors = build_user_vectors(read_rating_data(spark, data_dir))
    with cached_points(vectors) as points:
        (stats,) = evaluation.compute_cluster_stats(
            points, [REPEATABLE.fit(points, k).centers]
        )
    return profiles.get_center_coordinates(spark, stats, vectors.scaler)


def kmeans_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Fit a model with seeded random initialization, save it and assign every user to a cluster.

    Writes the ``model`` and a ``training`` table with the iteration count and final cost.
    """
    output = TableFolder(spark, output_dir)
    data = read_rating_data(spark, data_dir)
    occupation_index = OccupationIndex.fit(data.users)
    vectors = build_user_vectors(data, occupation_index)
    with cached_points(vectors) as points:
        fit = RANDOM.fit(points, k)
        (stats,) = evaluation.compute_cluster_stats(points, [fit.centers])
    log.info("Training cost after %d iterations: %.4f", fit.n_iterations, stats.wssse)
    summary_df = create_small_df(
        spark, [(fit.n_iterations, stats.wssse)], "n_iterations INT, wssse DOUBLE"
    )
    model = SegmentModel(occupation_index, vectors.scaler, fit.centers)
    run_concurrently(
        spark,
        partial(model.save, output),
        partial(output.write, "training", summary_df),
    )
    return fit.centers.assign(vectors.frame).select("user_id", "cluster", "sq_distance")


def kmeans_fit_on_sample(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Approximate the segments cheaply by fitting on a 10% random sample, then assigning all users.

    For small datasets the sampling fraction is increased to target at least 1,000 users. Returns one row
    per user, with sampled users flagged by ``in_sample``.
    """
    vectors = build_user_vectors(read_rating_data(spark, data_dir))
    fraction = max(SAMPLE_SHARE, MIN_SAMPLE_SIZE / max(vectors.n_rows, 1))
    in_sample = uniform_from_id("user_id", DEFAULT_SEED) < fraction
    with cached_points(vectors.where(in_sample)) as points:
        assignments_df = RANDOM.fit(points, k).centers.assign(vectors.frame)
    return assignments_df.select(
        "user_id", in_sample.alias("in_sample"), "cluster", "sq_distance"
    )


def kmeans_restarts(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_K,
    seeds: Sequence[int] = RESTART_SEEDS,
) -> DataFrame:
    """Fit with several random seeds to measure how sensitive the segments are to initialization.

    Returns one row per seed and user. ``wssse`` is the fit's sum of squared distances to its cluster means,
    ``is_best`` flags the lowest-cost fit, and ``agreement`` is the adjusted Rand index against that fit.
    """
    vectors = build_user_vectors(read_rating_data(spark, data_dir))
    with cached_points(vectors) as points:
        fits_by_seed = dict(fit_per_seed(points, k, seeds))
        center_sets = [fits_by_seed[seed].centers for seed in seeds]
        costs = [
            float(stats.scatter.sum())
            for stats in evaluation.compute_cluster_stats(points, center_sets)
        ]
        best_index = costs.index(min(costs))
        ari_scores = evaluation.agreement(points, center_sets, center_sets[best_index])

    rows = [
        (seed, costs[i], i == best_index, ari_scores[i]) for i, seed in enumerate(seeds)
    ]
    metrics_df = create_small_df(
        spark, rows, "seed INT, wssse DOUBLE, is_best BOOLEAN, agreement DOUBLE"
    )
    assignments_df = assign_to_center_sets(
        vectors.frame, dict(zip(seeds, center_sets)), "seed"
    )
    return assignments_df.select("seed", "user_id", "cluster").join(
        broadcast(metrics_df), "seed"
    )


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit from the input centers until convergence, preserving segment ids.

    Returns one row per center with its user count and WSSSE. The new centers are written to
    ``refitted_centers`` with the same schema as the input centers, which are not modified.
    """
    initial_centers = read_input_centers(spark, data_dir)
    vectors = build_user_vectors(read_rating_data(spark, data_dir))
    if isinstance(initial_centers, CenterTable):
        centers, n_iterations = lloyd.fit_center_table(
            vectors.frame.select("features"), initial_centers, TOLERANCE
        )
    else:
        with cached_points(vectors) as points:
            *history, centers = lloyd.fit_centers(points, initial_centers, TOLERANCE)
        n_iterations = len(history)
    centers_df = centers.to_table(spark)
    TableFolder(spark, output_dir).write(
        "refitted_centers", centers_df.withColumnRenamed("cluster", "center_id")
    )
    cluster_sums_df = compute_cluster_sums(
        centers.assign(vectors.frame.select("features")), len(vectors.scaler.names)
    )
    return centers_df.join(cluster_sums_df, "cluster", "left").selectExpr(
        *centers_df.columns,
        "ifnull(n_members, 0) AS n_users",
        "ifnull(sq_distance, 0) AS wssse",
        f"{n_iterations} AS n_rounds",
    )


def _fit_and_assign_clusters(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    vectors = build_user_vectors(read_rating_data(spark, data_dir))
    with cached_points(vectors) as points:
        return REPEATABLE.fit(points, k).centers.assign(vectors.frame)

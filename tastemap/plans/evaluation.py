"""Jobs that select the number of clusters and evaluate fit quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastemap.operators import evaluation, lloyd
from tastemap.operators.centers import assign_to_center_sets
from tastemap.operators.kmeans import DEFAULT_K, RANDOM, REPEATABLE
from tastemap.operators.points import cached_points
from tastemap.operators.profiles import EPSILON
from tastemap.operators.selection import DEFAULT_K_VALUES, sweep_k
from tastemap.plans.features import build_user_vectors
from tastemap.runtime import create_small_df, union_by_name
from tastemap.sources.tables import read_rating_data
from tastemap.storage.folders import TableFolder

ELBOW_K_VALUES = tuple(range(1, 11))


def k_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k_values: Sequence[int] = DEFAULT_K_VALUES,
) -> DataFrame:
    """Fit and score each k with seeded random initialization, and flag the best fit by silhouette score.

    All fits are written to the ``centers`` and ``assignments`` tables. A fit that collapses to a single
    cluster has no silhouette score and cannot be selected, but does not abort the sweep.
    """
    vectors = build_user_vectors(read_rating_data(spark, data_dir))
    comparison = sweep_k(vectors, RANDOM, k_values)
    centers_by_k = {k: score.clusters.centers for k, score in comparison.scores.items()}
    centers_df = union_by_name(
        c.to_table(spark).select(lit(k).alias("k"), "*")
        for k, c in centers_by_k.items()
    )
    assignments_df = assign_to_center_sets(vectors.frame, centers_by_k, "k").select(
        "k", "user_id", "cluster", "sq_distance"
    )
    TableFolder(spark, output_dir).write_all(
        {"centers": centers_df, "assignments": assignments_df}
    )
    return comparison.to_table(spark)


def k_sweep_seeded(
    spark: SparkSession, data_dir: str, k_values: Sequence[int] = DEFAULT_K_VALUES
) -> DataFrame:
    """Compute the silhouette score and WSSSE of a deterministic fit for each k, and flag the best fit.

    Returns one row per k. A fit with a single non-empty cluster has no silhouette. Ties go to the smallest k.
    """
    vectors = build_user_vectors(read_rating_data(spark, data_dir))
    return (
        sweep_k(vectors, REPEATABLE, k_values)
        .to_table(spark)
        .drop("n_users", "centers")
    )


def elbow_curve(
    spark: SparkSession, data_dir: str, k_values: Sequence[int] = ELBOW_K_VALUES
) -> DataFrame:
    """Compute the within-cluster sum of squared errors (WSSSE) for each k, for use with the elbow method.

    ``gain`` is the relative reduction in WSSSE from the previous k.
    """
    with cached_points(build_user_vectors(read_rating_data(spark, data_dir))) as points:
        fits = sorted(REPEATABLE.fit_each(points, k_values if points.n_rows else []))
        stats_per_fit = evaluation.compute_cluster_stats(
            points, [fit.centers for _, fit in fits]
        )
    rows, prev_wssse = [], 0.0
    for (k, _), stats in zip(fits, stats_per_fit):
        gain = (
            (prev_wssse - stats.wssse) / prev_wssse if prev_wssse >= EPSILON else None
        )
        rows.append((k, stats.n_occupied, stats.wssse, gain))
        prev_wssse = stats.wssse
    return create_small_df(
        spark, rows, "k INT, n_clusters INT, wssse DOUBLE, gain DOUBLE"
    )


def kmeans_cost_trace(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Trace the ``kmeans_seeded`` fit from initialization through 20 iterations to check convergence.

    Each row has the WSSSE, the number of reassigned users and the number of non-empty clusters.
    """
    with cached_points(build_user_vectors(read_rating_data(spark, data_dir))) as points:
        history = lloyd.fit_centers(
            points, lloyd.get_evenly_spaced_centers(points, [k])[k], tolerance=0
        )
        metrics = evaluation.trace_convergence(points, history if points.n_rows else [])
    converged_metrics = [
        (wssse, 0, n_clusters) for wssse, _, n_clusters in metrics[-1:]
    ]
    metrics += converged_metrics * (lloyd.MAX_ITERATIONS + 1 - len(history))
    rows = [
        (i, wssse, n_moved if i else None, n_clusters)
        for i, (wssse, n_moved, n_clusters) in enumerate(metrics)
    ]
    return create_small_df(
        spark, rows, "round_no INT, wssse DOUBLE, n_moved BIGINT, n_clusters INT"
    )


def cluster_quality(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Compute the size, WSSSE and silhouette score of each ``kmeans_seeded`` cluster to identify weak clusters.

    Returns one row per non-empty cluster. ``n_negative`` counts users with a negative silhouette, who are
    on average closer to another cluster than to their own.
    """
    with cached_points(build_user_vectors(read_rating_data(spark, data_dir))) as points:
        (score,) = evaluation.compute_silhouette_scores(
            points, [REPEATABLE.fit(points, k).centers]
        )
    stats = score.clusters
    columns = (
        stats.centers.ids,
        stats.sizes,
        stats.errors,
        score.silhouette_sums,
        score.n_negative,
    )
    rows = [
        (
            cluster,
            size,
            wssse,
            None if score.silhouette is None else silhouette_sum / size,
            n_negative,
        )
        for cluster, size, wssse, silhouette_sum, n_negative in zip(*columns)
        if size
    ]
    schema = "cluster INT, n_users BIGINT, wssse DOUBLE, silhouette DOUBLE, n_negative BIGINT"
    return create_small_df(spark, rows, schema)


def feature_separation(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Compute the fraction of each feature's variance explained by the ``kmeans_seeded`` clusters.

    Returns one row per feature. A ``between_share`` near 1 means the feature strongly separates the clusters,
    and near 0 that it does not. It is null for a constant feature.
    """
    vectors = build_user_vectors(read_rating_data(spark, data_dir))
    with cached_points(vectors) as points:
        (stats,) = evaluation.compute_cluster_stats(
            points, [REPEATABLE.fit(points, k).centers]
        )
    variance_ratios = stats.between_shares() if vectors.n_rows else []
    rows = [
        (vectors.scaler.names[i], i, ratio) for i, ratio in enumerate(variance_ratios)
    ]
    return create_small_df(
        spark, rows, "feature STRING, feature_no INT, between_share DOUBLE"
    )

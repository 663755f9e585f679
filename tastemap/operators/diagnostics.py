"""Segmentation diagnostics: feature correlation, drift detection and holdout error."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    get,
    greatest,
    lit,
    log,
    posexplode_outer,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
    width_bucket,
    zeroifnull,
)

from tastemap.operators.features import clean_ratings
from tastemap.operators.joins import join_dimension
from tastemap.operators.points import cached_points
from tastemap.operators.profiles import join_ratings_with_clusters
from tastemap.operators.scaling import Scaler, StandardizedVectors
from tastemap.runtime import create_small_df, union_by_name
from tastemap.storage.folders import materialize

# Standardized values use nine bins, each 0.5 standard deviations wide, plus one bin per tail.
BIN_RANGE_STDDEVS = 2.25
N_BINS = 9
# Lower bound on bin fractions, which avoids log(0) for empty bins.
MIN_BIN_FRACTION = 1e-4
# Conventional population stability index (PSI) threshold for significant drift.
DRIFT_THRESHOLD = 0.25

# Weight of the prior in a damped mean, expressed as a number of ratings.
DAMPING = 20


def compute_correlations(vectors: StandardizedVectors) -> DataFrame:
    """Compute the Pearson ``correlation`` for each feature pair, or null if either feature is constant.

    For standardized features this reduces to a sum of products, so all pairs are computed in one pass.
    """
    names = vectors.scaler.names
    stds = vectors.scaler.stds
    with cached_points(vectors) as points:
        (gram_matrix,) = points.total(lambda block: [block.T @ block])
    rows = [
        (
            names[i],
            names[j],
            gram_matrix[i, j] / (vectors.n_rows - 1) if stds[i] and stds[j] else None,
        )
        for j in range(len(names))
        for i in range(j)
    ]
    return create_small_df(
        vectors.frame.sparkSession,
        rows,
        "feature STRING, other_feature STRING, correlation DOUBLE",
    )


def compute_drift(
    reference_df: DataFrame, current_df: DataFrame, scaler: Scaler
) -> DataFrame:
    """Compute drift between two sets of assembled vectors, using a scaler fitted on ``reference_df``.

    For each feature, return the ``mean_shift`` in standard deviations, the population
    ``stability_index`` over fixed bins, and a ``has_drifted`` flag based on that index. The result is
    empty if either input is empty. Features with zero variance in the reference data report the shift
    in their original units and use three bins: below, equal to and above the reference value.
    """
    names = scaler.names
    unit_scaler = replace(scaler, stds=tuple(std or 1.0 for std in scaler.stds))
    scaled_dfs = map(
        (unit_scaler if scaler.n_rows else scaler).transform, (reference_df, current_df)
    )
    combined_df = union_by_name(
        df.select("features", lit(period_idx).alias("later"))
        for period_idx, df in enumerate(scaled_dfs)
    )
    was_constant = get(lit([not std for std in scaler.stds]), "feature_no")
    sign_bin_value = signum(F.round("value", 9)) * 2 * BIN_RANGE_STDDEVS
    bin_value = when(was_constant, sign_bin_value).otherwise(col("value"))
    # A plain posexplode would add a filter on the whole vector; see ``assemble`` for why to avoid that.
    bins_df = (
        combined_df.select(
            "later", posexplode_outer("features").alias("feature_no", "value")
        )
        .groupBy(
            "feature_no",
            width_bucket(
                bin_value, lit(-BIN_RANGE_STDDEVS), lit(BIN_RANGE_STDDEVS), N_BINS
            ),
        )
        .agg(
            expr("count_if(later = 0) AS n_before"),
            expr("count_if(later = 1) AS n_after"),
            expr("sum(value) FILTER (WHERE later = 1) AS sum_after"),
        )
    )

    def bin_fraction(count_col: str) -> Column:
        return greatest(
            try_divide(
                count_col, F.sum(count_col).over(Window.partitionBy("feature_no"))
            ),
            lit(MIN_BIN_FRACTION),
        )

    reference_frac = bin_fraction("n_before")
    current_frac = bin_fraction("n_after")
    drift_df = (
        bins_df.withColumn(
            "change",
            (current_frac - reference_frac) * log(current_frac / reference_frac),
        )
        .groupBy("feature_no")
        .agg(
            try_divide(F.sum("sum_after"), F.sum("n_after")).alias("mean_shift"),
            F.sum("change").alias("stability_index"),
        )
    )
    return drift_df.where("mean_shift IS NOT NULL").select(
        get(lit(list(names)), "feature_no").alias("feature"),
        "*",
        (col("stability_index") > DRIFT_THRESHOLD).alias("has_drifted"),
    )


def compute_holdout_error(
    ratings_df: DataFrame, assignments_df: DataFrame, cutoff: int
) -> DataFrame:
    """Compute per-cluster RMSE on ratings at or after ``cutoff``, using earlier ratings as training data.

    ``baseline_rmse`` uses each movie's damped mean across all clusters as the prediction.
    ``segment_rmse`` uses its mean within the cluster, damped toward the baseline plus the cluster's
    rating bias. Clusters that capture user preferences have a lower error than the baseline.

    Ratings are pre-aggregated by cluster and movie, and errors are derived from the aggregated
    moments, so popular movies do not cause skew.
    """
    valid_df = clean_ratings(ratings_df).dropna(subset=["movie_id", "rating", "ts"])
    train_rating, holdout_rating = (
        when(in_split, col("rating"))
        for in_split in (col("ts") < cutoff, col("ts") >= cutoff)
    )
    stats_df = materialize(
        join_ratings_with_clusters(valid_df, assignments_df)
        .groupBy("cluster", "movie_id")
        .agg(
            F.count(train_rating).alias("n_past"),
            zeroifnull(F.sum(train_rating)).alias("sum_past"),
            F.count(holdout_rating).alias("n_later"),
            avg(holdout_rating).alias("mean_later"),
            var_pop(holdout_rating).alias("variance_later"),
        )
    )
    train_mean = try_divide(F.sum("sum_past"), F.sum("n_past"))
    global_mean = lit(stats_df.select(train_mean).first()[0]).cast("double")
    cluster_bias_df = stats_df.groupBy("cluster").agg(
        zeroifnull(train_mean - global_mean).alias("leniency")
    )

    movie_window = Window.partitionBy("movie_id")
    baseline_prediction = _damped_mean(
        F.sum("sum_past").over(movie_window),
        F.sum("n_past").over(movie_window),
        global_mean,
    )
    segment_prediction = _damped_mean(
        col("sum_past"), col("n_past"), col("baseline") + col("leniency")
    )
    return (
        join_dimension(
            stats_df.withColumn("baseline", baseline_prediction).where("n_later > 0"),
            cluster_bias_df,
            "cluster",
            "inner",
        )
        .groupBy("cluster")
        .agg(
            F.sum("n_later").alias("n_ratings"),
            _rmse(col("baseline")).alias("baseline_rmse"),
            _rmse(segment_prediction).alias("segment_rmse"),
        )
    )


def _damped_mean(total: Column, count: Column, prior: Column) -> Column:
    return (total + DAMPING * prior) / (count + DAMPING)


def _rmse(prediction: Column) -> Column:
    sq_error = col("variance_later") + (col("mean_later") - prediction) ** 2
    return sqrt(F.sum(sq_error * col("n_later")) / F.sum("n_later"))

"""Diagnostic jobs that validate the segments and detect when they need refitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, lit

from tastemap.functions.dates import SECONDS_PER_DAY
from tastemap.operators import diagnostics
from tastemap.operators.demographics import OccupationIndex
from tastemap.operators.features import FEATURE_NAMES, build_features
from tastemap.operators.kmeans import DEFAULT_K
from tastemap.operators.scaling import Scaler, assemble
from tastemap.plans.features import DEFAULT_CUTOFF, build_user_vectors
from tastemap.plans.scoring import train
from tastemap.sources.tables import read_rating_data
from tastemap.storage.folders import materialize

DRIFT_WINDOW_DAYS = 365


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations, since correlated features are double-counted in distances.

    Returns one row per feature pair, computed over users with complete features. ``correlation`` is null
    if either feature is constant.
    """
    return diagnostics.compute_correlations(
        build_user_vectors(read_rating_data(spark, data_dir))
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = DEFAULT_CUTOFF,
    window_days: int = DRIFT_WINDOW_DAYS,
) -> DataFrame:
    """Measure each feature's distribution drift since ``cutoff`` to help decide whether to refit.

    Counts, extremes and preferences grow with the observation period, so the two windows have equal
    length: ``window_days`` on each side of the cutoff, capped at the days the ratings cover on both sides.
    Returns one row per feature with ``mean_shift``, ``stability_index`` and a ``has_drifted`` flag.
    """
    data = read_rating_data(spark, data_dir)
    ts = col("ts")
    min_ts, max_ts = data.ratings.select(
        ifnull(F.min(ts), lit(cutoff)), ifnull(F.max(ts), lit(cutoff))
    ).first()
    window_secs = SECONDS_PER_DAY * min(
        window_days, min(cutoff - 1 - min_ts, max_ts - cutoff) // SECONDS_PER_DAY + 1
    )
    occupation_index = OccupationIndex.fit(data.users)
    baseline_df = materialize(
        build_features(
            data.where(ts.between(cutoff - window_secs, cutoff - 1)), occupation_index
        )
    )
    current_df = build_features(
        data.where(ts.between(cutoff, cutoff + window_secs - 1)), occupation_index
    )
    baseline_df, current_df = (
        assemble(df, FEATURE_NAMES) for df in (baseline_df, current_df)
    )
    return diagnostics.compute_drift(
        baseline_df, current_df, Scaler.fit(baseline_df, FEATURE_NAMES)
    )


def segment_holdout_error(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF, k: int = DEFAULT_K
) -> DataFrame:
    """Evaluate whether segments trained on data before ``cutoff`` predict later ratings better than movie means.

    Returns one row per segment with holdout ratings: their count (``n_ratings``) and the root mean squared
    error without the segment (``baseline_rmse``) and with it (``segment_rmse``).
    """
    data = read_rating_data(spark, data_dir)
    _, assignments_df = train(data.where(col("ts") < cutoff), k)
    return diagnostics.compute_holdout_error(data.ratings, assignments_df, cutoff)

"""Jobs that use existing segments without fitting new centers.

If ``model_dir`` (the output directory of a segmentation run) is given, the jobs use that model's occupation
labels, scaler and centers. Otherwise they read the ``given_centers`` table, whose centers are already
standardized and hold the 27 features in the standard order, and fit the scaler on the input users.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators import profiles
from tastemap.operators.centers import (
    Centers,
    CenterTable,
    log_invalid_centers,
    load_valid_centers,
)
from tastemap.operators.features import FEATURE_NAMES, TOTAL_NAMES
from tastemap.operators.model import SegmentModel
from tastemap.operators.silhouettes import with_silhouettes
from tastemap.plans.features import build_user_vectors
from tastemap.runtime import run_concurrently
from tastemap.sources.tables import read_rating_data, read_table
from tastemap.storage.folders import TableFolder, materialize


def assign_to_given_centers(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign each user to the nearest stored center, breaking ties by lowest id.

    Centers that do not have 27 finite values are logged and skipped.
    """
    return _load_members(spark, data_dir, model_dir).select(
        "user_id", "cluster", "sq_distance"
    )


def user_silhouettes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each user's silhouette score, from -1 (closer to another segment) to 1.

    Returns one row per user, without sampling. ``silhouette`` compares ``own_distance``, the mean squared
    distance to the segment's other members, with ``other_distance``, the same for the nearest other segment.
    """
    members = materialize(
        _load_members(spark, data_dir, model_dir).select(
            "user_id", "cluster", "features"
        )
    )
    scored = with_silhouettes(members, "cluster", len(FEATURE_NAMES))
    return scored.select(
        "user_id", "cluster", "own_distance", "other_distance", "silhouette"
    )


def cluster_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Export each segment's users with their demographics and rating statistics to ``members/cluster=<id>``.

    The previous export is moved out of the output directory; see ``TableFolder.export``.
    """
    users = read_table(spark, data_dir, "user_profiles")
    members = profiles.with_profiles(_load_members(spark, data_dir, model_dir), users)
    return TableFolder(spark, output_dir).export(
        "members", members, partition_by=["cluster"]
    )


def cluster_profile(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Profile each segment by size, mean age, share of women, mean rating and activity.

    Returns one row per non-empty segment. Members are weighted equally regardless of their rating count,
    and values are rounded for display.
    """
    return profiles.profile_clusters(_load_members(spark, data_dir, model_dir))


def cluster_top_occupations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List the five most frequent occupations in each segment.

    Returns one row per segment and 1-based rank (``place``). Null counts as an occupation. Ties are broken
    in code point order, nulls first.
    """
    users = read_table(spark, data_dir, "user_profiles")
    return profiles.get_top_occupations(
        _load_members(spark, data_dir, model_dir), users
    )


def cluster_genre_taste(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each segment's genre preferences: rating count, rater count, mean rating and lift.

    Returns one row per non-empty segment and genre. A ``lift`` of 2 means that the genre's share of the
    segment's ratings is twice its share across all segments.
    """
    return profiles.compute_genre_preferences(
        _load_members(spark, data_dir, model_dir, keep=TOTAL_NAMES)
    )


def cluster_top_movies(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List the top ten movies in each segment by number of raters.

    Returns one row per segment and 1-based rank (``place``). Counting distinct raters prevents a single
    account from inflating a movie's rank. Movies missing from the movies table are included with a null title.
    """
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    return profiles.get_most_rated_movies(
        _load_members(spark, data_dir, model_dir), ratings, movies
    )


def approx_cluster_reach(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate each segment's number of distinct rated movies and median rating count per user.

    Returns one row per non-empty segment. ``n_users`` and the rating row count ``n_rows`` are exact, while
    ``n_movies`` and ``median_num_ratings`` are approximated with sketches.
    """
    return profiles.estimate_reach(
        _load_members(spark, data_dir, model_dir),
        read_table(spark, data_dir, "ratings"),
    )


def read_input_centers(spark: SparkSession, data_dir: str) -> Centers | CenterTable:
    """Load the valid stored centers, with no limit on their number, and log invalid counts by reason."""
    centers_df = read_table(spark, data_dir, "given_centers").withColumnRenamed(
        "center_id", "cluster"
    )
    log_invalid_centers(centers_df, len(FEATURE_NAMES))
    return load_valid_centers(centers_df, len(FEATURE_NAMES))


def _load_members(
    spark: SparkSession, data_dir: str, model_dir: str | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return users with complete features, plus ``cluster``, ``sq_distance`` and any totals named in ``keep``."""
    data = read_rating_data(spark, data_dir)
    if model_dir:
        model = SegmentModel.load(TableFolder(spark, model_dir))
        return model.assign(materialize(model.features(data, keep)))
    centers, vectors = run_concurrently(
        spark,
        lambda: read_input_centers(spark, data_dir),
        lambda: build_user_vectors(data, keep=keep),
    )
    return centers.assign(vectors.frame)

"""Segment profiles and summary statistics.

``members`` always has one row per user with ``cluster`` and the user's unscaled features. All
aggregates use map-side partial aggregation, so a segment containing most users does not cause skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    sort_array,
    struct,
    try_divide,
)

from tastemap.functions.genres import build_genre_structs
from tastemap.functions.numbers import round_half_away
from tastemap.operators.evaluation import ClusterStats
from tastemap.operators.exploration import (
    QUANTILE_ACCURACY,
    estimate_distinct,
    count_users_by,
)
from tastemap.operators.features import clean_ratings
from tastemap.operators.joins import join_dimension
from tastemap.operators.ranking import top_n_per_group
from tastemap.operators.scaling import Scaler
from tastemap.runtime import create_small_df
from tastemap.storage.folders import materialize

# Standardized values with a magnitude below this threshold are reported as 0.
EPSILON = 1e-9


def profile_clusters(members: DataFrame) -> DataFrame:
    """Return each cluster's size and rounded mean age, percentage of women, mean rating and mean rating count."""
    return members.groupBy("cluster").agg(
        count("*").alias("n_users"),
        round_half_away(avg("age"), 1).alias("avg_age"),
        round_half_away(avg(col("gender_num") * 100), 1).alias("pct_female"),
        round_half_away(avg("avg_rating"), 3).alias("avg_rating"),
        round_half_away(avg("num_ratings"), 1).alias("avg_num_ratings"),
    )


def with_profiles(members: DataFrame, users: DataFrame) -> DataFrame:
    """Join each member's cluster and rating statistics to their original row in ``users``."""
    return members.select("user_id", "cluster", "avg_rating", "num_ratings").join(
        users, "user_id"
    )


def get_top_occupations(members: DataFrame, users: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most frequent occupations per cluster as strings; ties sort nulls first, then by code point."""
    occupation = col("occupation").cast("string").alias("occupation")
    counts = count_users_by(with_profiles(members, users), "cluster", occupation)
    return top_n_per_group(counts, ["cluster"], [-col("n_users"), "occupation"], n)


def describe_clusters(
    members: DataFrame, users: DataFrame, centers: DataFrame, n_coordinates: int = 8
) -> DataFrame:
    """Return one row per non-empty cluster with its profile, top occupations and first center coordinates."""
    ranked = sort_array(collect_list(struct("place", "occupation", "n_users")))
    occupations = (
        get_top_occupations(members, users)
        .groupBy("cluster")
        .agg(
            ranked["occupation"].alias("top_occupations"),
            ranked["n_users"].alias("top_counts"),
        )
    )
    center_heads = centers.select(
        "cluster", F.slice("center", 1, n_coordinates).alias("center_head")
    )
    return (
        profile_clusters(members)
        .join(occupations, "cluster", "left")
        .join(center_heads, "cluster", "left")
    )


def get_center_coordinates(
    spark: SparkSession, cluster_stats: ClusterStats, scaler: Scaler
) -> DataFrame:
    """Return one row per center and feature, in both standardized and original units."""

    def snap_to_zero(value: float) -> float:
        return 0.0 if abs(value) < EPSILON else value

    centers = cluster_stats.centers
    rows = [
        (
            cluster,
            name,
            i,
            snap_to_zero(center[i]),
            snap_to_zero(center[i] * scaler.stds[i] + scaler.means[i]),
            size,
        )
        for cluster, center, size in zip(
            centers.ids, centers.coordinates, cluster_stats.sizes
        )
        for i, name in enumerate(scaler.names)
    ]
    columns_ddl = "feature STRING, feature_no INT, center DOUBLE, center_raw DOUBLE, n_users BIGINT"
    return create_small_df(spark, rows, f"cluster {centers.id_type}, {columns_ddl}")


def get_exemplars_and_outliers(members: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` members nearest to ('exemplar') and farthest from ('outlier') each cluster's center.

    Distances are compared at six decimals to ignore floating-point noise; ties go to the lower user id.
    """
    candidates = members.select(
        "cluster",
        explode(lit(["exemplar", "outlier"])).alias("kind"),
        "user_id",
        "sq_distance",
        "num_ratings",
        "avg_rating",
    )
    signed_distance = expr("round(sq_distance, 6) * if(kind = 'outlier', -1, 1)")
    return top_n_per_group(
        candidates, ["cluster", "kind"], [signed_distance, "user_id"], n
    )


def compute_genre_preferences(members: DataFrame) -> DataFrame:
    """Compute the rating count, rater count, mean rating and lift for each cluster and genre.

    Lift is the genre's share of the cluster's ratings divided by its share of all members' ratings.
    ``members`` must include the per-user totals, which avoids a second pass over the ratings.
    """
    genres = build_genre_structs(
        n_ratings="sum(n_{slug})",
        n_raters="count_if(n_{slug} > 0)",
        avg_rating="try_divide(sum(sum_{slug}), sum(n_{slug}))",
    )
    cluster_totals = members.groupBy("cluster").agg(
        F.sum("n_ratings").alias("n_all"), genres.alias("genres")
    )
    genre_window = Window.partitionBy("genre")
    baseline_share = try_divide(
        F.sum("n_ratings").over(genre_window), F.sum("n_all").over(genre_window)
    )
    return (
        cluster_totals.select("cluster", "n_all", inline("genres"))
        .withColumn(
            "lift", try_divide(try_divide("n_ratings", "n_all"), baseline_share)
        )
        .drop("n_all")
    )


def join_ratings_with_clusters(ratings: DataFrame, members: DataFrame) -> DataFrame:
    """Add each user's ``cluster`` to their ratings, dropping ratings from non-members."""
    return join_dimension(
        ratings, members.select("user_id", "cluster"), "user_id", "inner"
    )


def get_most_rated_movies(
    members: DataFrame, ratings: DataFrame, movies: DataFrame, n: int = 10
) -> DataFrame:
    """Return each cluster's top ``n`` movies by rater count, even if not in ``movies``; ties go to the lower id."""
    valid_ratings = clean_ratings(ratings).where(
        "movie_id IS NOT NULL AND rating IS NOT NULL"
    )
    movie_stats = (
        join_ratings_with_clusters(valid_ratings, members)
        .groupBy("cluster", "movie_id")
        .agg(
            count_distinct("user_id").alias("n_raters"),
            avg("rating").alias("avg_rating"),
        )
    )
    top_movies = materialize(
        top_n_per_group(movie_stats, ["cluster"], [-col("n_raters"), "movie_id"], n)
    )
    # Filter the movies table to the top movies first to avoid shuffling the other titles.
    titles = join_dimension(
        movies, top_movies.select("movie_id").distinct(), "movie_id", "inner"
    )
    with_titles = top_movies.join(titles, "movie_id", "left")
    return with_titles.select(
        "cluster", "place", "movie_id", "title", "n_raters", "avg_rating"
    )


def estimate_reach(members: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return exact user and rating row counts per cluster, plus approximate distinct movies and median activity."""
    user_stats = members.groupBy("cluster").agg(
        count("*").alias("n_users"),
        percentile_approx("num_ratings", 0.5, QUANTILE_ACCURACY).alias(
            "median_num_ratings"
        ),
    )
    grouped_ratings = join_ratings_with_clusters(ratings, members).groupBy("cluster")
    rating_stats = grouped_ratings.agg(
        count("*").alias("n_rows"), estimate_distinct("movie_id").alias("n_movies")
    )
    joined = user_stats.join(rating_stats, "cluster", "left")
    return joined.select(
        "cluster", "n_users", "n_rows", "n_movies", "median_num_ratings"
    )


def count_cluster_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count users per ``(from_cluster, to_cluster)`` pair; a null cluster means the user was unassigned."""
    from_clusters = before.select("user_id", col("cluster").alias("from_cluster"))
    to_clusters = after.select("user_id", col("cluster").alias("to_cluster"))
    return count_users_by(
        from_clusters.join(to_clusters, "user_id", "full"), "from_cluster", "to_cluster"
    )

"""Recommend each segment's top-rated movies to members who have not rated them.

To avoid joining users to all of their segment's movies, the movies are ranked once per segment and
the ranks each user has rated are stored in 64-bit masks. Only the masks that could contain a user's
first unseen ranks are scanned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_count, col, count_distinct, explode, expr

from tastemap.operators.features import clean_ratings
from tastemap.operators.joins import join_dimension
from tastemap.operators.profiles import join_ratings_with_clusters
from tastemap.operators.ranking import with_row_number, top_n_per_group
from tastemap.storage.folders import materialize

DEFAULT_TOP_N = 10
MIN_RATERS = 5


def recommend(
    members: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    n: int = DEFAULT_TOP_N,
    min_raters: int = MIN_RATERS,
) -> DataFrame:
    """Return each member's top ``n`` movies by segment mean rating, excluding any they have a rating row for.

    The output columns are user_id, place (1-based), cluster, movie_id, title, score and n_raters. A movie
    is a candidate if it is in ``movies`` and at least ``min_raters`` segment members gave it a finite
    rating. Ties are broken by higher rater count, then lower movie id.
    """
    members = members.select("user_id", "cluster")
    member_ratings = join_ratings_with_clusters(
        clean_ratings(ratings).select("user_id", "movie_id", "rating"), members
    )
    rankings = materialize(_rank_candidate_movies(member_ratings, movies, min_raters))
    positions = rankings.select("movie_id", col("cluster").alias("chart"), "position")
    seen = join_dimension(
        member_ratings.drop("rating"), positions, "movie_id", "inner"
    ).where("chart = cluster")

    bounds = rankings.groupBy("cluster").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    unseen = _get_unseen_positions(
        join_dimension(members, bounds, "cluster", "inner"), seen, n
    )
    top_positions = materialize(top_n_per_group(unseen, ["user_id"], ["position"], n))
    recommendations = join_dimension(top_positions, rankings, "position", "inner")
    return recommendations.select(
        "user_id", "place", "cluster", "movie_id", "title", "score", "n_raters"
    )


def _rank_candidate_movies(
    member_ratings: DataFrame, movies: DataFrame, min_raters: int
) -> DataFrame:
    """Assign each candidate movie a global ``position``, ordered by cluster and then by descending score."""
    scores = (
        member_ratings.where("rating IS NOT NULL AND movie_id IS NOT NULL")
        .groupBy("cluster", "movie_id")
        .agg(avg("rating").alias("score"), count_distinct("user_id").alias("n_raters"))
        .where(col("n_raters") >= min_raters)
        .join(movies.select("movie_id", "title"), "movie_id")
    )
    # Round scores so that means differing only by floating-point summation order count as ties.
    return with_row_number(
        materialize(scores),
        ["cluster", -F.round("score", 12), -col("n_raters"), "movie_id"],
    )


def _get_unseen_positions(users: DataFrame, seen: DataFrame, n: int) -> DataFrame:
    """Return a superset of each user's first ``n`` unseen positions between ``first`` and ``last``."""
    masks = materialize(
        seen.groupBy("user_id", expr("position div 64").alias("block")).agg(
            expr("bit_or(shiftleft(1L, int(position % 64))) AS mask")
        )
    )
    seen_counts = masks.groupBy("user_id").agg(F.sum(bit_count("mask")).alias("n_seen"))
    blocks_expr = (
        f"sequence(first div 64, least(first + ifnull(n_seen, 0) + {n}, last) div 64)"
    )
    is_unseen = "position BETWEEN first AND last AND getbit(ifnull(mask, 0L), int(position % 64)) = 0"
    unseen_expr = f"slice(filter(sequence(block * 64, block * 64 + 63), position -> {is_unseen}), 1, {n})"
    return (
        users.join(seen_counts, "user_id", "left")
        .withColumn("block", explode(expr(blocks_expr)))
        .join(masks, ["user_id", "block"], "left")
        .select("user_id", explode(expr(unseen_expr)).alias("position"))
    )

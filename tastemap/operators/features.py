"""Computes the 27 user features: five rating statistics, three demographics and 19 genre preferences.

Features are derived from *totals*: per-user counts, sums, minimums and maximums. Totals require a
single aggregation over the ratings, and Spark's partial aggregation prevents very active users from
causing skew. Totals are mergeable, so new ratings can be added without reprocessing old ones.

Null, NaN and infinite ratings are ignored. Duplicate and out-of-range ratings are included.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    count,
    explode,
    expr,
    lit,
    split,
    transform,
    trim,
)

from tastemap.functions.genres import GENRE_SLUGS, has_genre
from tastemap.functions.numbers import finite_or_null
from tastemap.operators.demographics import (
    DEMOGRAPHIC_FEATURES,
    OccupationIndex,
    encode_demographics,
)
from tastemap.operators.joins import (
    SALT_COLUMN,
    HotKeys,
    get_broadcast_limit,
    join_dimension,
    measure_size_bytes,
)
from tastemap.runtime import run_concurrently
from tastemap.sources.tables import RatingData

# The next four dicts map output column names to SQL expressions.
RATING_TOTALS = {
    "n_rows": "count(*)",
    "n_ratings": "count(rating)",
    "rating_sum": "ifnull(sum(rating), 0)",
    "rating_scatter": "ifnull(var_pop(rating), 0) * count(rating)",
    "lowest": "min(rating)",
    "highest": "max(rating)",
}
GENRE_TOTALS = {
    **{
        f"n_{slug}": f"count(*) FILTER (WHERE {has_genre(slug)})"
        for slug in GENRE_SLUGS
    },
    **{
        f"sum_{slug}": f"coalesce(sum(stars) FILTER (WHERE {has_genre(slug)}), 0D)"
        for slug in GENRE_SLUGS
    },
}
RATING_FEATURES = {
    "num_ratings": "double(n_ratings)",
    "avg_rating": "try_divide(rating_sum, n_ratings)",
    "std_rating": "if(lowest < highest, sqrt(try_divide(rating_scatter, n_ratings - 1)), 0)",
    "min_rating": "lowest",
    "max_rating": "highest",
}
PREFERENCE_FEATURES = {
    f"pref_{slug}": f"sum_{slug} / greatest(n_{slug}, 1L)" for slug in GENRE_SLUGS
}

# The order of the features in every vector and center.
FEATURE_NAMES = (*RATING_FEATURES, *DEMOGRAPHIC_FEATURES, *PREFERENCE_FEATURES)
FEATURES_SCHEMA = ", ".join(
    ["user_id BIGINT", *(f"{name} DOUBLE" for name in FEATURE_NAMES)]
)
TOTAL_NAMES = (*RATING_TOTALS, *GENRE_TOTALS)


def _to_aliased_exprs(column_exprs: dict[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in column_exprs.items()]


def _aggregate_per_user(df: DataFrame, agg_exprs: dict[str, str]) -> DataFrame:
    return df.groupBy("user_id").agg(*map(expr, _to_aliased_exprs(agg_exprs)))


def clean_ratings(ratings_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite ratings with null."""
    return ratings_df.withColumn("rating", finite_or_null("rating"))


def with_genres(ratings_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Add ``genre_bits`` to each rating, leaving it null for null or unmatched movie ids."""
    return join_dimension(
        ratings_df, movies_df.select("movie_id", "genre_bits"), "movie_id"
    )


def compute_rating_totals(ratings_df: DataFrame) -> DataFrame:
    """Compute ``RATING_TOTALS`` per user_id, including the null group."""
    return _aggregate_per_user(clean_ratings(ratings_df), RATING_TOTALS)


def compute_user_totals(ratings_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Compute ``RATING_TOTALS`` and ``GENRE_TOTALS`` per user_id, including the null group.

    If the movies table is too large to broadcast, the shuffle join spreads each user's ratings across
    partitions, and partial aggregation would emit one wide row per rating. The narrow rows are therefore
    repartitioned by user first, with hot keys salted, so only about one wide row per user is shuffled.
    """
    spark = ratings_df.sparkSession
    genres_df = movies_df.select("movie_id", "genre_bits")
    ratings_df = ratings_df.select("user_id", "movie_id", "rating")
    if measure_size_bytes(genres_df) <= get_broadcast_limit(spark):
        joined_df = ratings_df.join(broadcast(genres_df), "movie_id", "left")
    else:
        samplers = (
            partial(HotKeys.sampled, ratings_df, key) for key in ("movie_id", "user_id")
        )
        hot_movies, hot_users = run_concurrently(spark, *samplers)
        joined_df = (
            hot_users.salt(hot_movies.join(ratings_df, genres_df))
            .drop("movie_id")
            .repartition("user_id", SALT_COLUMN)
        )
    # The 38 genre aggregates run a third faster on non-nullable inputs.
    prepared_df = clean_ratings(joined_df).selectExpr(
        "user_id",
        "rating",
        "coalesce(rating, 0D) AS stars",
        "coalesce(if(rating IS NULL, 0, genre_bits), 0) AS genre_bits",
    )
    return _aggregate_per_user(prepared_df, RATING_TOTALS | GENRE_TOTALS)


def merge_totals(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Merge old and new totals for each user in ``new_df``. ``had_totals`` flags users found in ``old_df``.

    Sums of squared deviations are combined with the pairwise update of Chan, Golub and LeVeque (1979).
    """
    merge_exprs = {
        name: f"new.{name} + coalesce(old.{name}, 0)" for name in TOTAL_NAMES
    }
    mean_delta = "try_divide(new.rating_sum, new.n_ratings) - try_divide(old.rating_sum, old.n_ratings)"
    weight = "try_divide(double(new.n_ratings) * old.n_ratings, new.n_ratings + old.n_ratings)"
    merge_exprs["rating_scatter"] += f" + ifnull(pow({mean_delta}, 2) * {weight}, 0)"
    merge_exprs["lowest"] = "least(new.lowest, old.lowest)"
    merge_exprs["highest"] = "greatest(new.highest, old.highest)"
    joined_df = new_df.alias("new").join(old_df.alias("old"), "user_id", "left")
    return joined_df.selectExpr(
        "user_id",
        *_to_aliased_exprs(merge_exprs),
        "old.n_rows IS NOT NULL AS had_totals",
    )


def compute_rating_statistics(totals_df: DataFrame) -> DataFrame:
    """Return user_id and the five rating statistics, using the sample standard deviation (0 if undefined)."""
    return totals_df.where("user_id IS NOT NULL").selectExpr(
        "user_id", *_to_aliased_exprs(RATING_FEATURES)
    )


def compute_genre_preferences(totals_df: DataFrame) -> DataFrame:
    """Return user_id and the mean rating per genre, with 0 for genres the user has not rated."""
    return totals_df.where("user_id IS NOT NULL").selectExpr(
        "user_id", *_to_aliased_exprs(PREFERENCE_FEATURES)
    )


def features_from_totals(
    totals_df: DataFrame,
    demographics_df: DataFrame,
    keep: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join totals with demographics and return user_id and the 27 features.

    ``keep`` lists extra columns to include: any of the totals, or ``has_profile``, which is null after
    an outer join for users missing from ``demographics_df``.
    """
    joined_df = totals_df.join(
        demographics_df.withColumn("has_profile", lit(True)), "user_id", how
    )
    return joined_df.selectExpr(
        "user_id",
        *_to_aliased_exprs(RATING_FEATURES),
        *DEMOGRAPHIC_FEATURES,
        *_to_aliased_exprs(PREFERENCE_FEATURES),
        *keep,
    )


def build_features(
    data: RatingData,
    occupation_index: OccupationIndex | None = None,
    keep: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Build features for every user with a profile and at least one rating row.

    ``keep`` adds extra columns and ``how`` sets the join type, as in ``features_from_totals``.
    """
    totals_df, demographics_df = run_concurrently(
        data.ratings.sparkSession,
        lambda: compute_user_totals(data.ratings, data.movies),
        lambda: encode_demographics(data.users, occupation_index),
    )
    return features_from_totals(totals_df, demographics_df, keep, how)


def preview_features(
    features_df: DataFrame, n_users: int = 5, n_features: int = 6
) -> DataFrame:
    """Return the first ``n_features`` features for the ``n_users`` users with the lowest ids."""
    return (
        features_df.select("user_id", *FEATURE_NAMES[:n_features])
        .orderBy("user_id")
        .limit(n_users)
    )


def compute_tag_preferences(ratings_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Compute each user's rating count and mean rating per tag in ``genres_str``.

    Tags are pipe-delimited, trimmed, deduplicated and matched exactly; empty tags are dropped. They are
    parsed once per movie, and ratings fan out per tag only within the task that aggregates them.
    """
    tags = array_distinct(transform(split("genres_str", r"\|"), lambda tag: trim(tag)))
    movie_tags_df = movies_df.select("movie_id", explode(tags).alias("tag")).where(
        "tag != ''"
    )
    valid_df = clean_ratings(ratings_df).where(
        "user_id IS NOT NULL AND rating IS NOT NULL"
    )
    return (
        join_dimension(valid_df, movie_tags_df, "movie_id", "inner")
        .groupBy("user_id", "tag")
        .agg(count("*").alias("n_ratings"), avg("rating").alias("avg_rating"))
    )

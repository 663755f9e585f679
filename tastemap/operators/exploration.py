"""Exploratory data analysis of ratings, users and features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    col,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tastemap.functions.genres import GENRES, genre_names_from_bits
from tastemap.operators.features import clean_ratings, with_genres
from tastemap.operators.ranking import top
from tastemap.runtime import create_small_df, union_by_name

# 2^14 HyperLogLog buckets give a standard error of 0.8% in 8 kB per sketch.
SKETCH_LOG_BUCKETS = 14
# Approximate quantiles have a relative rank error of at most 1/4000.
QUANTILE_ACCURACY = 4_000


def estimate_distinct(id_col: Column | str) -> Column:
    """Return an aggregate expression that estimates the number of distinct non-null ids."""
    return hll_sketch_estimate(hll_sketch_agg(id_col, SKETCH_LOG_BUCKETS))


def compute_overview(
    ratings_df: DataFrame, user_counts_df: DataFrame | None = None
) -> DataFrame:
    """Return one row with the distinct user, distinct movie and total row counts.

    Null counts as a distinct id. Each id column is scanned separately, which costs half as much as
    two distinct counts in one aggregation. Pass precomputed ``n_rows`` per user as ``user_counts_df``
    to skip the user_id scan.
    """
    if user_counts_df is None:
        user_counts_df = ratings_df.groupBy("user_id").agg(F.count("*").alias("n_rows"))
    distinct_movies_df = (
        ratings_df.select("movie_id").distinct().select(lit(1).alias("movie"))
    )
    return union_by_name([user_counts_df.select("n_rows"), distinct_movies_df]).agg(
        F.count("n_rows").alias("n_users"),
        F.count("movie").alias("n_movies"),
        zeroifnull(F.sum("n_rows")).alias("n_ratings"),
    )


def estimate_overview(ratings_df: DataFrame) -> DataFrame:
    """Return one row with approximate distinct user, movie and pair counts, and the total row count.

    Only sketches are shuffled.
    """
    pair_hash = when(
        isnotnull("user_id") & isnotnull("movie_id"), xxhash64("user_id", "movie_id")
    )
    return ratings_df.agg(
        estimate_distinct("user_id").alias("n_users"),
        estimate_distinct("movie_id").alias("n_movies"),
        estimate_distinct(pair_hash).alias("n_pairs"),
        F.count("*").alias("n_ratings"),
    )


def count_rows_by_rating(ratings_df: DataFrame) -> DataFrame:
    """Return ``n_rows`` per rating value, grouping NaN and infinite ratings with null."""
    return clean_ratings(ratings_df).groupBy("rating").agg(F.count("*").alias("n_rows"))


def describe_ratings(ratings_df: DataFrame) -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, min and max of the finite ratings."""
    return clean_ratings(ratings_df).agg(
        F.count("rating").alias("n_ratings"),
        avg("rating").alias("avg_rating"),
        stddev_samp("rating").alias("std_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def _describe_counts(counts_df: DataFrame) -> DataFrame:
    """Derive the ``describe_ratings`` statistics from ``count_rows_by_rating`` output to avoid a second scan."""
    rating = col("rating")
    n_rows = when(isnotnull("rating"), col("n_rows"))
    count = zeroifnull(F.sum(n_rows))
    mean = try_divide(F.sum(rating * n_rows), count)
    deviations_df = counts_df.withColumn(
        "scatter", n_rows * (rating - counts_df.select(mean).scalar()) ** 2
    )
    return deviations_df.agg(
        count,
        mean,
        sqrt(try_divide(F.sum("scatter"), count - 1)),
        F.min(rating),
        F.max(rating),
    )


def count_users_by(users_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``n_users`` grouped by the exact values of ``columns``, including nulls."""
    return users_df.groupBy(*columns).agg(F.count("*").alias("n_users"))


def get_top_occupations(users_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent occupations as strings, breaking ties by code point with nulls first."""
    counts_df = count_users_by(
        users_df, col("occupation").cast("string").alias("occupation")
    )
    return top(counts_df, [-col("n_users"), "occupation"], n)


def compute_genre_stats(ratings_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Compute the movie count, rating count, distinct rater count and mean rating per genre.

    Grouping sets aggregate the ratings by user and by genre combination in one pass. Only the
    combinations are exploded to one row per genre, never the individual ratings.
    """
    joined_df = with_genres(
        clean_ratings(ratings_df).where("rating IS NOT NULL"), movies_df
    )
    aggregated_df = (
        joined_df.withColumn("combination", col("genre_bits"))
        .groupingSets([["user_id"], ["combination"]], "user_id", "combination")
        .agg(
            bit_or("genre_bits").alias("genre_bits"),
            when(isnotnull("combination"), F.count("*")).alias("n_ratings"),
            when(isnotnull("combination"), F.sum("rating")).alias("rating_sum"),
        )
        .withColumn("n_raters", isnotnull("user_id").cast("int"))
    )
    movie_counts_df = movies_df.select("genre_bits", lit(1).alias("n_movies"))
    sum_exprs = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("n_movies", "n_ratings", "n_raters", "rating_sum")
    ]
    combinations_df = (
        union_by_name([aggregated_df, movie_counts_df])
        .groupBy("genre_bits")
        .agg(*sum_exprs)
    )
    all_genres_df = create_small_df(
        ratings_df.sparkSession, zip(GENRES), "genre STRING"
    )
    return (
        union_by_name(
            [
                combinations_df.withColumn("genre", explode(genre_names_from_bits())),
                all_genres_df,
            ]
        )
        .groupBy("genre")
        .agg(*sum_exprs)
        .withColumn("avg_rating", try_divide("rating_sum", "n_ratings"))
        .drop("rating_sum")
    )


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate quantile and exact non-null count for each column and percentile."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        df.select(posexplode(array(*columns)).alias("feature_no", "value"))
        .groupBy("feature_no")
        .agg(
            F.count("value").alias("n_values"),
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    feature_names_df = create_small_df(
        df.sparkSession, enumerate(columns), "feature_no INT, feature STRING"
    )
    return (
        feature_names_df.join(quantiles_df, "feature_no", "left")
        .fillna({"n_values": 0})
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percentile"))
        .select(
            "feature",
            "percentile",
            "n_values",
            get("quantiles", "place").alias("value"),
        )
    )


def build_exploration_report(
    ratings_df: DataFrame, users_df: DataFrame, user_counts_df: DataFrame | None = None
) -> DataFrame:
    """Build the exploration report in long format, with columns section, label, rating and value.

    Each section reads only the columns it needs, so inputs should be columnar tables, not parsed text.
    See ``compute_overview`` for ``user_counts_df``.
    """

    def unpivot_metrics(metrics_df: DataFrame, *labels: str) -> DataFrame:
        return metrics_df.toDF(*labels).unpivot([], list(labels), "label", "value")

    counts_df = count_rows_by_rating(ratings_df)
    sections = {
        "overview": unpivot_metrics(
            compute_overview(ratings_df, user_counts_df), "users", "movies", "ratings"
        ),
        "rating_distribution": counts_df.toDF("rating", "value"),
        "rating_summary": unpivot_metrics(
            _describe_counts(counts_df), "count", "mean", "stddev", "min", "max"
        ),
        "gender": count_users_by(users_df, "gender").toDF("label", "value"),
        "occupation": get_top_occupations(users_df)
        .drop("place")
        .toDF("label", "value"),
    }
    report_df = union_by_name(
        df.withColumn("section", lit(name)) for name, df in sections.items()
    )
    return report_df.select("section", "label", "rating", "value")

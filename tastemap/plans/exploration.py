"""Jobs that profile and validate the input data before model fitting."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastemap.operators import exploration, quality
from tastemap.operators.features import FEATURE_NAMES, build_features
from tastemap.runtime import run_concurrently, union_by_name
from tastemap.sources.layouts import DIALECTS, Dialect
from tastemap.sources.tables import read_movies, read_rating_data, read_table
from tastemap.sources.text_files import read_rows
from tastemap.storage.folders import materialize

PERCENTILES = (1, 25, 50, 75, 99)


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw rating and user files of both dialects, one metric per row.

    Reports, per dialect: user, movie and rating counts, the rating distribution and summary statistics,
    user counts by gender, and the ten most frequent occupations. Rows are not deduplicated.
    """

    def build_dialect_report(dialect: Dialect) -> DataFrame:
        ratings_df, users_df = run_concurrently(
            spark,
            lambda: materialize(read_rows(spark, data_dir, dialect.ratings).drop("ts")),
            lambda: materialize(
                read_rows(spark, data_dir, dialect.users).select("gender", "occupation")
            ),
        )
        report_df = exploration.build_exploration_report(ratings_df, users_df)
        return report_df.select(lit(dialect.code).alias("dialect"), "*")

    return union_by_name(
        run_concurrently(
            spark, *(partial(build_dialect_report, dialect) for dialect in DIALECTS)
        )
    )


def rating_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users, distinct movies and total rows in the ratings table.

    Returns one row. A null id counts as one user or movie, and rows without a rating are included.
    """
    return exploration.compute_overview(read_table(spark, data_dir, "ratings"))


def approx_rating_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, movies and user-movie pairs when exact counts are too expensive.

    Returns one row. The estimates exclude null ids and are typically within 1%; ``n_ratings`` is exact.
    """
    return exploration.estimate_overview(read_table(spark, data_dir, "ratings"))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each rating value.

    Half-star and out-of-range values get their own rows so that invalid input is visible. Null, NaN and
    infinite ratings are grouped under null.
    """
    return exploration.count_rows_by_rating(read_table(spark, data_dir, "ratings"))


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of the finite ratings.

    Returns one row. The standard deviation is null if there are fewer than two ratings.
    """
    return exploration.describe_ratings(read_table(spark, data_dir, "ratings"))


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by raw gender value, without normalization.

    Null and the empty string are separate groups. Only 'F' is encoded as female in the features, so
    inconsistent spellings should be fixed at the source.
    """
    return exploration.count_users_by(
        read_table(spark, data_dir, "user_profiles"), "gender"
    )


def top_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent occupations among all users.

    ``place`` is the 1-based rank. Strings are compared exactly, and ties are ordered by code point, nulls first.
    """
    return exploration.get_top_occupations(read_table(spark, data_dir, "user_profiles"))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data behind each genre preference: movie, rating and user counts, and mean rating.

    Returns one row for each of the 19 genres. A rating counts once for every genre of its movie, and is
    excluded if the movie is missing from the movies table.
    """
    return exploration.compute_genre_stats(
        read_table(spark, data_dir, "ratings"), read_movies(spark, data_dir)
    )


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run twelve data quality checks for missing values, out-of-range ratings, duplicates and unmatched ids.

    Returns one row per ``check_name`` with the number of failing rows (``n_found``) and the checked table's
    row count (``n_rows``). Run this before segmentation, which processes such rows as is.
    """
    return quality.run_input_checks(read_rating_data(spark, data_dir))


def excluded_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users excluded from segmentation, with the reason for each.

    ``reason`` is the first match among no_profile, no_ratings, no_usable_rating and no_age.
    ``n_rows`` counts the user's rating rows. All other users in either table get a feature vector.
    """
    ratings_df, users_df = (
        read_table(spark, data_dir, name) for name in ("ratings", "user_profiles")
    )
    return quality.users_left_out(ratings_df, users_df)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of every feature to detect skew and outliers that would distort scaling.

    Returns one row per feature and ``percentile``. Each ``value`` is an observed value close to the exact rank.
    """
    features_df = build_features(read_rating_data(spark, data_dir))
    return exploration.estimate_quantiles(features_df, FEATURE_NAMES, PERCENTILES)

"""Data quality checks for the typed ratings, users and movies tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, isnull, lit, when, zeroifnull

from tastemap.operators.demographics import has_text_occupations
from tastemap.operators.features import clean_ratings, compute_rating_totals
from tastemap.runtime import union_by_name
from tastemap.sources.tables import RatingData

LOWEST_STARS, HIGHEST_STARS = 1, 5

# Columns that indicate whether a user has a profile, rating rows and usable ratings.
PRESENCE_COLUMNS = ("has_profile", "n_rows", "n_ratings")


def run_input_checks(data: RatingData) -> DataFrame:
    """Return one row per check with the number of flagged rows and the checked table's row count."""
    user_counts = _count_ratings_per_id(data.ratings, data.users, "user_id")
    movie_counts = _count_ratings_per_id(data.ratings, data.movies, "movie_id")
    reports = [
        _build_check_report(
            clean_ratings(data.ratings),
            null_ts=("count_if(ts IS NULL)", "count(*)"),
            missing_rating=("count_if(rating IS NULL)", "count(*)"),
            off_scale_rating=(
                f"count_if(rating NOT BETWEEN {LOWEST_STARS} AND {HIGHEST_STARS})",
                "count(*)",
            ),
        ),
        _build_check_report(
            _count_ratings_per_pair(data.ratings),
            repeated_row=("sum(n - n_distinct)", "sum(n)"),
            repeated_pair=(
                "sum(n - 1) FILTER (WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)",
                "sum(n)",
            ),
        ),
        _build_check_report(
            user_counts,
            null_user_id=("sum(n) FILTER (WHERE user_id IS NULL)", "sum(n)"),
            unlisted_user=(
                "sum(n) FILTER (WHERE user_id IS NOT NULL AND listed IS NULL)",
                "sum(n)",
            ),
            null_age=("count_if(listed AND age IS NULL)", "count(listed)"),
            user_without_ratings=("count_if(n IS NULL)", "count(listed)"),
        ),
        _build_check_report(
            movie_counts,
            null_movie_id=("sum(n) FILTER (WHERE movie_id IS NULL)", "sum(n)"),
            unlisted_movie=(
                "sum(n) FILTER (WHERE movie_id IS NOT NULL AND listed IS NULL)",
                "sum(n)",
            ),
            movie_without_ratings=("count_if(n IS NULL)", "count(listed)"),
        ),
    ]
    return union_by_name(reports)


def users_left_out(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return users with no feature vector: ``user_id``, first matching ``reason`` and rating row count ``n_rows``."""
    # Text occupations are always indexed, even when null, so only a numeric code can be missing.
    occupation_idx = lit(0) if has_text_occupations(users) else col("occupation")
    profiles = users.withColumns(
        {"has_profile": lit(True), "occupation_idx": occupation_idx}
    )
    return get_exclusion_reasons(
        compute_rating_totals(ratings).join(profiles, "user_id", "full")
    )


def get_exclusion_reasons(all_users: DataFrame) -> DataFrame:
    """Like ``users_left_out``, but using an existing full outer join of raters and profiles.

    The input must include ``age``, ``occupation_idx`` and the ``PRESENCE_COLUMNS``.
    """
    reason = (
        when(isnull("has_profile"), "no_profile")
        .when(isnull("n_rows"), "no_ratings")
        .when(col("n_ratings") == 0, "no_usable_rating")
        .when(isnull("age"), "no_age")
        .when(isnull("occupation_idx"), "no_occupation_code")
    )
    with_reasons = all_users.select(
        "user_id", reason.alias("reason"), zeroifnull("n_rows").alias("n_rows")
    )
    return with_reasons.where("user_id IS NOT NULL AND reason IS NOT NULL")


def _count_ratings_per_id(
    ratings: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Return every id in either table with its rating row count ``n`` and whether it is ``listed`` in the dimension.

    Aggregating before the join reduces each hot key to one row, which avoids skew.
    """
    counts = ratings.groupBy(key).agg(count("*").alias("n"))
    return counts.join(dimension.withColumn("listed", lit(True)), key, "full")


def _count_ratings_per_pair(ratings: DataFrame) -> DataFrame:
    """Count total (``n``) and distinct (``n_distinct``) rating rows per user and movie."""
    row_counts = ratings.groupBy("user_id", "movie_id", "rating", "ts").count()
    return row_counts.groupBy("user_id", "movie_id").agg(
        F.sum("count").alias("n"), count("*").alias("n_distinct")
    )


def _build_check_report(df: DataFrame, **checks: tuple[str, str]) -> DataFrame:
    """Return one row per check. Each check is a pair of SQL aggregates: rows flagged and rows checked."""
    structs = ", ".join(
        f"struct('{name}' AS check_name, ifnull({flagged_expr}, 0) AS n_found, ifnull({total_expr}, 0) AS n_rows)"
        for name, (flagged_expr, total_expr) in checks.items()
    )
    return df.selectExpr(f"array({structs}) AS checks").select(inline("checks"))

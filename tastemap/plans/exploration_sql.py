"""DuckDB reference queries for the exact (non-approximate) jobs in ``exploration``."""

from tastemap.plans import ingestion_sql
from tastemap.plans.common_sql import CLEAN_RATINGS, render_per_genre, with_ctes

GENRE_NAMES = f"SELECT unnest([{render_per_genre('{genre}')}]) AS genre"

_FIGURES = """
    SELECT 'overview' AS section, 'users' AS label, NULL::DOUBLE AS rating, count(*)::DOUBLE AS value
    FROM (SELECT DISTINCT user_id FROM rated)
    UNION ALL SELECT 'overview', 'movies', NULL, count(*) FROM (SELECT DISTINCT movie_id FROM rated)
    UNION ALL SELECT 'overview', 'ratings', NULL, count(*) FROM rated
    UNION ALL SELECT 'rating_distribution', NULL, rating, count(*) FROM rated GROUP BY rating
    UNION ALL SELECT 'rating_summary', 'count', NULL, count(rating) FROM rated
    UNION ALL SELECT 'rating_summary', 'mean', NULL, avg(rating) FROM rated
    UNION ALL SELECT 'rating_summary', 'stddev', NULL, stddev_samp(rating) FROM rated
    UNION ALL SELECT 'rating_summary', 'min', NULL, min(rating) FROM rated
    UNION ALL SELECT 'rating_summary', 'max', NULL, max(rating) FROM rated
    UNION ALL SELECT 'gender', gender, NULL, count(*) FROM people GROUP BY gender
    UNION ALL (SELECT 'occupation', occupation::TEXT AS name, NULL, count(*) AS n FROM people
               GROUP BY name ORDER BY n DESC, name NULLS FIRST LIMIT 10)"""

EXPLORATORY_REPORT = " UNION ALL ".join(
    f"SELECT '{dialect}' AS dialect, * FROM ({with_ctes(_FIGURES, rated=ratings, people=users)})"
    for dialect, ratings, users in (
        ("A", ingestion_sql.READ_RATINGS_TAB, ingestion_sql.READ_USERS_PIPE),
        ("B", ingestion_sql.READ_RATINGS_COLON, ingestion_sql.READ_USERS_COLON),
    )
)

RATING_OVERVIEW = """
    SELECT (SELECT count(*) FROM (SELECT DISTINCT user_id FROM ratings)) AS n_users,
           (SELECT count(*) FROM (SELECT DISTINCT movie_id FROM ratings)) AS n_movies,
           (SELECT count(*) FROM ratings) AS n_ratings"""

RATING_DISTRIBUTION = (
    f"SELECT rating, count(*) AS n_rows FROM ({CLEAN_RATINGS}) GROUP BY rating"
)

RATING_SUMMARY = """
    SELECT count(*) AS n_ratings, avg(rating) AS avg_rating, stddev_samp(rating) AS std_rating,
           min(rating) AS min_rating, max(rating) AS max_rating
    FROM ratings WHERE isfinite(rating)"""

GENDER_DISTRIBUTION = (
    "SELECT gender, count(*) AS n_users FROM user_profiles GROUP BY gender"
)

TOP_OCCUPATIONS = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, occupation NULLS FIRST))::INT AS place,
           occupation, count(*) AS n_users
    FROM user_profiles GROUP BY occupation QUALIFY place <= 10"""

GENRE_RATING_SUMMARY = f"""
    SELECT genre, count(DISTINCT m.movie_id) AS n_movies, count(rating) AS n_ratings,
           count(DISTINCT user_id) AS n_raters, avg(rating) AS avg_rating
    FROM ({GENRE_NAMES})
    LEFT JOIN movies m ON contains(genres_str, genre)
    LEFT JOIN ratings r ON r.movie_id = m.movie_id AND isfinite(rating)
    GROUP BY genre"""

# Data quality check name -> (table to check, aggregate expression that counts violations).
_CHECKS = {
    "null_user_id": ("ratings", "count(*) - count(user_id)"),
    "null_movie_id": ("ratings", "count(*) - count(movie_id)"),
    "null_ts": ("ratings", "count(*) - count(ts)"),
    "missing_rating": (
        "ratings",
        "count(*) FILTER (rating IS NULL OR NOT isfinite(rating))",
    ),
    "off_scale_rating": (
        "ratings",
        "count(*) FILTER (isfinite(rating) AND (rating < 1 OR rating > 5))",
    ),
    "unlisted_user": (
        "ratings",
        "count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM user_profiles))",
    ),
    "unlisted_movie": (
        "ratings",
        "count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies))",
    ),
    "repeated_row": ("ratings", "count(*) - count(DISTINCT t)"),
    "repeated_pair": (
        "ratings",
        """count(*) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL)
           - count(DISTINCT (user_id, movie_id)) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL)""",
    ),
    "null_age": ("user_profiles", "count(*) - count(age)"),
    "user_without_ratings": (
        "user_profiles",
        "count(*) FILTER (NOT EXISTS (FROM ratings r WHERE r.user_id = t.user_id))",
    ),
    "movie_without_ratings": (
        "movies",
        "count(*) FILTER (NOT EXISTS (FROM ratings r WHERE r.movie_id = t.movie_id))",
    ),
}

INPUT_QUALITY_REPORT = " UNION ALL ".join(
    f"SELECT '{check_name}' AS check_name, {count_expr} AS n_found, count(*) AS n_rows FROM {table} t"
    for check_name, (table, count_expr) in _CHECKS.items()
)

EXCLUDED_USERS = f"""
    SELECT user_id,
           CASE WHEN p.user_id IS NULL THEN 'no_profile' WHEN n IS NULL THEN 'no_ratings'
                WHEN n_usable = 0 THEN 'no_usable_rating' WHEN age IS NULL THEN 'no_age' END AS reason,
           coalesce(n, 0) AS n_rows
    FROM user_profiles p
    FULL JOIN (SELECT user_id, count(*) AS n, count(rating) AS n_usable
               FROM ({CLEAN_RATINGS}) WHERE user_id IS NOT NULL GROUP BY user_id) USING (user_id)
    WHERE reason IS NOT NULL"""

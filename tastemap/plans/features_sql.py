"""DuckDB reference queries for the jobs in ``features``."""

from tastemap.operators.features import FEATURE_NAMES
from tastemap.plans import ingestion_sql
from tastemap.plans.common_sql import (
    CLEAN_RATINGS,
    CUTOFF,
    column_moments,
    render_per_genre,
    standardize,
    with_ctes,
)
from tastemap.plans.ingestion_sql import deduplicated_rows

FEATURE_PLACES = f"""
    SELECT feature, place, (place - 1)::INT AS feature_no
    FROM unnest({list(FEATURE_NAMES)}) WITH ORDINALITY AS names(feature, place)"""

MOVIE_GENRE_FLAGS = f"""
    SELECT movie_id, title, {render_per_genre("contains(coalesce(genres_str, ''), {genre})::INT AS genre_{slug}")}
    FROM movies"""

RATINGS_WITH_GENRES = f"""
    SELECT user_id, movie_id, rating, ts, {render_per_genre("genre_{slug}")}
    FROM ({CLEAN_RATINGS}) LEFT JOIN ({MOVIE_GENRE_FLAGS}) USING (movie_id)"""


def _rating_stats(ratings: str) -> str:
    return f"""
        SELECT user_id, count(rating)::DOUBLE AS num_ratings, avg(rating) AS avg_rating,
               coalesce(stddev_samp(rating), 0) AS std_rating, min(rating) AS min_rating,
               max(rating) AS max_rating
        FROM ({ratings}) WHERE user_id IS NOT NULL GROUP BY user_id"""


def _genre_prefs(ratings: str, genre_flags: str) -> str:
    return f"""
        SELECT user_id, {render_per_genre("coalesce(avg(rating) FILTER (genre_{slug} = 1), 0) AS pref_{slug}")}
        FROM ({ratings}) LEFT JOIN ({genre_flags}) USING (movie_id) WHERE user_id IS NOT NULL GROUP BY user_id"""


def _occupation_index(users: str) -> str:
    return f"""
        SELECT occupation, count(*) AS n_users,
               (row_number() OVER (ORDER BY count(*) DESC, occupation) - 1)::DOUBLE AS occupation_idx
        FROM ({users}) WHERE occupation IS NOT NULL GROUP BY occupation"""


_AGE_AND_GENDER = (
    "user_id, age::DOUBLE AS age, if(gender = 'F', 1, 0)::DOUBLE AS gender_num"
)


def _indexed_demographics(users: str, training_users: str | None = None) -> str:
    return with_ctes(
        f"""SELECT {_AGE_AND_GENDER}, coalesce(occupation_idx, (SELECT count(*) FROM labels)) AS occupation_idx
            FROM ({users}) LEFT JOIN labels USING (occupation)""",
        labels=_occupation_index(training_users or users),
    )


def _features(ratings: str, demographics: str, genre_flags: str) -> str:
    return f"""
        SELECT * FROM ({_rating_stats(ratings)}) JOIN ({demographics}) USING (user_id)
                 JOIN ({_genre_prefs(ratings, genre_flags)}) USING (user_id)"""


USER_RATING_STATS = _rating_stats(CLEAN_RATINGS)
USER_GENRE_PREFS = _genre_prefs(CLEAN_RATINGS, MOVIE_GENRE_FLAGS)
OCCUPATION_INDEX = _occupation_index("FROM user_profiles")
USER_DEMOGRAPHICS = _indexed_demographics("FROM user_profiles")
USER_FEATURES = _features(CLEAN_RATINGS, USER_DEMOGRAPHICS, MOVIE_GENRE_FLAGS)


def dialect_a_features(training_users: str | None = None) -> str:
    """Return SQL for dialect A features, indexing occupations on ``training_users`` (default: its own users)."""
    demographics = _indexed_demographics(
        deduplicated_rows(ingestion_sql.READ_USERS_PIPE, "user_id"), training_users
    )
    genre_flags = deduplicated_rows(ingestion_sql.READ_MOVIES_PIPE, "movie_id")
    return _features(ingestion_sql.READ_RATINGS_TAB, demographics, genre_flags)


USER_FEATURES_DIALECT_A = dialect_a_features()

USER_FEATURES_DIALECT_B = _features(
    ingestion_sql.READ_RATINGS_COLON,
    f"""SELECT {_AGE_AND_GENDER}, occupation::DOUBLE AS occupation_idx
        FROM ({deduplicated_rows(ingestion_sql.READ_USERS_COLON, "user_id")})""",
    deduplicated_rows(ingestion_sql.READ_MOVIES_COLON, "movie_id"),
)

USER_TAG_PREFS = """
    SELECT user_id, tag, count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM ratings
    JOIN (SELECT DISTINCT movie_id, trim(unnest(string_split(genres_str, '|')), ' ') AS tag FROM movies)
         USING (movie_id)
    WHERE user_id IS NOT NULL AND isfinite(rating) AND tag != ''
    GROUP BY user_id, tag"""


def complete_vectors_for_period(predicate: str = "true") -> str:
    """Return SQL for the complete feature vectors built from ratings in the period selected by ``predicate``."""
    return complete_vectors_from_features(
        _features(
            f"{CLEAN_RATINGS} WHERE {predicate}", USER_DEMOGRAPHICS, MOVIE_GENRE_FLAGS
        )
    )


def complete_vectors_from_features(features: str) -> str:
    """Return SQL that drops users with a null feature and adds ``id`` and the feature vector ``raw``."""
    return f"""
        SELECT *, user_id AS id, [{", ".join(FEATURE_NAMES)}] AS raw
        FROM ({features}) WHERE COLUMNS(*) IS NOT NULL"""


USER_POINTS = with_ctes(
    standardize("vectors", "vectors"), vectors=complete_vectors_for_period()
)

SCALED_USER_FEATURES = (
    f"SELECT user_id, raw AS features_raw, x AS features FROM ({USER_POINTS})"
)

FEATURE_SCALER_STATS = with_ctes(
    f"""SELECT feature, feature_no, coalesce(n, 0) AS n_users, mean, std
        FROM ({FEATURE_PLACES}) LEFT JOIN ({column_moments("vectors")}) USING (place)""",
    vectors=complete_vectors_for_period(),
)

REFRESH_USER_FEATURES = f"""
    SELECT * FROM ({USER_FEATURES})
    JOIN (SELECT user_id,
                 CASE count(*) FILTER (ts < {CUTOFF}) WHEN 0 THEN 'inserted' WHEN count(*) THEN 'kept'
                      ELSE 'updated' END AS status
          FROM ratings GROUP BY user_id) USING (user_id)"""

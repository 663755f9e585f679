"""DuckDB reference queries for the jobs in ``stored_segments`` that return exact results."""

from tastemap.plans.common_sql import (
    PROFILE_COLUMNS,
    top_occupations,
    nearest,
    silhouettes,
    with_ctes,
)
from tastemap.plans.exploration_sql import GENRE_NAMES
from tastemap.plans.features_sql import USER_POINTS

USABLE_CENTERS = """
    SELECT 0 AS fit, center_id AS cluster, center FROM given_centers
    WHERE len(center) = 27 AND len(list_filter(center, lambda value: isfinite(value))) = 27"""

_ASSIGNED = {
    "points": USER_POINTS,
    "centers": USABLE_CENTERS,
    "members": nearest("points", "centers"),
}
_MEMBER_RATINGS = """
    SELECT cluster, user_id, movie_id, rating FROM ratings JOIN members USING (user_id) WHERE isfinite(rating)"""

ASSIGN_TO_GIVEN_CENTERS = with_ctes(
    "SELECT user_id, cluster, sq_distance FROM members", **_ASSIGNED
)

USER_SILHOUETTES = with_ctes(
    f"SELECT user_id, cluster, a AS own_distance, b AS other_distance, silhouette FROM ({silhouettes('members')})",
    **_ASSIGNED,
)

CLUSTER_MEMBERS = with_ctes(
    """SELECT user_id, cluster, avg_rating, num_ratings, p.age, gender, occupation, zip_code
       FROM members JOIN user_profiles p USING (user_id)""",
    **_ASSIGNED,
)

CLUSTER_PROFILE = with_ctes(
    f"SELECT cluster, {PROFILE_COLUMNS} FROM members GROUP BY cluster", **_ASSIGNED
)

CLUSTER_TOP_OCCUPATIONS = with_ctes(top_occupations("members"), **_ASSIGNED)

CLUSTER_GENRE_TASTE = with_ctes(
    f"""SELECT cluster, genre, coalesce(n, 0) AS n_ratings, coalesce(raters, 0) AS n_raters, mean AS avg_rating,
               (coalesce(n, 0) / n_cluster) / (n_genre / (SELECT count(*) FROM rated)) AS lift
        FROM (SELECT cluster, count(*) AS n_cluster FROM rated GROUP BY cluster)
        JOIN ({GENRE_NAMES}) ON true
        LEFT JOIN tallies USING (cluster, genre)
        LEFT JOIN (SELECT genre, sum(n) AS n_genre FROM tallies GROUP BY genre) USING (genre)""",
    **_ASSIGNED,
    rated=_MEMBER_RATINGS,
    tallies=f"""
        SELECT cluster, genre, count(*) AS n, count(DISTINCT user_id) AS raters, avg(rating) AS mean
        FROM rated JOIN movies USING (movie_id) JOIN ({GENRE_NAMES}) ON contains(genres_str, genre)
        GROUP BY cluster, genre""",
)

CLUSTER_TOP_MOVIES = with_ctes(
    f"""SELECT cluster, (row_number() OVER (PARTITION BY cluster ORDER BY n_raters DESC, movie_id))::INT AS place,
               movie_id, title, n_raters, avg_rating
        FROM (SELECT cluster, movie_id, count(DISTINCT user_id) AS n_raters, avg(rating) AS avg_rating
              FROM ({_MEMBER_RATINGS}) WHERE movie_id IS NOT NULL GROUP BY cluster, movie_id)
        LEFT JOIN movies USING (movie_id)
        QUALIFY place <= 10""",
    **_ASSIGNED,
)

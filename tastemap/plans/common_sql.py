"""Shared SQL builders for the DuckDB reference queries.

The queries read each table in a data directory through a view of the same name. They share only the
genre and feature names with the Spark code, and are intended for small datasets only.
"""

from tastemap.functions.genres import GENRE_SLUGS, GENRES

# Each genre as a SQL string literal, with its column suffix.
GENRE_LITERALS = [
    ("'" + genre.replace("'", "''") + "'", slug)
    for genre, slug in zip(GENRES, GENRE_SLUGS)
]

CUTOFF = "epoch(TIMESTAMP '2023-01-01')"

CLEAN_RATINGS = (
    "SELECT * REPLACE (if(isfinite(rating), rating, NULL) AS rating) FROM ratings"
)


def with_ctes(query: str, **ctes: str) -> str:
    """Prepend a WITH clause that defines each keyword argument as a materialized CTE."""
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\n{query}"


def render_per_genre(template: str, separator: str = ", ") -> str:
    """Render the template for each genre, with ``{genre}`` as a SQL literal and ``{slug}`` as a column suffix."""
    return separator.join(
        template.format(genre=genre, slug=slug) for genre, slug in GENRE_LITERALS
    )


def sq_distance(left: str, right: str) -> str:
    return f"pow(list_distance({left}, {right}), 2)"


def mean_vector(column: str, n_features: int) -> str:
    return (
        "[" + ", ".join(f"avg({column}[{i}])" for i in range(1, n_features + 1)) + "]"
    )


def column_moments(vectors: str) -> str:
    """Build a query for the count ``n``, ``mean`` and sample ``std`` at each index (``place``) of ``raw``."""
    return f"""
        SELECT place, count(*) AS n, avg(value) AS mean,
               if(min(value) = max(value), 0, stddev_samp(value)) AS std
        FROM (SELECT unnest(raw) AS value, generate_subscripts(raw, 1) AS place FROM {vectors})
        GROUP BY place"""


def standardize(vectors: str, training_vectors: str) -> str:
    """Build a query that adds ``x``: ``raw`` standardized with the mean and std of ``training_vectors``."""
    return f"""
        SELECT v.*, list_transform(raw, lambda value, i: if(stds[i] = 0, 0, (value - means[i]) / stds[i])) AS x
        FROM {vectors} v
        JOIN (SELECT list(mean ORDER BY place) AS means, list(std ORDER BY place) AS stds
              FROM ({column_moments(training_vectors)})) ON means IS NOT NULL"""


def nearest(points: str, centers: str) -> str:
    """Build a query that assigns each point to its nearest cluster for every ``fit`` in ``centers``."""
    return f"""
        SELECT p.*, c.fit, c.cluster, {sq_distance("p.x", "c.center")} AS sq_distance
        FROM {points} p, {centers} c
        QUALIFY row_number() OVER (PARTITION BY c.fit, p.id ORDER BY sq_distance, c.cluster) = 1"""


def evenly_spaced_centers(points: str, k_values: list[int]) -> str:
    """Build a query that selects evenly spaced points as initial centers, with k in the ``fit`` column."""
    return f"""
        SELECT fit::INT AS fit, cluster::INT AS cluster, x AS center
        FROM (SELECT fit, unnest(range(fit)) AS cluster FROM unnest({k_values}) AS counts(fit))
        JOIN (SELECT x, row_number() OVER (ORDER BY id) - 1 AS place, count(*) OVER () AS n FROM {points})
          ON place = least((cluster * n + fit - 1) // fit, n - 1)"""


def lloyd_history(points: str, initial_centers: str, n_features: int = 27) -> str:
    """Build a query for the centers of every fit at each Lloyd iteration (``step`` 0 to 20)."""
    return f"""
        WITH RECURSIVE history AS (
            SELECT 0 AS step, fit, cluster, center FROM {initial_centers}
            UNION ALL
            SELECT step + 1, fit, cluster, coalesce(mean, center)
            FROM history
            LEFT JOIN (SELECT fit, cluster, if(min(x) = max(x), min(x), {mean_vector("x", n_features)}) AS mean
                       FROM ({nearest(points, "history")}) GROUP BY fit, cluster) USING (fit, cluster)
            WHERE step < 20)
        SELECT * FROM history"""


def deterministic_fit_ctes(
    points: str, k_values: list[int], n_features: int = 27
) -> dict[str, str]:
    """Return CTEs for ``with_ctes`` that fit K-Means once per k and assign points to the final centers."""
    return {
        "points": points,
        "starts": evenly_spaced_centers("points", k_values),
        "steps": lloyd_history("points", "starts", n_features),
        "centers": "SELECT * FROM steps WHERE step = 20",
        "members": nearest("points", "centers"),
    }


def silhouettes(assignments: str) -> str:
    """Build a query that adds ``a``, ``b`` and ``silhouette`` to each point, using the pairwise definition."""
    return f"""
        SELECT m.*, a, b,
               CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
                    ELSE (b - a) / greatest(a, b) END AS silhouette
        FROM {assignments} m
        LEFT JOIN (
            SELECT fit, id, min(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b
            FROM (SELECT p.fit, p.id, q.cluster, p.cluster = q.cluster AS is_own,
                         avg({sq_distance("p.x", "q.x")}) AS distance
                  FROM {assignments} p JOIN {assignments} q ON p.fit = q.fit AND p.id != q.id
                  GROUP BY ALL)
            GROUP BY ALL) USING (fit, id)"""


def best_fit_ctes(points: str, n_features: int = 27) -> dict[str, str]:
    """Return ``deterministic_fit_ctes`` for k = 3, 5 and 8, plus the ``scores`` and ``winner`` CTEs."""
    return {
        **deterministic_fit_ctes(points, [3, 5, 8], n_features),
        "scores": f"""
            SELECT fit, count(DISTINCT cluster)::INT AS n_clusters, avg(silhouette) AS silhouette,
                   sum(sq_distance) AS wssse
            FROM ({silhouettes("members")}) GROUP BY fit""",
        "winner": "FROM scores WHERE silhouette IS NOT NULL ORDER BY round(silhouette, 12) DESC, fit LIMIT 1",
    }


def _rounded(expr: str, decimals: int) -> str:
    return f"round(({expr})::DECIMAL(28, 10), {decimals})::DOUBLE"


PROFILE_COLUMNS = f"""
    count(*) AS n_users, {_rounded("avg(age)", 1)} AS avg_age,
    {_rounded("100 * avg(gender_num)", 1)} AS pct_female, {_rounded("avg(avg_rating)", 3)} AS avg_rating,
    {_rounded("avg(num_ratings)", 1)} AS avg_num_ratings"""


def top_occupations(assignments: str) -> str:
    return f"""
        SELECT cluster,
               (row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC, occupation NULLS FIRST))::INT
                   AS place,
               occupation, count(*) AS n_users
        FROM {assignments} JOIN user_profiles USING (user_id)
        GROUP BY cluster, occupation QUALIFY place <= 5"""

"""DuckDB reference queries for the deterministic jobs in ``segmentation``."""

from tastemap.plans.common_sql import (
    PROFILE_COLUMNS,
    best_fit_ctes,
    top_occupations,
    with_ctes,
)
from tastemap.plans.features_sql import USER_POINTS

_WINNING_FIT = {
    **best_fit_ctes(USER_POINTS),
    "chosen": "SELECT * FROM members JOIN winner USING (fit)",
}

SEGMENT_USERS_REPEATABLE = with_ctes(
    "SELECT user_id, cluster, sq_distance, fit AS best_k, silhouette, wssse FROM chosen",
    **_WINNING_FIT,
)

SEGMENT_REPORT = with_ctes(
    f"""SELECT cluster, fit AS best_k, n_users, avg_age, pct_female, avg_rating, avg_num_ratings,
               top_occupations, top_counts, center[1:8] AS center_head
        FROM (SELECT fit, cluster, {PROFILE_COLUMNS} FROM chosen GROUP BY fit, cluster)
        JOIN centers USING (fit, cluster)
        JOIN (SELECT cluster, list(occupation ORDER BY place) AS top_occupations,
                     list(n_users ORDER BY place) AS top_counts
              FROM ({top_occupations("chosen")}) GROUP BY cluster) USING (cluster)""",
    **_WINNING_FIT,
)

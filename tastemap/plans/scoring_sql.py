"""DuckDB reference queries for the jobs in ``scoring``."""

from tastemap.plans.common_sql import (
    CUTOFF,
    best_fit_ctes,
    nearest,
    deterministic_fit_ctes,
    standardize,
    with_ctes,
)
from tastemap.plans.features_sql import (
    USER_POINTS,
    complete_vectors_for_period,
    dialect_a_features,
    complete_vectors_from_features,
)
from tastemap.plans.segmentation_sql import SEGMENT_USERS_REPEATABLE


def _train_and_score_ctes(predicate: str) -> dict[str, str]:
    """Return CTEs for ``with_ctes`` that train on historical ratings and score the period selected by ``predicate``.

    ``members`` holds the training cluster assignments and ``scored`` holds those for the scored period.
    """
    return {
        "past": complete_vectors_for_period(f"ts < {CUTOFF}"),
        **deterministic_fit_ctes(standardize("past", "past"), [5]),
        "later": complete_vectors_for_period(predicate),
        "scored": nearest(f"({standardize('later', 'past')})", "centers"),
    }


SCORE_NEW_USERS = with_ctes(
    "SELECT user_id, cluster, sq_distance FROM scored ANTI JOIN members USING (user_id)",
    **_train_and_score_ctes("true"),
)

SEGMENT_MIGRATION = with_ctes(
    """SELECT members.cluster AS from_cluster, scored.cluster AS to_cluster, count(*) AS n_users
       FROM members FULL JOIN scored USING (user_id) GROUP BY ALL""",
    **_train_and_score_ctes(f"ts >= {CUTOFF}"),
)

SCORE_USERS = with_ctes(
    f"SELECT user_id, cluster, sq_distance FROM ({nearest('scaled', 'model')})",
    **best_fit_ctes(USER_POINTS),
    model="FROM centers SEMI JOIN winner USING (fit)",
    trained=complete_vectors_for_period(),
    others=complete_vectors_from_features(dialect_a_features("FROM user_profiles")),
    scaled=standardize("others", "trained"),
)

SEGMENT_RECOMMENDATIONS = with_ctes(
    """SELECT user_id,
              (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, n_raters DESC, movie_id))::INT
                  AS place,
              cluster, movie_id, title, score, n_raters
       FROM segments JOIN charts USING (cluster) ANTI JOIN ratings USING (user_id, movie_id)
       QUALIFY place <= 10""",
    segments=SEGMENT_USERS_REPEATABLE,
    charts="""
        SELECT cluster, movie_id, title, avg(rating) AS score, count(DISTINCT user_id) AS n_raters
        FROM ratings JOIN segments USING (user_id) JOIN movies USING (movie_id)
        WHERE isfinite(rating) GROUP BY ALL HAVING n_raters >= 5""",
)

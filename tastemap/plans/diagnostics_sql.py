"""DuckDB reference queries for the jobs in ``diagnostics``."""

from tastemap.plans.common_sql import (
    CUTOFF,
    column_moments,
    deterministic_fit_ctes,
    standardize,
    with_ctes,
)
from tastemap.plans.features_sql import FEATURE_PLACES, complete_vectors_for_period

FEATURE_CORRELATIONS = with_ctes(
    """SELECT a.feature, b.feature AS other_feature, correlation
       FROM names a JOIN names b ON a.place < b.place
       LEFT JOIN (SELECT p.place AS one, q.place AS other,
                         if(min(p.value) < max(p.value) AND min(q.value) < max(q.value), corr(p.value, q.value), NULL)
                             AS correlation
                  FROM cells p JOIN cells q USING (id) GROUP BY ALL) ON one = a.place AND other = b.place""",
    names=FEATURE_PLACES,
    cells=f"SELECT id, unnest(raw) AS value, generate_subscripts(raw, 1) AS place FROM ({complete_vectors_for_period()})",
)


def _bins(vectors: str) -> str:
    return f"""
        SELECT place, if(std = 0, sign(round(shift, 9)), least(greatest(floor((shift + 2.25) / 0.5), -1), 9)) AS bin,
               avg(shift) AS mean, count(*) / sum(count(*)) OVER (PARTITION BY place) AS share
        FROM (SELECT place, std, (value - mean) / if(std = 0, 1, std) AS shift
              FROM (SELECT unnest(raw) AS value, generate_subscripts(raw, 1) AS place FROM {vectors})
              JOIN ({column_moments("past")}) USING (place))
        GROUP BY place, bin"""


_WINDOW = f"""(
    SELECT 86400 * least(365, ceil(({CUTOFF} - min(ts)) / 86400), ceil((max(ts) - {CUTOFF} + 1) / 86400))
    FROM ratings)"""

FEATURE_DRIFT = with_ctes(
    f"""SELECT feature, feature_no, sum(weighted) AS mean_shift, sum((q - p) * ln(q / p)) AS stability_index,
               stability_index > 0.25 AS has_drifted
        FROM (SELECT place, greatest(old.share, 1e-4) AS p, greatest(new.share, 1e-4) AS q,
                     new.share * new.mean AS weighted
              FROM ({_bins("past")}) old FULL JOIN ({_bins("later")}) new USING (place, bin))
        JOIN ({FEATURE_PLACES}) USING (place)
        GROUP BY feature, feature_no HAVING mean_shift IS NOT NULL""",
    past=complete_vectors_for_period(f"ts < {CUTOFF} AND ts >= {CUTOFF} - {_WINDOW}"),
    later=complete_vectors_for_period(f"ts >= {CUTOFF} AND ts < {CUTOFF} + {_WINDOW}"),
)

SEGMENT_HOLDOUT_ERROR = with_ctes(
    """SELECT cluster, count(*) AS n_ratings, sqrt(avg(pow(rating - baseline, 2))) AS baseline_rmse,
              sqrt(avg(pow(rating - within_segment, 2))) AS segment_rmse
       FROM predicted GROUP BY cluster""",
    past=complete_vectors_for_period(f"ts < {CUTOFF}"),
    **deterministic_fit_ctes(standardize("past", "past"), [5]),
    rated="""
        SELECT cluster, movie_id, rating, ts FROM ratings JOIN members USING (user_id)
        WHERE isfinite(rating) AND movie_id IS NOT NULL""",
    known=f"FROM rated WHERE ts < {CUTOFF}",
    predicted=f"""
        SELECT cluster, rating, (coalesce(m.total, 0) + 20 * overall) / (coalesce(m.n, 0) + 20) AS baseline,
               (coalesce(c.total, 0) + 20 * (baseline + coalesce(s.mean - overall, 0))) / (coalesce(c.n, 0) + 20)
                   AS within_segment
        FROM rated JOIN (SELECT avg(rating) AS overall FROM known) ON ts >= {CUTOFF}
        LEFT JOIN (SELECT movie_id, sum(rating) AS total, count(*) AS n FROM known GROUP BY ALL) m USING (movie_id)
        LEFT JOIN (SELECT cluster, avg(rating) AS mean FROM known GROUP BY ALL) s USING (cluster)
        LEFT JOIN (SELECT cluster, movie_id, sum(rating) AS total, count(*) AS n FROM known GROUP BY ALL) c
             USING (cluster, movie_id)""",
)

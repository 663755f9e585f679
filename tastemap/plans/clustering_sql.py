"""DuckDB reference queries for the deterministic jobs in ``clustering``."""

from tastemap.plans.common_sql import (
    lloyd_history,
    nearest,
    deterministic_fit_ctes,
    with_ctes,
)
from tastemap.plans.features_sql import FEATURE_SCALER_STATS, USER_POINTS
from tastemap.plans.stored_segments_sql import USABLE_CENTERS

FIVE_CLUSTERS = deterministic_fit_ctes(USER_POINTS, [5])

KMEANS_SEEDED = with_ctes(
    "SELECT user_id, cluster, sq_distance FROM members", **FIVE_CLUSTERS
)

CLUSTER_EXEMPLARS_AND_OUTLIERS = with_ctes(
    " UNION ALL ".join(
        f"""SELECT cluster, '{kind}' AS kind,
                   (row_number() OVER (PARTITION BY cluster ORDER BY round(sq_distance, 6) {order}, user_id))::INT
                       AS place,
                   user_id, sq_distance, num_ratings, avg_rating
            FROM members QUALIFY place <= 10"""
        for kind, order in (("exemplar", "ASC"), ("outlier", "DESC"))
    ),
    **FIVE_CLUSTERS,
)

KMEANS_CENTERS = with_ctes(
    f"""SELECT cluster, feature, feature_no, if(abs(z) < 1e-9, 0, z) AS center,
               if(abs(z * std + mean) < 1e-9, 0, z * std + mean) AS center_raw,
               (SELECT count(*) FROM members m WHERE m.cluster = c.cluster) AS n_users
        FROM (SELECT cluster, unnest(center) AS z, (generate_subscripts(center, 1) - 1)::INT AS feature_no
              FROM centers) c
        JOIN ({FEATURE_SCALER_STATS}) USING (feature_no)""",
    **FIVE_CLUSTERS,
)

KMEANS_WARM_START = with_ctes(
    """SELECT cluster, center, count(id) AS n_users, coalesce(sum(sq_distance), 0) AS wssse, step AS n_rounds
       FROM centers LEFT JOIN members USING (cluster) GROUP BY cluster, center, step""",
    points=USER_POINTS,
    starts=USABLE_CENTERS,
    steps=lloyd_history("points", "starts"),
    settled="""
        SELECT new.step FROM steps new JOIN steps old ON new.cluster = old.cluster AND new.step = old.step + 1
        GROUP BY new.step HAVING max(list_distance(new.center, old.center)) <= 0.0001 OR new.step = 20""",
    centers="SELECT * FROM steps WHERE step = (SELECT min(step) FROM settled)",
    members=nearest("points", "centers"),
)

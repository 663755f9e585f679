"""DuckDB reference queries for the deterministic jobs in ``evaluation``."""

from tastemap.plans.clustering_sql import FIVE_CLUSTERS
from tastemap.plans.common_sql import (
    best_fit_ctes,
    nearest,
    deterministic_fit_ctes,
    silhouettes,
    with_ctes,
)
from tastemap.plans.features_sql import FEATURE_PLACES, USER_POINTS

K_SWEEP_SEEDED = with_ctes(
    "SELECT fit AS k, n_clusters, silhouette, wssse, fit IN (SELECT fit FROM winner) AS is_best FROM scores",
    **best_fit_ctes(USER_POINTS),
)

ELBOW_CURVE = with_ctes(
    """SELECT k, n_clusters, wssse, if(previous >= 1e-9, 1 - wssse / previous, NULL) AS gain
       FROM (SELECT fit AS k, count(DISTINCT cluster)::INT AS n_clusters, sum(sq_distance) AS wssse,
                    lag(sum(sq_distance)) OVER (ORDER BY fit) AS previous
             FROM members GROUP BY fit)""",
    **deterministic_fit_ctes(USER_POINTS, list(range(1, 11))),
)

KMEANS_COST_TRACE = with_ctes(
    f"""SELECT fit AS round_no, sum(sq_distance) AS wssse, sum((cluster != earlier)::INT)::BIGINT AS n_moved,
               count(DISTINCT cluster)::INT AS n_clusters
        FROM (SELECT *, lag(cluster) OVER (PARTITION BY id ORDER BY fit) AS earlier
              FROM ({nearest("points", "(SELECT step AS fit, cluster, center FROM steps)")}))
        GROUP BY fit""",
    **FIVE_CLUSTERS,
)

CLUSTER_QUALITY = with_ctes(
    f"""SELECT cluster, count(*) AS n_users, sum(sq_distance) AS wssse, avg(s.silhouette) AS silhouette,
               count(*) FILTER (s.silhouette < 0) AS n_negative
        FROM ({silhouettes("members")}) s GROUP BY cluster""",
    **FIVE_CLUSTERS,
)

FEATURE_SEPARATION = with_ctes(
    f"""SELECT feature, feature_no,
               if(min(value) < max(value), sum(pow(own - overall, 2)) / sum(pow(value - overall, 2)), NULL)
                   AS between_share
        FROM (SELECT *, avg(value) OVER (PARTITION BY place, cluster) AS own,
                     avg(value) OVER (PARTITION BY place) AS overall
              FROM (SELECT cluster, unnest(raw) AS value, generate_subscripts(raw, 1) AS place FROM members))
        JOIN ({FEATURE_PLACES}) USING (place)
        GROUP BY feature, feature_no""",
    **FIVE_CLUSTERS,
)

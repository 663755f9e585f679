"""DuckDB reference queries for the jobs in ``embeddings``."""

from tastemap.plans.common_sql import (
    best_fit_ctes,
    mean_vector,
    silhouettes,
    sq_distance,
    standardize,
    with_ctes,
)

_USABLE = """
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS raw FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda value: isfinite(value))) = 64"""

SEGMENT_EMBEDDINGS = with_ctes(
    "SELECT id AS vec_id, cluster, sq_distance, fit AS best_k, silhouette FROM members JOIN winner USING (fit)",
    **best_fit_ctes(with_ctes(standardize("vectors", "vectors"), vectors=_USABLE), 64),
)

EMBEDDING_LABEL_SILHOUETTE = with_ctes(
    f"""SELECT cluster AS label, count(*) AS n_vectors, sum({sq_distance("x", "mean")}) AS wssse,
               avg(silhouette) AS silhouette
        FROM ({silhouettes("members")})
        JOIN (SELECT cluster, {mean_vector("x", 64)} AS mean FROM members GROUP BY cluster) USING (cluster)
        GROUP BY cluster""",
    members=f"SELECT 0 AS fit, id, label AS cluster, raw AS x FROM ({_USABLE}) WHERE label IS NOT NULL",
)

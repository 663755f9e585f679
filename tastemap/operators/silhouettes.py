"""Exact per-vector silhouette scores for any grouping, computed without a pairwise self-join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)

from tastemap.functions.kernels import as_matrix, silhouette_distances, silhouette
from tastemap.operators.centers import MAX_COORDINATES
from tastemap.operators.ranking import collect_pages
from tastemap.storage.folders import materialize

_COLUMNS = ["own_distance", "other_distance", "silhouette"]


def with_silhouettes(
    vectors: DataFrame, group_col: str, n_features: int, page_size: int | None = None
) -> DataFrame:
    """Add ``own_distance``, ``other_distance`` and ``silhouette`` for ``features`` grouped by ``group_col``.

    The two distances are the mean squared Euclidean distance to the rest of the row's group (null
    for a singleton group) and to the nearest other group (null if there is none). Group ids must be
    non-null integers. The input DataFrame is scanned more than once.

    Tasks need only each group's size, mean and scatter. If there are too many groups to send to a
    task at once, they are processed in pages while keeping a running minimum distance.
    """
    scored = vectors.withColumns(dict.fromkeys(_COLUMNS, lit(None).cast("double")))
    for i, page in enumerate(
        collect_pages(
            _compute_group_moments(vectors, group_col),
            ["id"],
            page_size or MAX_COORDINATES // n_features,
        )
    ):
        if page:
            scored = _update_silhouettes(
                materialize(scored) if i else scored, group_col, page
            )
    return scored


def _compute_group_moments(vectors: DataFrame, group_col: str) -> DataFrame:
    """Return each group's id, size, mean vector and scatter (sum of squared distances to the mean)."""
    feature_stats_df = (
        vectors.select(
            col(group_col).alias("id"),
            posexplode_outer("features").alias("position", "value"),
        )
        .groupBy("id", "position")
        .agg(
            expr("count(*) AS size"),
            expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
            expr(
                "if(min(value) = max(value), 0, var_pop(value) * count(*)) AS scatter"
            ),
        )
    )
    return feature_stats_df.groupBy("id").agg(
        F.max("size").alias("size"),
        sort_array(collect_list(struct("position", "mean")))["mean"].alias("mean"),
        F.sum("scatter").alias("scatter"),
    )


def _update_silhouettes(
    scored: DataFrame, group_col: str, page: list[Row]
) -> DataFrame:
    """Update the distance and silhouette columns with one page of group moments."""
    group_ids, sizes, means, scatter = map(np.array, zip(*sorted(page)))

    @arrow_udf(", ".join(f"{name} DOUBLE" for name in _COLUMNS))
    def update_scores(
        features: pa.Array, groups: pa.Array, prev_own: pa.Array, prev_other: pa.Array
    ) -> pa.Array:
        labels = groups.to_numpy()
        index = np.minimum(np.searchsorted(group_ids, labels), len(group_ids) - 1)
        index[group_ids[index] != labels] = -1
        own_dist, other_dist = silhouette_distances(
            as_matrix(features, means.shape[1]), index, sizes, means, scatter
        )
        own_dist = np.fmin(own_dist, prev_own.to_numpy(zero_copy_only=False))
        other_dist = np.fmin(other_dist, prev_other.to_numpy(zero_copy_only=False))
        columns = [
            pa.array(arr, mask=np.isnan(arr))
            for arr in (own_dist, other_dist, silhouette(own_dist, other_dist))
        ]
        return pa.StructArray.from_arrays(columns, _COLUMNS)

    updated_df = scored.withColumn(
        "_scores",
        update_scores("features", group_col, "own_distance", "other_distance"),
    )
    return updated_df.drop(*_COLUMNS).select("*", "_scores.*").drop("_scores")

"""Online center updates using mini-batch K-Means (Sculley, 2010) with exponential decay.

Centers are stored in a table of any size with ``ONLINE_SCHEMA``. Each center has a decayed
``weight``, an undecayed count of assigned vectors (``n_updates``) and an initial position (``origin``).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, zeroifnull, zip_with

from tastemap.operators.centers import (
    compute_cluster_sums,
    euclidean_distance,
    load_valid_centers,
)

ONLINE_SCHEMA = "cluster BIGINT, center ARRAY<DOUBLE>, weight DOUBLE, n_updates BIGINT, origin ARRAY<DOUBLE>"


def init_centers(centers: DataFrame) -> DataFrame:
    """Initialize the online state, giving each center the weight of a single vector."""
    return centers.selectExpr(
        "bigint(cluster)",
        "center",
        "1D AS weight",
        "0L AS n_updates",
        "center AS origin",
    )


def update_centers(
    centers: DataFrame, vectors: DataFrame, n_features: int, decay: float
) -> DataFrame:
    """Update each center to the weighted mean of its current position and its assigned ``features``.

    A center's weight is first multiplied by ``decay``: 1 retains all history, 0 uses only this batch.
    """
    if not 0 <= decay <= 1:
        raise ValueError(f"decay must lie between 0 and 1, not {decay}")
    batch_sums = compute_cluster_sums(
        load_valid_centers(centers, n_features).assign(vectors), n_features
    )
    decayed_weight = col("weight") * decay
    n_new = zeroifnull("n_members")
    mean = zip_with(
        "center",
        "total",
        lambda old, total: (old * decayed_weight + total) / (decayed_weight + n_new),
    )
    updates = {
        "center": coalesce(mean, "center"),
        "weight": decayed_weight + n_new,
        "n_updates": col("n_updates") + n_new,
    }
    return (
        centers.join(batch_sums, "cluster", "left")
        .withColumns(updates)
        .select(*centers.columns)
    )


def with_drift(centers: DataFrame) -> DataFrame:
    """Replace ``origin`` with ``drift``, each center's Euclidean distance from its initial position."""
    return centers.withColumn("drift", euclidean_distance("center", "origin")).drop(
        "origin"
    )

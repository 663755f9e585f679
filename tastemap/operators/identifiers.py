"""Deduplication of user and movie records by id, to prevent join fan-out.

Exact duplicates are collapsed into one row. A row is rejected if its id is null or shared with a
conflicting row: the correct version is unknown, and picking one would make results depend on input order.

All groupings use partial aggregation, so neither exact duplicates nor many conflicting rows for
one id cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when

from tastemap.operators.joins import join_dimension


def repeated_ids(df: DataFrame, key: str) -> DataFrame:
    """Return duplicated non-null ids with their total (``n_rows``) and distinct (``n_versions``) row counts."""
    versions_df = _distinct_with_counts(df.where(isnotnull(key)))
    counts_df = versions_df.groupBy(key).agg(
        F.sum("n_rows").alias("n_rows"), count("*").alias("n_versions")
    )
    return counts_df.where("n_rows > 1")


def collapse_by_id(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate to one row per id, adding ``n_rows`` and a ``conflicts`` flag for ids whose rows differ."""
    row_struct = struct(*df.columns)
    collapsed_df = df.groupBy(key).agg(
        F.min(row_struct).alias("row"),
        count("*").alias("n_rows"),
        (F.min(row_struct) != F.max(row_struct)).alias("conflicts"),
    )
    return collapsed_df.select("row.*", "n_rows", "conflicts")


def get_valid_rows(collapsed_df: DataFrame, key: str) -> DataFrame:
    """Filter ``collapse_by_id`` output to non-null, conflict-free ids that are safe to join, keeping ``n_rows``."""
    return collapsed_df.where(isnotnull(key) & ~col("conflicts")).drop("conflicts")


def get_rejected_rows(df: DataFrame, collapsed_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rejected rows with their ``reason`` (null_id or conflicting_id) and ``n_rows``."""
    conflicting_ids_df = collapsed_df.where("conflicts").select(key, "conflicts")
    reason = when(isnull(key), "null_id").when(col("conflicts"), "conflicting_id")
    flagged_df = (
        join_dimension(df, conflicting_ids_df, key)
        .withColumn("reason", reason)
        .drop("conflicts")
    )
    return _distinct_with_counts(flagged_df.where("reason IS NOT NULL"))


def _distinct_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("n_rows"))

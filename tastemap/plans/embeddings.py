"""Jobs that scale, cluster and evaluate precomputed embeddings instead of user features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr

from tastemap.functions.numbers import is_finite_vector
from tastemap.operators.kmeans import REPEATABLE
from tastemap.operators.points import repartition_if_needed
from tastemap.operators.scaling import standardize
from tastemap.operators.selection import DEFAULT_K_VALUES, sweep_k
from tastemap.operators.silhouettes import with_silhouettes
from tastemap.sources.tables import read_table

EMBEDDING_WIDTH = 64


def segment_embeddings(
    spark: SparkSession,
    data_dir: str,
    k_values: Sequence[int] = DEFAULT_K_VALUES,
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Standardize the embeddings, fit deterministically for each k and assign clusters from the best fit.

    Returns one row per embedding with exactly ``width`` finite values, along with the selected ``best_k``
    and its ``silhouette``. Labels are ignored.
    """
    feature_names = [f"embedding_{i}" for i in range(width)]
    vectors = standardize(
        repartition_if_needed(_read_vectors(spark, data_dir, width), "vec_id"),
        "vec_id",
        feature_names,
    )
    assignments_df = sweep_k(vectors, REPEATABLE, k_values).assign(vectors.frame)
    return assignments_df.select(
        "vec_id", "cluster", "sq_distance", "best_k", "silhouette"
    )


def embedding_label_silhouette(
    spark: SparkSession, data_dir: str, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Evaluate existing labels as clusters by computing each label's size, WSSSE and silhouette score.

    Returns one row per label, computed over its unscaled embeddings with exactly ``width`` finite values.
    """
    labeled_df = _read_vectors(spark, data_dir, width).where(
        "is_complete AND label IS NOT NULL"
    )
    scored_df = with_silhouettes(
        labeled_df.select("label", col("features_raw").alias("features")),
        "label",
        width,
    )
    return scored_df.groupBy("label").agg(
        count("*").alias("n_vectors"),
        # The mean pairwise squared distance within a group is twice its sample variance.
        expr("ifnull(avg(own_distance), 0) * (count(*) - 1) / 2 AS wssse"),
        avg("silhouette").alias("silhouette"),
    )


def _read_vectors(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    """Read embeddings as assembled double vectors, flagging those with exactly ``width`` finite values as complete."""
    return read_table(spark, data_dir, "embeddings").select(
        "vec_id",
        "label",
        col("embedding").cast("array<double>").alias("features_raw"),
        is_finite_vector("embedding", width).alias("is_complete"),
    )

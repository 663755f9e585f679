"""Jobs that apply a fitted model to score users, export segment members and recommend movies."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from tastemap.operators import profiles
from tastemap.operators.demographics import OccupationIndex
from tastemap.operators.exploration import count_users_by
from tastemap.operators.kmeans import DEFAULT_K, REPEATABLE
from tastemap.operators.model import SegmentModel
from tastemap.operators.points import cached_points
from tastemap.operators.quality import PRESENCE_COLUMNS, get_exclusion_reasons
from tastemap.operators.recommendations import recommend
from tastemap.plans.features import DEFAULT_CUTOFF, build_user_vectors
from tastemap.plans.segmentation import segment_users, segment_users_repeatable
from tastemap.plans.staging import StagedFiles
from tastemap.sources.layouts import DIALECT_A, Dialect
from tastemap.sources.tables import RatingData, read_rating_data, read_table
from tastemap.storage.folders import TableFolder, materialize

log = logging.getLogger(__name__)


def score_users(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    dialect: Dialect | None = None,
) -> DataFrame:
    """Assign users to segments with the model saved in ``model_dir`` and write the ``scores`` table.

    Reads users from typed tables, or from raw files if ``dialect`` is given. Nothing is refitted, so each
    user is scored independently. Counts of excluded users by reason are logged and written to the
    ``users_left_out`` table.

    If ``model_dir`` is omitted, first trains and saves a deterministic model on the typed tables in
    ``data_dir``, then uses it to score that directory's raw files (dialect A by default).
    """
    if model_dir is None:
        model_dir = TableFolder(spark).root.uri
        dialect = dialect or DIALECT_A
        segment_users_repeatable(spark, data_dir, model_dir)
    model = SegmentModel.load(TableFolder(spark, model_dir))
    output = TableFolder(spark, output_dir)
    if dialect:
        data = StagedFiles(data_dir, dialect, TableFolder(spark)).rating_data()
    else:
        data = read_rating_data(spark, data_dir)
    all_user_features = materialize(model.features(data, PRESENCE_COLUMNS, "full"))
    excluded_counts = output.write(
        "users_left_out",
        count_users_by(get_exclusion_reasons(all_user_features), "reason"),
    )
    log.info("Users left out, by reason: %s", dict(excluded_counts.collect()))
    scores = model.assign(all_user_features.where("user_id IS NOT NULL")).select(
        "user_id", "cluster", "sq_distance"
    )
    return output.write("scores", scores)


def export_segment_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Segment the users, load the saved model, and export every segment's members with their full profiles.

    ``segment_users`` runs or resumes in ``model_dir``, a scratch directory by default. The loaded model
    assigns clusters using the features stored by that run. Output is written to ``members/cluster=<id>``
    and fully replaces the previous export in the output directory; see ``TableFolder.export``.
    """
    run_folder = TableFolder(spark, model_dir)
    (best_k,) = (
        segment_users(spark, data_dir, run_folder.root.uri)
        .select(F.max("best_k"))
        .first()
    )
    assignments = SegmentModel.load(run_folder).assign(
        run_folder.read("stages/features")
    )
    members = assignments.select(
        "user_id",
        "cluster",
        "sq_distance",
        lit(best_k).cast("int").alias("best_k"),
        "avg_rating",
        "num_ratings",
    )
    member_profiles = members.join(
        read_table(spark, data_dir, "user_profiles"), "user_id"
    )
    return TableFolder(spark, output_dir).export(
        "members", member_profiles, partition_by=["cluster"]
    )


def segment_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``recommendations`` table: each user's top ten unrated movies, ranked by their segment's ratings.

    Segments come from ``segment_users_repeatable``. Returns one row per user and 1-based rank (``place``),
    with the movie's mean rating in the segment as ``score``. A movie needs at least five distinct raters
    (``n_raters``) in the segment to be eligible.
    """
    data = read_rating_data(spark, data_dir)
    recommendations = recommend(
        segment_users_repeatable(spark, data_dir), data.ratings, data.movies
    )
    return TableFolder(spark, output_dir).write("recommendations", recommendations)


def score_new_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: int = DEFAULT_CUTOFF,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Train on the ratings before ``cutoff`` and assign new users to the existing segments.

    The model is saved and reloaded to mirror a separate scoring run. New users are those who were not
    clustered during training; their features are computed from all their ratings.
    """
    output = TableFolder(spark, output_dir)
    data = read_rating_data(spark, data_dir)
    is_historical = isnotnull("ts") & (col("ts") < cutoff)
    model, train_assignments = train(data.where(is_historical), k)
    model.save(output)

    # Users with a valid rating before the cutoff were already clustered, so skip rereading historical ratings.
    new_users = replace(
        data.where(~is_historical),
        users=data.users.join(train_assignments, "user_id", "left_anti"),
    )
    return (
        SegmentModel.load(output)
        .score(new_users)
        .select("user_id", "cluster", "sq_distance")
    )


def segment_migration(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF, k: int = DEFAULT_K
) -> DataFrame:
    """Count user transitions between segments from before ``cutoff`` to after it, using the same model.

    Each period's features are computed from its own ratings; ratings with a null timestamp are excluded.
    """
    data = read_rating_data(spark, data_dir)
    model, train_assignments = train(data.where(col("ts") < cutoff), k)
    return profiles.count_cluster_transitions(
        train_assignments, model.score(data.where(col("ts") >= cutoff))
    )


def train(data: RatingData, k: int) -> tuple[SegmentModel, DataFrame]:
    """Fit a deterministic model and return it with the training users' cluster assignments."""
    occupation_indexer = OccupationIndex.fit(data.users)
    vectors = build_user_vectors(data, occupation_indexer)
    with cached_points(vectors) as points:
        centers = REPEATABLE.fit(points, k).centers
    return SegmentModel(occupation_indexer, vectors.scaler, centers), centers.assign(
        vectors.frame
    )

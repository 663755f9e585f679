"""End-to-end segmentation pipeline: read a data directory and write assignments, reports and a model.

Output directory layout::

    assignments               segment assignment for each clustered user
    model/                    occupation labels, scaler and centers; see SegmentModel
    reports/exploration       counts, rating distribution and summary, genders, top occupations
    reports/users_left_out    number of users excluded from clustering, by reason
    reports/k_comparison      silhouette and WSSSE per k, with the best k flagged
    reports/segments          size, profile, top occupations and center of each segment
    stages/                   checkpoints of the features and each completed fit

Runs on raw files also write ``reports/malformed_lines``, ``reports/repeated_ids`` and ``set_aside/``.

A rerun with the same input and settings skips the stages that have already completed. If the input
or the settings have changed, it starts from scratch.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastemap.operators import profiles
from tastemap.operators.centers import Centers
from tastemap.operators.demographics import OccupationIndex, has_text_occupations
from tastemap.operators.exploration import build_exploration_report, count_users_by
from tastemap.operators.features import build_features
from tastemap.operators.kmeans import RANDOM, REPEATABLE, FitMethod
from tastemap.operators.model import SegmentModel
from tastemap.operators.points import cached_points
from tastemap.operators.quality import PRESENCE_COLUMNS, get_exclusion_reasons
from tastemap.operators.scaling import StandardizedVectors
from tastemap.operators.selection import (
    DEFAULT_K_VALUES,
    FitComparison,
    compare_fits,
    sweep_k,
)
from tastemap.plans.features import log_preview, standardize_users, build_user_vectors
from tastemap.plans.ingestion import repeats_in_files
from tastemap.plans.staging import StagedFiles
from tastemap.runtime import run_concurrently
from tastemap.sources.layouts import DIALECT_A, DIALECT_B, Dialect, infer_dialect
from tastemap.sources.tables import RatingData, rating_data_paths, read_rating_data
from tastemap.sources.text_files import resolve_source_path
from tastemap.storage.folders import TableFolder, materialize
from tastemap.storage.paths import SharedPath

log = logging.getLogger(__name__)

# Paths a run manages in its output directory. "stages" holds the run marker, so it is archived last.
_OUTPUT_NAMES = ("assignments", "model", "reports", "set_aside", "stages")


def segment_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k_values: Sequence[int] = DEFAULT_K_VALUES,
) -> DataFrame:
    """Segment users from typed tables by rating behavior, genre preferences and demographics.

    Fits each k with seeded random initialization and selects the best silhouette score. Writes the
    assignments, the reports and the best model, and returns each user's cluster.
    """
    run = _SegmentationRun(TableFolder(spark, output_dir), RANDOM, k_values)
    return run.on_tables(data_dir).drop("sq_distance", "wssse")


def segment_users_repeatable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k_values: Sequence[int] = DEFAULT_K_VALUES,
) -> DataFrame:
    """Segment users from typed tables deterministically, using fixed users as the initial centers.

    Writes the same tables as ``segment_users`` and can also resume an interrupted run.
    """
    run = _SegmentationRun(TableFolder(spark, output_dir), REPEATABLE, k_values)
    return run.on_tables(data_dir).drop("num_ratings", "avg_rating")


def segment_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k_values: Sequence[int] = DEFAULT_K_VALUES,
    dialect: Dialect | None = None,
    method: FitMethod = RANDOM,
) -> DataFrame:
    """Segment users from raw files, inferring the dialect from the directory name by default.

    Works like ``segment_users`` and also reports malformed lines and duplicate ids.
    """
    run = _SegmentationRun(TableFolder(spark, output_dir), method, k_values)
    return run.on_files(data_dir, dialect or infer_dialect(data_dir)).drop(
        "sq_distance", "wssse"
    )


def segment_users_dialect_a(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``segment_files`` on tab- and pipe-delimited files, regardless of the directory name."""
    return segment_files(spark, data_dir, output_dir, dialect=DIALECT_A)


def segment_users_dialect_b(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``segment_files`` on double-colon-delimited files, regardless of the directory name."""
    return segment_files(spark, data_dir, output_dir, dialect=DIALECT_B)


def segment_report(
    spark: SparkSession, data_dir: str, k_values: Sequence[int] = DEFAULT_K_VALUES
) -> DataFrame:
    """Describe each cluster of the best deterministic fit: size, demographics, ratings, occupations, center."""
    data = read_rating_data(spark, data_dir)
    vectors = build_user_vectors(data)
    comparison = sweep_k(vectors, REPEATABLE, k_values)
    return _describe_best_fit(
        comparison, materialize(_assign_clusters(comparison, vectors)), data.users
    )


@dataclass(frozen=True)
class _SegmentationRun:
    """A resumable segmentation run. Each stage writes a table to ``output`` and is skipped if it exists."""

    output: TableFolder
    method: FitMethod
    k_values: Sequence[int]

    def on_tables(self, data_dir: str) -> DataFrame:
        spark = self.output.spark
        self._claim_output(rating_data_paths(spark, data_dir))
        data = read_rating_data(spark, data_dir)
        return self._segment(data, data.users, {})

    def on_files(self, data_dir: str, dialect: Dialect) -> DataFrame:
        spark = self.output.spark
        self._claim_output(
            [resolve_source_path(spark, data_dir, layout) for layout in dialect.layouts]
        )
        files = StagedFiles(data_dir, dialect, self.output.subfolder("stages"))
        file_reports = {
            "reports/malformed_lines": files.malformed_lines,
            "reports/repeated_ids": partial(
                repeats_in_files, spark, data_dir, dialect.keyed
            ),
            **files.set_aside(),
        }
        return self._segment(
            files.rating_data(), files.rows_as_listed(dialect.users), file_reports
        )

    def _claim_output(self, input_paths: list[SharedPath]) -> None:
        self.output.claim(
            "segmentation",
            _OUTPUT_NAMES,
            input_paths,
            self.method.name,
            sorted(self.k_values),
        )

    def _segment(
        self,
        data: RatingData,
        raw_users: DataFrame,
        extra_reports: Mapping[str, Callable[[], DataFrame]],
    ) -> DataFrame:
        """Aggregate the ratings once, then cluster the users and write the input reports concurrently.

        The staged features include raters without a profile and profiles without ratings, so the
        reports do not need to group the ratings by user again.
        """
        output = self.output
        occupations = (
            OccupationIndex.fit(data.users)
            if has_text_occupations(data.users)
            else None
        )
        all_features = output.write_once(
            "stages/features",
            lambda: build_features(
                data, occupations, keep=PRESENCE_COLUMNS, how="full"
            ),
        )
        input_reports = {
            "reports/exploration": lambda: build_exploration_report(
                data.ratings, raw_users, all_features
            ),
            "reports/users_left_out": lambda: count_users_by(
                get_exclusion_reasons(all_features), "reason"
            ),
            **extra_reports,
        }
        matched_features = all_features.where("has_profile AND n_rows IS NOT NULL")
        steps = [
            partial(output.write_missing, input_reports),
            partial(log_preview, matched_features),
        ]
        if not all(
            map(
                output.has,
                ("assignments", "model", "reports/k_comparison", "reports/segments"),
            )
        ):
            steps.append(partial(self._cluster, all_features, data.users, occupations))
        run_concurrently(output.spark, *steps)
        return output.read("assignments").drop("age", "gender_num")

    def _cluster(
        self, features: DataFrame, users: DataFrame, occupations: OccupationIndex | None
    ) -> None:
        """Select the best fit and write its model, assignments and reports."""
        output = self.output
        vectors = standardize_users(features.where("user_id IS NOT NULL"))
        comparison = self._sweep(vectors)
        log.info(
            "Best cluster count for %d users: %s", vectors.n_rows, comparison.best_k
        )

        def write_segments() -> None:
            members = output.write_once(
                "assignments", lambda: _assign_clusters(comparison, vectors)
            )
            output.write_once(
                "reports/segments",
                lambda: _describe_best_fit(comparison, members, users),
            )

        def write_comparison_and_model() -> None:
            output.write_once(
                "reports/k_comparison",
                lambda: comparison.to_table(output.spark).drop("centers"),
            )
            if not output.has("model"):
                SegmentModel(occupations, vectors.scaler, comparison.best_centers).save(
                    output
                )

        run_concurrently(output.spark, write_segments, write_comparison_and_model)

    def _sweep(self, vectors: StandardizedVectors) -> FitComparison:
        """Sweep the k values, checkpointing each fit as it completes and reusing existing checkpoints."""
        stages = self.output.subfolder("stages")
        with cached_points(vectors) as points:
            saved_ks = [k for k in self.k_values if stages.has(f"fit_k{k}")]
            centers = {
                k: Centers.from_rows(
                    stages.read(f"fit_k{k}").collect(), "int", points.width
                )
                for k in saved_ks
            }
            for k, fit in self.method.fit_each(
                points, [k for k in self.k_values if k not in saved_ks]
            ):
                stages.write(f"fit_k{k}", fit.centers.to_table(stages.spark))
                centers[k] = fit.centers
            return compare_fits(points, centers)


def _assign_clusters(
    comparison: FitComparison, vectors: StandardizedVectors
) -> DataFrame:
    """Return each user's cluster in the best fit, along with the features used to profile segments."""
    fit_columns = ("cluster", "sq_distance", "best_k", "silhouette", "wssse")
    profile_columns = ("num_ratings", "avg_rating", "age", "gender_num")
    return comparison.assign(vectors.frame).select(
        "user_id", *fit_columns, *profile_columns
    )


def _describe_best_fit(
    comparison: FitComparison, members: DataFrame, users: DataFrame
) -> DataFrame:
    summary = profiles.describe_clusters(
        members, users, comparison.best_centers.to_table(users.sparkSession)
    )
    best_k = lit(comparison.best_k).cast("int").alias("best_k")
    return summary.select("cluster", best_k, *summary.columns[1:])

"""Select the number of clusters by silhouette score."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastemap.functions.kernels import ROUNDING
from tastemap.operators.centers import Centers
from tastemap.operators.evaluation import SilhouetteScore, compute_silhouette_scores
from tastemap.operators.kmeans import FitMethod
from tastemap.operators.points import Points, cached_points
from tastemap.operators.scaling import StandardizedVectors
from tastemap.runtime import create_small_df

DEFAULT_K_VALUES = (3, 5, 8)

_SCHEMA = (
    "k INT, n_users BIGINT, n_clusters INT, silhouette DOUBLE, wssse DOUBLE, is_best BOOLEAN,"
    " centers ARRAY<ARRAY<DOUBLE>>"
)


@dataclass(frozen=True)
class FitComparison:
    """Silhouette scores of candidate fits, keyed by k."""

    scores: dict[int, SilhouetteScore]

    @property
    def best_k(self) -> int | None:
        """The k with the highest silhouette score, or None if no fit has one. Ties go to the smallest k."""
        valid_scores = {
            k: score.silhouette
            for k, score in self.scores.items()
            if score.silhouette is not None
        }
        return min(
            (
                k
                for k in valid_scores
                if valid_scores[k] >= max(valid_scores.values()) - ROUNDING
            ),
            default=None,
        )

    @property
    def best_centers(self) -> Centers:
        """The centers of the best fit, or an empty set of centers if there is no best fit."""
        best_score = self.scores.get(self.best_k)
        return best_score.clusters.centers if best_score else Centers.none()

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign rows to the best fit's centers and add its ``best_k``, ``silhouette`` and ``wssse``."""
        best_score = self.scores.get(self.best_k)
        return self.best_centers.assign(df).withColumns(
            {
                "best_k": lit(self.best_k).cast("int"),
                "silhouette": lit(best_score.silhouette if best_score else None).cast(
                    "double"
                ),
                "wssse": lit(best_score.clusters.wssse if best_score else None).cast(
                    "double"
                ),
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per non-empty fit, with the best fit flagged by ``is_best``."""
        rows = []
        for k, score in self.scores.items():
            clusters = score.clusters
            if clusters.n_occupied:
                metrics = (
                    int(clusters.sizes.sum()),
                    clusters.n_occupied,
                    score.silhouette,
                    clusters.wssse,
                )
                rows.append(
                    (
                        k,
                        *metrics,
                        k == self.best_k,
                        clusters.centers.coordinates.tolist(),
                    )
                )
        return create_small_df(spark, rows, _SCHEMA)


def compare_fits(points: Points, centers_by_k: Mapping[int, Centers]) -> FitComparison:
    """Compute silhouette scores for all fits in two shared passes over the data."""
    k_values = sorted(centers_by_k)
    return FitComparison(
        dict(
            zip(
                k_values,
                compute_silhouette_scores(points, [centers_by_k[k] for k in k_values]),
            )
        )
    )


def sweep_k(
    vectors: StandardizedVectors,
    method: FitMethod,
    k_values: Sequence[int] = DEFAULT_K_VALUES,
) -> FitComparison:
    """Fit and score a model for each k in ``k_values``."""
    with cached_points(vectors) as points:
        return compare_fits(
            points, {k: fit.centers for k, fit in method.fit_each(points, k_values)}
        )

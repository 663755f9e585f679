"""K-Means training with random (``RANDOM``) or deterministic (``REPEATABLE``) initialization."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from tastemap.operators import lloyd
from tastemap.operators.centers import Centers
from tastemap.operators.points import Points
from tastemap.runtime import run_as_completed

DEFAULT_K = 5
DEFAULT_SEED = 42
# A center has converged when it moves no more than this distance.
TOLERANCE = 1e-4

# Smaller tasks are dominated by overhead; larger partitions put pressure on executor memory.
MIN_ROWS_PER_TASK = 2_500
MAX_ROWS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class FitResult:
    """Final centers and the number of iterations run."""

    centers: Centers
    n_iterations: int


FitResults = Iterator[tuple[int, FitResult]]


def fit_per_seed(points: Points, k: int, seeds: Sequence[int]) -> FitResults:
    """Fit one randomly initialized model per seed, yielding ``(seed, result)`` as each completes."""
    return _fit_estimators(points, {seed: _build_estimator(k, seed) for seed in seeds})


def _fit_random(points: Points, k_values: Sequence[int]) -> FitResults:
    return _fit_estimators(
        points, {k: _build_estimator(k, DEFAULT_SEED) for k in k_values}
    )


def _fit_deterministic(points: Points, k_values: Sequence[int]) -> FitResults:
    for k, history in lloyd.run_iterations(
        points, lloyd.get_evenly_spaced_centers(points, k_values), tolerance=0
    ):
        yield k, FitResult(history[-1], len(history) - 1)


def _build_estimator(k: int, seed: int) -> KMeans:
    # The block solver, which Spark would pick for dense vectors, fails on fewer than k distinct points.
    return KMeans(
        k=k, seed=seed, maxIter=lloyd.MAX_ITERATIONS, tol=TOLERANCE, solver="row"
    )


def _fit_estimators(points: Points, estimators: Mapping[int, KMeans]) -> FitResults:
    """Fit the estimators on points that are deterministically partitioned and sorted by id.

    Random initialization samples per partition, so a seed alone does not make it reproducible.
    Fixed partitioning makes it independent of the input files and cluster size, and ensures that a
    partition recomputed after executor loss has the same rows in the same order.
    """
    spark = points.rows.sparkSession
    n_partitions = _get_num_partitions(points.n_rows)
    sorted_df = points.rows.repartition(n_partitions, "id").sortWithinPartitions("id")
    # Each fit reads this once and iterates over its own copy, so persisting to disk is enough.
    training_df = sorted_df.withColumn("features", array_to_vector("features")).persist(
        StorageLevel.DISK_ONLY
    )

    def fit(estimator: KMeans) -> FitResult:
        if not points.n_rows:
            return FitResult(Centers.none(points.width), 0)
        model = estimator.fit(training_df.select("features"))
        return FitResult(
            Centers.numbered(model.clusterCenters()), model.summary.numIter
        )

    # Each fit caches its own copy of the points, so run only enough concurrent fits to use all cores.
    concurrency = math.ceil(spark.sparkContext.defaultParallelism / n_partitions)
    try:
        yield from run_as_completed(
            spark,
            {key: partial(fit, est) for key, est in estimators.items()},
            concurrency,
        )
    finally:
        training_df.unpersist()


def _get_num_partitions(n_rows: int) -> int:
    """Scale the partition count with the square root of ``n_rows``, then linearly once partitions are full."""
    return max(
        2,
        math.isqrt(n_rows // MIN_ROWS_PER_TASK),
        math.ceil(n_rows / MAX_ROWS_PER_PARTITION),
    )


@dataclass(frozen=True)
class FitMethod:
    """A K-Means fitting strategy that supports ``lowest_k`` or more clusters."""

    name: str
    lowest_k: int
    run: Callable[[Points, Sequence[int]], FitResults]

    def fit_each(self, points: Points, k_values: Sequence[int]) -> FitResults:
        """Fit one model per cluster count, yielding ``(k, result)`` as each completes."""
        if any(k < self.lowest_k for k in k_values):
            raise ValueError(
                f"A {self.name} fit needs at least {self.lowest_k} clusters: {list(k_values)}"
            )
        return self.run(points, k_values)

    def fit(self, points: Points, k: int) -> FitResult:
        """Fit a single model with at most ``k`` centers."""
        return dict(self.fit_each(points, [k]))[k]


# Spark ML's K-Means with seeded k-means|| initialization, converging within TOLERANCE.
RANDOM = FitMethod("random", 2, _fit_random)
# Lloyd's algorithm with evenly spaced initial centers and zero tolerance; reproducible on any engine.
REPEATABLE = FitMethod("repeatable", 1, _fit_deterministic)

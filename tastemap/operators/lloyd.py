"""Lloyd's algorithm with custom initial centers, which Spark ML's ``KMeans`` does not support.

Each iteration makes one pass over the cached points, shared by all active fits. Tasks return only
per-cluster counts and sums.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, lit, transform, when

from tastemap.functions.kernels import ROUNDING, sum_by_group, nearest_center, sq_norms
from tastemap.operators.centers import (
    Centers,
    CenterTable,
    compute_cluster_sums,
    euclidean_distance,
)
from tastemap.operators.points import Points
from tastemap.operators.ranking import with_row_number
from tastemap.storage.folders import materialize

MAX_ITERATIONS = 20

# The initial centers of one fit, followed by its centers after each iteration.
History = list[Centers]


def get_evenly_spaced_centers(
    points: Points, k_values: Sequence[int]
) -> dict[int, Centers]:
    """Initialize center j of k to the point at index ``min(ceil(j * n / k), n - 1)`` in ascending id order.

    Only the ids are sorted; the selected vectors are fetched afterwards.
    """
    n = points.n_rows
    if not n or not k_values:
        return {k: Centers.none(points.width) for k in k_values}
    positions = {
        k: [min((j * n + k - 1) // k, n - 1) for j in range(k)] for k in k_values
    }
    is_selected = col("position").isin(sorted(set().union(*positions.values())))
    id_by_pos = {
        row.position: row.id
        for row in with_row_number(points.ids(), ["id"]).where(is_selected).collect()
    }
    vector_by_pos = dict(zip(id_by_pos, points.fetch(list(id_by_pos.values()))))
    return {
        k: Centers.numbered([vector_by_pos[pos] for pos in positions[k]])
        for k in k_values
    }


def run_iterations(
    points: Points,
    initial_centers: Mapping[int, Centers],
    tolerance: float,
    max_iterations: int = MAX_ITERATIONS,
) -> Iterator[tuple[int, History]]:
    """Fit all sets of initial centers together, yielding ``(key, history)`` as each fit completes.

    Each iteration assigns every point to its nearest center and updates each center to the mean of
    its points. Centers of empty clusters are unchanged. A fit stops after the first iteration in
    which no center moves more than ``tolerance``, or after ``max_iterations``.
    """
    yield from (
        (key, [centers]) for key, centers in initial_centers.items() if not len(centers)
    )
    active_fits = {
        key: [centers] for key, centers in initial_centers.items() if len(centers)
    }
    while active_fits:
        totals = _compute_cluster_totals(
            points, [history[-1].coordinates for history in active_fits.values()]
        )
        for (key, history), sums in zip(list(active_fits.items()), totals):
            history.append(_update_centers(history[-1], sums))
            max_shift = np.sqrt(
                sq_norms(history[-1].coordinates - history[-2].coordinates).max()
            )
            if max_shift <= tolerance or len(history) > max_iterations:
                yield key, active_fits.pop(key)


def fit_centers(points: Points, initial_centers: Centers, tolerance: float) -> History:
    """Run a single fit from the given centers, preserving their ids."""
    ((_, history),) = run_iterations(
        points, {len(initial_centers): initial_centers}, tolerance
    )
    return history


def fit_center_table(
    vectors: DataFrame, initial_centers: CenterTable, tolerance: float
) -> tuple[CenterTable, int]:
    """Like ``fit_centers``, for more centers than one task can hold. Return the centers and iteration count."""
    centers = initial_centers
    zero_vector = array_repeat(lit(0.0), initial_centers.width)
    mean = transform("total", lambda value: value / col("n_members"))
    should_update = col("shift") > ROUNDING * euclidean_distance("center", zero_vector)
    for n_iterations in range(1, MAX_ITERATIONS + 1):
        updated = materialize(
            centers.table.join(
                compute_cluster_sums(centers.assign(vectors), initial_centers.width),
                "cluster",
                "left",
            )
            .withColumn("shift", euclidean_distance(mean, "center"))
            .select(
                "cluster",
                when(should_update, mean).otherwise(col("center")).alias("center"),
                "shift",
            )
        )
        centers = CenterTable(updated.drop("shift"), initial_centers.width)
        if updated.where(col("shift") > tolerance).isEmpty():
            break
    return centers, n_iterations


def _compute_cluster_totals(
    points: Points, center_sets: list[np.ndarray]
) -> list[np.ndarray]:
    """Return one array per center set, with a row per center: the count of its points, then their sum."""
    return points.total(
        lambda block: [
            sum_by_group(block, nearest_center(block, centers), len(centers))
            for centers in center_sets
        ]
    )


def _update_centers(centers: Centers, totals: np.ndarray) -> Centers:
    previous = centers.coordinates
    counts = totals[:, :1]
    means = np.divide(totals[:, 1:], counts, out=previous.copy(), where=counts > 0)
    # Ignore rounding error in the mean of identical points, which could reassign them to a duplicate center.
    is_unchanged = sq_norms(means - previous) <= ROUNDING**2 * sq_norms(previous)
    return Centers(centers.ids, np.where(is_unchanged[:, None], previous, means))

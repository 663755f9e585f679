"""Cluster center containers and nearest-center assignment."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    count,
    explode_outer,
    expr,
    isnull,
    lit,
    map_from_arrays,
    size,
    sqrt,
    when,
    zip_with,
)

from tastemap.functions.kernels import as_matrix, nearest_center, sq_norms
from tastemap.functions.numbers import is_finite_vector
from tastemap.operators.ranking import collect_pages
from tastemap.runtime import create_small_df
from tastemap.storage.folders import materialize

log = logging.getLogger(__name__)

# Centers are serialized to every task, so cap the number of coordinates per pass (32 MB).
MAX_COORDINATES = 1 << 22


def center_validation_error(num_features: int) -> Column:
    """Return the validation error for the ``center`` column, or null if it has ``num_features`` finite values."""
    return (
        when(isnull("center"), "missing")
        .when(size("center") != num_features, "wrong_length")
        .when(~is_finite_vector("center", num_features), "not_finite")
    )


@dataclass(frozen=True, eq=False)
class Centers:
    """In-memory cluster centers, with one row of ``coordinates`` per cluster, sorted by ascending ``ids``."""

    ids: np.ndarray
    coordinates: np.ndarray

    @classmethod
    def numbered(cls, coordinates: ArrayLike) -> Centers:
        """Create centers with sequential ids starting at 0."""
        matrix = np.array(coordinates, dtype=float)
        return cls(np.arange(len(matrix), dtype=np.int32), matrix)

    @classmethod
    def none(cls, num_features: int = 0) -> Centers:
        """Create an empty set of centers, the result of fitting on an empty dataset."""
        return cls.numbered(np.empty((0, num_features)))

    @classmethod
    def from_rows(cls, rows: Iterable[Row], id_type: str, num_features: int) -> Centers:
        """Create centers from collected rows with a ``cluster`` id and a valid ``center``."""
        sorted_rows = sorted(rows, key=lambda row: row.cluster)
        ids = np.array(
            [row.cluster for row in sorted_rows],
            dtype=np.int32 if id_type == "int" else np.int64,
        )
        return cls(
            ids,
            np.array([row.center for row in sorted_rows], dtype=float).reshape(
                len(sorted_rows), num_features
            ),
        )

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def id_type(self) -> str:
        """The SQL type of the cluster ids."""
        return "INT" if self.ids.dtype == np.int32 else "BIGINT"

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(self.ids.tolist(), self.coordinates.tolist())
        return create_small_df(
            spark, rows, f"cluster {self.id_type}, center ARRAY<DOUBLE>"
        )

    def nearest(self) -> Column:
        """Return a struct of the ``cluster`` nearest to ``features`` (lowest id on ties) and its ``sq_distance``."""
        ids, coordinates = self.ids, self.coordinates

        @arrow_udf(f"cluster {self.id_type}, sq_distance DOUBLE")
        def nearest(features: pa.Array) -> pa.Array:
            points = as_matrix(features, coordinates.shape[1])
            nearest_idx = nearest_center(points, coordinates)
            columns = [ids[nearest_idx], sq_norms(points - coordinates[nearest_idx])]
            return pa.StructArray.from_arrays(columns, ["cluster", "sq_distance"])

        return nearest("features")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``sq_distance`` based on ``features``. Return no rows if there are no centers."""
        input_df = df if len(self) else df.limit(0)
        return (
            input_df.withColumn("_nearest", self.nearest())
            .select("*", "_nearest.*")
            .drop("_nearest")
        )


@dataclass(frozen=True)
class CenterTable:
    """A ``table`` of valid centers that is too large to send to tasks at once and is processed in pages."""

    table: DataFrame
    width: int

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.table

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign rows like ``Centers.assign``, with one pass per page, materializing intermediate results."""
        id_type = dict(self.table.dtypes)["cluster"]
        assigned_df = None
        for page in collect_pages(self.table, ["cluster"], _page_size(self.width)):
            centers = Centers.from_rows(page, id_type, self.width)
            if assigned_df is None:
                assigned_df = centers.assign(df)
                continue
            # Pages are sorted by id, so the strict comparison keeps the lowest id on ties.
            update_exprs = {
                name: expr(f"if(_new.sq_distance < sq_distance, _new.{name}, {name})")
                for name in ("cluster", "sq_distance")
            }
            assigned_df = (
                materialize(assigned_df)
                .withColumn("_new", centers.nearest())
                .withColumns(update_exprs)
                .drop("_new")
            )
        return assigned_df


def load_valid_centers(
    centers_df: DataFrame, num_features: int
) -> Centers | CenterTable:
    """Load the centers with ``num_features`` finite values, keeping them in memory only if they fit in one page."""
    valid_df = centers_df.where(center_validation_error(num_features).isNull()).select(
        "cluster", "center"
    )
    rows = valid_df.take(_page_size(num_features) + 1)
    if len(rows) > _page_size(num_features):
        return CenterTable(valid_df, num_features)
    return Centers.from_rows(rows, dict(centers_df.dtypes)["cluster"], num_features)


def log_invalid_centers(centers_df: DataFrame, num_features: int) -> None:
    """Log the count and id range of invalid centers for each validation error."""
    errors_df = centers_df.groupBy(
        center_validation_error(num_features).alias("fault")
    ).agg(count("*"), F.min("cluster"), F.max("cluster"))
    for row in sorted(errors_df.where("fault IS NOT NULL").collect()):
        log.warning("Ignoring centers that are %s: %d, with ids from %d to %d", *row)


def _page_size(num_features: int) -> int:
    return max(1, MAX_COORDINATES // num_features)


def compute_cluster_sums(assigned_df: DataFrame, num_features: int) -> DataFrame:
    """Compute ``n_members``, the feature sum ``total`` and the summed ``sq_distance`` per non-empty cluster."""
    feature_sums = expr(
        f"array({', '.join(f'sum(features[{i}])' for i in range(num_features))})"
    )
    agg_exprs = (
        count("*").alias("n_members"),
        feature_sums.alias("total"),
        F.sum("sq_distance").alias("sq_distance"),
    )
    return assigned_df.groupBy("cluster").agg(*agg_exprs)


def euclidean_distance(first: Column | str, second: Column | str) -> Column:
    """Return the Euclidean distance between two array columns."""
    sq_diffs = zip_with(first, second, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(sq_diffs, lit(0.0), lambda acc, x: acc + x))


def assign_to_center_sets(
    df: DataFrame, center_sets: Mapping[int, Centers], label: str
) -> DataFrame:
    """Assign rows to multiple center sets in one scan, emitting each row once per set with its key in ``label``."""
    keys = array(*map(lit, center_sets))
    nearest_by_set = map_from_arrays(
        keys, array(*(centers.nearest() for centers in center_sets.values()))
    )
    exploded_df = df.withColumn("_each", nearest_by_set).select(
        "*", explode_outer("_each").alias(label, "_nearest")
    )
    return exploded_df.select(*df.columns, label, "_nearest.*")

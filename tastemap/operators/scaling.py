"""Feature vector assembly and standardization.

Vectors are plain ``ARRAY<DOUBLE>`` columns: ``features_raw`` before scaling and ``features`` after.
``pyspark.ml.functions.array_to_vector`` converts either to a Spark ML vector.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.kernels import ROUNDING
from tastemap.runtime import create_small_df

log = logging.getLogger(__name__)

SCALER_SCHEMA = (
    "feature STRING, feature_no INT, n_users BIGINT, mean DOUBLE, std DOUBLE"
)


class IncompleteFeaturesError(ValueError):
    """Raised in strict mode when rows contain a null, NaN or infinite feature."""


def assemble(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add ``features_raw``, an array of the feature columns, and ``is_complete``, true if all are finite.

    Filter on ``is_complete`` rather than on the array. Spark splits it into one predicate per column,
    whereas a single predicate on 27 computed columns takes exponential time to optimize.
    """
    cast_exprs = [f"double(`{name}`)" for name in feature_cols]
    return df.selectExpr(
        "*",
        f"array({', '.join(cast_exprs)}) AS features_raw",
        " AND ".join(f"abs({expr}) < double('inf')" for expr in cast_exprs)
        + " AS is_complete",
    )


@dataclass(frozen=True)
class Scaler:
    """The mean and sample standard deviation of each feature over ``n_rows`` complete vectors.

    Both are None if there are no rows. A constant feature has a standard deviation of exactly 0 and scales to 0.
    """

    names: tuple[str, ...]
    n_rows: int
    means: tuple[float | None, ...]
    stds: tuple[float | None, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], strict: bool = False
    ) -> Scaler:
        """Compute feature statistics from the output of ``assemble`` in a single pass.

        Incomplete rows are counted and excluded; in ``strict`` mode they raise ``IncompleteFeaturesError``.
        """
        # Treat values that differ only by summation order as constant, so noise is not scaled to unit variance.
        is_constant = f"max(value) - min(value) <= {ROUNDING} * abs(max(value))"
        stats_df = (
            df.selectExpr(
                "posexplode_outer(if(is_complete, features_raw, NULL)) AS (position, value)"
            )
            .groupBy("position")
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr(f"if({is_constant}, min(value), avg(value)) AS mean"),
                F.expr(f"if({is_constant}, 0, stddev_samp(value)) AS std"),
            )
        )
        stats_by_pos = {row.position: row for row in stats_df.collect()}
        n_incomplete = stats_by_pos.pop(None).n_rows if None in stats_by_pos else 0
        if n_incomplete and strict:
            raise IncompleteFeaturesError(f"{n_incomplete} rows have a missing feature")
        log.info("Left out %d rows with a missing feature", n_incomplete)
        if not stats_by_pos:
            return cls(
                tuple(feature_cols),
                0,
                (None,) * len(feature_cols),
                (None,) * len(feature_cols),
            )
        rows = [stats_by_pos[position] for position in range(len(feature_cols))]
        return cls(
            tuple(feature_cols),
            rows[0].n_rows,
            tuple(row.mean for row in rows),
            tuple(row.std for row in rows),
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Scaler:
        """Restore a scaler from the output of ``to_table``, which has one row per feature."""
        rows = sorted(
            df.select("feature_no", "feature", "n_users", "mean", "std").collect()
        )
        _, names, counts, means, stds = zip(*rows)
        return cls(names, counts[0], means, stds)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = (
            (name, i, self.n_rows, self.means[i], self.stds[i])
            for i, name in enumerate(self.names)
        )
        return create_small_df(spark, rows, SCALER_SCHEMA)

    def transform(self, df: DataFrame) -> DataFrame:
        """Filter the output of ``assemble`` to complete rows and add the standardized ``features``.

        The result is empty if the scaler was fitted on no rows.
        """
        scaled_exprs = (
            (
                f"(features_raw[{i}] - double('{mean!r}')) / double('{std!r}')"
                if std
                else "0D"
            )
            for i, (mean, std) in enumerate(zip(self.means, self.stds))
        )
        complete_df = df.where("is_complete") if self.n_rows else df.limit(0)
        return complete_df.withColumn(
            "features", F.expr(f"array({', '.join(scaled_exprs)})")
        )


@dataclass(frozen=True)
class StandardizedVectors:
    """``n_rows`` rows with standardized ``features``, keyed by ``id_column``, and their scaler."""

    frame: DataFrame
    id_column: str
    n_rows: int
    scaler: Scaler

    def where(self, condition: Column) -> StandardizedVectors:
        """Filter rows by ``condition`` without refitting the scaler."""
        filtered = self.frame.where(condition)
        return StandardizedVectors(
            filtered, self.id_column, filtered.count(), self.scaler
        )


def standardize(
    df: DataFrame, id_column: str, feature_cols: Sequence[str], strict: bool = False
) -> StandardizedVectors:
    """Fit a scaler on assembled vectors and apply it. Materialize ``df`` first, as it is read more than once."""
    scaler = Scaler.fit(df, feature_cols, strict)
    return StandardizedVectors(scaler.transform(df), id_column, scaler.n_rows, scaler)

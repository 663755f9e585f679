"""Helpers for comparing results, and brute-force reference implementations of the clustering computations."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pytest

from tastemap.operators.scaling import Scaler, StandardizedVectors
from tastemap.runtime import create_small_df
from tastemap.storage.folders import TableFolder


class SimulatedFailure(Exception):
    """Raised to simulate a job failing partway through."""


@contextmanager
def stopping_at_write(suffix, finished=False):
    """Fail after writing the table whose name ends with ``suffix``, with a success marker only if ``finished``."""
    original_write = TableFolder.write

    def write_or_fail(folder, name, df, **options):
        if not name.endswith(suffix):
            return original_write(folder, name, df, **options)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", finished
        ).parquet(folder.path(name))
        raise SimulatedFailure(name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableFolder, "write", write_or_fail)
        yield


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return 0, 0
    return 1, round(value, 6) if isinstance(value, float) else value


def _values_match(actual, expected):
    if isinstance(expected, (list, tuple)):
        return (
            actual is not None
            and len(actual) == len(expected)
            and all(map(_values_match, actual, expected))
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected):
    """Assert that rows match in value and type, ignoring row order, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    mismatches = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first {mismatches[0][0]} from {mismatches[0][1]}"


def assert_matches_sql(df, sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_stats(df):
    """Return (row count, bytes per partition) for each shuffle, last first. ``df`` must already be collected."""

    def walk(node):
        if node.nodeName() == "ShuffleQueryStage":
            n_rows = node.plan().metrics().apply("shuffleRecordsWritten").value()
            yield n_rows, list(node.mapStats().get().bytesByPartitionId())
        children = [node.children().apply(i) for i in range(node.children().size())]
        for child in (
            [node.plan()] if node.nodeName().endswith("QueryStage") else children
        ):
            yield from walk(child)

    return list(walk(df._jdf.queryExecution().executedPlan().executedPlan()))


def reference_vectors(features_sql, data_dir):
    """Return the sorted IDs and standardized feature matrix of users with no null features."""
    rows = sorted(row for row in run_sql(features_sql, data_dir)[1] if None not in row)
    matrix = np.array([row[1:] for row in rows])
    stds = np.where(np.ptp(matrix, axis=0) > 0, matrix.std(axis=0, ddof=1), np.inf)
    return [row[0] for row in rows], (matrix - matrix.mean(axis=0)) / stds


def as_vectors(spark, matrix, ids=None, n_partitions=1):
    """Wrap a matrix as ``StandardizedVectors`` keyed by ``id``, using an identity scaler."""
    matrix = np.asarray(matrix, dtype=float)
    ids = range(len(matrix)) if ids is None else ids
    df = create_small_df(
        spark, zip(ids, matrix), "id BIGINT, features ARRAY<DOUBLE>"
    ).repartition(n_partitions)
    dim = matrix.shape[1]
    scaler = Scaler(
        tuple(f"x{i}" for i in range(dim)), len(matrix), (0.0,) * dim, (1.0,) * dim
    )
    return StandardizedVectors(df, "id", len(matrix), scaler)


def sq_distances(left, right):
    return np.array([((right - row) ** 2).sum(axis=1) for row in left])


def reference_lloyd(matrix, centers, n_iterations):
    centers = np.array(centers, dtype=float)
    for _ in range(n_iterations):
        labels = sq_distances(matrix, centers).argmin(axis=1)
        for label in set(labels):
            centers[label] = matrix[labels == label].mean(axis=0)
    return centers


def pairwise_silhouettes(matrix, labels):
    labels = np.asarray(labels)
    scores = []
    for distances, label in zip(sq_distances(matrix, matrix), labels):
        n_other_members = np.count_nonzero(labels == label) - 1
        inter_dist = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        intra_dist = (
            distances[labels == label].sum() / n_other_members
            if n_other_members
            else inter_dist
        )
        scores.append(
            0.0
            if intra_dist == inter_dist
            else (inter_dist - intra_dist) / max(intra_dist, inter_dist)
        )
    return np.array(scores)

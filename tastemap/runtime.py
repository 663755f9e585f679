"""Spark session utilities shared by all layers."""

import re
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def run_as_completed(
    spark: SparkSession, steps: Mapping[Key, Callable[[], Result]], max_workers: int
) -> Iterator[tuple[Key, Result]]:
    """Run independent steps on up to ``max_workers`` threads, yielding ``(key, result)`` as each completes.

    Threads inherit the caller's job group and scheduler pool. A failure cancels all pending steps.
    """
    pool = ThreadPoolExecutor(max_workers=max(1, max_workers))
    try:
        future_to_key = {
            pool.submit(inheritable_thread_target(spark)(step)): key
            for key, step in steps.items()
        }
        for future in as_completed(future_to_key):
            yield future_to_key[future], future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to make use of idle cores, and return the results in input order."""
    results = dict(run_as_completed(spark, dict(enumerate(steps)), len(steps)))
    return [results[index] for index in range(len(steps))]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a small set of rows, such as centers or scores.

    Passing the rows as an Arrow table produces a local relation; a Python list would start Python
    workers on every use.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

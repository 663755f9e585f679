"""Ranking and row numbering without sorting a large table in a single partition.

``order_by`` is a list of columns, each sorted ascending with nulls first. It must leave no ties.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tastemap.runtime import create_small_df
from tastemap.storage.folders import materialize

SortOrder = Sequence[Column | str]


def top(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows, with their 1-based rank in ``place``."""
    top_rows = (
        df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    )
    # With a single partition, monotonically_increasing_id is consecutive from 0.
    return top_rows.select(
        (monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit within every input partition before the shuffle, so a group's task
    receives at most ``n`` rows per partition regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in group_cols]
    return df.select(*group_cols, rank.alias("place"), *other_cols).where(
        col("place") <= n
    )


def with_row_number(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a global 0-based row number as ``position``.

    Range partitions are sorted in parallel, and their local row numbers are offset by the row count
    of the preceding partitions. The partitions are materialized because they are read twice and
    range boundaries are resampled on every execution. Only one row per partition is collected
    and broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumns(
            {"_part": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_part").agg(F.min("_row"), count("*")).collect()
    )
    start_positions = accumulate(
        (n_rows for _, _, n_rows in partition_stats), initial=0
    )
    offsets = [
        (part_id, start - min_id)
        for (part_id, min_id, _), start in zip(partition_stats, start_positions)
    ]
    offsets_df = create_small_df(df.sparkSession, offsets, "_part INT, _shift BIGINT")
    position = (col("_row") + col("_shift")).alias("position")
    return indexed.join(broadcast(offsets_df), "_part").select(*df.columns, position)


def collect_pages(
    df: DataFrame, order_by: SortOrder, page_size: int
) -> Iterator[list[Row]]:
    """Collect a DataFrame ``page_size`` rows at a time. Yield at least one page, even for empty input."""
    rows = df.take(page_size + 1)
    if len(rows) <= page_size:
        yield rows
        return
    numbered = with_row_number(df, order_by)
    for offset in range(0, numbered.count(), page_size):
        yield numbered.where(
            col("position").between(offset, offset + page_size - 1)
        ).drop("position").collect()

"""Fact-to-dimension joins that handle large dimension tables and skewed join keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import DataType

from tastemap.runtime import create_small_df

BROADCAST_SETTING = "spark.tastemap.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

SALT_COLUMN = "_salt"
# Target size of each salt bucket, as a fraction of an average shuffle partition.
SALT_PARTITION_FRACTION = 0.25
HOT_KEY_MIN_ROWS = 1000
HOT_KEY_SAMPLE_FRACTION = 0.01


def get_broadcast_limit(spark: SparkSession) -> int:
    """The most bytes that a table may have to be copied to every executor."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(n_columns: int) -> int:
    """Estimate the in-memory size of a Spark row, excluding string contents."""
    return 8 * (n_columns + 1)


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of a DataFrame with numeric and string columns."""
    length_terms = (
        f" + ifnull(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return df.selectExpr(
        f"ifnull(sum({estimate_row_bytes(len(df.columns))}L{''.join(length_terms)}), 0)"
    ).first()[0]


@dataclass(frozen=True)
class HotKeys:
    """Skewed values of the join column ``key``, with the number of salt buckets for each.

    Bucket counts are proportional to a key's share of the rows, so the total is at most eight per
    shuffle partition regardless of table size. Keys are identified by hash, which bounds their size
    and treats null like any other key. The choice of hot keys never affects the join result.
    """

    key: str
    key_type: DataType
    parts: dict[int, int]

    @classmethod
    def sampled(cls, df: DataFrame, key: str) -> HotKeys:
        """Estimate the hot keys from a sample of the rows."""
        counts = (
            df.select(key).sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
        )
        return cls.counted(
            counts.select(
                key, (col("count") / HOT_KEY_SAMPLE_FRACTION).alias("n_rows")
            ),
            key,
            "n_rows",
        )

    @classmethod
    def counted(cls, counts: DataFrame, key: str, count_column: str) -> HotKeys:
        """Identify the hot keys from a table of row counts per key."""
        n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bucket_size = counts.select(
            F.sum(count_column) * SALT_PARTITION_FRACTION / n_partitions
        ).scalar()
        candidates = counts.where(col(count_column) >= HOT_KEY_MIN_ROWS)
        bucket_counts = candidates.select(
            xxhash64(key), ceil(col(count_column) / bucket_size).alias("n_parts")
        )
        return cls(
            key,
            counts.schema[key].dataType,
            dict(bucket_counts.where("n_parts > 1").collect()),
        )

    def _with_parts(self, df: DataFrame) -> DataFrame:
        bucket_counts = create_small_df(
            df.sparkSession, self.parts.items(), f"_digest BIGINT, {SALT_COLUMN} INT"
        )
        key_hash = xxhash64(col(self.key).try_cast(self.key_type))
        joined = df.join(broadcast(bucket_counts), key_hash == col("_digest"), "left")
        return joined.drop("_digest").withColumn(
            SALT_COLUMN, coalesce(SALT_COLUMN, lit(1))
        )

    def salt(self, df: DataFrame) -> DataFrame:
        """Add ``SALT_COLUMN`` to spread hot keys across buckets. Salts are stable across task retries."""
        if not self.parts:
            return df.withColumn(SALT_COLUMN, lit(0))
        hash_cols = [
            f"`{name}`"
            for name, dtype in df.dtypes
            if "<" not in dtype and dtype != "binary"
        ]
        return self._with_parts(df).withColumn(
            SALT_COLUMN,
            pmod(F.hash(spark_partition_id(), *hash_cols), col(SALT_COLUMN)),
        )

    def join(
        self, facts: DataFrame, dimension: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Run a salted left or inner join, replicating each hot key's dimension rows once per bucket."""
        if not self.parts:
            return facts.join(dimension, self.key, how)
        replicated = self._with_parts(dimension).withColumn(
            SALT_COLUMN, explode(sequence(lit(0), col(SALT_COLUMN) - 1))
        )
        return (
            self.salt(facts)
            .join(replicated, [self.key, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )


def salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run a left or inner join, salting the hot keys of ``facts`` to reduce skew."""
    return HotKeys.sampled(facts, key).join(facts, dimension, how)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    *,
    dimension_bytes: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one or a few rows per key; ``how`` is left or inner.

    If the dimension fits within the broadcast limit, it is broadcast to avoid shuffling the facts.
    Otherwise this falls back to ``salted_join``. Pass ``dimension_bytes`` to skip measuring the
    dimension when its size is already known.
    """
    if dimension_bytes is None:
        dimension_bytes = measure_size_bytes(dimension)
    if dimension_bytes <= get_broadcast_limit(facts.sparkSession):
        return facts.join(broadcast(dimension), key, how)
    return salted_join(facts, dimension, key, how)

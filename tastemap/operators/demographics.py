"""Numeric encoding of age, gender and occupation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, is_valid_utf8, octet_length, when
from pyspark.sql.types import StringType

from tastemap.operators.joins import (
    get_broadcast_limit,
    join_dimension,
    estimate_row_bytes,
    measure_size_bytes,
)
from tastemap.operators.ranking import with_row_number
from tastemap.runtime import create_small_df

DEMOGRAPHIC_FEATURES = ("age", "gender_num", "occupation_idx")
OCCUPATION_SCHEMA = "occupation STRING, n_users BIGINT, occupation_idx DOUBLE"

# If no label exceeds this size, the row count alone is enough to check the broadcast limit.
SHORT_LABEL_BYTES = 4096


@dataclass(frozen=True)
class OccupationIndex:
    """Zero-based index of free-text occupations, ordered by descending frequency, then by code point.

    The ordering matches Spark ML's ``StringIndexer``, which always collects all labels to the driver.
    Free text has unbounded cardinality, so ``labels`` is instead a DataFrame of at most ``n_bytes``
    that is collected only when it is known to be small.
    """

    labels: DataFrame
    n_labels: int
    n_bytes: int

    @classmethod
    def fit(cls, users_df: DataFrame) -> OccupationIndex:
        """Build an index of the occupations in ``users_df``."""
        non_null_df = users_df.where("occupation IS NOT NULL")
        counts_df = non_null_df.groupBy("occupation").agg(count("*").alias("n_users"))
        if collected_index := cls._collect_if_small(counts_df):
            return collected_index
        ranked_df = with_row_number(counts_df, [-col("n_users"), "occupation"])
        return cls._measure(
            ranked_df.selectExpr(
                "occupation", "n_users", "double(position) AS occupation_idx"
            )
        )

    @classmethod
    def from_table(cls, labels_df: DataFrame) -> OccupationIndex:
        """Restore an index from its persisted labels."""
        return cls._collect_if_small(labels_df) or cls._measure(labels_df)

    def encode(self, users_df: DataFrame) -> DataFrame:
        """Add ``occupation_idx``. Null and unseen occupations map to ``n_labels``."""
        indexed_df = join_dimension(
            users_df,
            self.labels.drop("n_users"),
            "occupation",
            dimension_bytes=self.n_bytes,
        )
        return indexed_df.fillna({"occupation_idx": float(self.n_labels)})

    @classmethod
    def _collect_if_small(cls, counts_df: DataFrame) -> OccupationIndex | None:
        spark = counts_df.sparkSession
        bytes_per_label = estimate_row_bytes(2) + SHORT_LABEL_BYTES
        max_labels = get_broadcast_limit(spark) // bytes_per_label
        is_collectable = (
            octet_length("occupation") <= SHORT_LABEL_BYTES
        ) & is_valid_utf8("occupation")
        rows = counts_df.select(
            when(is_collectable, col("occupation")).alias("label"), "n_users"
        ).take(max_labels + 1)
        if len(rows) > max_labels or any(row.label is None for row in rows):
            return None
        rows.sort(key=lambda row: (-row.n_users, row.label))
        labels_df = create_small_df(
            spark, ((*row, index) for index, row in enumerate(rows)), OCCUPATION_SCHEMA
        )
        return cls(labels_df, len(rows), len(rows) * bytes_per_label)

    @classmethod
    def _measure(cls, labels_df: DataFrame) -> OccupationIndex:
        return cls(
            labels_df, labels_df.count(), measure_size_bytes(labels_df.drop("n_users"))
        )


def has_text_occupations(users_df: DataFrame) -> bool:
    """Return whether occupations are free text, which requires indexing, rather than numeric codes."""
    return isinstance(users_df.schema["occupation"].dataType, StringType)


def encode_demographics(
    users_df: DataFrame, occupation_index: OccupationIndex | None = None
) -> DataFrame:
    """Return user_id, age, gender_num (1 for exactly 'F', else 0) and occupation_idx for each user.

    Numeric occupation codes are passed through. Text occupations are encoded with ``occupation_index``,
    which is fitted on ``users_df`` if omitted.
    """
    if has_text_occupations(users_df):
        users_df = (occupation_index or OccupationIndex.fit(users_df)).encode(users_df)
    else:
        users_df = users_df.withColumn(
            "occupation_idx", col("occupation").cast("double")
        )
    return users_df.selectExpr(
        "user_id",
        "double(age) AS age",
        "if(gender = 'F', 1D, 0D) AS gender_num",
        "occupation_idx",
    )

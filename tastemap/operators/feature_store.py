"""A persistent feature table that is updated incrementally from batches of ratings."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, lit, when

from tastemap.operators.demographics import (
    OccupationIndex,
    encode_demographics,
    has_text_occupations,
)
from tastemap.operators.features import (
    FEATURE_NAMES,
    FEATURES_SCHEMA,
    TOTAL_NAMES,
    features_from_totals,
    merge_totals,
    compute_user_totals,
)
from tastemap.runtime import run_concurrently
from tastemap.sources.tables import RatingData
from tastemap.storage.folders import TableFolder
from tastemap.storage.upserts import UpsertTable

_TOTALS_SCHEMA = ", ".join(
    f"{name} {'BIGINT' if name.startswith('n_') else 'DOUBLE'}" for name in TOTAL_NAMES
)
_SCHEMA = f"{FEATURES_SCHEMA}, {_TOTALS_SCHEMA}, has_profile BOOLEAN, had_totals BOOLEAN, last_batch STRING"

# Maps a batch of ratings to a dimension table containing at least the rows they reference.
Lookup = Callable[[DataFrame], DataFrame]


def encode_with_persisted_index(folder: TableFolder, users_df: DataFrame) -> DataFrame:
    """Encode demographics with the occupation index persisted in ``folder``, creating it on first use.

    An incrementally updated table needs a stable encoding. Refitting would change the indices as
    profiles are added, making rows written at different times inconsistent.
    """
    if not has_text_occupations(users_df):
        return encode_demographics(users_df)
    labels_df = folder.write_once(
        "occupations", lambda: OccupationIndex.fit(users_df).labels
    )
    return encode_demographics(users_df, OccupationIndex.from_table(labels_df))


class FeatureStore:
    """Stores each user's running totals with their features, so historical ratings are never reprocessed.

    Users without a profile are stored but excluded from reads, so their history is included if they
    later register and rate again.
    """

    def __init__(self, folder: TableFolder):
        self._folder = folder
        self._table = UpsertTable(folder.subfolder("features"), ["user_id"], _SCHEMA)

    def merge(self, batch_id: str, data: RatingData, source_digest: str = "") -> None:
        """Merge ``data.ratings`` and upsert the affected users, reading only their buckets.

        Merges are idempotent per ``batch_id``. If ``source_digest`` is provided, reusing a batch id with
        different input raises ``FileExistsError`` instead of being treated as a retry.
        """
        self.merge_looking_up(
            batch_id,
            data.ratings,
            lambda _: data.movies,
            lambda _: encode_with_persisted_index(self._folder, data.users),
            source_digest,
        )

    def merge_looking_up(
        self,
        batch_id: str,
        ratings_df: DataFrame,
        lookup_movies: Lookup,
        lookup_demographics: Lookup,
        source_digest: str = "",
    ) -> None:
        """Merge a batch like ``merge``, using lookup functions to fetch its movies and encoded demographics."""
        if self._table.has_batch(batch_id, source_digest):
            return
        ratings_df = ratings_df.where("user_id IS NOT NULL")
        totals_df, demographics_df, (n_users,) = run_concurrently(
            self._folder.spark,
            lambda: self._updated_totals(ratings_df, lookup_movies(ratings_df)),
            lambda: lookup_demographics(ratings_df),
            ratings_df.select(approx_count_distinct("user_id", 0.2)).first,
        )
        updates_df = features_from_totals(
            totals_df,
            demographics_df,
            [*TOTAL_NAMES, "has_profile", "had_totals"],
            "left",
        )
        self._table.upsert(
            batch_id,
            updates_df.withColumn("last_batch", lit(batch_id)),
            source_digest,
            n_users,
        )

    def last_changes(self) -> DataFrame:
        """Return the ``read`` output for only the users affected by the latest batch."""
        return (
            self._table.last_batch()
            .where("has_profile")
            .select("user_id", *FEATURE_NAMES)
        )

    def read(self) -> DataFrame:
        """Return user_id and the 27 features computed over all merged ratings."""
        return self._visible_rows().select("user_id", *FEATURE_NAMES)

    def read_with_status(self, latest_batch_id: str) -> DataFrame:
        """Return the ``read`` output with each row's ``status`` in the latest batch: inserted, updated or kept."""
        status = (
            when(col("last_batch") != latest_batch_id, "kept")
            .when(col("had_totals"), "updated")
            .otherwise("inserted")
        )
        return self._visible_rows().select(
            "user_id", *FEATURE_NAMES, status.alias("status")
        )

    def _updated_totals(self, ratings_df: DataFrame, movies_df: DataFrame) -> DataFrame:
        """Return cumulative totals, including this batch, for only the users in ``ratings_df``."""
        batch_totals_df = compute_user_totals(ratings_df, movies_df)
        if self._table.is_empty():
            return batch_totals_df.withColumn("had_totals", lit(False))
        affected_users_df = ratings_df.select("user_id").distinct()
        return merge_totals(
            batch_totals_df,
            self._table.read(near=affected_users_df).join(
                affected_users_df, "user_id", "left_semi"
            ),
        )

    def _visible_rows(self) -> DataFrame:
        return self._table.read().where("has_profile")

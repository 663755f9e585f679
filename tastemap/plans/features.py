"""Jobs that build, scale and refresh user features."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tastemap.functions.genres import genre_flags_from_bits
from tastemap.operators import features
from tastemap.operators.demographics import OccupationIndex, encode_demographics
from tastemap.operators.feature_store import FeatureStore
from tastemap.operators.features import FEATURE_NAMES, build_features
from tastemap.operators.scaling import (
    Scaler,
    StandardizedVectors,
    assemble,
    standardize,
)
from tastemap.plans.staging import StagedFiles
from tastemap.runtime import run_concurrently
from tastemap.sources.layouts import DIALECT_A, DIALECT_B, Dialect
from tastemap.sources.tables import (
    RatingData,
    rating_data_paths,
    read_movies,
    read_rating_data,
    read_table,
)
from tastemap.storage.folders import TableFolder, materialize
from tastemap.storage.paths import input_digest

log = logging.getLogger(__name__)

# Default cutoff between historical and new ratings: 2023-01-01 00:00 UTC.
DEFAULT_CUTOFF = 1_672_531_200


def movie_genre_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each movie's genre string as 19 binary flags.

    Uses case-sensitive substring matching: 'Dark Comedy' sets ``genre_comedy`` but 'comedy' does not.
    """
    return read_movies(spark, data_dir).select(
        "movie_id", "title", *genre_flags_from_bits()
    )


def ratings_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join genre flags onto the ratings; the flags are null for a null or unmatched ``movie_id``.

    No rows are dropped or duplicated. NaN and infinite ratings become null.
    """
    ratings = features.clean_ratings(read_table(spark, data_dir, "ratings"))
    joined = features.with_genres(ratings, read_movies(spark, data_dir))
    return joined.select(*ratings.columns, *genre_flags_from_bits())


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each user's finite ratings.

    Returns one row per user in the ratings table, including users without a profile.
    """
    return features.compute_rating_statistics(
        features.compute_rating_totals(read_table(spark, data_dir, "ratings"))
    )


def user_genre_prefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating per genre, defaulting to 0 for genres they have not rated.

    Returns one row per user in the ratings table. A rating has full weight in every genre of its movie.
    """
    totals = features.compute_user_totals(
        read_table(spark, data_dir, "ratings"), read_movies(spark, data_dir)
    )
    return features.compute_genre_preferences(totals)


def user_tag_prefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user tag preferences in long format, for vocabularies too large for fixed columns.

    Returns one row per user and rated tag, with the rating count and mean. Unlike genres, tags use exact
    matching, so 'Dark Comedy' and 'Comedy' are distinct.
    """
    return features.compute_tag_preferences(
        read_table(spark, data_dir, "ratings"), read_movies(spark, data_dir)
    )


def occupation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the free-text occupations by descending frequency, starting at 0.

    Returns one row per distinct string, with ties broken in code point order. The empty string is a
    valid label; nulls are excluded.
    """
    return OccupationIndex.fit(read_table(spark, data_dir, "user_profiles")).labels


def user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each user's age, gender and occupation as numeric features.

    Returns one row per profile. Age is unchanged, gender is 1 for 'F' and 0 otherwise, and occupation maps
    to its ``occupation_index``, or to the number of labels if it is null.
    """
    return encode_demographics(read_table(spark, data_dir, "user_profiles"))


def user_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``features`` table: 27 features for each user with a profile and at least one rating row.

    Logs the ordered feature names and a preview of five users.
    """
    return _write_features(
        read_rating_data(spark, data_dir), TableFolder(spark, output_dir)
    )


def user_features_dialect_a(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``features`` table directly from tab- and pipe-delimited files.

    User and movie rows with a null or conflicting id are quarantined under ``set_aside``.
    """
    return _write_features_from_files(
        data_dir, DIALECT_A, TableFolder(spark, output_dir)
    )


def user_features_dialect_b(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``features`` table directly from ``::``-delimited files, using their codes as numeric values.

    User and movie rows with a null or conflicting id are quarantined under ``set_aside``.
    """
    return _write_features_from_files(
        data_dir, DIALECT_B, TableFolder(spark, output_dir)
    )


def feature_scaler_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each feature's mean and standard deviation to the ``scaler`` table, for reuse on new data."""
    vectors = assemble(build_features(read_rating_data(spark, data_dir)), FEATURE_NAMES)
    return TableFolder(spark, output_dir).write(
        "scaler", Scaler.fit(vectors, FEATURE_NAMES).to_table(spark)
    )


def scaled_user_features(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Assemble each user's features into a vector and standardize it.

    Users with a null feature are dropped and their count is logged. If ``strict``, the job fails instead.

    Returns one row per user, with ``features_raw`` and the standardized ``features``. Zero-variance
    features are scaled to 0.
    """
    vectors = build_user_vectors(read_rating_data(spark, data_dir), strict=strict)
    return vectors.frame.select("user_id", "features_raw", "features")


def refresh_user_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Backfill features from the ratings before ``cutoff``, then merge the rest as one incremental batch.

    Returns the stored table with each user's upsert status. Rerunning on the same output directory,
    even after an interrupted run, skips batches that are already merged; a rerun with different input
    or a different cutoff raises ``FileExistsError``. For recurring refreshes, call ``FeatureStore.merge``
    with each new batch.
    """
    data = read_rating_data(spark, data_dir)
    is_historical = isnotnull("ts") & (col("ts") < cutoff)
    store = FeatureStore(TableFolder(spark, output_dir))
    source_digest = input_digest(rating_data_paths(spark, data_dir), cutoff)
    store.merge("history", data.where(is_historical), source_digest)
    store.merge("recent", data.where(~is_historical), source_digest)
    return store.read_with_status("recent")


def build_user_vectors(
    data: RatingData,
    occupation_indexer: OccupationIndex | None = None,
    keep: Sequence[str] = (),
    strict: bool = False,
) -> StandardizedVectors:
    """Build standardized feature vectors, materializing the features so the ratings are scanned only once."""
    return standardize_users(
        materialize(build_features(data, occupation_indexer, keep)), strict
    )


def standardize_users(
    stored_features: DataFrame, strict: bool = False
) -> StandardizedVectors:
    """Fit and apply a scaler to a materialized feature table, excluding users with a null feature."""
    return standardize(
        assemble(stored_features, FEATURE_NAMES), "user_id", FEATURE_NAMES, strict
    )


def log_preview(stored_features: DataFrame) -> None:
    """Log the ordered feature names and the first few features of five users."""
    log.info(
        "Wrote %d features per user: %s", len(FEATURE_NAMES), ", ".join(FEATURE_NAMES)
    )
    for row in features.preview_features(stored_features).collect():
        log.info("%s", row.asDict())


def _write_features_from_files(
    data_dir: str, dialect: Dialect, output: TableFolder
) -> DataFrame:
    files = StagedFiles(data_dir, dialect, TableFolder(output.spark))
    stored_features, _ = run_concurrently(
        output.spark,
        partial(_write_features, files.rating_data(), output),
        lambda: output.write_all(
            {name: build() for name, build in files.set_aside().items()}
        ),
    )
    return stored_features


def _write_features(data: RatingData, output: TableFolder) -> DataFrame:
    stored_features = output.write("features", build_features(data))
    log_preview(stored_features)
    return stored_features

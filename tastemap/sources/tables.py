"""Readers for the typed Parquet tables in a data directory. Schemas are declared, never inferred."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemap.functions.genres import genre_bits_from_text
from tastemap.storage.paths import SharedPath

SCHEMAS = {
    "ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT",
    "user_profiles": "user_id BIGINT, age INT, gender STRING, occupation STRING, zip_code STRING",
    "movies": "movie_id BIGINT, title STRING, genres_str STRING",
    "given_centers": "center_id BIGINT, center ARRAY<DOUBLE>",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


@dataclass(frozen=True)
class RatingData:
    """The three segmentation inputs, independent of source format.

    ``ratings`` has user_id, movie_id and rating, plus ts if needed for a time-based split. ``users`` has
    one row per user_id with age, gender, zip_code and an occupation that is either text or a numeric
    code. ``movies`` has one row per movie_id with title and genre_bits.
    """

    ratings: DataFrame
    users: DataFrame
    movies: DataFrame

    def where(self, condition: Column | str) -> RatingData:
        """Return a copy with the ratings filtered by ``condition`` and the users and movies unchanged."""
        return replace(self, ratings=self.ratings.where(condition))


def table_path(spark: SparkSession, data_dir: str, name: str) -> SharedPath:
    """Return the path of the named Parquet table in a data directory."""
    return SharedPath(spark, str(data_dir)) / f"{name}.parquet"


def rating_data_paths(spark: SparkSession, data_dir: str) -> list[SharedPath]:
    """Return the paths of the tables read by ``read_rating_data``."""
    return [
        table_path(spark, data_dir, name)
        for name in ("ratings", "user_profiles", "movies")
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory), dropping any undeclared partition columns."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(table_path(spark, data_dir, name).uri)
        .select(*schema.names)
    )


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movies table and add the ``genre_bits`` bitmask derived from ``genres_str``."""
    return read_table(spark, data_dir, "movies").withColumn(
        "genre_bits", genre_bits_from_text("genres_str")
    )


def read_rating_data(spark: SparkSession, data_dir: str) -> RatingData:
    """Read the typed ratings, user_profiles and movies tables."""
    return RatingData(
        ratings=read_table(spark, data_dir, "ratings"),
        users=read_table(spark, data_dir, "user_profiles"),
        movies=read_movies(spark, data_dir),
    )

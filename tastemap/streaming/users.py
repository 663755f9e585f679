"""Incremental updates of features, assignments and centers as ratings arrive.

The first run stores movie genres and encoded user demographics in the output folder, bucketed by key.
Each batch reads only the buckets it needs from those lookup tables and from the stored features, and
splits its own hot keys to handle skew.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, median, unix_date

from tastemap.functions.dates import utc_day
from tastemap.operators import online
from tastemap.operators.demographics import OccupationIndex, encode_demographics
from tastemap.operators.feature_store import FeatureStore
from tastemap.operators.features import FEATURE_NAMES, build_features
from tastemap.operators.model import SegmentModel
from tastemap.operators.scaling import Scaler, assemble
from tastemap.plans.features import DEFAULT_CUTOFF
from tastemap.plans.stored_segments import read_input_centers
from tastemap.runtime import run_concurrently
from tastemap.sources.tables import read_movies, read_rating_data, read_table
from tastemap.storage.folders import TableFolder
from tastemap.storage.upserts import UpsertTable
from tastemap.streaming.feeds import (
    Feed,
    replay_ratings,
    replay_ratings_by_time,
    get_or_create_lookup_table,
)

# Half-life of a center's weight, in days of event time.
DEFAULT_HALF_LIFE = 365.0

_GENRES_SCHEMA = "movie_id BIGINT, genre_bits INT"
_DEMOGRAPHICS_SCHEMA = (
    "user_id BIGINT, age DOUBLE, gender_num DOUBLE, occupation_idx DOUBLE"
)

# Receives a batch's name, its ratings, and the updated features of its users.
FeatureUpdateHandler = Callable[[str, DataFrame, DataFrame], None]


def stream_user_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Incrementally update the stored ``features`` to match a full recompute over all ratings so far."""
    output = TableFolder(spark, output_dir)
    return _stream_feature_updates(
        data_dir, output, [feed or replay_ratings(spark, data_dir, output)]
    ).read()


def stream_segment_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
    cutoff: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Update each user's stored segment as their ratings arrive.

    The first run freezes a ``model`` with the input centers and a scaler fitted on the ratings before
    ``cutoff``, so only a user's own ratings can change their segment.
    """
    output = TableFolder(spark, output_dir)
    schema = "user_id BIGINT, cluster BIGINT, sq_distance DOUBLE, num_ratings DOUBLE"
    table = UpsertTable(output.subfolder("assignments"), ["user_id"], schema)
    model = _load_or_create_model(data_dir, output, cutoff)

    def reassign(batch_name: str, _: DataFrame, features: DataFrame) -> None:
        table.upsert(batch_name, model.assign(features))

    _stream_feature_updates(
        data_dir,
        output,
        [feed or replay_ratings(spark, data_dir, output)],
        model.occupations,
        reassign,
    )
    return table.read()


def stream_kmeans_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
    cutoff: int = DEFAULT_CUTOFF,
    half_life_days: float = DEFAULT_HALF_LIFE,
) -> DataFrame:
    """Update the input centers with streaming k-means to track changing preferences without refitting.

    Each user in a batch updates their nearest center, using their features over all ratings so far.
    Center weights decay exponentially in event time, measured as the latest median day of any batch.
    Without a feed, the stored ratings are replayed in three periods, so the result depends only on
    the data. Scaling is frozen as in ``stream_segment_assignment``.

    Returns each center with its decayed ``weight``, its cumulative ``n_updates``, and its Euclidean
    ``drift`` from the input center.
    """
    output = TableFolder(spark, output_dir)
    table = UpsertTable(
        output.subfolder("centers"), ["cluster"], f"{online.ONLINE_SCHEMA}, day DOUBLE"
    )
    model = _load_or_create_model(data_dir, output, cutoff)
    table.upsert("given", online.init_centers(model.centers.to_table(spark)))

    def upsert_centers(
        batch_name: str, ratings: DataFrame, features: DataFrame
    ) -> None:
        if table.has_batch(batch_name):
            return
        centers = table.last_batch()
        (previous_day,) = centers.select(F.max("day")).first()
        (median_day,) = ratings.select(median(unix_date(utc_day("ts")))).first()
        current_day = max(
            (day for day in (previous_day, median_day) if day is not None), default=None
        )
        decay = (
            1.0
            if previous_day is None
            else 0.5 ** ((current_day - previous_day) / half_life_days)
        )
        updated_centers = online.update_centers(
            centers, model.standardize(features), len(FEATURE_NAMES), decay
        )
        table.upsert(batch_name, updated_centers.withColumn("day", lit(current_day)))

    feeds = [feed] if feed else replay_ratings_by_time(spark, data_dir, output)
    _stream_feature_updates(data_dir, output, feeds, model.occupations, upsert_centers)
    return online.with_drift(table.last_batch().drop("day"))


def _stream_feature_updates(
    data_dir: str,
    output: TableFolder,
    feeds: Iterable[Feed],
    occupations: OccupationIndex | None = None,
    on_update: FeatureUpdateHandler | None = None,
) -> FeatureStore:
    """Merge each batch of the feeds into the feature store in ``output``, then pass it to ``on_update``."""
    spark, store = output.spark, FeatureStore(output)

    def build_demographics() -> DataFrame:
        return encode_demographics(
            read_table(spark, data_dir, "user_profiles"), occupations
        )

    genres, demographics = run_concurrently(
        spark,
        lambda: get_or_create_lookup_table(
            output, "genres", _GENRES_SCHEMA, lambda: read_movies(spark, data_dir)
        ),
        lambda: get_or_create_lookup_table(
            output, "demographics", _DEMOGRAPHICS_SCHEMA, build_demographics
        ),
    )

    def merge_batch(batch_name: str, ratings: DataFrame) -> None:
        store.merge_looking_up(batch_name, ratings, genres.read, demographics.read)
        if on_update:
            on_update(batch_name, ratings, store.last_changes())

    for feed in feeds:
        feed.run_batches(merge_batch, output)
    return store


def _load_or_create_model(
    data_dir: str, output: TableFolder, cutoff: int
) -> SegmentModel:
    """Load the model from the output folder, creating and saving it on the first run."""
    if not output.has("model"):
        history = read_rating_data(output.spark, data_dir).where(col("ts") < cutoff)
        occupations = OccupationIndex.fit(history.users)
        scaler = Scaler.fit(
            assemble(build_features(history, occupations), FEATURE_NAMES), FEATURE_NAMES
        )
        SegmentModel(
            occupations, scaler, read_input_centers(output.spark, data_dir)
        ).save(output)
    return SegmentModel.load(output)

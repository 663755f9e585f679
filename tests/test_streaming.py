"""Tests that streaming jobs produce the same final tables regardless of arrival order, batching and restarts."""

import os

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tastemap.functions.dates import MAX_EPOCH_SECONDS
from tastemap.operators import centers as centers_module
from tastemap.operators.feature_store import FeatureStore
from tastemap.operators.features import FEATURE_NAMES
from tastemap.operators.joins import HotKeys
from tastemap.operators.model import SegmentModel
from tastemap.plans import features_sql, ingestion_sql
from tastemap.storage.upserts import BUCKET_ROWS_SETTING, UpsertTable
from tastemap.streaming import activity, final_tables_sql, loading, users
from tastemap.streaming.feeds import Feed
from tests import samples
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    session_settings,
    sq_distances,
    stopping_at_write,
)

TABLES = samples.make_edge_case_tables()
# Sort by descending event time so that every file after the first contains late-arriving data.
RATINGS = sorted(TABLES["ratings"], key=lambda row: -(row[3] or 0))
FILES = [RATINGS[:200], RATINGS[200:450], RATINGS[450:]]


def _write_feed_file(feed_dir, file_index, files=FILES):
    """Write one feed file with a modification time years earlier than that of the previous file."""
    path = feed_dir / f"ratings-{file_index}.parquet"
    samples.write_table(path, "ratings", files[file_index])
    os.utime(
        path, (0, samples.NEW_YEAR_2023 - file_index * 1000 * samples.SECONDS_PER_DAY)
    )


def _run_with_a_crash(job, spark, data_dir, output, feed_dir, files=FILES):
    """Run the job after each file arrives, injecting a failure into the second run's batch write."""

    def write_file_and_run(file_index):
        _write_feed_file(feed_dir, file_index, files)
        return job(spark, data_dir, output.root.uri, Feed(str(feed_dir)))

    write_file_and_run(0)
    with stopping_at_write("batch-1"), pytest.raises(StreamingQueryException):
        write_file_and_run(1)
    return write_file_and_run(2)


@pytest.mark.parametrize(
    "job",
    [
        activity.stream_rating_distribution,
        activity.stream_cluster_daily_activity,
        users.stream_user_features,
        users.stream_segment_assignment,
    ],
)
def test_late_data_and_crash_do_not_change_final_table(
    spark, awkward_dir, output, tmp_path, job
):
    result_df = _run_with_a_crash(job, spark, awkward_dir, output, tmp_path / "feed")
    assert_matches_sql(
        result_df, getattr(final_tables_sql, job.__name__.upper()), awkward_dir
    )


def test_written_but_uncommitted_batch_is_applied_exactly_once(
    spark, awkward_dir, output
):
    with stopping_at_write("batch-1", finished=True), pytest.raises(
        StreamingQueryException
    ):
        users.stream_user_features(spark, awkward_dir, output.root.uri)
    result_df = users.stream_user_features(spark, awkward_dir, output.root.uri)
    assert_matches_sql(result_df, features_sql.USER_FEATURES, awkward_dir)


def test_multi_file_table_is_replayed_in_place(spark, awkward_dir, output, tmp_path):
    for i in range(len(FILES)):
        _write_feed_file(tmp_path / "ratings.parquet", i)
    result_df = activity.stream_rating_distribution(
        spark, str(tmp_path), output.root.uri
    )
    assert_matches_sql(
        result_df, final_tables_sql.STREAM_RATING_DISTRIBUTION, awkward_dir
    )
    assert len(output.subfolder("rating_distribution/000000").tables()) == len(FILES)
    assert not output.has("replay")


def test_batch_upserts_only_affected_users(spark, awkward_dir, output, tmp_path):
    feed_dir = tmp_path / "feed"
    _write_feed_file(feed_dir, 0)
    samples.write_table(feed_dir / "one-more.parquet", "ratings", [(5, 1, 3.0, None)])
    users.stream_user_features(
        spark, awkward_dir, output.root.uri, Feed(str(feed_dir), files_per_batch=1)
    )
    assert FeatureStore(output).last_changes().select("user_id").collect() == [(5,)]


def test_single_user_batch_reads_one_bucket_per_table(
    spark, awkward_dir, output, tmp_path, monkeypatch
):
    feed_dir = tmp_path / "feed"
    original_read = UpsertTable.read
    scanned_files = []

    def read_and_record(table, near=None):
        df = original_read(table, near)
        scanned_files.extend(df.inputFiles() if near is not None else [])
        return df

    _write_feed_file(feed_dir, 0)
    with session_settings(spark, {BUCKET_ROWS_SETTING: "10"}):
        users.stream_user_features(
            spark, awkward_dir, output.root.uri, Feed(str(feed_dir))
        )
    samples.write_table(feed_dir / "one-more.parquet", "ratings", [(5, 1, 3.0, None)])
    monkeypatch.setattr(UpsertTable, "read", read_and_record)
    users.stream_user_features(
        spark, str(tmp_path / "not read again"), output.root.uri, Feed(str(feed_dir))
    )
    assert sorted(file.split("/")[-5] for file in scanned_files) == [
        "demographics",
        "features",
        "genres",
    ]


def test_hot_key_in_later_batch_is_split(
    spark, clones_dir, tmp_path, monkeypatch, nothing_fits_a_broadcast
):
    for i, rows in enumerate(
        [[(1, 1, 3.0, 0)], [(user, 42, 3.0, 0) for user in range(5000)]]
    ):
        samples.write_table(tmp_path / f"{i}.parquet", "ratings", rows)
        os.utime(tmp_path / f"{i}.parquet", (0, samples.NEW_YEAR_2023 + i))
    original_join, recorded = HotKeys.join, []
    monkeypatch.setattr(
        HotKeys,
        "join",
        lambda self, *args: recorded.append(self) or original_join(self, *args),
    )
    users.stream_user_features(
        spark, clones_dir, feed=Feed(str(tmp_path), files_per_batch=1)
    )
    assert [
        len(hot_keys.parts) for hot_keys in recorded if hot_keys.key == "movie_id"
    ] == [0, 1]


def test_replayed_centers_are_independent_of_file_layout_and_page_size(
    spark, awkward_dir, tmp_path, monkeypatch
):
    expected = users.stream_kmeans_update(spark, awkward_dir).collect()
    for name in ("user_profiles", "movies", "given_centers"):
        samples.write_table(tmp_path / f"{name}.parquet", name, TABLES[name])
    for i in range(4):
        samples.write_table(
            tmp_path / "ratings.parquet" / f"{i}.parquet", "ratings", RATINGS[i::4]
        )
    monkeypatch.setattr(centers_module, "MAX_COORDINATES", 2 * len(FEATURE_NAMES))
    assert_same_rows(
        users.stream_kmeans_update(spark, str(tmp_path)).collect(), expected
    )
    assert sum(row.n_updates for row in expected) > len(TABLES["user_profiles"])


def _median_day(ratings):
    return np.median(
        [
            ts // samples.SECONDS_PER_DAY
            for *_, ts in ratings
            if ts is not None and 0 <= ts <= MAX_EPOCH_SECONDS
        ]
    )


def test_streaming_kmeans_matches_numpy_reference(spark, awkward_dir, output, tmp_path):
    # The second batch advances event time and the third contains late-arriving data.
    batches = [FILES[2], FILES[0], FILES[1]]
    result_df = _run_with_a_crash(
        users.stream_kmeans_update,
        spark,
        awkward_dir,
        output,
        tmp_path / "feed",
        batches,
    )

    model = SegmentModel.load(output)
    means = np.array(model.scaler.means)
    stds = np.array([std or np.inf for std in model.scaler.stds])
    centers = model.centers.coordinates.copy()
    weights = np.ones(len(model.centers))
    days = np.maximum.accumulate([_median_day(batch) for batch in batches])
    for i, batch in enumerate(batches):
        cumulative_dir = samples.write_tables(
            tmp_path / f"after-{i}", TABLES | {"ratings": sum(batches[: i + 1], [])}
        )
        batch_user_ids = {row[0] for row in batch}
        _, rows = run_sql(features_sql.USER_FEATURES, cumulative_dir)
        vectors = (
            np.array(
                [
                    row[1:]
                    for row in rows
                    if row[0] in batch_user_ids and None not in row
                ]
            )
            - means
        ) / stds
        membership = np.eye(len(centers))[
            sq_distances(vectors, centers).argmin(axis=1)
        ].T
        decayed_weights = weights * 0.5 ** (
            (days[i] - days[max(i - 1, 0)]) / users.DEFAULT_HALF_LIFE
        )
        weights = decayed_weights + membership.sum(axis=1)
        centers = (centers * decayed_weights[:, None] + membership @ vectors) / weights[
            :, None
        ]

    updated_centers = sorted(result_df.collect())
    assert [row.cluster for row in updated_centers] == model.centers.ids.tolist()
    np.testing.assert_allclose(
        [row.center for row in updated_centers], centers, atol=1e-9
    )
    np.testing.assert_allclose([row.weight for row in updated_centers], weights)


def test_each_line_is_ingested_or_quarantined_exactly_once(
    spark, awkward_dir, output, tmp_path
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for i in range(2):
        lines = "".join(f"{line}\n" for (line,) in TABLES["rating_lines_colon"][i::2])
        (feed_dir / f"ratings-{i}.dat").write_text(lines, encoding="utf-8")
        for _ in range(2):
            ingested_df = loading.stream_ingest_ratings(
                spark, awkward_dir, output.root.uri, Feed(str(feed_dir))
            )
    assert_matches_sql(ingested_df, final_tables_sql.STREAM_INGEST_RATINGS, awkward_dir)
    parsed_sql = ingestion_sql.parsed_lines("rating_lines_colon")
    malformed_sql = (
        f"SELECT line AS line_text, fault FROM ({parsed_sql}) WHERE fault IS NOT NULL"
    )
    assert_matches_sql(
        loading.read_quarantined_lines(output), malformed_sql, awkward_dir
    )


@pytest.mark.parametrize(
    "job", [loading.stream_ingest_ratings, users.stream_user_features]
)
def test_empty_feed_returns_no_rows_and_preserves_session_config(
    spark, awkward_dir, tmp_path, job
):
    original_conf = spark.conf.getAll
    assert job(spark, awkward_dir, feed=Feed(str(tmp_path))).collect() == []
    assert spark.conf.getAll == original_conf

"""Tests for query plan scalability and the fallbacks used when tables are too large to broadcast."""

import io
import pickle

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.functions import col, spark_partition_id

from tastemap.catalog import JOBS
from tastemap.operators import centers, silhouettes
from tastemap.operators.features import FEATURE_NAMES, compute_user_totals
from tastemap.operators.joins import (
    BROADCAST_SETTING,
    join_dimension,
    measure_size_bytes,
)
from tastemap.operators.points import MIN_ROWS_PER_PASS, repartition_if_needed
from tastemap.operators.ranking import with_row_number, top, top_n_per_group
from tests.statements import SQL_BY_JOB
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    session_settings,
    get_shuffle_stats,
)

N_FACT_ROWS = 30_000
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 7 and another third have a null key."""
    return spark.range(N_FACT_ROWS, numPartitions=6).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(N_FACT_ROWS // 2).selectExpr("id AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skewed_join_splits_hot_keys_across_partitions(
    spark, facts, dimension, nothing_fits_a_broadcast, how
):
    with session_settings(
        spark, NO_COALESCING | {"spark.sql.shuffle.partitions": "24"}
    ):
        joined_df = join_dimension(facts, dimension, "key", how)
        expected_df = facts.join(dimension, "key", how)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < N_FACT_ROWS / 6
    assert sum(partition_sizes) == expected_df.count()
    assert joined_df.exceptAll(expected_df).isEmpty()


def test_skewed_join_handles_mismatched_key_types(
    spark, facts, dimension, nothing_fits_a_broadcast
):
    int_key_df = dimension.withColumn("key", col("key").cast("int"))
    assert (
        join_dimension(facts, int_key_df, "key", "inner").count()
        == facts.join(int_key_df, "key").count()
    )


def test_large_movie_join_scans_once_and_shuffles_about_one_wide_row_per_user(
    spark, output, nothing_fits_a_broadcast
):
    n_users, n_ratings = 500, 4 * N_FACT_ROWS
    skewed_ratings = spark.range(n_ratings, numPartitions=6).selectExpr(
        f"if(id % 3 = 0, 0, pmod(hash(id), {n_users})) AS user_id",
        "if(id % 3 = 1, 0, pmod(hash(id, 1), 2000)) AS movie_id",
        "double(id % 5) AS rating",
    )
    movies = spark.range(2000).selectExpr("id AS movie_id", "int(id) AS genre_bits")
    with session_settings(
        spark, NO_COALESCING | {"spark.sql.shuffle.partitions": "24"}
    ):
        totals = compute_user_totals(output.write("ratings", skewed_ratings), movies)
        assert sum(row.n_rows for row in totals.collect()) == n_ratings
    assert get_executed_plan(totals).split("Initial Plan")[0].count("FileScan") == 1
    (n_wide_rows, _), *other_shuffles = get_shuffle_stats(totals)
    assert n_wide_rows < 1.1 * n_users
    assert [
        max(sizes) < sum(sizes) / 6
        for n_rows, sizes in other_shuffles
        if n_rows == n_ratings
    ] == [True, True]


def test_dimension_is_broadcast_only_within_size_threshold(
    spark, dimension, nothing_fits_a_broadcast
):
    keys = dimension.select("key")
    size_bytes = measure_size_bytes(dimension)
    assert size_bytes == sum(24 + len(str(key)) for key in range(N_FACT_ROWS // 2))
    for limit in (size_bytes, size_bytes - 1):
        with session_settings(spark, {BROADCAST_SETTING: str(limit)}):
            assert (
                "Broadcast" in get_executed_plan(join_dimension(keys, dimension, "key"))
            ) == (limit == size_bytes)


def test_row_numbering_is_distributed_across_partitions(spark):
    with session_settings(spark, NO_COALESCING):
        rows = (
            with_row_number(spark.range(500), [-col("id")])
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted((row.position, row.id) for row in rows) == [
        (i, 499 - i) for i in range(500)
    ]
    assert len({row.task for row in rows}) > 4


def test_single_file_table_is_repartitioned_for_iterative_processing(spark, output):
    df = output.write("table", spark.range(2 * MIN_ROWS_PER_PASS, numPartitions=1))
    result = repartition_if_needed(df, "id")
    assert (len(result.inputFiles()), result.count()) == (
        min(2, spark.sparkContext.defaultParallelism),
        df.count(),
    )
    assert repartition_if_needed(result, "id") is result


def test_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("group", col("id") % 2)
    assert "TakeOrderedAndProject" in get_executed_plan(top(df, [-col("id")], 3))
    assert (
        "Partial"
        in get_executed_plan(top_n_per_group(df, ["group"], [-col("id")], 3)).split(
            "Exchange"
        )[1]
    )


@pytest.mark.parametrize(
    ("job", "n_shuffles", "rating_columns"),
    [
        ("read_ratings_colon", 0, None),
        ("rating_distribution", 1, "rating:double"),
        ("user_rating_stats", 1, "user_id:bigint,rating:double"),
        ("user_genre_prefs", 1, "user_id:bigint,movie_id:bigint,rating:double"),
        ("user_tag_prefs", 1, "user_id:bigint,movie_id:bigint,rating:double"),
    ],
)
def test_rating_plans_prune_columns_preaggregate_and_avoid_udfs(
    spark, small_dir, job, n_shuffles, rating_columns
):
    plan = get_executed_plan(JOBS[job](spark, small_dir))
    assert (
        plan.count("Exchange hashpartitioning")
        == plan.count("functions=[partial_")
        == n_shuffles
    )
    assert rating_columns is None or f"ReadSchema: struct<{rating_columns}>" in plan
    assert not any(
        keyword in plan
        for keyword in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )


@pytest.mark.parametrize(
    "job",
    [
        "assign_to_given_centers",
        "user_silhouettes",
        "kmeans_warm_start",
        "stream_segment_assignment",
    ],
)
def test_results_are_unchanged_when_centers_exceed_per_task_limit(
    spark, awkward_dir, monkeypatch, job
):
    for module in (centers, silhouettes):
        monkeypatch.setattr(module, "MAX_COORDINATES", 2 * len(FEATURE_NAMES))
    assert_matches_sql(JOBS[job](spark, awkward_dir), SQL_BY_JOB[job], awkward_dir)


@pytest.mark.parametrize(
    "job", ["segment_embeddings", "embedding_label_silhouette", "kmeans_restarts"]
)
def test_executors_do_not_need_tastemap_installed(spark, awkward_dir, monkeypatch, job):
    original_dumps = CloudPickleSerializer.dumps
    packages = set()

    class RecordingUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            packages.add(module.split(".")[0])
            return super().find_class(module, name)

    def dump_and_record(serializer, function):
        payload = original_dumps(serializer, function)
        RecordingUnpickler(io.BytesIO(payload)).load()
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dump_and_record)
    assert JOBS[job](spark, awkward_dir).collect()
    assert "numpy" in packages and "tastemap" not in packages


@pytest.mark.parametrize(
    "job",
    [
        "ratings_with_genres",
        "user_tag_prefs",
        "occupation_index",
        "user_features_dialect_a",
        "refresh_user_features",
        "score_new_users",
        "segment_recommendations",
        "cluster_top_movies",
        "stream_cluster_daily_activity",
        "stream_user_features",
    ],
)
def test_results_do_not_depend_on_broadcasts(
    spark, medium_dir, nothing_fits_a_broadcast, job
):
    assert_matches_sql(JOBS[job](spark, medium_dir), SQL_BY_JOB[job], medium_dir)

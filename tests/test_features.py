"""Tests for feature engineering, scaling and incremental refresh, using hand-computed values and Spark ML."""

import logging
import math

import numpy as np
import pytest
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tastemap.operators.demographics import (
    SHORT_LABEL_BYTES,
    OccupationIndex,
    encode_demographics,
)
from tastemap.operators.feature_store import FeatureStore
from tastemap.operators.features import FEATURE_NAMES, build_features
from tastemap.operators.scaling import IncompleteFeaturesError, Scaler, assemble
from tastemap.plans import features, features_sql
from tastemap.runtime import create_small_df
from tastemap.sources.tables import read_rating_data
from tests import samples
from tests.support import (
    SimulatedFailure,
    assert_matches_sql,
    assert_same_rows,
    stopping_at_write,
)


def test_user_features_match_hand_computed_values(spark, tmp_path):
    tables = {
        "ratings": [
            (1, 10, 5.0, 0),
            (1, 11, 2.0, 0),
            (1, 99, 2.0, 0),
            (1, 10, samples.NAN, 0),
        ],
        "user_profiles": [
            (1, 33, "F", "pilot", ""),
            (2, 20, "M", "cook", ""),
            (3, 20, "M", "cook", ""),
        ],
        "movies": [(10, "First", "Action|Dark Comedy"), (11, "Second", "Action|drama")],
    }
    (row,) = features.user_features(
        spark, samples.write_tables(tmp_path, tables)
    ).collect()
    expected = {
        "num_ratings": 3,
        "avg_rating": 3,
        "std_rating": math.sqrt(3),
        "min_rating": 2,
        "max_rating": 5,
    }
    expected |= {
        "user_id": 1,
        "age": 33,
        "gender_num": 1,
        "occupation_idx": 1,
        "pref_action": 3.5,
        "pref_comedy": 5,
    }
    assert row.asDict() == pytest.approx(dict.fromkeys(FEATURE_NAMES, 0) | expected)


def test_feature_job_logs_feature_names_and_five_sample_users(
    spark, small_dir, output, caplog
):
    with caplog.at_level(logging.INFO, "tastemap"):
        features.user_features(spark, small_dir, output.root.uri)
    assert output.read("features").columns == ["user_id", *FEATURE_NAMES]
    assert ", ".join(FEATURE_NAMES) in caplog.text
    assert caplog.text.count("'user_id'") == 5


def test_occupation_index_matches_string_indexer(spark, awkward_dir):
    users = read_rating_data(spark, awkward_dir).users
    indexer = StringIndexer(
        inputCol="occupation", outputCol="occupation_idx", handleInvalid="keep"
    )
    actual_df = encode_demographics(users)
    expected_df = indexer.fit(users).transform(users)
    assert_same_rows(
        *(
            df.select("user_id", "occupation_idx").collect()
            for df in (actual_df, expected_df)
        )
    )


@pytest.mark.parametrize(
    "label", ["x", "x" * (SHORT_LABEL_BYTES + 1)], ids=["collected", "distributed"]
)
def test_occupation_index_breaks_ties_by_code_point_and_puts_unseen_labels_last(
    spark, label
):
    def make_users_df(*occupations):
        return create_small_df(spark, zip(occupations), "occupation STRING")

    index = OccupationIndex.fit(
        make_users_df("\U0001f3ac", "～", label, "b", "b", None)
    )
    encoded = index.encode(make_users_df("b", label, "～", "\U0001f3ac", "new", None))
    assert dict(encoded.collect()) == {
        "b": 0,
        label: 1,
        "～": 2,
        "\U0001f3ac": 3,
        "new": 4,
        None: 4,
    }


def test_scaled_vectors_match_standard_scaler(spark, small_dir):
    assembler = VectorAssembler(
        inputCols=FEATURE_NAMES, outputCol="raw", handleInvalid="skip"
    )
    assembled = assembler.transform(features.user_features(spark, small_dir))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        assembled
    )
    actual_df = features.scaled_user_features(spark, small_dir)
    expected_df = scaler.transform(assembled)
    matrices = (
        [list(row.features) for row in df.orderBy("user_id").collect()]
        for df in (actual_df, expected_df)
    )
    np.testing.assert_allclose(*matrices, atol=1e-12)


def test_rows_with_null_features_are_counted_or_raise_in_strict_mode(
    spark, awkward_dir, caplog
):
    with caplog.at_level(logging.INFO, "tastemap"):
        features.scaled_user_features(spark, awkward_dir)
    assert "Left out 2 rows" in caplog.text
    with pytest.raises(IncompleteFeaturesError, match="2 rows"):
        features.scaled_user_features(spark, awkward_dir, strict=True)


def test_saved_scaler_reproduces_scaled_features(spark, awkward_dir, output):
    features.feature_scaler_stats(spark, awkward_dir, output.root.uri)
    unscaled = assemble(
        build_features(read_rating_data(spark, awkward_dir)), FEATURE_NAMES
    )
    actual = Scaler.from_table(output.read("scaler")).transform(unscaled)
    expected = features.scaled_user_features(spark, awkward_dir)
    pairs = (
        actual.join(expected, "user_id", "full")
        .select(actual.features, expected.features)
        .collect()
    )
    np.testing.assert_allclose(*zip(*pairs), atol=1e-12)


def test_batch_merge_is_order_independent_and_idempotent(spark, awkward_dir, output):
    data = read_rating_data(spark, awkward_dir)
    store = FeatureStore(output)
    for batch in (2, 0, 2, 1):
        store.merge(
            f"part-{batch}", data.where(pmod(F.hash("movie_id", "ts"), lit(3)) == batch)
        )
    assert_matches_sql(store.read(), features_sql.USER_FEATURES, awkward_dir)


def test_refresh_is_idempotent_after_partial_failure(spark, awkward_dir, output):
    with stopping_at_write("batch-recent"), pytest.raises(SimulatedFailure):
        features.refresh_user_features(spark, awkward_dir, output.root.uri)
    for _ in range(2):
        features_df = features.refresh_user_features(
            spark, awkward_dir, output.root.uri
        )
        assert_matches_sql(features_df, features_sql.REFRESH_USER_FEATURES, awkward_dir)


def test_refresh_rejects_reused_batch_name_with_different_input(
    spark, clones_dir, two_kinds_dir, output
):
    features.refresh_user_features(spark, clones_dir, output.root.uri)
    for data_dir, cutoff in ((two_kinds_dir, features.DEFAULT_CUTOFF), (clones_dir, 5)):
        with pytest.raises(FileExistsError, match="other input"):
            features.refresh_user_features(spark, data_dir, output.root.uri, cutoff)

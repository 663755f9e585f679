"""Tests for boosted trees and the quality classifier, evaluated on held-out labels."""

import zlib

import numpy as np
import pytest

from tastemap.llm import jobs, quality
from tastemap.llm.boosting import fit_forest
from tastemap.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_ID_ROWS,
    collect_by_id,
    make_documents,
    prose,
    read_stored_rows,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
TEXTS = [
    prose(doc_id, 50) if doc_id % 2 else "BUY!! " * (20 + doc_id)
    for doc_id in range(60)
]


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    labels = ((rows[:, 0] > 0.3) != (rows[:, 2] > -0.2)).astype(int)
    forest = fit_forest(rows[:2000], labels[:2000])
    assert np.mean((forest.probabilities(rows[2000:]) > 0.5) == labels[2000:]) > 0.96

    def predict_row(row):
        margin = forest.base_margin
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    assert forest.probabilities(rows[:20]) == pytest.approx(
        list(map(predict_row, rows[:20]))
    )


def test_training_excludes_held_out_and_invalid_labels(spark):
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(len(TEXTS))
    ]
    clean_labels = [(doc_id, doc_id % 2) for doc_id in range(len(TEXTS))]
    noisy_labels = [
        (doc_id, label ^ held_out[doc_id]) for doc_id, label in clean_labels
    ] * 2 + [(None, 1), (999, 0), (1, None)]
    docs_df = make_documents(spark, TEXTS)
    clean_model, noisy_model = (
        quality.fit_quality_classifier(
            docs_df, create_small_df(spark, rows, LABELS_SCHEMA)
        )
        for rows in (clean_labels, noisy_labels)
    )
    assert any(held_out) and np.array_equal(clean_model.leaves, noisy_model.leaves)

    filtered_df = quality.drop_low_quality(docs_df, clean_model)
    assert (filtered_df.columns, collect_by_id(filtered_df, "score")) == (
        docs_df.columns,
        dict.fromkeys(range(1, 60, 2), "extra"),
    )
    edge_case_df = make_documents(
        spark, [*EDGE_CASE_ID_ROWS, (4, ""), (5, prose(0, 300_000))]
    ).select(quality.quality_score("text", clean_model))
    assert [0 <= score <= 1 for (score,) in edge_case_df.collect()] == [True] * 8


def test_max_training_rows_limits_collected_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit_forest", lambda rows, *_: len(rows))
    labels_df = create_small_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(len(TEXTS))], LABELS_SCHEMA
    )
    assert (
        quality.fit_quality_classifier(
            make_documents(spark, TEXTS), labels_df, max_training_rows=10
        )
        == 10
    )


def test_model_without_labels_scores_blank_text_zero_and_other_text_half(spark):
    forest = quality.fit_quality_classifier(
        make_documents(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
    )
    scored_df = make_documents(spark, [None, " \n", "text"]).withColumn(
        "score", quality.quality_score("text", forest)
    )
    assert collect_by_id(scored_df, "score") == {0: 0.0, 1: 0.0, 2: 0.5}


def test_job_predicts_held_out_labels(spark, medium_dir):
    results_by_id = collect_by_id(
        jobs.score_quality(spark, medium_dir), "held_out", "score", "predicted"
    )
    for doc_id, (held_out, score, predicted) in results_by_id.items():
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0,
            score >= 0.3,
        )
    held_out_labels = [
        row
        for row in read_stored_rows(medium_dir, "labels", "doc_id", "quality")
        if results_by_id[row[0]][0]
    ]
    for target_class in (0, 1):
        assert (
            np.mean(
                [
                    results_by_id[doc_id][2] == label
                    for doc_id, label in held_out_labels
                    if label == target_class
                ]
            )
            >= 0.9
        )

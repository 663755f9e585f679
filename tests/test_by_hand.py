"""Tests of jobs against hand-computed results and invariants. All users and movies are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tastemap.operators.features import FEATURE_NAMES
from tastemap.operators.recommendations import recommend
from tastemap.plans import (
    clustering,
    diagnostics,
    evaluation,
    exploration,
    features,
    ingestion,
    segmentation,
)
from tastemap.plans import stored_segments as stored
from tastemap.runtime import create_small_df
from tastemap.sources.tables import SCHEMAS
from tests import samples
from tests.samples import SECONDS_PER_DAY, NAN, NEW_YEAR_2023
from tests.support import assert_same_rows

TINY_TABLES = {
    "ratings": [
        *[(1, 10, 4.0, 5)] * 2,
        (1, 20, 1.0, 6),
        (2, 10, 6.0, None),
        (2, 10, 3.0, 7),
        (3, 99, NAN, 8),
        (4, None, 2.0, 9),
        (9, 20, 2.0, 9),
        (None, 10, 3.0, 9),
    ],
    "user_profiles": [
        (1, 20, "F", "cook", "1"),
        (2, 31, "f", None, "2"),
        (3, 40, "M", "cook", "3"),
        (4, None, None, "Cook", "4"),
        (5, 60, "M", "", "5"),
    ],
    "movies": [
        (10, "Ten", "Drama|Dark Comedy"),
        (20, "Twenty", "Drama"),
        (30, "Thirty", "War|comedy"),
    ],
    "given_centers": [(7, [0.0] * 27), (8, [9.0] * 27)],
    "rating_lines_tab": [("1\t10\t2\t5",), ("1\t20\t4\t5",), ("2\t10\t\t5",)],
    "user_lines_pipe": [("1|20|F|cook|1",), ("2|30|F||2",)],
    "movie_lines_pipe": [(b"1|One|||url|0|1" + b"|0" * 16 + b"|1",)],
    "movie_lines_colon": [(b"1::Caf\xe9::War|Drama",)] * 2
    + [(b"2::Two::War",), (b"2::Too::War",), (b"3::::",)],
}
# Features that differ between the five even-ID users and the four odd-ID users in two_kinds_dir.
VARYING_FEATURES = {
    "avg_rating": (2.5, 3.5),
    "min_rating": (1.0, 2.0),
    "max_rating": (4.0, 5.0),
    "age": (20.0, 27.0),
    "pref_drama": (2.5, 3.5),
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("tiny"), TINY_TABLES)


@pytest.mark.parametrize(
    ("job", "condition", "expected"),
    [
        (exploration.rating_overview, "true", [(6, 4, 9)]),
        (
            exploration.gender_distribution,
            "true",
            [("F", 1), ("f", 1), ("M", 2), (None, 1)],
        ),
        (
            exploration.top_occupations,
            "true",
            [(1, "cook", 2), (2, None, 1), (3, "", 1), (4, "Cook", 1)],
        ),
        (
            exploration.genre_rating_summary,
            "n_movies > 0",
            [
                ("Comedy", 1, 5, 2, 4.0),
                ("Drama", 2, 7, 3, 23 / 7),
                ("War", 1, 0, 0, None),
            ],
        ),
        (
            exploration.input_quality_report,
            "n_found != 1 OR n_rows != 9",
            [
                ("repeated_pair", 2, 9),
                ("null_age", 1, 5),
                ("user_without_ratings", 1, 5),
                ("movie_without_ratings", 1, 3),
            ],
        ),
        (
            exploration.excluded_users,
            "true",
            [
                (3, "no_usable_rating", 1),
                (4, "no_age", 1),
                (5, "no_ratings", 0),
                (9, "no_profile", 1),
            ],
        ),
        (
            ingestion.normalize_movies,
            "true",
            [
                ("A", 1, "One", ["Action", "Western"]),
                ("B", 1, "Café", ["Drama", "War"]),
                ("B", 3, None, []),
            ],
        ),
        (stored.cluster_profile, "true", [(7, 2, 25.5, 50.0, 3.75, 2.5)]),
        (stored.cluster_top_occupations, "true", [(7, 1, None, 1), (7, 2, "cook", 1)]),
    ],
)
def test_job_output_matches_hand_computed_rows(
    spark, tiny_dir, job, condition, expected
):
    assert_same_rows(job(spark, tiny_dir).where(condition).collect(), expected)


def test_exploratory_report_matches_hand_computed_metrics(spark, tiny_dir):
    rows = (
        exploration.exploratory_report(spark, tiny_dir).where("dialect = 'A'").collect()
    )
    metrics = {row.section: {} for row in rows}
    for row in rows:
        metrics[row.section][row.label or row.rating] = row.value
    assert metrics == {
        "overview": {"users": 2, "movies": 2, "ratings": 3},
        "rating_distribution": {2: 1, 4: 1, None: 1},
        "rating_summary": {
            "count": 2,
            "mean": 3,
            "stddev": pytest.approx(math.sqrt(2)),
            "min": 2,
            "max": 4,
        },
        "gender": {"F": 2},
        "occupation": {"cook": 1, None: 1},
    }


def test_two_user_groups_produce_two_segments(spark, two_kinds_dir):
    report_df = segmentation.segment_report(spark, two_kinds_dir).drop(
        "cluster", "center_head"
    )
    expected = [
        (3, 5, 20.0, 100.0, 2.5, 2.0, ["cook"], [5]),
        (3, 4, 27.0, 100.0, 3.5, 2.0, ["cook"], [4]),
    ]
    assert_same_rows(report_df.collect(), expected)

    centers = (
        clustering.kmeans_centers(spark, two_kinds_dir)
        .where("n_users > 0 AND center != 0")
        .collect()
    )
    assert {
        (row.feature, row.n_users): row.center_raw for row in centers
    } == pytest.approx(
        {
            (name, size): value
            for name, values in VARYING_FEATURES.items()
            for size, value in zip((5, 4), values)
        }
    )
    ranked_df = clustering.cluster_exemplars_and_outliers(spark, two_kinds_dir).select(
        "kind", "place", "user_id"
    )
    assert_same_rows(
        ranked_df.collect(),
        [(kind, i // 2 + 1, i) for kind in ("exemplar", "outlier") for i in range(9)],
    )


def test_varying_features_fully_separate_groups_and_are_perfectly_correlated(
    spark, two_kinds_dir
):
    separation_df = evaluation.feature_separation(spark, two_kinds_dir).select(
        "feature", "between_share"
    )
    assert_same_rows(
        separation_df.collect(),
        [(name, 1.0 if name in VARYING_FEATURES else None) for name in FEATURE_NAMES],
    )
    correlations = (
        diagnostics.feature_correlations(spark, two_kinds_dir).dropna().collect()
    )
    assert [row.correlation for row in correlations] == pytest.approx(
        [1.0] * math.comb(len(VARYING_FEATURES), 2)
    )


def test_single_cluster_wssse_equals_total_sum_of_squares(spark, two_kinds_dir):
    curve_df = evaluation.elbow_curve(spark, two_kinds_dir, k_values=[1, 2, 3])
    assert_same_rows(
        curve_df.collect(),
        [
            (1, 1, len(VARYING_FEATURES) * 8.0, None),
            (2, 2, 0.0, 1.0),
            (3, 2, 0.0, None),
        ],
    )


def test_cost_trace_is_non_increasing_and_ends_at_fitted_wssse(spark, awkward_dir):
    costs = [
        row.wssse
        for row in sorted(evaluation.kmeans_cost_trace(spark, awkward_dir).collect())
    ]
    assert len(costs) == 21 and max(np.diff(costs)) <= 1e-9 < costs[0] - costs[-1]
    assignments = clustering.kmeans_seeded(spark, awkward_dir).collect()
    assert costs[-1] == pytest.approx(sum(row.sq_distance for row in assignments))


def test_segment_holdout_error_matches_hand_computed_values(spark, tmp_path):
    users = [(user, 20, "F", "cook", "1") for user in range(2)]
    ratings = [
        (user, 1, 2.0 + 2 * user, ts) for user in range(2) for ts in (0, NEW_YEAR_2023)
    ]
    data_dir = samples.write_tables(
        tmp_path, {"ratings": ratings, "user_profiles": users}
    )
    # The movie mean of 3 is off by 1 for both users; each segment's rating bias cancels that error exactly.
    errors_df = diagnostics.segment_holdout_error(spark, data_dir, k=2)
    assert_same_rows(errors_df.collect(), [(0, 1, 1.0, 0.0), (1, 1, 1.0, 0.0)])


def _run_feature_drift(spark, data_dir, later_shift=0.0, later_movies=(1,)):
    """Run the drift job on synthetic ratings and return the mean shift of each drifted feature.

    Timestamps are uniformly distributed from two years before the cutoff to 200 days after it.
    """
    rng, ratings = random.Random(0), []
    for _ in range(30_000):
        ts = NEW_YEAR_2023 + rng.randrange(
            -730 * SECONDS_PER_DAY, 200 * SECONDS_PER_DAY
        )
        movies, shift = (
            (later_movies, later_shift) if ts >= NEW_YEAR_2023 else ((1,), 0)
        )
        ratings.append(
            (rng.randrange(1000), rng.choice(movies), rng.randint(1, 4) + shift, ts)
        )
    users = [
        (user, 20 + user % 40, "FM"[user % 2], "cook", "1") for user in range(1000)
    ]
    tables = {
        "ratings": ratings,
        "user_profiles": users,
        "movies": [(1, "", "Drama"), (2, "", "Drama|Western")],
    }
    rows = diagnostics.feature_drift(
        spark, samples.write_tables(data_dir, tables)
    ).collect()
    assert len(rows) == len(FEATURE_NAMES)
    return {row.feature: row.mean_shift for row in rows if row.has_drifted}


def test_stationary_ratings_show_no_drift_despite_longer_baseline(spark, tmp_path):
    assert _run_feature_drift(spark, tmp_path) == {}


def test_rating_shift_causes_drift_in_rating_value_features(spark, tmp_path):
    drifted = _run_feature_drift(spark, tmp_path, later_shift=1.0)
    assert (
        drifted.keys() == {"avg_rating", "min_rating", "max_rating", "pref_drama"}
        and min(drifted.values()) > 1
    )


def test_detects_drift_in_previously_constant_feature(spark, tmp_path):
    assert _run_feature_drift(spark, tmp_path, later_movies=(2,)) == {
        "pref_western": pytest.approx(2.5, abs=0.1)
    }


def test_recommends_top_unrated_movies_for_highly_active_users(spark):
    rng = random.Random(1)
    pairs = [(user, movie) for user in range(8) for movie in rng.sample(range(300), 90)]
    valid_ratings = [(*pair, float(rng.randint(1, 5)), 0) for pair in pairs]
    ratings = valid_ratings + [
        (0, movie, None, 0) for movie in range(300) if movie % 40
    ]
    ratings += [(1, movie, NAN, 0) for movie in range(300)]
    cluster_by_user = {user: user % 2 for user in range(10)} | {10: 5}

    expected = []
    for user, cluster in cluster_by_user.items():
        cluster_ratings = [
            row
            for row in valid_ratings
            if cluster_by_user[row[0]] == cluster and row[1] < 290
        ]
        rater_counts = Counter(row[1] for row in cluster_ratings)
        scores = {
            movie: sum(row[2] for row in cluster_ratings if row[1] == movie) / n
            for movie, n in rater_counts.items()
            if n >= 2
        }
        unrated_movies = scores.keys() - {row[1] for row in ratings if row[0] == user}
        top_movies = sorted(
            unrated_movies,
            key=lambda movie: (-scores[movie], -rater_counts[movie], movie),
        )[:10]
        expected += [
            (user, rank, cluster, movie, None, scores[movie], rater_counts[movie])
            for rank, movie in enumerate(top_movies, 1)
        ]

    assignments_df = create_small_df(
        spark, cluster_by_user.items(), "user_id BIGINT, cluster INT"
    )
    movies_df = create_small_df(
        spark, [(movie, None, None) for movie in range(290)], SCHEMAS["movies"]
    )
    recommendations_df = recommend(
        assignments_df,
        create_small_df(spark, ratings, SCHEMAS["ratings"]),
        movies_df,
        min_raters=2,
    )
    assert_same_rows(recommendations_df.collect(), expected)


def test_partition_directories_do_not_add_columns(spark, tiny_dir, tmp_path):
    samples.write_table(
        tmp_path / "ratings.parquet" / "day=0" / "part-0.parquet",
        "ratings",
        TINY_TABLES["ratings"],
    )
    samples.write_table(tmp_path / "movies.parquet", "movies", TINY_TABLES["movies"])
    partitioned_df, unpartitioned_df = (
        features.ratings_with_genres(spark, data_dir)
        for data_dir in (str(tmp_path), tiny_dir)
    )
    assert (partitioned_df.columns, partitioned_df.count()) == (
        unpartitioned_df.columns,
        len(TINY_TABLES["ratings"]),
    )

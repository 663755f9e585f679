"""Tests that approximate aggregates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tastemap.plans import (
    exploration,
    features_sql,
    stored_segments,
    stored_segments_sql,
)
from tests.support import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def _assert_approx_quantile(estimate, values, quantile, relative_error):
    """Assert that ``estimate`` occurs in ``values`` at a rank within tolerance of ``quantile``."""
    values = sorted(round(x, 9) for x in values)
    min_rank = bisect_left(values, round(estimate, 9)) + 1
    max_rank = bisect_right(values, round(estimate, 9))
    rank_tolerance = relative_error * len(values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance <= quantile * len(values) <= max_rank + rank_tolerance
    )


def test_approx_distinct_counts_within_tolerance(spark, data_dir):
    _, [(*distinct_counts, n_ratings)] = run_sql(
        """SELECT count(DISTINCT user_id), count(DISTINCT movie_id),
                  count(DISTINCT (user_id, movie_id)) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL), count(*)
           FROM ratings""",
        data_dir,
    )
    assert exploration.approx_rating_overview(spark, data_dir).collect() == [
        (*map(_approx_count, distinct_counts), n_ratings)
    ]


def test_approx_feature_quantiles_within_tolerance(spark, data_dir):
    columns, rows = run_sql(features_sql.USER_FEATURES, data_dir)
    quantiles = exploration.approx_feature_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in quantiles) == sorted(
        (name, p) for name in columns[1:] for p in (1, 25, 50, 75, 99)
    )
    for feature, percentile, n_values, estimate in quantiles:
        values = [
            value for row in rows if (value := row[columns.index(feature)]) is not None
        ]
        assert n_values == len(values)
        if values:
            _assert_approx_quantile(estimate, values, percentile / 100, 0.001)
        else:
            assert estimate is None


def test_approx_cluster_reach_within_tolerance(spark, data_dir):
    _, exact = run_sql(
        f"""WITH members AS ({stored_segments_sql.CLUSTER_MEMBERS})
            FROM (SELECT cluster, list(num_ratings) FROM members GROUP BY cluster)
            JOIN (SELECT cluster, count(*), count(DISTINCT movie_id)
                  FROM members JOIN ratings USING (user_id) GROUP BY cluster) USING (cluster)
            ORDER BY cluster""",
        data_dir,
    )
    estimated = sorted(stored_segments.approx_cluster_reach(spark, data_dir).collect())
    for row, (cluster, rating_counts, n_rows, n_movies) in zip(
        estimated, exact, strict=True
    ):
        assert row[:4] == (cluster, len(rating_counts), n_rows, _approx_count(n_movies))
        _assert_approx_quantile(row.median_num_ratings, rating_counts, 0.5, 0.01)

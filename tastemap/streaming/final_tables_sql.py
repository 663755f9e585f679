"""DuckDB reference queries for the streaming jobs' output after all ratings have been processed."""

from tastemap.plans.common_sql import (
    CLEAN_RATINGS,
    CUTOFF,
    nearest,
    standardize,
    with_ctes,
)
from tastemap.plans.features_sql import USER_FEATURES, complete_vectors_for_period
from tastemap.plans.ingestion_sql import parsed_lines
from tastemap.plans.stored_segments_sql import ASSIGN_TO_GIVEN_CENTERS, USABLE_CENTERS

_UTC_DAY = """
    CASE WHEN ts >= 0 AND ts < epoch(TIMESTAMP '10000-01-01') THEN make_timestamp(ts * 1000000)::DATE END"""

STREAM_INGEST_RATINGS = f"""
    SELECT user_id, movie_id, rating, ts FROM ({parsed_lines("rating_lines_colon")}) WHERE fault IS NULL"""

STREAM_RATING_DISTRIBUTION = f"""
    SELECT date_trunc('month', {_UTC_DAY})::DATE AS month_start, rating, count(*) AS n_rows
    FROM ({CLEAN_RATINGS}) GROUP BY ALL"""

STREAM_CLUSTER_DAILY_ACTIVITY = f"""
    SELECT {_UTC_DAY} AS rating_date, cluster, count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM ratings LEFT JOIN ({ASSIGN_TO_GIVEN_CENTERS}) USING (user_id)
    WHERE isfinite(rating) AND rating_date IS NOT NULL GROUP BY ALL"""

STREAM_USER_FEATURES = USER_FEATURES

STREAM_SEGMENT_ASSIGNMENT = with_ctes(
    f"SELECT user_id, cluster, sq_distance, num_ratings FROM ({nearest('points', 'centers')})",
    past=complete_vectors_for_period(f"ts < {CUTOFF}"),
    present=complete_vectors_for_period(),
    points=standardize("present", "past"),
    centers=USABLE_CENTERS,
)

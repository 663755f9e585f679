"""DuckDB reference queries, keyed by job name, for the jobs that have one."""

from tastemap.catalog import JOBS
from tastemap.plans import (
    clustering_sql,
    diagnostics_sql,
    embeddings_sql,
    evaluation_sql,
    exploration_sql,
    features_sql,
    ingestion_sql,
    scoring_sql,
    segmentation_sql,
    stored_segments_sql,
)
from tastemap.streaming import final_tables_sql

SQL_MODULES = (
    clustering_sql,
    diagnostics_sql,
    embeddings_sql,
    evaluation_sql,
    exploration_sql,
    features_sql,
    final_tables_sql,
    ingestion_sql,
    scoring_sql,
    segmentation_sql,
    stored_segments_sql,
)
SQL_BY_JOB = {
    job: getattr(module, job.upper())
    for job in JOBS
    for module in SQL_MODULES
    if hasattr(module, job.upper())
}

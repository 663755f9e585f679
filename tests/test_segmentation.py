"""End-to-end segmentation tests: pipeline outputs, resuming after failure, and downstream scoring and exports."""

import logging
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tastemap.operators.features import FEATURE_NAMES
from tastemap.operators.kmeans import REPEATABLE
from tastemap.operators.model import SegmentModel
from tastemap.plans import (
    exploration_sql,
    ingestion_sql,
    scoring,
    segmentation,
    segmentation_sql,
    stored_segments,
)
from tastemap.sources.layouts import DIALECT_B
from tastemap.storage.folders import TableFolder
from tests import samples
from tests.support import (
    SimulatedFailure,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    stopping_at_write,
)


@pytest.fixture(scope="module")
def table_run(spark, awkward_dir, tmp_path_factory):
    output = TableFolder(spark, tmp_path_factory.mktemp("table_run"))
    segmentation.segment_users(spark, awkward_dir, output.root.uri)
    return output


@pytest.fixture(scope="module")
def file_run(spark, awkward_files_dir, tmp_path_factory):
    output = TableFolder(spark, tmp_path_factory.mktemp("file_run"))
    segmentation.segment_files(spark, awkward_files_dir, output.root.uri)
    return output


def _list_parquet_files(output, name=""):
    return set(Path(output.path(name)).rglob("*.parquet"))


def test_reports_are_consistent_with_assignments(table_run):
    assignments = table_run.read("assignments")
    segments = table_run.read("reports/segments")
    best = (
        table_run.read("reports/k_comparison")
        .where("is_best")
        .select("k", "silhouette", "wssse")
        .collect()
    )
    assert (
        assignments.select("best_k", "silhouette", "wssse").distinct().collect() == best
    )
    assert_same_rows(
        segments.select("cluster", "n_users").collect(),
        assignments.groupBy("cluster").count().collect(),
    )
    centers = SegmentModel.load(table_run).centers.coordinates
    assert all(
        row.center_head == centers[row.cluster, :8].tolist()
        for row in segments.collect()
    )


def test_report_counts_match_input(table_run, awkward_dir):
    excluded_sql = f"SELECT reason, count(*) AS n_users FROM ({exploration_sql.EXCLUDED_USERS}) GROUP BY reason"
    assert_matches_sql(
        table_run.read("reports/users_left_out"), excluded_sql, awkward_dir
    )
    counts = dict(
        table_run.read("reports/exploration")
        .where("section = 'overview'")["label", "value"]
        .collect()
    )
    _, overview = run_sql(exploration_sql.RATING_OVERVIEW, awkward_dir)
    assert [(counts["users"], counts["movies"], counts["ratings"])] == overview


def test_file_run_detects_dialect_and_reports_data_quality_issues(
    file_run, awkward_dir
):
    sql_by_report = {
        "exploration": f"SELECT * EXCLUDE (dialect) FROM ({exploration_sql.EXPLORATORY_REPORT}) WHERE dialect = 'B'",
        "repeated_ids": f"FROM ({ingestion_sql.REPEATED_ID_CHECK}) WHERE source LIKE '%colon'",
        "malformed_lines": f"""
            SELECT source, fault, sum(n_lines) AS n_lines
            FROM ({ingestion_sql.BAD_LINE_AUDIT}) WHERE source LIKE '%colon' GROUP BY ALL""",
    }
    for name, sql in sql_by_report.items():
        assert_matches_sql(file_run.read(f"reports/{name}"), sql, awkward_dir)
    assert "no_occupation_code" in dict(
        file_run.read("reports/users_left_out").collect()
    )
    assert file_run.subfolder("set_aside").tables() == [
        "movie_lines_colon",
        "user_lines_colon",
    ]


def test_saved_model_reproduces_assignments(
    spark, table_run, file_run, awkward_dir, awkward_files_dir
):
    for run, data_dir, dialect in (
        (table_run, awkward_dir, None),
        (file_run, awkward_files_dir, DIALECT_B),
    ):
        scores = scoring.score_users(spark, data_dir, run.root.uri, dialect=dialect)
        assert_same_rows(
            scores.collect(), run.read("assignments").select(*scores.columns).collect()
        )


def test_model_trained_on_occupation_codes_rejects_text_labels(
    spark, file_run, awkward_dir
):
    with pytest.raises(ValueError, match="text or codes"):
        scoring.score_users(spark, awkward_dir, file_run.root.uri)


@pytest.mark.parametrize("table", ["fit_k8", "scaler", "reports/segments"])
def test_failed_run_resumes_without_recomputing_completed_stages(
    spark, awkward_dir, output, table
):
    with stopping_at_write(table), pytest.raises(SimulatedFailure):
        segmentation.segment_users_repeatable(spark, awkward_dir, output.root.uri)
    stages = output.subfolder("stages")
    completed_files = set().union(
        *(_list_parquet_files(stages, name) for name in stages.tables())
    )

    assignments = segmentation.segment_users_repeatable(
        spark, awkward_dir, output.root.uri
    )
    assert_matches_sql(
        assignments, segmentation_sql.SEGMENT_USERS_REPEATABLE, awkward_dir
    )
    assert_matches_sql(
        output.read("reports/segments"), segmentation_sql.SEGMENT_REPORT, awkward_dir
    )
    assert SegmentModel.load(output).scaler.n_rows == assignments.count()
    assert completed_files and completed_files <= _list_parquet_files(stages)


def test_completed_run_is_not_recomputed(spark, awkward_dir, table_run):
    files_before = _list_parquet_files(table_run)
    segmentation.segment_users(spark, awkward_dir, table_run.root.uri)
    assert _list_parquet_files(table_run) == files_before


def test_changed_input_or_settings_trigger_recompute(spark, tmp_path, output):
    data_dir = samples.write_tables(
        tmp_path / "in", samples.make_duplicate_vector_tables(n_kinds=2)
    )

    def run_and_summarize(k):
        assignments = segmentation.segment_users_repeatable(
            spark, data_dir, output.root.uri, [k]
        )
        return assignments.selectExpr("max(best_k)", "count(*)").first()

    assert run_and_summarize(4) == (4, 9)
    assert run_and_summarize(3) == (3, 9)
    samples.write_tables(tmp_path / "in", samples.make_edge_case_tables())
    assert run_and_summarize(3) == (3, 66)


def test_run_does_not_overwrite_unrelated_folders(spark, awkward_dir, output):
    output.write("reports/sales", spark.range(3))
    with pytest.raises(FileExistsError, match="reports"):
        segmentation.segment_users(spark, awkward_dir, output.root.uri)
    assert output.read("reports/sales").count() == 3


def test_part_file_rewritten_with_same_size_triggers_recompute(spark, tmp_path, output):
    data_dir = Path(
        samples.write_text_files(
            tmp_path / "in", samples.make_duplicate_vector_tables(n_kinds=2)
        )
    )
    folder = tmp_path / "ml-1m"
    (folder / "ratings.dat").mkdir(parents=True)
    for name in ("users.dat", "movies.dat"):
        shutil.copyfile(data_dir / name, folder / name)
    for rating in (1, 5):
        (folder / "ratings.dat" / "part-0").write_text(
            "".join(f"{user}::1::{rating}::0\n" for user in range(9))
        )
        assignments = segmentation.segment_files(
            spark, str(folder), output.root.uri, [2], method=REPEATABLE
        )
        assert {row.avg_rating for row in assignments.collect()} == {rating}


def test_export_removes_stale_partitions_and_preserves_unrelated_files(
    spark, awkward_dir, clones_dir, output
):
    stored_segments.cluster_members(spark, awkward_dir, output.root.uri)
    root = Path(output.root.uri)
    (root / "notes.txt").write_text("not ours")
    assert len(list(root.glob("members/cluster=*"))) > 1
    stored_segments.cluster_members(spark, clones_dir, output.root.uri)
    assert [folder.name for folder in root.rglob("cluster=*")] == ["cluster=1"]
    exported_ids = [
        user
        for file in root.rglob("*.parquet")
        for user in pq.read_table(file)["user_id"].to_pylist()
    ]
    assert (
        sorted(exported_ids) == list(range(9))
        and (root / "notes.txt").read_text() == "not ours"
    )


def test_exports_and_reports_can_use_saved_model(
    spark, awkward_dir, table_run, output, caplog
):
    with caplog.at_level(logging.INFO, "tastemap"):
        members = scoring.export_segment_members(
            spark, awkward_dir, output.root.uri, table_run.root.uri
        )
    assert (
        ", ".join(FEATURE_NAMES) in caplog.text and caplog.text.count("'user_id'") == 5
    )

    assignments = table_run.read("assignments").select(*members.columns[:6])
    profiles = {
        row[0]: row[1:] for row in samples.make_edge_case_tables()["user_profiles"]
    }
    assert_same_rows(
        members.collect(),
        [(*row, *profiles[row.user_id]) for row in assignments.collect()],
    )
    sizes = stored_segments.cluster_profile(
        spark, awkward_dir, table_run.root.uri
    ).select("cluster", "n_users")
    assert_same_rows(sizes.collect(), assignments.groupBy("cluster").count().collect())


def test_export_is_empty_when_no_best_k_exists(spark, clones_dir):
    assert scoring.export_segment_members(spark, clones_dir).collect() == []


def test_scoring_reports_excluded_user_counts(spark, awkward_dir, table_run, output):
    scoring.score_users(spark, awkward_dir, table_run.root.uri, output.root.uri)
    assert_same_rows(
        output.read("users_left_out").collect(),
        table_run.read("reports/users_left_out").collect(),
    )

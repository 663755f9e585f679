"""CLI tests, run in the shared test Spark session."""

import pytest

from tastemap.catalog import JOBS
from tastemap.cli import REPORTS, main
from tastemap.operators.feature_store import FeatureStore
from tastemap.plans import features_sql
from tests.support import assert_matches_sql, assert_same_rows


def test_segment_prints_reports_and_saves_model_for_scoring(
    awkward_files_dir, output, capsys
):
    main(
        [
            "segment",
            awkward_files_dir,
            output.path("run"),
            "--k-values",
            "2",
            "4",
            "--repeatable",
        ]
    )
    stdout = capsys.readouterr().out
    assert [line for line in stdout.splitlines() if line in REPORTS] == list(REPORTS)
    assert sorted(output.read("run/reports/k_comparison").select("k").collect()) == [
        (2,),
        (4,),
    ]

    main(
        [
            "score",
            awkward_files_dir,
            output.path("later"),
            "--model-dir",
            output.path("run"),
        ]
    )
    scores_df = output.read("later/scores")
    assert_same_rows(
        scores_df.collect(),
        output.read("run/assignments").select(*scores_df.columns).collect(),
    )


def test_segment_prefers_typed_tables_over_raw_files(awkward_dir, output):
    main(["segment", awkward_dir, output.root.uri, "--k-values", "2"])
    assert output.subfolder("reports").tables() == [
        "exploration",
        "k_comparison",
        "segments",
        "users_left_out",
    ]


def test_refresh_is_idempotent_per_batch(awkward_dir, output):
    for _ in range(2):
        main(["refresh", awkward_dir, output.root.uri, "--batch", "2023-05-01"])
    assert_matches_sql(
        FeatureStore(output).read(), features_sql.USER_FEATURES, awkward_dir
    )


def test_run_passes_job_options_and_writes_result(awkward_dir, output):
    main(
        [
            "run",
            "segment_migration",
            awkward_dir,
            output.root.uri,
            "--k",
            "2",
            "--cutoff",
            "2022-09-01",
        ]
    )
    assert {row.from_cluster for row in output.read("segment_migration").collect()} == {
        0,
        1,
        None,
    }


def test_reader_job_reports_malformed_line_count(tmp_path, output, capsys):
    # The second line is intentionally malformed.
    (tmp_path / "ratings.dat").write_text("1::2::3::4\n1::two::3::4\n")
    main(["run", "read_ratings_colon", str(tmp_path), output.root.uri])
    assert "1 of 2 rows came from malformed lines" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["rating_summary", "data", "--k", "3"], "does not take --k"),
        (["stream_user_features", "data", "--feed", "inbox"], "needs an output folder"),
    ],
)
def test_run_rejects_invalid_options(arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["run", *arguments])


def test_missing_input_exits_cleanly_with_file_name(tmp_path, output):
    with pytest.raises(SystemExit, match="u1.base"):
        main(["segment", str(tmp_path), output.root.uri])


def test_jobs_lists_every_job_with_summary(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_jobs_describes_output_of_named_job(capsys):
    main(["jobs", "cluster_genre_taste"])
    assert "One row per" in capsys.readouterr().out

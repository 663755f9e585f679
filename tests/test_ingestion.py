"""Tests for the tables and reports that raw-file jobs write in addition to their returned rows."""

from tastemap.plans import features, ingestion
from tastemap.sources.layouts import DIALECT_B
from tests.support import assert_same_rows

# Synthetic input: user 2 has duplicate records, user 3 has conflicting records, and one user has no ID.
FILES = {
    "ratings.dat": "1::1::4::0\n1::1::4::0\n\n2::1::2::0\n3::1::5::0\nnoise\n",
    "users.dat": "1::F::18::1::a\n2::M::25::2::b\n002::M::25::2::b\n3::F::35::3::c\n3::M::35::3::c\n::F::1::1::d\n",
    "movies.dat": "1::Film::Drama\n",
}


def _write_files(folder):
    folder.mkdir()
    for name, text in FILES.items():
        (folder / name).write_text(text)
    return str(folder)


def test_load_reconciles_line_counts(spark, tmp_path, output):
    counts_df = ingestion.load_canonical_tables(
        spark, _write_files(tmp_path / "in"), output.root.uri, DIALECT_B
    )
    assert_same_rows(
        counts_df.collect(),
        [
            ("B", "ratings", 6, 1, 0, 0, 5),
            ("B", "users", 6, 0, 1, 3, 2),
            ("B", "movies", 1, 0, 0, 0, 1),
        ],
    )
    assert_same_rows(
        output.read("set_aside/user_lines_colon")
        .select("user_id", "gender", "reason")
        .collect(),
        [
            (3, "F", "conflicting_id"),
            (3, "M", "conflicting_id"),
            (None, "F", "null_id"),
        ],
    )


def test_reload_overwrites_only_the_loaded_dialect(
    spark, awkward_files_dir, tmp_path, output
):
    tables = ("ratings", "users", "movies")
    ingestion.load_canonical_tables(spark, awkward_files_dir, output.root.uri)
    rows_before = [
        output.read(name).where("dialect = 'A'").collect() for name in tables
    ]

    ingestion.load_canonical_tables(
        spark, _write_files(tmp_path / "in"), output.root.uri, DIALECT_B
    )
    for name, rows in zip(tables, rows_before):
        assert rows
        assert_same_rows(output.read(name).where("dialect = 'A'").collect(), rows)
    assert [output.read(name).where("dialect = 'B'").count() for name in tables] == [
        5,
        2,
        1,
    ]


def test_audit_totals_match_quarantine_table(spark, awkward_files_dir, output):
    ingestion.bad_line_audit(spark, awkward_files_dir, output.root.uri)
    totals = output.read("fault_totals").collect()
    assert_same_rows(
        totals,
        output.read("quarantine").groupBy("source", "fault").sum("n_lines").collect(),
    )
    assert len(totals) == 6 * 4


def test_duplicate_id_check_reports_pass_or_fail_per_file(spark, tmp_path, output):
    data_dir = _write_files(tmp_path / "in")
    for name in ("u.user", "u.item"):
        (tmp_path / "in" / name).write_text("1|a\n")
    duplicates_df = ingestion.repeated_id_check(spark, data_dir, output.root.uri)
    assert_same_rows(
        duplicates_df.collect(),
        [("user_lines_colon", 2, 2, 1), ("user_lines_colon", 3, 2, 2)],
    )
    verdicts = {row.source: row.verdict for row in output.read("verdicts").collect()}
    assert verdicts.pop("user_lines_colon") == "fail"
    assert list(verdicts.values()) == ["pass"] * 3


def test_feature_job_writes_rejected_rows(spark, tmp_path, output):
    df = features.user_features_dialect_b(
        spark, _write_files(tmp_path / "in"), output.root.uri
    )
    assert_same_rows(
        df.select("user_id", "num_ratings", "pref_drama").collect(),
        [(1, 2.0, 4.0), (2, 1.0, 2.0)],
    )
    assert output.read("set_aside/user_lines_colon").count() == 3
    assert output.read("set_aside/movie_lines_colon").count() == 0

"""Tests for the text jobs' CLI, run in the shared test Spark session."""

from tastemap.llm.__main__ import main
from tastemap.runtime import create_small_df
from tests.llm.support import collect_by_id


def test_writes_result_to_table_named_after_job(small_dir, output, capsys):
    main(["find_benchmark_overlap", small_dir, output.root.uri])
    assert capsys.readouterr().out.startswith(
        f"{output.read('find_benchmark_overlap').count()} rows in "
    )


def test_detects_licenses_from_files_table(spark, tmp_path, output):
    files = [
        (1, "a/LICENSE", "MIT License"),
        (2, "a/b/main.py", "pass"),
        (3, "c/main.py", "pass"),
    ]
    create_small_df(
        spark, files, "doc_id BIGINT, path STRING, text STRING"
    ).write.parquet(str(tmp_path / "files.parquet"))
    main(["scan_source_files", str(tmp_path), output.root.uri])
    assert collect_by_id(output.read("scan_source_files"), "license") == {
        1: "MIT",
        2: "MIT",
        3: None,
    }

"""Tests for output folders, temporary storage and upsert tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from tastemap.runtime import create_small_df
from tastemap.storage import folders
from tastemap.storage.upserts import BUCKET_ROWS_SETTING, RETENTION_SETTING, UpsertTable
from tests.support import SimulatedFailure, session_settings, stopping_at_write

SCHEMA = "key INT, value STRING"


def test_failed_overwrite_preserves_existing_table(spark, output):
    output.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="broken on purpose"):
        output.write(
            "numbers",
            spark.range(5).where(
                assert_true(col("id") < 4, "broken on purpose").isNull()
            ),
        )
    assert output.read("numbers").count() == 3


def test_overwrite_archives_old_table_and_preserves_unrelated_files(spark, output):
    output.write("numbers", spark.range(3))
    unrelated_file = Path(output.path("notes.txt"))
    unrelated_file.write_text("not ours")
    assert output.write("numbers", spark.range(5)).count() == 5
    assert output.read("_replaced/*/numbers").count() == 3
    assert output.tables() == ["numbers"]
    assert unrelated_file.read_text() == "not ours"


def test_materialize_writes_to_configured_shared_folder(spark, shared_dir):
    (file,) = folders.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert shared_dir in file


def test_shared_folder_is_optional_only_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(folders, "CHECKPOINT_SETTING", "spark.tastemap.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert folders.materialize(spark.range(3)).count() == 3
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="every executor"):
        folders.TableFolder(spark)


def test_make_temporary_folder_rejects_existing_path(spark, output):
    output.write("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        output.root.make_temporary_folder()


def test_table_is_marked_complete_when_success_markers_are_disabled(spark, output):
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        output.write("numbers", spark.range(1))
    assert output.has("numbers")


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, output):
    table = UpsertTable(output, ["key"], SCHEMA, snapshot_every=3)
    expected = {}
    assert table.read().collect() == []
    for batch in range(6):
        changes = {key: f"batch {batch}" for key in (batch, batch // 2, None)}
        table.upsert(str(batch), create_small_df(spark, changes.items(), SCHEMA))
        expected |= changes
        rows = table.read().collect()
        assert (len(rows), dict(rows)) == (len(expected), expected)
    assert output.root.count("*/*-snapshot") == 1


def test_reads_and_retry_detection_do_not_need_expired_generations(spark, output):
    table = UpsertTable(output, ["key"], SCHEMA, snapshot_every=1)
    for batch in range(5):
        table.upsert(
            str(batch),
            create_small_df(spark, [(batch, "value")], SCHEMA),
            source="first",
        )
    assert [folder[-6:] for folder in table.expired()] == ["000000", "000001"]
    with session_settings(spark, {RETENTION_SETTING: "0"}):
        assert len(table.expired()) == 3
    assert table.read().count() == 5 and all(
        "/000003/" in file for file in table.read().inputFiles()
    )
    assert table.has_batch("0", "first") and not table.has_batch("5")
    with pytest.raises(FileExistsError, match="other input"):
        table.has_batch("0", "second")


def test_key_lookup_prunes_to_one_bucket_per_batch(spark, output):
    table = UpsertTable(output, ["key"], SCHEMA)
    with session_settings(spark, {BUCKET_ROWS_SETTING: "20"}):
        for batch, n_rows in (("few", 30), ("many", 100), ("some", 50)):
            table.upsert(
                batch,
                create_small_df(spark, [(key, batch) for key in range(n_rows)], SCHEMA),
                n_rows=n_rows,
            )
    pruned_df = table.read(near=spark.range(7, 8).toDF("key"))
    rows = dict(pruned_df.collect())
    assert len(pruned_df.inputFiles()) == 3 and 7 in rows and len(rows) < 25
    assert rows.items() <= dict(table.read().collect()).items()


def test_failed_export_preserves_previous_export_and_removes_staging_files(
    spark, output
):
    output.export("numbers", spark.range(3))
    with pytest.raises(Exception, match="broken on purpose"):
        output.export(
            "numbers",
            spark.range(5).where(
                assert_true(col("id") < 4, "broken on purpose").isNull()
            ),
        )
    assert output.read("numbers").count() == 3
    assert [path.name for path in Path(output.root.uri).iterdir()] == ["numbers"]


def test_upsert_is_atomic_and_idempotent(spark, output):
    table = UpsertTable(output, ["key"], SCHEMA)
    with stopping_at_write("batch-a"), pytest.raises(SimulatedFailure):
        table.upsert("a", create_small_df(spark, [(1, "half written")], SCHEMA))
    assert table.is_empty()
    for batch, value in (("a", "first"), ("b", "second"), ("a", "retried")):
        table.upsert(batch, create_small_df(spark, [(1, value)], SCHEMA))
    assert table.read().collect() == [(1, "second")]


def test_upsert_rejects_path_traversal_in_batch_name(spark, output):
    with pytest.raises(ValueError, match="batch name"):
        UpsertTable(output, ["key"], SCHEMA).upsert(
            "../other", create_small_df(spark, [], SCHEMA)
        )

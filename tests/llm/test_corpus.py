"""Tests for the helpers shared by the text operators."""

import subprocess
import sys

from pyspark.serializers import CloudPickleSerializer

from tastemap.llm import jobs
from tastemap.llm.corpus import (
    _SHUFFLE_CLEANUP_SETTING,
    deduplicate_by_id,
    releasing_shuffles,
)
from tests.llm.support import EDGE_CASE_ID_ROWS, collect_by_id, make_documents


def test_deduplicate_by_id_keeps_text_that_sorts_last(spark):
    df = make_documents(spark, EDGE_CASE_ID_ROWS).selectExpr(
        "*", "map('unordered', 1) AS tags"
    )
    deduped = deduplicate_by_id(df)
    assert (deduped.columns, collect_by_id(deduped, "text")) == (
        df.columns,
        {1: "same row", 2: "same row", 3: None},
    )


def test_overlapping_contexts_restore_session_config(spark):
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    contexts = [releasing_shuffles(spark) for _ in range(2)]
    for context in contexts:
        context.__enter__()
    for context in contexts:
        context.__exit__(None, None, None)
    assert spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == original_value


def test_executors_do_not_need_package_installed(
    spark, small_dir, monkeypatch, tmp_path
):
    original_dumps = CloudPickleSerializer.dumps
    payloads = []

    def dump_and_record(serializer, function):
        payloads.append(original_dumps(serializer, function))
        return payloads[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dump_and_record)
    jobs.score_quality(spark, small_dir)
    script = "import pickle, sys; sys.modules['tastemap'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=payloads[-1], cwd=tmp_path, check=True
    )

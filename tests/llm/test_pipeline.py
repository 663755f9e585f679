"""Tests that each corpus pipeline stage drops the bad document injected for it and retains clean documents."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import collect_by_id, read_stored_rows
from tests.support import SimulatedFailure, stopping_at_write


def make_data_dir(source_dir, data_dir, documents):
    data_dir.mkdir()
    for name in ("labels.parquet", "benchmark.parquet"):
        shutil.copyfile(Path(source_dir, name), data_dir / name)
    pq.write_table(documents, data_dir / "documents.parquet")
    return str(data_dir)


@pytest.fixture
def stored(small_dir):
    return pq.read_table(Path(small_dir, "documents.parquet"))


def test_injected_documents_are_dropped_at_expected_stage(
    spark, small_dir, stored, tmp_path, output, capsys
):
    high_quality_ids = {
        doc_id
        for doc_id, label in read_stored_rows(small_dir, "labels", "doc_id", "quality")
        if label
    }
    texts = sorted(
        (
            row["text"]
            for row in stored.to_pylist()
            if row["doc_id"] in high_quality_ids
        ),
        key=len,
    )
    clean_text, other_text = (
        " ".join(reversed(text.split(" ")))
        for text in (texts[-1], texts[len(texts) // 2])
    )
    injected_docs = {
        1000: clean_text,
        1001: "SPAM!! " * 200,
        1002: clean_text.replace(" ", "\t ", 1),
        1003: clean_text.replace("a", "A", 3),
        1004: f"{other_text} {read_stored_rows(small_dir, 'benchmark', 'text')[0][0]}",
    }
    rows = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in injected_docs.items()],
        stored.schema,
    )
    data_dir = make_data_dir(
        small_dir, tmp_path / "in", pa.concat_tables([stored, rows, rows[:1]])
    )
    token_counts = collect_by_id(
        corpus_pipeline.run(spark, data_dir, output.root.uri), "n_tokens"
    )

    expected_ids = set(injected_docs)
    for dropped_id, (name, _) in enumerate(corpus_pipeline.STAGES[:-1], 1001):
        expected_ids.remove(dropped_id)
        stage_df = output.read(name)
        assert stage_df.columns == stored.column_names
        assert {
            row.doc_id for row in stage_df.where("doc_id >= 1000").collect()
        } == expected_ids
    assert (
        token_counts.keys() == collect_by_id(stage_df, "text").keys()
        and len(token_counts) > len(stored) / 2
        and min(token_counts.values()) > 0
    )

    corpus_pipeline.main([data_dir, output.root.uri])
    assert (
        capsys.readouterr()
        .out.splitlines()[-1]
        .startswith(f"{len(token_counts)} documents in ")
    )


def test_failed_run_resumes_unless_input_changed(
    spark, small_dir, stored, tmp_path, output, monkeypatch
):
    started_stages = []

    def make_stage_spy(name):
        return lambda spark, docs, sf_dir: started_stages.append(name) or docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, make_stage_spy(name)) for name in ("first", "second", "third")],
    )
    data_dir = make_data_dir(small_dir, tmp_path / "in", stored)
    with stopping_at_write("second"), pytest.raises(SimulatedFailure):
        corpus_pipeline.run(spark, data_dir, output.root.uri)
    assert corpus_pipeline.run(spark, data_dir, output.root.uri).count() == len(stored)
    assert started_stages == ["first", "second", "second", "third"]

    pq.write_table(stored[:7], Path(data_dir, "documents.parquet"))
    assert corpus_pipeline.run(spark, data_dir, output.root.uri).count() == 7
    assert started_stages[4:] == ["first", "second", "third"]


def test_empty_corpus_returns_no_tokens(spark, small_dir, stored, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, make_data_dir(small_dir, tmp_path / "in", stored[:0])
        ).collect()
        == []
    )

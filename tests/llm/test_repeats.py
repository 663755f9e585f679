"""Tests for substring deduplication against brute-force sliding windows and naive suffix sorting."""

import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemap.llm import jobs, repeats
from tastemap.llm.bwt import build_shard_index, merge_bwts
from tests.llm.support import (
    EDGE_CASE_ID_ROWS,
    collect_by_id,
    make_documents,
    prose,
    read_stored_rows,
)

SHARDS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=40), min_size=1, max_size=4
)


def brute_force(rows, min_length):
    seen, expected = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            if window in seen:
                duplicate_mask[start : start + min_length] = True
            seen.add(window)
        runs = (
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.tolist().__getitem__
            )
            if is_duplicate
        )
        spans = [(run[0], run[-1] + 1) for run in runs]
        expected[doc_id] = (
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
        )
    return expected


@given(SHARDS, st.integers(1, 30))
@settings(deadline=None, database=None)
def test_merge_bwts_sorts_all_suffixes_and_bounds_lcp(shards, depth):
    indexes = [build_shard_index(np.array(shard, np.uint8)) for shard in shards]
    for shard, index in zip(shards, indexes):
        assert index.suffix_array.tolist() == sorted(
            range(len(shard) + 1), key=lambda start: shard[start:]
        )
    merge_result = merge_bwts([index.transform for index in indexes], depth)

    prefixes = [
        bytes(shard[start:][:depth])
        for shard, index in zip(shards, indexes)
        for start in index.suffix_array
    ]
    merged = [prefixes[row] for row in merge_result.interleave]
    assert merged == sorted(prefixes)
    for previous, current, lower_bound in zip(
        merged, merged[1:], merge_result.common_prefix[1:]
    ):
        lcp_length = len(os.path.commonprefix([previous, current]))
        assert lcp_length // 2 <= lower_bound <= lcp_length and (
            lower_bound == depth
        ) == (lcp_length == depth)


def test_keeps_only_first_occurrence_of_passage(spark):
    passage, long_text = prose(1, 40), prose(2, 9000)
    min_length_text = "".join(random.Random(3).choices("klmnopq", k=100))
    texts = [
        None,
        "",
        "short",
        passage,
        f"<{passage}> and {passage}",
        "é" * 400,
        "ab" * 9000,
        long_text,
        long_text[7:],
    ]
    texts += [
        f"1{min_length_text}2",
        f"3{min_length_text}4",
        f"5{min_length_text[:99]}6",
        "x" * 60,
        "x" * 60,
        "\0" * 101,
    ]
    rows = list(zip(range(-5, 2**62, 2**57), texts))
    actual = collect_by_id(
        repeats.remove_duplicate_spans(make_documents(spark, rows[::-1])),
        "n_bytes",
        "spans",
        "kept",
    )
    assert actual == brute_force(rows, 100)
    assert [actual[rows[i][0]][1] for i in (9, 10, 11, 13)] == [[], [(1, 101)], [], []]


def test_oversized_groups_are_split_without_changing_result(spark, monkeypatch):
    shared_text = prose(4, 3)
    texts = [prose(5, 30)] * 60 + [
        f"{prose(seed % 40, 4)} {shared_text} {prose(seed % 7, 4)}"
        for seed in range(120)
    ]
    calls, original_fn = [], repeats._judge
    monkeypatch.setattr(
        repeats, "_judge", lambda *args: calls.append(1) or original_fn(*args)
    )
    deduped_df = repeats.remove_duplicate_spans(
        make_documents(spark, texts), min_length=16, group_bytes=1024
    )
    assert collect_by_id(deduped_df, "n_bytes", "spans", "kept") == brute_force(
        enumerate(texts), 16
    )
    assert len(calls) > 1


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], {}), (EDGE_CASE_ID_ROWS, {1: b"same row", 2: b"", 3: b""})],
)
def test_handles_empty_input_and_edge_case_ids(spark, rows, expected):
    assert (
        collect_by_id(
            repeats.remove_duplicate_spans(make_documents(spark, rows), min_length=4),
            "kept",
        )
        == expected
    )


def test_job_matches_brute_force(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, deduped_bytes) in brute_force(rows, 100).items()
    }
    result_df = jobs.remove_repeated_passages(spark, small_dir)
    assert (
        collect_by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )

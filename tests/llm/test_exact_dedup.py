"""Tests that block-based exact deduplication groups texts if and only if they match after whitespace normalization."""

import re

import pytest

from tastemap.llm import exact_dedup, jobs, jobs_sql
from tests.llm.support import EDGE_CASE_ID_ROWS, collect_by_id, make_documents
from tests.support import assert_matches_sql


def brute_force(texts):
    normalized = [re.sub("[\x20\x09-\x0d]+", " ", text or "") for text in texts]
    return {
        doc_id: (normalized.index(text), normalized.count(text))
        for doc_id, text in enumerate(normalized)
    }


def test_texts_are_duplicates_only_if_all_blocks_match(spark, no_python_in_tasks):
    texts = [
        None,
        "",
        " ",
        "\t\r\n\x0b\x0c ",
        "a b",
        "a\n\n b",
        "a\tb",
        "a b ",
        "a b",
        "A b",
        "a\x1cb",
    ]
    texts += [
        "abcd",
        "abcdabcd",
        "abcdabcdabcd",
        "abcdefgh",
        "efghabcd",
        "abcdefghi",
        "abcdefghj",
        "abcdefghi",
    ]
    texts += ["aééééééé", "aéééééèé", "aééééééé", "-1,-1", "\0", "\0\0"]
    groups = exact_dedup.group_exact_duplicates(
        make_documents(spark, texts), block_bytes=4
    )
    assert collect_by_id(groups, "keep_id", "group_size") == brute_force(texts)


def test_groups_duplicates_in_skewed_data(spark):
    texts = [
        "a common text" if doc_id % 3 == 0 else f"a common {doc_id % 2500}"
        for doc_id in range(4000)
    ]
    groups = exact_dedup.group_exact_duplicates(
        make_documents(spark, texts), block_bytes=8
    )
    assert collect_by_id(groups, "keep_id", "group_size") == brute_force(texts)


def test_long_texts_differing_in_last_byte_are_not_duplicates(spark):
    texts = ["x" * 3_000_000 + suffix for suffix in "aba"]
    groups = exact_dedup.group_exact_duplicates(
        make_documents(spark, texts), block_bytes=1 << 20
    )
    assert collect_by_id(groups, "keep_id") == {0: 0, 1: 1, 2: 0}


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], {}), (EDGE_CASE_ID_ROWS, {None: "no id", 1: "same row", 3: None})],
)
def test_drop_exact_duplicates_preserves_columns_and_handles_edge_case_ids(
    spark, rows, expected
):
    documents = make_documents(spark, rows)
    deduplicated = exact_dedup.drop_exact_duplicates(documents)
    assert (deduplicated.columns, collect_by_id(deduplicated, "text")) == (
        documents.columns,
        expected,
    )


def test_job_matches_reference_sql(spark, small_dir, no_python_in_tasks):
    assert_matches_sql(
        jobs.find_exact_copies(spark, small_dir), jobs_sql.FIND_EXACT_COPIES, small_dir
    )

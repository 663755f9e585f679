"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

import hashlib
import re
from collections import defaultdict

import pytest

from tastemap.llm import decontamination, jobs
from tastemap.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_ID_ROWS,
    collect_by_id,
    make_documents,
    prose,
    read_stored_rows,
)

QUESTION = "one two three four five six seven eight nine ten eleven"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, "Blue, whale!"),
    (9, "blue whale"),
    (2, "la la"),
    (None, "same row"),
    (4, "?!"),
    (5, None),
]


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered))


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]] |= {str(item_id)} - {"None"}
    expected, sizes = {}, set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        spans = [
            range(start, start + size)
            for size in sizes
            for start in range(len(words) - size + 1)
        ]
        hits = {
            span: ngram_index[ngram]
            for span in spans
            if (ngram := words[span.start : span.stop]) in ngram_index
        }
        expected[doc_id] = (
            len(words),
            len(set().union(*hits)),
            sorted(set().union(*hits.values())),
        )
    return expected


def summarize_overlaps(overlap_df):
    return {
        doc_id: (
            overlap.n_words,
            sum(span.end_word - span.first_word for span in overlap.spans),
            overlap.item_ids,
        )
        for doc_id, overlap in collect_by_id(overlap_df, "overlap").items()
    }


@pytest.fixture
def benchmark(spark):
    return create_small_df(spark, BENCHMARK_ITEMS, "item_id BIGINT, text STRING")


@pytest.mark.parametrize("max_automaton_bytes", [1 << 20, 40])
def test_ngrams_match_whole_words_with_single_or_multiple_automata(
    spark, benchmark, max_automaton_bytes
):
    texts = [
        None,
        "",
        "...",
        QUESTION.upper(),
        QUESTION[4:],
        QUESTION[8:],
        f"x{QUESTION[:-7]}",
        "blue whales",
    ]
    texts += ["la la la"]
    texts += [
        f"blue_whale {QUESTION} la\nla",
        "same row",
        "blue whale",
        f"{prose(0, 200_000)} blue whale",
    ]
    overlap_df = decontamination.mark_overlap(
        make_documents(spark, texts), benchmark, max_automaton_bytes=max_automaton_bytes
    )
    assert summarize_overlaps(overlap_df) == brute_force(
        enumerate(texts), BENCHMARK_ITEMS
    )


def test_long_item_is_sharded_within_size_limit_without_losing_ngrams(
    spark, monkeypatch
):
    shard_sizes = []
    build_automaton = decontamination._automaton

    def automaton_spy(shard, window_words):
        shard_sizes.append(sum(len(text.encode()) for _, text in shard))
        return build_automaton(shard, window_words)

    monkeypatch.setattr(decontamination, "_automaton", automaton_spy)
    monkeypatch.setattr(decontamination, "_PIECES_AT_ONCE", 2)
    words = prose(1, 778).split()
    items = [(1, ", ".join(words)), (None, "😀 Ω\x7f_Z")]
    texts = [" ".join(words[start : start + 10]) for start in range(len(words))] + [
        "😀 Ω z",
        "😀 ω z",
    ]
    benchmark_df = create_small_df(spark, items, "item_id BIGINT, text STRING")
    overlap_df = decontamination.mark_overlap(
        make_documents(spark, texts), benchmark_df, max_automaton_bytes=2000
    )
    assert summarize_overlaps(overlap_df) == brute_force(enumerate(texts), items)
    assert len(shard_sizes) > 2 and max(shard_sizes) <= 2000


def test_span_offsets_index_original_text_for_questions_and_answers(spark):
    benchmark_df = create_small_df(
        spark,
        [("a", "Où est Zoé?", "À Paris")],
        "item_id STRING, question STRING, answer STRING",
    )
    text = "😀 é — Où   est,\nZoé?? Hm. À PARIS."
    overlap_df = decontamination.mark_overlap(
        make_documents(spark, [text]), benchmark_df, ["question", "answer"]
    )
    assert [
        text[span.start : span.end] for span in overlap_df.first().overlap.spans
    ] == ["Où   est,\nZoé", "À PARIS"]


def test_drop_contaminated_filters_rows_independently_and_preserves_columns(
    spark, benchmark
):
    docs_df = make_documents(spark, EDGE_CASE_ID_ROWS)
    clean_df = decontamination.drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert collect_by_id(clean_df, "text", "overlap") == {
        None: ("no id", "extra"),
        2: ("a text", "extra"),
        3: (None, "extra"),
    }
    assert decontamination.drop_contaminated(
        docs_df, benchmark.limit(0)
    ).count() == len(EDGE_CASE_ID_ROWS)
    assert decontamination.drop_contaminated(docs_df.limit(0), benchmark).count() == 0


def test_job_matches_brute_force(spark, medium_dir):
    rows = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    items = read_stored_rows(medium_dir, "benchmark", "item_id", "text")
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, ids) in brute_force(rows, items).items()
    }
    result_df = jobs.find_benchmark_overlap(spark, medium_dir)
    assert (
        collect_by_id(
            result_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )
    assert any(row[-1] for row in expected.values())

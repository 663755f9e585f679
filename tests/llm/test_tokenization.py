"""Tests that the parallel scan produces the same token IDs as the SentencePiece library."""

import random
import struct
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemap.llm import jobs, tokenization
from tastemap.llm.lattice import Vocabulary, best_states, max_plus_product
from tastemap.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_ID_ROWS,
    collect_by_id,
    make_documents,
    prose,
    read_stored_rows,
)

FRAGMENTS = [
    " ",
    " " * 19,
    "\n",
    *"a aaaaa the ing tion ===== é 😀 𓀀 ▁ <s> <0x41> 12".split(),
]


@pytest.fixture(scope="module")
def model(spark):
    return tokenization.broadcast_model(spark)


@pytest.fixture(scope="module")
def vocabulary(model):
    return Vocabulary(model.value)


def scan_in_memory(vocabulary, text, chunk_chars):
    chunks = tokenization._split_into_chunks(text, vocabulary, chunk_chars)
    states = best_states(
        [chunk.transfer_matrix(vocabulary) for chunk in chunks], 0, None
    )
    return np.concatenate(
        [
            chunk.backtrace(vocabulary, *bounds)
            for chunk, *bounds in zip(chunks, states, states[1:])
        ]
    )


def make_unigram_model(scores):
    """Build a serialized unigram model with byte fallback from a mapping of piece to score."""

    def encode_field(tag, payload):
        return bytes([tag, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            0x0A,
            encode_field(0x0A, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    special_pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    trainer_spec = encode_field(0x12, b"\x18\x01\x98\x02\x01")
    return b"".join(
        [
            *special_pieces,
            *(encode_piece(text, score, 1) for text, score in scores.items()),
            trainer_spec,
        ]
    )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25), st.integers(1, 40))
@settings(deadline=None, database=None, max_examples=200)
def test_scan_matches_sentencepiece_for_any_chunk_size(
    vocabulary, fragments, chunk_chars
):
    text = "".join(fragments)
    assert scan_in_memory(
        vocabulary, text, chunk_chars
    ).tolist() == vocabulary.processor.encode(text)


def test_scan_finds_best_unigram_path():
    rng = random.Random(0)
    pieces = {
        "▁",
        "a",
        "b",
        "c",
        *("".join(rng.choices("abc▁", k=rng.randint(2, 4))) for _ in range(80)),
    }
    unigram = Vocabulary(
        make_unigram_model(
            {piece: -rng.randint(64, 512) / 64 for piece in sorted(pieces)}
        )
    )
    for chunk_chars in range(1, 30):
        text = "".join(rng.choices("abc ", k=80))
        actual = scan_in_memory(unigram, text, chunk_chars).tolist()
        expected = unigram.processor.encode(text)
        assert unigram.processor.decode(actual) == unigram.processor.decode(expected)
        assert sum(unigram.processor.get_score(actual)) == sum(
            unigram.processor.get_score(expected)
        )


def test_max_plus_product_is_associative():
    matrices = list(np.random.default_rng(0).integers(-9, 0, (7, 3, 3)).astype(float))
    regrouped = [
        max_plus_product(matrices[:2]),
        max_plus_product(matrices[2:6]),
        matrices[6],
    ]
    assert np.array_equal(max_plus_product(regrouped), max_plus_product(matrices))


def test_multilevel_tree_scan_matches_single_pass_encoding(spark, model, vocabulary):
    rows = [
        *EDGE_CASE_ID_ROWS,
        (4, ""),
        (5, " " * 150),
        (6, "a" * 301),
        (7, prose(0, 80)),
        (8, "".join(FRAGMENTS)),
    ]
    encoded_df = tokenization.encode(
        make_documents(spark, rows), model, chunk_chars=7, fan_in=5
    )
    expected = Counter(
        (doc_id, *vocabulary.processor.encode(text or "")) for doc_id, text in rows
    )
    assert (
        Counter((doc_id, *ids) for doc_id, ids, _ in encoded_df.collect()) == expected
    )


def test_text_containing_whitespace_marker_does_not_round_trip(spark, model):
    documents_df = make_documents(spark, ["a b", "a▁b", None, "a giant", "a▁giant"])
    verified_df = tokenization.encode(documents_df, model, verify=True, chunk_chars=4)
    assert collect_by_id(verified_df, "round_trips") == {
        0: True,
        1: False,
        2: True,
        3: True,
        4: False,
    }


def test_encode_returns_no_rows_for_empty_input(spark, model):
    assert tokenization.encode(make_documents(spark, []), model).collect() == []


def test_decode_returns_null_for_invalid_token_ids(spark, model, vocabulary):
    rows = [
        (vocabulary.processor.encode("  two\n𓀀 "),),
        ([],),
        (None,),
        ([5, None],),
        ([-1],),
        ([32_000],),
    ]
    decoded_df = create_small_df(spark, rows, "ids ARRAY<INT>").select(
        tokenization.decode("ids", model)
    )
    assert [text for (text,) in decoded_df.collect()] == [
        "  two\n𓀀 ",
        "",
        None,
        None,
        None,
        None,
    ]


def test_tokenize_documents_matches_sentencepiece_and_round_trips(
    spark, small_dir, vocabulary
):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: (vocabulary.processor.encode(text), True) for doc_id, text in rows
    }
    assert (
        collect_by_id(
            jobs.tokenize_documents(spark, small_dir), "token_ids", "round_trips"
        )
        == expected
    )

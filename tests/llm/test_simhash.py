"""Tests for SimHash fingerprints and near-duplicate grouping against brute-force pairwise comparison."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from tastemap.llm import jobs, simhash
from tastemap.llm.components import find_connected_components
from tastemap.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_ID_ROWS,
    collect_by_id,
    make_documents,
    prose,
    read_stored_rows,
)


def plain_fingerprint(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    components = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root
                stack += [
                    other_id
                    for other_id in fingerprints
                    if (fingerprints[doc_id] ^ fingerprints[other_id]).bit_count()
                    <= max_distance
                ]
    return components


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one TWO",
        "a b c",
        "a b c d",
        "É x\x0by\x1cz w",
        "a " * 9,
        prose(1, 50_000),
    ]
    actual = collect_by_id(
        make_documents(spark, texts).select(
            "doc_id", simhash.simhash_fingerprint("text").alias("print")
        ),
        "print",
    )
    assert [actual[doc_id] % 2**64 for doc_id in range(len(texts))] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("cell_size", "max_distance"), [(2048, 3), (5, 3), (2048, 0), (200, 6)]
)
def test_components_match_brute_force_across_bucket_sizes(
    spark, cell_size, max_distance
):
    rng = random.Random(cell_size)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    while len(fingerprints) < 500:
        flipped_bits = rng.sample(range(rng.choice((12, 64))), rng.randint(0, 8))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    rng.shuffle(fingerprints)
    signed_rows = [
        (doc_id, (value + 2**63) % 2**64 - 2**63)
        for doc_id, value in enumerate(fingerprints)
    ]
    fingerprints_df = create_small_df(
        spark, signed_rows, "doc_id BIGINT, fingerprint BIGINT"
    )
    groups_df = simhash.group_fingerprints(fingerprints_df, max_distance, cell_size)
    assert collect_by_id(groups_df, "component_id") == reference_components(
        dict(enumerate(fingerprints)), max_distance
    )


def test_long_chain_and_large_star_graphs_each_form_one_component(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(100, 3000))]
    edges_df = create_small_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node BIGINT, parent BIGINT"
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 3000), 5000], 100
    )
    assert collect_by_id(find_connected_components(edges_df), "root") == expected


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], {}), (EDGE_CASE_ID_ROWS, {None: "no id", 1: "same row", 3: None})],
)
def test_dedup_preserves_columns_and_handles_edge_case_ids(spark, rows, expected):
    docs_df = make_documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert (deduped_df.columns, collect_by_id(deduped_df, "text")) == (
        docs_df.columns,
        expected,
    )


def test_job_matches_brute_force(spark, small_dir):
    fingerprints = {
        doc_id: plain_fingerprint(text)
        for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text")
    }
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_components(fingerprints).items()
    }
    assert (
        collect_by_id(
            jobs.find_near_copies(spark, small_dir), "fingerprint", "component_id"
        )
        == expected
    )

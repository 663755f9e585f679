"""Near-duplicate detection using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index keeps a
posting list for each (position, byte), counts the lists in which a pair co-occurs, and computes the
Hamming distance only for pairs that reach that threshold.

To distribute the counting, each pair is handled by the bucket (the ``cell`` column) of its first shared
byte, which is among the first d + 1. Oversized buckets are split recursively on the next shared byte, so
buckets stay small at any corpus size and no edge is lost. Tasks return a spanning forest, never the pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
)
from xxhash import xxh64_intdigest

from tastemap.llm.buffers import (
    iter_utf8_bytes,
    slice_by_weight,
    concat_ranges,
    rebatch_by_group,
    iter_word_batches,
)
from tastemap.llm.components import find_connected_components
from tastemap.llm.corpus import deduplicate_by_id, or_empty, stage, exclude_documents
from tastemap.operators.joins import HotKeys
from tastemap.runtime import union_by_name

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
BUCKET_SIZE = 2048

_FINGERPRINT_BYTES = 8
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 1 << 13
_PAIR_BATCH_SIZE = 1 << 20


def simhash_fingerprint(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    Words are split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, counting duplicates. A text shorter than ``shingle_words``
    words forms a single shingle. Null text and text without words hash to 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(data, shingle_words) for data in iter_utf8_bytes(texts)),
            pa.int64(),
        )

    return simhash(or_empty(text_col))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Expects doc_id and text. Returns one row per document: doc_id, fingerprint and component_id (the
    smallest doc_id in its group).

    Null texts and texts without words all have fingerprint 0, so they share a group. Null and duplicate ids
    are handled as in ``deduplicate_by_id``. Other columns are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    fingerprints = stage(
        texts.select(
            "doc_id", simhash_fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    return group_fingerprints(fingerprints, max_distance, bucket_size)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the first document of each ``group_near_duplicates`` group and rows with a null id, with all columns."""
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    return exclude_documents(documents, groups.where("doc_id != component_id"))


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Add component_id to (doc_id, fingerprint) rows with unique ids. ``bucket_size`` does not affect the result."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be between 0 and {_FINGERPRINT_BYTES - 1}")
    min_doc_id = F.min("doc_id").cast("long").alias("node")
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(
            min_doc_id, count("*").alias("n_copies")
        )
    )
    edges = (
        _assign_buckets(distinct.drop("n_copies"), max_distance, bucket_size)
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            partial(_link_within_buckets, max_distance=max_distance),
            "node BIGINT, parent BIGINT",
        )
    )
    with_roots = distinct.join(find_connected_components(edges), "node", "left").where(
        "n_copies > 1 OR root IS NOT NULL"
    )
    groups = with_roots.select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    members = HotKeys.counted(distinct, "fingerprint", "n_copies").join(
        fingerprints, groups
    )
    return members.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def _simhash(data: bytes, shingle_words: int) -> int:
    words = chain.from_iterable(iter_word_batches(data))
    first_shingle = list(islice(words, shingle_words))
    shifted = (
        islice(copy, shift, None)
        for shift, copy in enumerate(
            tee(chain(first_shingle, words), len(first_shingle))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Assign each fingerprint to buckets whose members share ``n_shared`` bytes up to ``position``.

    A bucket is split until it fits ``bucket_size`` or its members share the required number of bytes. In the
    latter case, a distance of 3 still limits it to 2**24 members, since fingerprints are distinct.
    """
    to_split = fingerprints.withColumns(
        {"cell": lit(0).cast("long"), "position": lit(-1)}
    )
    min_shared = _FINGERPRINT_BYTES - max_distance
    assigned = []
    for n_shared in range(1, min_shared + 1):
        next_positions = sequence(col("position") + 1, lit(n_shared - 1 + max_distance))
        members = to_split.withColumn("position", explode(next_positions)).selectExpr(
            "node",
            "fingerprint",
            "position",
            f"{n_shared} AS n_shared",
            "xxhash64(cell, position, shiftright(fingerprint, 8 * position) & 255) AS cell",
        )
        oversized = stage(
            members.groupBy("cell").count().where(col("count") > bucket_size)
        )
        if n_shared == min_shared or oversized.isEmpty():
            break
        with_counts = stage(
            HotKeys.counted(oversized, "cell", "count").join(members, oversized)
        )
        assigned.append(with_counts.where("count IS NULL").drop("count"))
        to_split = with_counts.where("count IS NOT NULL")
    return union_by_name([*assigned, members])


def _link_within_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Link each bucket member to the smallest node reachable from it within the bucket."""
    for buckets in rebatch_by_group(
        batches, ["cell"], lambda rows: np.ones(len(rows), np.int64), _ROW_BATCH_SIZE
    ):
        fingerprints = buckets["fingerprint"].to_numpy().view(np.uint64)
        nodes, node_indices = np.unique(buckets["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _iter_candidate_pairs(
            buckets, _FINGERPRINT_BYTES - max_distance
        ):
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            roots = _union_components(
                roots, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[non_roots], "parent": nodes[roots[non_roots]]}
        )


def _iter_candidate_pairs(
    buckets: pa.RecordBatch, min_shared: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row pairs that are in the same bucket and share at least ``min_shared`` bytes."""
    fingerprints, n_shared, last_shared = (
        buckets[name].to_numpy() for name in ("fingerprint", "n_shared", "position")
    )
    bucket_indices = np.unique(buckets["cell"].to_numpy(), return_inverse=True)[1]
    rows, positions = np.nonzero(
        np.arange(_FINGERPRINT_BYTES)
        > last_shared[:, None] - (n_shared == min_shared)[:, None]
    )
    terms = (bucket_indices[rows] * _FINGERPRINT_BYTES + positions) << 8 | (
        fingerprints[rows] >> 8 * positions
    ) & 255

    order = np.argsort(terms, kind="stable")
    postings, offsets = rows[order], np.argsort(order)
    n_later = np.searchsorted(terms[order], terms, side="right") - offsets - 1
    for row_slice in slice_by_weight(
        np.bincount(rows, n_later, len(buckets)), _PAIR_BATCH_SIZE
    ):
        entries = slice(*np.searchsorted(rows, [row_slice.start, row_slice.stop]))
        cooccurrences = (
            np.repeat(rows[entries], n_later[entries]) << 32
            | postings[concat_ranges(offsets[entries] + 1, n_later[entries])]
        )
        pairs, counts = np.unique(cooccurrences, return_counts=True)
        pairs = pairs[counts + n_shared[pairs >> 32] >= min_shared]
        yield pairs >> 32, pairs & 0xFFFFFFFF


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a fully path-compressed union-find forest and return each node's smallest reachable node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots

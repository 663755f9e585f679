"""Build Burrows-Wheeler transforms (BWTs) of small shards and merge them by refining an interleave.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), and
tracks where adjacent suffixes diverge as in Egidi and Manzini, "Lightweight BWT and LCP merging via
the Gap algorithm" (2017). Those algorithms extend the sorted prefix by one symbol per iteration;
this one uses prefix doubling, so 100 bytes take seven iterations.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Symbols are byte values plus one; 0 is the end-of-shard sentinel.
_SYMBOL_BITS = 9
# Two ranks and a position must fit in one 63-bit sort key.
MAX_SHARD_BYTES = (1 << 21) - 2


class ShardIndex(NamedTuple):
    """A shard's suffix array and BWT: the start offset and preceding symbol of each sorted suffix."""

    suffix_array: np.ndarray
    transform: np.ndarray


class MergedIndex(NamedTuple):
    """Row indices into the concatenated shards, sorted by suffix.

    ``common_prefix`` is a lower bound on each row's longest common prefix (LCP) with the previous row.
    It equals the merge depth if the LCP reaches that depth, and is otherwise at least half the LCP.
    """

    interleave: np.ndarray
    common_prefix: np.ndarray


def build_shard_index(data: np.ndarray) -> ShardIndex:
    """Build a shard's suffix array and BWT by prefix doubling, skipping suffixes whose rank is already unique."""
    if len(data) > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes")
    size = len(data) + 1
    bits = size.bit_length()
    depth = (63 - bits) // _SYMBOL_BITS
    symbols = np.zeros(size + depth, np.int64)
    np.add(data, 1, out=symbols[: len(data)], dtype=np.int64)
    keys = symbols[:size].copy()
    for shift in range(1, depth):
        keys <<= _SYMBOL_BITS
        keys |= symbols[shift : shift + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = starts = np.arange(size)
    while len(rows):
        packed = np.sort(keys << bits | starts)
        keys = packed >> bits
        starts = packed & ((1 << bits) - 1)
        is_boundary = np.ones(len(rows) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        group_ranks = np.maximum.accumulate(rows * is_boundary[:-1])
        suffix_array[rows], ranks[starts] = starts, group_ranks
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, starts = rows[tied], starts[tied]
        keys = group_ranks[tied] << bits | ranks[starts + depth]
        depth *= 2
    return ShardIndex(suffix_array, symbols[suffix_array - 1].astype(np.uint16))


def merge_bwts(bwts: Sequence[np.ndarray], depth: int) -> MergedIndex:
    """Interleave the shards' rows by the first ``depth`` symbols of their suffixes, using only the BWTs.

    Rows that share the current prefix form a block. Each iteration splits a block by the block ID of a
    later suffix. Each shard is already in that order, so the stable sort only merges one run per shard.
    """
    shard_offsets = np.cumsum([0, *map(len, bwts[:-1])])
    successor = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(bwts, shard_offsets)
        ]
    )
    blocks = np.concatenate(bwts)[successor].astype(np.int64) + len(bwts)
    blocks[shard_offsets] = np.arange(len(bwts))

    common_prefix = np.zeros(len(blocks), np.int32)
    is_boundary = np.ones(len(blocks), bool)
    keys = blocks
    prefix_len = 1
    prefix_end_rows = np.arange(len(blocks))
    for shift in range((depth - 1).bit_length(), -1, -1):
        target_len = -(-depth >> shift)
        if target_len > prefix_len:
            next_rows = (
                successor[prefix_end_rows]
                if target_len == 2 * prefix_len
                else prefix_end_rows
            )
            keys = blocks << 32 | blocks[next_rows]
            prefix_len = target_len
            prefix_end_rows = prefix_end_rows[next_rows]
        interleave = np.argsort(keys, kind="stable")
        merged_keys = keys[interleave]
        np.not_equal(merged_keys[1:], merged_keys[:-1], out=is_boundary[1:])
        np.maximum(
            common_prefix, ~is_boundary * np.int32(prefix_len), out=common_prefix
        )
        blocks[interleave] = np.cumsum(is_boundary)
    return MergedIndex(interleave, common_prefix)

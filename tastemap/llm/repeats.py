"""Exact substring deduplication at the byte level, using merged Burrows-Wheeler transforms (BWTs).

A *window* is a string of ``min_length`` bytes within one document. The index of a whole corpus does
not fit on one machine, so Spark first co-locates equal windows:

1. Documents are split into overlapping *chunks*. A window's *anchor* is its minimizer (the substring with
   the smallest hash), so equal windows have equal anchors. A window whose anchor occurs once is unique.
2. Each remaining anchor gets a partition key, ``home``, identifying one of the chunks that contain it.
   Adjacent windows with the same key are shuffled together as one *segment* of text.
3. Each task indexes its segments in shards, merges the shards' BWTs, and finds duplicate intervals from
   the longest common prefixes. Hashes are only used for routing; this step alone identifies duplicates.
4. A skewed key is salted into parts. The first occurrences within each part are then compared in another
   pass, where each window is its own anchor; each such pass at least halves their number.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tastemap.llm.buffers import (
    iter_utf8_bytes,
    slice_by_weight,
    flatten_bytes,
    concat_ranges,
    find_run_starts,
    rebatch_by_group,
)
from tastemap.llm.bwt import build_shard_index, merge_bwts
from tastemap.llm.corpus import deduplicate_by_id, or_empty, stage
from tastemap.operators.joins import HotKeys, join_dimension
from tastemap.runtime import union_by_name

MIN_LENGTH = 100
GROUP_BYTES = 2 << 20

# Sized to keep NumPy's working arrays within the CPU caches.
_SCAN_BYTES = 32 << 10
_SHARD_BYTES = 32 << 10
_MERGE_BYTES = 48 << 10
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_RUNS = (
    "anchor BIGINT, doc_id BIGINT, start BIGINT, first INT, stop INT, recurs BOOLEAN"
)
_FINDINGS = "doc_id BIGINT, start BIGINT, end BIGINT, bytes BINARY"


def remove_duplicate_spans(
    documents: DataFrame, min_length: int = MIN_LENGTH, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans``, keeping only each passage's first occurrence.

    Expects doc_id and text. Returns one row per document: doc_id, n_bytes, ``spans`` (the removed byte ranges,
    sorted and end-exclusive) and ``kept`` (the remaining bytes; binary, since a removal may split a character).

    Null text is treated as empty, and texts shorter than ``min_length`` are unchanged. Null and duplicate ids
    are handled as in ``deduplicate_by_id``. Other columns are ignored, and empty input returns no rows.
    """

    @arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_strip_spans, iter_utf8_bytes(texts), spans.to_pylist()), pa.binary()
        )

    texts = deduplicate_by_id(
        documents.select("doc_id", or_empty("text").alias("text"))
    )
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    spans = (
        find_duplicate_spans(texts, min_length, group_bytes)
        .groupBy("doc_id")
        .agg(sorted_spans.alias("spans"))
    )
    with_spans = texts.join(stage(spans), "doc_id", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    n_bytes = octet_length("text").cast("long")
    return with_spans.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "spans",
        strip_spans_udf("text", "spans").alias("kept"),
    )


def find_duplicate_spans(
    texts: DataFrame, min_length: int = MIN_LENGTH, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return the maximal byte ranges (doc_id, start, end) covered by windows that have an earlier occurrence.

    ``texts`` must have one text per distinct doc_id. An occurrence is earlier if it has a smaller doc_id, or
    a smaller offset in the same document. Each task indexes at most about ``group_bytes`` at a time, using
    roughly 100 times that much memory; the setting does not affect the result.
    """
    if not 1 <= min_length <= group_bytes // 4:
        raise ValueError("min_length must be between 1 and a quarter of group_bytes")
    chunks = _chunk_texts(
        texts, min_length, min(group_bytes // (4 * min_length), _SHARD_BYTES)
    )
    anchor_length = (min_length + 1) // 2
    min_part_bytes = _MERGE_BYTES
    spans_by_pass = []
    while True:
        segments = stage(_find_candidate_segments(chunks, min_length, anchor_length))
        results = stage(_judge(segments, min_length, min_part_bytes, group_bytes))
        spans_by_pass.append(results.where("bytes IS NULL").drop("bytes"))
        chunks = results.where("bytes IS NOT NULL").drop("end")
        if chunks.isEmpty():
            return _merge_spans(union_by_name(spans_by_pass))
        anchor_length = min_length
        min_part_bytes = group_bytes


def _chunk_texts(texts: DataFrame, min_length: int, n_windows: int) -> DataFrame:
    """Split texts into overlapping chunks (doc_id, start, bytes), with each window in exactly one chunk."""
    encoded = texts.select(
        col("doc_id").cast("long"), col("text").cast("binary").alias("bytes")
    )
    last_start = F.length("bytes") - min_length
    starts = explode(
        when(last_start >= 0, sequence(lit(0), last_start, lit(n_windows)))
    )
    chunk = substring("bytes", col("start") + 1, lit(n_windows + min_length - 1))
    return encoded.withColumn("start", starts).select(
        "doc_id", col("start").cast("long"), chunk.alias("bytes")
    )


def _find_candidate_segments(
    chunks: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Return the segments (home, doc_id, start, bytes) whose windows may be duplicates."""
    runs = chunks.mapInArrow(
        partial(_iter_anchor_runs, min_length=min_length, anchor_length=anchor_length),
        _RUNS,
    )
    partition_keys = stage(
        runs.groupBy("anchor")
        .agg(
            F.min(xxhash64("doc_id", "start")).alias("home"),
            F.sum(expr("if(recurs, 2, 1)")).alias("n_seen"),
        )
        .where("n_seen > 1")
    )
    keyed_runs = HotKeys.counted(partition_keys, "anchor", "n_seen").join(
        runs, partition_keys.drop("n_seen"), "inner"
    )
    routes = stage(
        keyed_runs.repartition("doc_id", "start")
        .groupBy("doc_id", "start")
        .agg(sort_array(collect_list(struct("first", "stop", "home"))).alias("runs"))
        .selectExpr(
            "doc_id",
            "start",
            """zip_with(
                filter(runs, (run, no) -> NOT (get(runs, no - 1).home <=> run.home
                                               AND get(runs, no - 1).stop <=> run.first)),
                filter(runs, (run, no) -> NOT (get(runs, no + 1).home <=> run.home
                                               AND get(runs, no + 1).first <=> run.stop)),
                (head, tail) -> struct(head.home AS home, head.first AS first, tail.stop AS stop)
            ) AS routes""",
        )
    )
    return (
        chunks.join(routes, ["doc_id", "start"])
        .select("doc_id", "start", "bytes", inline("routes"))
        .selectExpr(
            "home",
            "doc_id",
            "start + first AS start",
            f"substring(bytes, first + 1, stop - first + {min_length - 1}) AS bytes",
        )
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every substring of ``length`` bytes."""
    hashes, covered = data.astype(np.uint64), 1
    while True:
        mixed = hashes * _ODD_MULTIPLIER
        if covered == length:
            return mixed
        step = min(covered, length - covered)
        mixed ^= mixed >> np.uint64(29 + covered.bit_length())
        hashes = mixed[:-step] + hashes[step:]
        covered = covered + step


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of every ``width`` consecutive hashes by their high 32 bits, breaking ties by lowest index."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _iter_anchor_runs(
    batches: Iterator[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's runs of windows sharing an anchor; ``recurs`` flags an anchor that repeats within its run."""

    def find_runs(chunks: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(chunks["bytes"])
        hashes = _substring_hashes(data, anchor_length)
        anchor_positions = _sliding_argmin(hashes, min_length - anchor_length + 1)
        anchors = hashes[anchor_positions].view(np.int64)
        window_ends = offsets[1:] - min_length + 1
        boundaries = np.union1d(
            find_run_starts(anchors), np.concatenate([offsets[:-1], window_ends])
        )
        rows = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        in_bounds = boundaries[:-1] < window_ends[rows]
        run_starts = boundaries[:-1][in_bounds]
        run_stops = boundaries[1:][in_bounds]
        rows = rows[in_bounds]
        return pa.record_batch(
            {
                "anchor": anchors[run_starts],
                "doc_id": chunks["doc_id"].to_numpy()[rows],
                "start": chunks["start"].to_numpy()[rows],
                "first": (run_starts - offsets[rows]).astype(np.int32),
                "stop": (run_stops - offsets[rows]).astype(np.int32),
                "recurs": anchor_positions[run_starts]
                != anchor_positions[run_stops - 1],
            }
        )

    return (
        find_runs(batch[rows])
        for batch in batches
        for rows in slice_by_weight(_byte_lengths(batch), _SCAN_BYTES)
    )


def _byte_lengths(rows: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(rows["bytes"]).to_numpy().astype(np.int64)


def _judge(
    pieces: DataFrame, min_length: int, min_part_bytes: int, max_part_bytes: int
) -> DataFrame:
    """Return ranges of windows that are duplicates (bytes is null) or need another pass (bytes is set).

    Each ``home`` key is salted into parts no larger than the average bytes per task, clamped to the given bounds.
    """

    def find_partition_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in rebatch_by_group(
            batches, ["home", "part"], _byte_lengths, _MERGE_BYTES
        ):
            yield _find_batch_duplicates(group, min_length)

    key_sizes = pieces.groupBy("home").agg(F.sum(F.length("bytes")).alias("n_bytes"))
    n_tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part_bytes = least(
        greatest(F.sum("n_bytes") / n_tasks, lit(min_part_bytes)), lit(max_part_bytes)
    )
    n_parts = ceil(col("n_bytes") / key_sizes.select(part_bytes).scalar())
    skewed_keys = stage(
        key_sizes.select("home", n_parts.alias("n_parts")).where("n_parts > 1")
    )
    return (
        join_dimension(pieces, skewed_keys, "home")
        .fillna({"n_parts": 1})
        .withColumn("part", pmod(xxhash64("start", "doc_id"), col("n_parts")))
        .repartition("home", "part")
        .sortWithinPartitions("home", "part", F.length("bytes"))
        .mapInArrow(find_partition_duplicates, _FINDINGS)
    )


def _find_batch_duplicates(pieces: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    sizes = _byte_lengths(pieces)
    n_shards = min(len(pieces), max(2, sizes.sum() // _SHARD_BYTES))
    # Round-robin assignment separates duplicate segments, and a shard without long repeats sorts in few rounds.
    shard_ids = np.arange(len(pieces)) % n_shards
    pieces = pieces.take(np.argsort(shard_ids, kind="stable"))
    data, offsets = flatten_bytes(pieces["bytes"])
    doc_ids = pieces["doc_id"].to_numpy()
    starts = pieces["start"].to_numpy()

    corpus_order = np.lexsort((starts, doc_ids))
    n_windows = np.diff(offsets)[corpus_order] - min_length + 1
    windows = concat_ranges(offsets[corpus_order], n_windows)
    shards = np.split(data, offsets[np.cumsum(np.bincount(shard_ids))[:-1]])
    duplicate_mask = _flag_duplicate_windows(shards, windows, min_length)

    first_windows = np.cumsum(n_windows) - n_windows
    run_starts = np.union1d(find_run_starts(duplicate_mask), first_windows)
    lengths = np.diff(run_starts, append=len(windows)) + min_length - 1
    rows = corpus_order[np.searchsorted(first_windows, run_starts, side="right") - 1]
    emit_mask = duplicate_mask[run_starts] | (pieces["n_parts"].to_numpy()[rows] > 1)
    run_starts, lengths, rows = (
        run_starts[emit_mask],
        lengths[emit_mask],
        rows[emit_mask],
    )
    positions = windows[run_starts]
    span_starts = starts[rows] + positions - offsets[rows]
    unresolved_bytes = [
        None if is_duplicate else data[position : position + length].tobytes()
        for is_duplicate, position, length in zip(
            duplicate_mask[run_starts], positions, lengths
        )
    ]
    columns = [
        doc_ids[rows],
        span_starts,
        span_starts + lengths,
        pa.array(unresolved_bytes, pa.binary()),
    ]
    return pa.record_batch(columns, names=["doc_id", "start", "end", "bytes"])


def _flag_duplicate_windows(
    shards: list[np.ndarray], windows: np.ndarray, min_length: int
) -> np.ndarray:
    """Flag windows that equal an earlier entry in ``windows``, given as offsets into the concatenated shards."""
    indexes = [build_shard_index(shard) for shard in shards]
    merged = merge_bwts([index.transform for index in indexes], min_length)

    sentinel = len(windows)
    bounds = np.cumsum([0, *map(len, shards)])
    window_ids = np.full(bounds[-1], sentinel)
    window_ids[windows] = np.arange(len(windows))
    by_shard = zip(np.split(window_ids, bounds[1:-1]), indexes)
    ids_by_row = np.concatenate(
        [np.append(ids, sentinel)[index.suffix_array] for ids, index in by_shard]
    )

    interval_starts = np.flatnonzero(merged.common_prefix < min_length)
    duplicate_mask = np.ones(len(windows) + 1, bool)
    duplicate_mask[
        np.minimum.reduceat(ids_by_row[merged.interleave], interval_starts)
    ] = False
    return duplicate_mask[:-1]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def _strip_spans(data: bytes, spans: list[dict[str, int]]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(data)]
    return b"".join(data[start:end] for start, end in zip(starts, ends))

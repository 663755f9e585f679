"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z
lowercased. The automaton holds every word n-gram of every benchmark item, so each document is scanned
once regardless of the number of items, with no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    explode,
    explode_outer,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
)
from pyspark.sql.pandas.types import from_arrow_type

from tastemap.llm.buffers import iter_utf8_bytes
from tastemap.llm.corpus import or_empty, stage
from tastemap.operators.ranking import collect_pages

WINDOW_WORDS = 10
# In each Python worker, an automaton uses about 400 times as much memory as its input text.
MAX_AUTOMATON_BYTES = 2 << 20

_PIECE_WINDOWS = 256
_PIECES_AT_ONCE = 10_000
_WORD = r"[0-9A-Za-z\P{ASCII}]+"
_FOLD = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())
_SPAN = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_OVERLAP = pa.struct(
    [
        ("n_words", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN)),
    ]
)


def mark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    item_texts: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
    output: str = "overlap",
) -> DataFrame:
    """Add a struct column ``output`` describing the overlap between each row's text and the benchmark.

    ``benchmark`` has an item_id and the columns ``item_texts``, such as a question and its answer. An
    n-gram is ``window_words`` consecutive words from one of these columns, or the whole text if shorter.
    The struct holds n_words, the item_ids with a matching n-gram (as sorted strings) and spans: maximal
    runs of matched words, as word indices (first_word, end_word) and as character offsets into the
    original text (start, end). Both are zero-based and end-exclusive.

    Null and empty texts have no words, in either input. Duplicate items count once, and an item with a
    null id contributes spans but is not listed. Every row of ``documents`` yields one row regardless of
    its id, and an existing ``output`` column is replaced. Each automaton is built from at most
    ``max_automaton_bytes`` of input, or from a single item chunk if that is larger. A larger benchmark
    takes one pass per automaton and gives the same result.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    marked = documents.withColumn(output, lit(None).cast(from_arrow_type(_OVERLAP)))
    for batch_index, batch in enumerate(
        _iter_chunk_batches(
            _chunk_benchmark(benchmark, item_texts, window_words), max_automaton_bytes
        )
    ):
        automaton = documents.sparkSession.sparkContext.broadcast(
            _automaton(batch, window_words)
        )
        marked = (stage(marked) if batch_index else marked).withColumn(
            output, _scan(automaton, col(output))
        )
    return marked


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    item_texts: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop rows for which ``mark_overlap`` finds a matching n-gram, preserving all columns."""
    temp_col = "overlap".ljust(max(map(len, documents.columns)) + 1, "_")
    marked = mark_overlap(
        documents, benchmark, item_texts, window_words, output=temp_col
    )
    return marked.where(size(col(temp_col).spans) == 0).drop(temp_col)


def _chunk_benchmark(
    benchmark: DataFrame, item_texts: Sequence[str], window_words: int
) -> DataFrame:
    """Return distinct (item_id, text) rows, splitting long items into overlapping chunks that preserve every n-gram."""
    last_ngram_start = greatest(size("words") - window_words, lit(0))
    chunk = F.slice("words", col("first") + 1, _PIECE_WINDOWS + window_words - 1)
    return (
        benchmark.select(
            col("item_id").cast("string"),
            explode(array(*map(or_empty, item_texts))).alias("text"),
        )
        .select("item_id", regexp_extract_all("text", lit(_WORD), 0).alias("words"))
        .withColumn(
            "first",
            explode_outer(sequence(lit(0), last_ngram_start, lit(_PIECE_WINDOWS))),
        )
        .select("item_id", array_join(chunk, " ").alias("text"))
        .distinct()
    )


def _iter_chunk_batches(chunks: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Collect chunks in batches of at most ``max_bytes``.

    An oversized chunk gets its own batch, and empty input yields one empty batch.
    """
    batch, batch_bytes = [], 0
    for chunk in chain.from_iterable(
        collect_pages(chunks, ["text", "item_id"], _PIECES_AT_ONCE)
    ):
        chunk_bytes = len(f"{chunk.item_id} {chunk.text}".encode())
        if batch and batch_bytes + chunk_bytes > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(chunk)
        batch_bytes += chunk_bytes
    yield batch


def _normalize_for_matching(folded: bytes) -> str:
    """Surround words with single spaces so matches align to word boundaries, decoding one character per byte."""
    padded = np.frombuffer(b" %s " % folded, np.uint8)
    in_word = padded != ord(" ")
    return " " + padded[1:][in_word[1:] | in_word[:-1]].tobytes().decode("latin-1")


def _automaton(
    items: Iterable[tuple[str | None, str]], window_words: int
) -> ahocorasick.Automaton:
    """Build an automaton mapping each n-gram to its word count and the ids of the items that contain it."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = text.encode().translate(_FOLD).split()
        for start in range(max(len(words) - window_words + 1, 1) if words else 0):
            item_ids_by_ngram[
                _normalize_for_matching(b" ".join(words[start : start + window_words]))
            ].add(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        automaton.add_word(ngram, (ngram.count(" ") - 1, frozenset(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _scan(automaton: Broadcast, previous_overlap: Column) -> Column:
    @arrow_udf(from_arrow_type(_OVERLAP))
    def scan(texts: pa.Array, overlaps: pa.Array) -> pa.Array:
        rows = zip(iter_utf8_bytes(texts), overlaps.to_pylist())
        return pa.array(
            [
                _find_overlap(data, automaton.value, overlap or {})
                for data, overlap in rows
            ],
            _OVERLAP,
        )

    return scan(or_empty("text"), previous_overlap)


def _find_overlap(
    data: bytes, automaton: ahocorasick.Automaton, previous_overlap: dict
) -> dict:
    """Match one text against the automaton and merge the result with the overlap from previous passes."""
    folded = data.translate(_FOLD)
    normalized = _normalize_for_matching(folded)
    hits = [
        (span["first_word"], span["end_word"])
        for span in previous_overlap.get("spans", ())
    ]
    matched_id_sets, end_word, offset = set(), 0, 1
    for last_space, (n_words, item_ids) in (
        automaton.iter(normalized) if len(automaton) else ()
    ):
        end_word += normalized.count(" ", offset, last_space + 1)
        offset = last_space + 1
        hits.append((end_word - n_words, end_word))
        matched_id_sets.add(item_ids)
    item_ids = sorted(set(previous_overlap.get("item_ids", ())).union(*matched_id_sets))
    spans = _merge_hit_spans(data, folded, hits) if hits else []
    return {"n_words": normalized.count(" ") - 1, "item_ids": item_ids, "spans": spans}


def _merge_hit_spans(
    data: bytes, folded: bytes, hits: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word ranges and add character offsets. Folding preserves byte positions."""
    merged = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    in_word = np.frombuffer(folded, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    continuation_bytes = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    boundaries -= np.searchsorted(continuation_bytes, boundaries)
    return [
        (start, end, int(boundaries[2 * start]), int(boundaries[2 * end - 1]))
        for start, end in merged
    ]

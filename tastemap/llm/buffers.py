"""Helpers for processing Arrow batches with NumPy in bounded-size chunks."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

_WORD_BATCH_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_word_batches(data: bytes) -> Iterator[list[bytes]]:
    """Lowercase ASCII letters and split on ASCII whitespace, yielding words in batches to limit memory use."""
    return (match[0].lower().split() for match in _WORD_BATCH_PATTERN.finditer(data))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose weight, excluding the last row, is at most ``target_weight``."""
    starts = find_run_starts((np.cumsum(weights) - weights) // target_weight)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    weight_fn: Callable[[pa.RecordBatch], np.ndarray],
    target_weight: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` into batches of about ``target_weight`` without splitting any group."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        starts = find_run_starts(*(rows[key].to_numpy() for key in keys))
        *complete_slices, last_slice = slice_by_weight(
            np.add.reduceat(weight_fn(rows), starts), target_weight
        )
        for group_slice in complete_slices:
            yield rows[starts[group_slice.start] : starts[group_slice.stop]]
        remainder = rows[starts[last_slice.start] :]
    if remainder is not None:
        yield remainder

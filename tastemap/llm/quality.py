"""Score text quality with gradient-boosted trees trained on language-agnostic text statistics."""

import io
import math
import string
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, crc32, lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from tastemap.llm.boosting import BoostingParams, GradientBoostedTrees, fit_forest
from tastemap.llm.buffers import iter_utf8_bytes, find_run_starts, iter_word_batches
from tastemap.llm.corpus import or_empty, stage

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.3

_PROSE_MARKS = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "prose_mark": _PROSE_MARKS.encode(),
    "symbol": string.punctuation.encode().translate(None, _PROSE_MARKS.encode()),
    "non_ascii": bytes(range(128, 256)),
}
_CLASS_MEMBERS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)
_SENTENCE_ENDS = (b".", b"?", b"!", b'"')

STATISTICS = (
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "byte_entropy",
    "log_words",
    "bytes_per_word",
    "longest_word",
    "repeated_word_share",
    "top_word_share",
    "repeated_pair_share",
    "words_per_line",
    "repeated_line_share",
    "sentence_line_share",
)


def compute_text_statistics(data: bytes) -> list[float]:
    """Compute the ``STATISTICS`` features over an entire UTF-8 text. All are 0 for empty input."""
    byte_freqs = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(
        len(data), 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    hash_buffer, max_word_length = array("Q"), 0
    for batch in iter_word_batches(data):
        hash_buffer.extend(map(xxh3_64_intdigest, batch))
        max_word_length = max([max_word_length, *map(len, batch)])
    word_hashes = np.frombuffer(hash_buffer, np.uint64)
    word_counts = np.diff(
        find_run_starts(np.sort(word_hashes)), append=len(word_hashes)
    )
    n_distinct_bigrams = len(
        find_run_starts(np.sort(word_hashes[:-1] * 3 + word_hashes[1:]))
    )
    line_counts = Counter(filter(None, map(bytes.strip, io.BytesIO(data))))
    n_words = max(len(word_hashes), 1)
    n_lines = max(line_counts.total(), 1)
    return [
        *(_CLASS_MEMBERS @ byte_freqs),
        -nonzero_freqs @ np.log2(nonzero_freqs),
        math.log1p(len(word_hashes)),
        len(data) / n_words,
        max_word_length,
        (len(word_hashes) - len(word_counts)) / n_words,
        (word_counts.max(initial=1) - 1) / n_words,
        (n_words - 1 - n_distinct_bigrams) / n_words,
        len(word_hashes) / n_lines,
        (line_counts.total() - len(line_counts)) / n_lines,
        sum(
            count
            for line, count in line_counts.items()
            if line.endswith(_SENTENCE_ENDS)
        )
        / n_lines,
    ]


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.array(
        [compute_text_statistics(data) for data in iter_utf8_bytes(texts)]
    ).reshape(-1, len(STATISTICS))


def is_held_out() -> Column:
    """Return whether a doc_id is in the 20% holdout set reserved for model evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> GradientBoostedTrees:
    """Train a classifier on ``labels`` (doc_id, quality 0 or 1) using only the text of ``documents`` (doc_id, text).

    Held-out, null and unmatched labels are ignored, and conflicting labels for a document resolve to the
    minimum. Above ``max_training_rows``, documents are sampled by id hash. Only their features are
    collected to the driver. With no usable labels, the model predicts 0.5 for every text.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_statistics_matrix(texts)), pa.list_(pa.float64()))

    train_labels = labels.select("doc_id", col("quality").cast("int")).where(
        col("quality").isin(0, 1) & ~is_held_out()
    )
    deduplicated_labels = train_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    matched_labels = stage(
        deduplicated_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    # Downsample before the top-k so that each task does not emit a full max_training_rows of candidates.
    id_hash = xxhash64("doc_id")
    candidate_labels = matched_labels.where(
        pmod(id_hash, lit(max(1, matched_labels.count() // (2 * max_training_rows))))
        == 0
    )
    sampled_labels = candidate_labels.orderBy(id_hash, "doc_id").limit(
        max_training_rows
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id", "quality", extract_features(or_empty("text")).alias("statistics")
        )
        .groupBy("doc_id", "quality")
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_forest(features, examples["quality"].to_numpy(), params)


def quality_score(text: str, model: GradientBoostedTrees) -> Column:
    """Return the predicted probability, from 0 to 1, that the full text is high quality.

    Null text and text with no words score 0. The score does not depend on other columns or rows, so
    duplicate rows get identical scores.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = _statistics_matrix(texts)
        return pa.array(
            model.probabilities(features)
            * (features[:, STATISTICS.index("log_words")] > 0)
        )

    return score(or_empty(text))


def drop_low_quality(
    documents: DataFrame, model: GradientBoostedTrees, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least ``threshold``. Preserves all columns and requires no shuffle."""
    return documents.where(quality_score("text", model) >= threshold)

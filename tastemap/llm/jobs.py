"""Jobs that run each operator on a full table in a data directory, using production settings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, lpad, sha2

from tastemap.llm import (
    captures,
    decontamination,
    exact_dedup,
    extraction,
    quality,
    repeats,
    simhash,
    tokenization,
)
from tastemap.llm.boosting import GradientBoostedTrees
from tastemap.llm.corpus import deduplicate_by_id, read_text_table
from tastemap.llm.licenses import scan_licenses
from tastemap.llm.pseudonyms import pseudonymize
from tastemap.llm.warc_records import read_records
from tastemap.storage.folders import TableFolder

PSEUDONYM_KEY_SETTING = "spark.tastemap.pseudonym.secret"
DEMO_PSEUDONYM_KEY = "public key for trial runs"

log = logging.getLogger(__name__)


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads, then read the captures back.

    Files are written to a new ``archives`` directory. Returns one row per page: page_id, the
    payload_bytes and payload_digest (SHA-256) of its full payload, record_type (response or revisit),
    refers_to (the page that stores a revisit's payload), url, request_line and status_line.
    """
    archive_dir = TableFolder(spark, output_dir).path("archives")
    captures.archive_pages(read_text_table(spark, data_dir, "pages"), archive_dir)
    return captures.assemble_captures(
        read_records(spark, archive_dir, with_payloads=False)
    ).selectExpr(
        "bigint(metadata[0].fields['page-id']) AS page_id",
        "coalesce(original.payload_bytes, response.payload_bytes) AS payload_bytes",
        "coalesce(original.payload_sha256, response.payload_sha256) AS payload_digest",
        "response.record_type",
        "bigint(original.warc_fields['page-id']) AS refers_to",
        "target_uri AS url",
        "requests[0].start_line AS request_line",
        "response.start_line AS status_line",
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the block classifier and extract each page's main text. Returns page_id, url, text and n_chars."""
    pages_df = read_text_table(spark, data_dir, "pages")
    model = extraction.fit_extractor(extraction.build_training_pages(pages_df))
    extracted_df = pages_df.select(
        "page_id", "url", extraction.main_text("html", model).alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def train_quality_model(spark: SparkSession, data_dir: str) -> GradientBoostedTrees:
    """Train the quality classifier on the labeled documents in ``data_dir``."""
    return quality.fit_quality_classifier(
        *(read_text_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score every document.

    Returns one row per document: doc_id, held_out (excluded from training), score, and predicted (1 if
    the score reaches the threshold of 0.3).
    """
    score = quality.quality_score("text", train_quality_model(spark, data_dir))
    documents_df = read_text_table(spark, data_dir, "documents")
    scored_df = documents_df.select(
        "doc_id", quality.is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are exact duplicates after whitespace normalization.

    Returns one row per document: doc_id, keep_id, group_size, kept, and text_sha256 of the normalized text.
    """
    documents_df = read_text_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    digest = sha2(exact_dedup.collapse_whitespace("text"), 256)
    digests_df = deduplicate_by_id(documents_df).select(
        "doc_id", digest.alias("text_sha256")
    )
    return exact_dedup.group_exact_duplicates(documents_df).join(digests_df, "doc_id")


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash of three-word shingles, with a maximum Hamming distance of 3.

    Returns one row per document: doc_id, fingerprint (16 hex digits) and component_id (the group's smallest id).
    """
    groups_df = simhash.group_near_duplicates(
        read_text_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of at least 100 bytes, keeping the first occurrence, and report byte counts.

    Returns one row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 of the remaining
    bytes, and the removed spans.
    """
    return repeats.remove_duplicate_spans(
        read_text_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "spans",
    )


def find_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Returns one row per document: doc_id, n_words, n_hit (words in matching spans), n_items, items_sha256
    (of the matched item ids, sorted as strings and joined by commas), contaminated, and spans.
    """
    tables = (
        read_text_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_overlap(*tables).selectExpr(
        "doc_id",
        "overlap.n_words",
        "aggregate(overlap.spans, 0L, (total, span) -> total + span.end_word - span.first_word) AS n_hit",
        "bigint(size(overlap.item_ids)) AS n_items",
        "sha2(array_join(overlap.item_ids, ','), 256) AS items_sha256",
        "size(overlap.spans) > 0 AS contaminated",
        "overlap.spans",
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII using the key configured in ``spark.tastemap.pseudonym.secret``.

    Returns one row per document: doc_id, text, n_replaced and kinds (the PII types replaced). If the key
    is unset, falls back to a public demo key and logs a warning, since anyone can reverse those pseudonyms.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_PSEUDONYM_KEY)
    if key == DEMO_PSEUDONYM_KEY:
        log.warning(
            "%s is not set: these pseudonyms protect nobody", PSEUDONYM_KEY_SETTING
        )
    pseudonymized_df = read_text_table(spark, data_dir, "documents").select(
        "doc_id", pseudonymize("text", key).alias("new")
    )
    return pseudonymized_df.selectExpr(
        "doc_id", "new.text", "bigint(size(new.kinds)) AS n_replaced", "new.kinds"
    )


def scan_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license of each file in the ``files`` table from its header or nearest ancestor license file.

    Returns one row per file: doc_id, path, license, similarity, declared_in (the declaring file) and origin.
    """
    return scan_licenses(read_text_table(spark, data_dir, "files"))


def tokenize_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize every document with a SentencePiece model and verify the result by decoding it.

    Returns one row per document: doc_id, token_ids, n_tokens and round_trips (decoded text matches the input).
    """
    model = tokenization.broadcast_model(spark, model_path)
    return tokenization.encode(
        read_text_table(spark, data_dir, "documents"), model, verify=True
    )


JOBS = (
    archive_round_trip,
    extract_main_text,
    score_quality,
    find_exact_copies,
    find_near_copies,
    remove_repeated_passages,
    find_benchmark_overlap,
    pseudonymize_documents,
    scan_source_files,
    tokenize_documents,
)

"""Exact text deduplication by block ids, using only DataFrame operations.

Sorting assigns every distinct fixed-size block an integer id (the ``name`` column). Adjacent ids are
paired and the pairs are assigned ids in the same way, level by level, until one id is left per document
(Karp, Miller and Rosenberg, 1972). Equal ids imply equal contents, so there are no hash collisions, and
no sort or shuffle ever compares more than one block, regardless of document length.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    dense_rank,
    explode_outer,
    expr,
    greatest,
    lit,
    pmod,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tastemap.llm.corpus import deduplicate_by_id, or_empty, stage, exclude_documents
from tastemap.operators.joins import HotKeys
from tastemap.runtime import create_small_df, union_by_name

BLOCK_BYTES = 1024

# The most frequent contents in a 1% sample of documents are assigned ids up front, so they are never sorted.
_SAMPLING_DIVISOR = 100
_MIN_SAMPLE_COUNT = 3
_MAX_COMMON_BYTES = 8 << 20


def collapse_whitespace(text: str) -> Column:
    """Replace each run of ASCII whitespace with a single space, treating null as empty."""
    return regexp_replace(or_empty(text), r"\s(?:\s+|(?<! ))", " ")


def group_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group documents whose texts are identical after ``collapse_whitespace``.

    Expects doc_id and text. Returns one row per document: doc_id, keep_id (the smallest doc_id in its
    group), group_size and kept (whether doc_id equals keep_id).

    Null and empty texts form one group. Null and duplicate ids are handled as in ``deduplicate_by_id``.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    text_keys = assign_text_keys(
        texts.select("doc_id", collapse_whitespace("text").alias("text")), block_bytes
    )
    groups = text_keys.groupBy("identity").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = stage(groups.where("group_size > 1"))
    members = HotKeys.counted(duplicate_groups, "identity", "group_size").join(
        text_keys, duplicate_groups
    )
    keep_id = coalesce("keep_id", "doc_id")
    return members.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Drop the duplicates found by ``group_exact_duplicates``, preserving all columns and rows with a null id."""
    return exclude_documents(
        documents, group_exact_duplicates(documents, block_bytes).where("NOT kept")
    )


def assign_text_keys(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Assign each distinct doc_id a key, ``identity`` (level, name), that is equal if and only if the texts are.

    Keys are only comparable within a single call.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    max_common = _MAX_COMMON_BYTES // max(block_bytes, BLOCK_BYTES)
    contents = _split_into_blocks(texts, block_bytes)
    finished = []
    for level in count():
        content_ids = stage(_assign_content_ids(contents, max_common))
        text_key = struct(lit(level).alias("level"), "name")
        finished.append(
            content_ids.where("last = 0").select("doc_id", text_key.alias("identity"))
        )
        unfinished = content_ids.where("last > 0")
        if unfinished.isEmpty():
            return union_by_name(finished)
        contents = _pair_adjacent_ids(unfinished)


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block: doc_id, place (its index, 0 to ``last``) and content. An empty text has one block."""
    return (
        texts.select("doc_id", col("text").cast("binary").alias("bytes"))
        .withColumn(
            "last", expr(f"int(greatest(length(bytes) - 1, 0) div {block_bytes})")
        )
        .withColumn("place", explode_outer(sequence(lit(0), "last")))
        .selectExpr(
            "doc_id",
            "place",
            "last",
            f"substring(bytes, place * {block_bytes} + 1, {block_bytes}) AS content",
        )
    )


def _pair_adjacent_ids(content_ids: DataFrame) -> DataFrame:
    """Build the next level's contents by concatenating pairs of adjacent ids. An unpaired last id stays on its own."""
    left, right = (
        F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    pair_indices = (shiftright(column, 1).alias(column) for column in ("place", "last"))
    return content_ids.groupBy("doc_id", *pair_indices).agg(
        concat_ws(",", left, right).cast("binary").alias("content")
    )


def _assign_content_ids(contents: DataFrame, max_common: int) -> DataFrame:
    """Replace each distinct content value with a unique integer id.

    Contents are hashed into buckets and sorted within each; an id combines the bucket and the rank in it.
    Frequent contents would skew their buckets, so they get negative ids from a bounded lookup table instead.
    """
    sample = contents.where(pmod(xxhash64("doc_id"), lit(_SAMPLING_DIVISOR)) == 0)
    counts = sample.groupBy("content").count()
    # At most max_common distinct contents can reach this threshold.
    min_count = counts.select(
        greatest(F.sum("count") / max_common, lit(_MIN_SAMPLE_COUNT))
    ).scalar()
    common_rows = sorted(counts.where(col("count") >= min_count).collect())
    lookup_rows = ((row.content, -rank) for rank, row in enumerate(common_rows, 1))
    common_ids = create_small_df(
        contents.sparkSession, lookup_rows, "content BINARY, name BIGINT"
    )

    needs_id = col("name").isNull()
    bucket = when(needs_id, xxhash64("content")).otherwise(xxhash64("doc_id", "place"))
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("content"))
    return (
        contents.join(broadcast(common_ids), "content", "left")
        .withColumns(
            {
                "bucket": shiftrightunsigned(bucket, 33),
                "content": when(needs_id, col("content")),
            }
        )
        .select(
            "doc_id",
            "place",
            "last",
            coalesce("name", shiftleft("bucket", 32) + rank).alias("name"),
        )
    )

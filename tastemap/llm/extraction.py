"""Extract the main text of web pages by labelling their blocks with a conditional random field."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from tastemap.llm.block_features import extract_block_features, get_marked_main_blocks
from tastemap.llm.buffers import iter_utf8_bytes
from tastemap.llm.corpus import or_empty, stage
from tastemap.llm.crf import FeatureSequence, Crf, fit_crf
from tastemap.llm.html_blocks import Block, parse_leaf_blocks
from tastemap.llm.page_layouts import generate_synthetic_pages
from tastemap.runtime import create_small_df

MAX_TRAINING_PAGES = 1000
MAX_TRAINING_BLOCKS = 500
BLOCK_SEPARATOR = "\n\n"

_TRAINING_EXAMPLE_TYPE = pa.struct(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "links": pa.list_(pa.int32()),
        "labels": pa.list_(pa.int32()),
    }
)


def main_text(html_col: str, model: Crf) -> Column:
    """Extract the blocks that Viterbi decoding labels as main content, in page order, separated by blank lines.

    Character references are decoded, whitespace within a block (including a single ``<br>``) collapses
    to one space, and scripts, styles, controls and hidden elements are ignored. Null, empty and textless
    pages return an empty string, and malformed markup is parsed on a best-effort basis. The result does
    not depend on any other row or column.
    """

    def extract_page_text(data: bytes) -> str:
        blocks = _parse_blocks(data)
        return BLOCK_SEPARATOR.join(
            block.text
            for block, is_main in zip(
                blocks, model.viterbi(extract_block_features(blocks))
            )
            if is_main
        )

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(map(extract_page_text, iter_utf8_bytes(pages)), pa.string())

    return extract(or_empty(html_col))


def fit_extractor(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> Crf:
    """Train a CRF on pages (html) labelled with their main text (text, with blocks separated by blank lines).

    Pages are parsed on the executors. Features for at most ``max_pages`` pages, sampled by hash, are
    collected to the driver. Pages with more than ``max_blocks`` blocks are skipped.
    """

    def build_example(data: bytes, text: bytes) -> tuple | None:
        blocks = _parse_blocks(data)
        main_block_texts = set(text.decode(errors="replace").split(BLOCK_SEPARATOR))
        labels = [int(block.text in main_block_texts) for block in blocks]
        return (
            (*extract_block_features(blocks), labels)
            if len(blocks) <= max_blocks
            else ([], [], [])
        )

    @arrow_udf(from_arrow_type(_TRAINING_EXAMPLE_TYPE))
    def build_examples(pages: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(build_example, iter_utf8_bytes(pages), iter_utf8_bytes(texts)),
            _TRAINING_EXAMPLE_TYPE,
        )

    sample = _sample_pages(
        labelled_pages.select(
            or_empty("html").alias("html"), or_empty("text").alias("text")
        ),
        max_pages,
    )
    rows = (
        sample.select(build_examples("html", "text").alias("example"))
        .toArrow()["example"]
        .to_pylist()
    )
    return fit_crf(
        [FeatureSequence(row["features"], row["links"]) for row in rows],
        [row["labels"] for row in rows],
    )


def build_training_pages(pages: DataFrame, max_corpus_pages: int = 200) -> DataFrame:
    """Build labelled training pages (html, text) for an unlabelled corpus.

    Combines the output of ``generate_synthetic_pages`` with at most ``max_corpus_pages`` pages sampled from
    the corpus and labelled by their article or main element. Sampled pages with neither element are dropped.
    """

    @arrow_udf("string")
    def extract_marked_text(sample: pa.Array) -> pa.Array:
        block_texts = (
            [block.text for block in get_marked_main_blocks(_parse_blocks(data))]
            for data in iter_utf8_bytes(sample)
        )
        return pa.array(map(BLOCK_SEPARATOR.join, block_texts), pa.string())

    corpus_pages = _sample_pages(
        pages.select(or_empty("html").alias("html")), max_corpus_pages
    ).withColumn("text", extract_marked_text("html"))
    synthetic_pages = create_small_df(
        pages.sparkSession, generate_synthetic_pages(), "html STRING, text STRING"
    )
    return stage(corpus_pages).where("text != ''").unionByName(synthetic_pages)


def _parse_blocks(data: bytes) -> list[Block]:
    return parse_leaf_blocks(data.decode(errors="replace"))


def _sample_pages(pages: DataFrame, n_pages: int) -> DataFrame:
    """Sample at most ``n_pages`` distinct rows by html hash. Prefiltering keeps each task's output small."""
    html_hash = xxhash64("html")
    candidates = pages.where(
        pmod(html_hash, lit(max(1, pages.count() // (2 * n_pages)))) == 0
    )
    return candidates.distinct().orderBy(html_hash, *pages.columns).limit(n_pages)

"""Convert raw documents to training tokens: quality filtering, deduplication, decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages but the
last preserve their input columns, including extra ones. Empty input produces empty output, and null text
is treated as empty. Deduplication stages keep one row per doc_id and pass through rows with a null doc_id.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastemap.cli import session
from tastemap.llm import decontamination, exact_dedup, quality, simhash, tokenization
from tastemap.llm.corpus import read_text_table, releasing_shuffles
from tastemap.llm.jobs import train_quality_model
from tastemap.sources.tables import table_path
from tastemap.storage.folders import TableFolder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels table and drop documents that score below 0.3."""
    return quality.drop_low_quality(docs, train_quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the smallest doc_id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id in each connected component of near duplicates (SimHash Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table."""
    return decontamination.drop_contaminated(
        docs, read_text_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with a round-trip check, returning doc_id, token_ids, n_tokens and round_trips."""
    return tokenization.encode(docs, tokenization.broadcast_model(spark), verify=True)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents table, writing each stage's output as Parquet under the stage name.

    Rerunning with the same ``output_dir`` skips completed stages. If an input file or the tokenizer
    has changed, all stages are recomputed.
    """
    output = TableFolder(spark, output_dir)
    input_paths = [
        table_path(spark, sf_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    output.claim(
        "corpus pipeline",
        [*dict(STAGES), "_markers"],
        input_paths,
        tokenization.read_model(),
    )
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if output.has(name):
            docs = output.read(name)
            continue
        result_df = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = output.write(name, result_df)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print the document count after each stage."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="where each stage's table goes")
    arguments = parser.parse_args(argv)

    spark = session()
    run(spark, arguments.data_dir, arguments.output_dir)
    output = TableFolder(spark, arguments.output_dir)
    for name, _ in STAGES:
        print(f"{output.read(name).count()} documents in {output.path(name)}")


if __name__ == "__main__":
    main()

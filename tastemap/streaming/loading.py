"""Streaming ingestion of raw rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tastemap.sources.layouts import DIALECT_B, Dialect
from tastemap.sources.tables import SCHEMAS
from tastemap.sources.text_files import parse_lines
from tastemap.storage.folders import TableFolder
from tastemap.streaming.feeds import Feed, replay_lines

_SCHEMA = f"{SCHEMAS['ratings']}, line_text STRING, fault STRING, status STRING"


def stream_ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
    dialect: Dialect = DIALECT_B,
) -> DataFrame:
    """Append the valid lines of incoming rating files to a typed table and quarantine the invalid ones.

    They are written to ``ratings/status=stored`` and ``ratings/status=quarantined``. Both are partitions
    of one file sink, so lines are parsed once and committed together, and each lands in exactly one.
    """
    output = TableFolder(spark, output_dir)
    layout = dialect.ratings
    feed = feed or replay_lines(spark, data_dir, layout, output)
    is_invalid = isnotnull("fault")
    parsed = parse_lines(feed.lines(spark, layout), layout).select(
        *layout.fields,
        when(is_invalid, col("line")).alias("line_text"),
        "fault",
        when(is_invalid, "quarantined").otherwise("stored").alias("status"),
    )
    sink = (
        parsed.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", output.path("ratings"))
    )
    feed.run(sink, output)
    return read_ingested_ratings(output)


def read_ingested_ratings(output: TableFolder) -> DataFrame:
    """Read the valid, typed rows of all committed batches."""
    return (
        output.read("ratings", _SCHEMA)
        .where("status = 'stored'")
        .drop("line_text", "fault", "status")
    )


def read_quarantined_lines(output: TableFolder) -> DataFrame:
    """Read ``line_text`` and ``fault`` for the quarantined lines of all committed batches."""
    return (
        output.read("ratings", _SCHEMA)
        .where("status = 'quarantined'")
        .select("line_text", "fault")
    )

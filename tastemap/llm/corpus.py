"""Text table readers and shared helpers for corpus-level operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json

from tastemap.sources.tables import table_path
from tastemap.storage.folders import materialize

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "files": ("doc_id", "path", "text"),
}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, selecting the known columns that are present."""
    table = spark.read.parquet(table_path(spark, data_dir, name).uri)
    return table.select(
        *(column for column in COLUMNS[name] if column in table.columns)
    )


def or_empty(text: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(text).cast("string"), lit(""))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up the shuffle files of each query in this context as soon as the query finishes."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        # Only the context that enabled cleanup disables it, so overlapping threads restore the original setting.
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage, so it survives executor loss, and free its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one row per non-null id.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept. In the
    common case of no duplicates, the check reads only the id column and shuffles no text.
    """
    with_id = df.where(col(key).isNotNull())
    if with_id.groupBy(key).count().where("count > 1").isEmpty():
        return with_id
    max_text_row = max_by(struct("*"), struct(col(text), to_json(struct("*"))))
    return with_id.groupBy(key).agg(max_text_row.alias("row")).select("row.*")


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate by doc_id and drop the ids in ``excluded``. Rows with a null id pass through unchanged."""
    remaining = deduplicate_by_id(documents).join(
        stage(excluded.select("doc_id")), "doc_id", "left_anti"
    )
    return documents.where(col("doc_id").isNull()).unionByName(remaining)

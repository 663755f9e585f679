"""Jobs that read, audit and load raw rating, user and movie files.

A data directory holds each file either as text under its standard name or as a Parquet table of raw lines.

The ``read_`` jobs parse permissively: they return one row per non-blank line, set missing, empty or
invalid numeric fields to null, and never fail on a malformed line. Malformed lines are counted in the
same pass, and a warning with the count is logged after the first action completes. Pass an
``Observation`` as ``tally`` to read the count yourself instead.
"""

import logging
import threading
from contextlib import suppress
from functools import partial

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from tastemap.functions.genres import genre_bits_from_flags, genre_names_from_bits
from tastemap.operators.identifiers import (
    collapse_by_id,
    get_valid_rows,
    repeated_ids,
    get_rejected_rows,
)
from tastemap.runtime import run_concurrently, create_small_df, union_by_name
from tastemap.sources.layouts import DIALECT_A, DIALECT_B, DIALECTS, Dialect, FileLayout
from tastemap.sources.text_files import (
    is_blank,
    parse_lines,
    parse_rows,
    read_lines,
    read_rows,
)
from tastemap.storage.folders import TableFolder, materialize

log = logging.getLogger(__name__)

ALL_LAYOUTS = (*DIALECT_A.layouts, *DIALECT_B.layouts)
KEYED_LAYOUTS = (*DIALECT_A.keyed, *DIALECT_B.keyed)


def read_ratings_tab(
    spark: SparkSession, data_dir: str, tally: Observation | None = None
) -> DataFrame:
    """Read tab-delimited ratings: user_id, movie_id, rating and ts."""
    return _read_with_metrics(spark, data_dir, DIALECT_A.ratings, tally)


def read_users_pipe(
    spark: SparkSession, data_dir: str, tally: Observation | None = None
) -> DataFrame:
    """Read pipe-delimited users: user_id, age in years, gender, occupation text and zip_code."""
    return _read_with_metrics(spark, data_dir, DIALECT_A.users, tally)


def read_movies_pipe(
    spark: SparkSession, data_dir: str, tally: Observation | None = None
) -> DataFrame:
    """Read pipe-delimited ISO-8859-1 movies: five descriptive fields and 19 genre flags."""
    return _read_with_metrics(spark, data_dir, DIALECT_A.movies, tally)


def read_ratings_colon(
    spark: SparkSession, data_dir: str, tally: Observation | None = None
) -> DataFrame:
    """Read ``::``-delimited ratings: user_id, movie_id, rating and ts."""
    return _read_with_metrics(spark, data_dir, DIALECT_B.ratings, tally)


def read_users_colon(
    spark: SparkSession, data_dir: str, tally: Observation | None = None
) -> DataFrame:
    """Read ``::``-delimited users: user_id, gender, age code, occupation code and zip_code."""
    return _read_with_metrics(spark, data_dir, DIALECT_B.users, tally)


def read_movies_colon(
    spark: SparkSession, data_dir: str, tally: Observation | None = None
) -> DataFrame:
    """Read ``::``-delimited ISO-8859-1 movies, with their genre lists expanded to the 19 flags."""
    return _read_with_metrics(spark, data_dir, DIALECT_B.movies, tally)


def normalize_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize both movie catalogs to a common schema: dialect, movie_id, title and an array of genres.

    Identical rows are deduplicated; rows with a null or conflicting id are dropped.
    """

    def normalize_catalog(dialect: Dialect) -> DataFrame:
        collapsed = collapse_by_id(
            read_rows(spark, data_dir, dialect.movies), "movie_id"
        )
        return _to_canonical_movies(get_valid_rows(collapsed, "movie_id")).select(
            lit(dialect.code).alias("dialect"), "*"
        )

    return union_by_name(map(normalize_catalog, DIALECTS))


def bad_line_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all six raw files against their layouts and quarantine malformed lines.

    Returns each distinct malformed line with its source, error type (``fault``) and occurrence count.
    Writes those rows to ``quarantine`` and the line counts per file and error type to ``fault_totals``.
    """
    output = TableFolder(spark, output_dir)
    malformed_lines = union_by_name(
        _read_malformed_lines(spark, data_dir, layout) for layout in ALL_LAYOUTS
    )
    line_counts = malformed_lines.groupBy("source", "line_text", "fault").agg(
        count("*").alias("n_lines")
    )
    quarantine = output.write("quarantine", line_counts)
    output.write(
        "fault_totals",
        quarantine.groupBy("source", "fault").agg(F.sum("n_lines").alias("n_lines")),
    )
    return quarantine


def repeated_id_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find duplicate ids in the user and movie files, which would cause join fan-out.

    Returns source, id, n_rows and n_versions, where a single version means exact duplicates. Writes those
    rows to ``repeated_ids`` and a pass/fail result for each file to ``verdicts``.
    """
    output = TableFolder(spark, output_dir)
    duplicates = output.write(
        "repeated_ids", repeats_in_files(spark, data_dir, KEYED_LAYOUTS)
    )
    counts = {layout.source: 0 for layout in KEYED_LAYOUTS} | dict(
        duplicates.groupBy("source").count().collect()
    )
    check_results = [
        (source, n_ids, "fail" if n_ids else "pass") for source, n_ids in counts.items()
    ]
    for result in check_results:
        log.info("%s has %d repeated ids: %s", *result)
    output.write(
        "verdicts",
        create_small_df(
            spark, check_results, "source STRING, n_ids BIGINT, verdict STRING"
        ),
    )
    return duplicates


def load_canonical_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dialect: Dialect | None = None,
) -> DataFrame:
    """Load the raw files of one or both dialects into the ratings, users and movies tables.

    Each table has a single schema and is partitioned by ``dialect``. A load overwrites only its own
    dialect's partitions, so it is idempotent. User and movie rows with a null or conflicting id are
    quarantined in ``set_aside/<source>``. Returns a reconciliation report, also written to ``last_load``,
    that counts every line of each file as blank, duplicate, rejected or stored.
    """
    output = TableFolder(spark, output_dir)

    def load_partition(dialect_code: str, table: str, layout: FileLayout) -> DataFrame:
        lines = read_lines(spark, data_dir, layout)
        partition = f"{table}/dialect={dialect_code}"
        loader = _load_ratings if table == "ratings" else _load_dimension
        counts = loader(lines, layout, output, partition)
        return counts.withColumns(
            {"dialect": lit(dialect_code), "table_name": lit(table)}
        )

    load_tasks = (
        partial(load_partition, source_dialect.code, table, layout)
        for source_dialect in ([dialect] if dialect else DIALECTS)
        for table, layout in zip(("ratings", "users", "movies"), source_dialect.layouts)
    )
    metric_columns = ("n_lines", "n_blank", "n_copies", "n_set_aside", "n_stored")
    per_file = union_by_name(run_concurrently(spark, *load_tasks)).groupBy(
        "dialect", "table_name"
    )
    return output.write(
        "last_load",
        per_file.agg(*(zeroifnull(F.sum(name)).alias(name) for name in metric_columns)),
    )


def repeats_in_files(
    spark: SparkSession, data_dir: str, layouts: tuple[FileLayout, ...]
) -> DataFrame:
    """Return the duplicate ids in the given user or movie files: source, id, n_rows and n_versions."""
    duplicates_per_file = [
        repeated_ids(read_rows(spark, data_dir, layout), layout.id_column).select(
            lit(layout.source).alias("source"),
            col(layout.id_column).alias("id"),
            "n_rows",
            "n_versions",
        )
        for layout in layouts
    ]
    return union_by_name(duplicates_per_file)


def _read_malformed_lines(
    spark: SparkSession, data_dir: str, layout: FileLayout
) -> DataFrame:
    malformed_lines = parse_lines(read_lines(spark, data_dir, layout), layout).where(
        "fault IS NOT NULL"
    )
    return malformed_lines.select(
        lit(layout.source).alias("source"), col("line").alias("line_text"), "fault"
    )


def _line_counts() -> list[Column]:
    return [count("*").alias("n_lines"), count_if(is_blank()).alias("n_blank")]


def _load_ratings(
    lines: DataFrame, layout: FileLayout, output: TableFolder, partition: str
) -> DataFrame:
    """Write all rows, counting input lines in the same pass, and return partial counts for reconciliation."""
    observation = Observation()
    stored_rows = output.write(
        partition, parse_rows(lines.observe(observation, *_line_counts()), layout)
    )
    line_counts = create_small_df(
        output.spark,
        [tuple(observation.get.values())],
        "n_lines BIGINT, n_blank BIGINT",
    )
    return union_by_name([line_counts, stored_rows.selectExpr("1 AS n_stored")])


def _load_dimension(
    lines: DataFrame, layout: FileLayout, output: TableFolder, partition: str
) -> DataFrame:
    """Write one row per valid id, quarantine rejected rows, and return partial counts for reconciliation."""
    rows = parse_rows(lines, layout)
    key = layout.id_column
    collapsed = materialize(collapse_by_id(rows, key))
    valid_rows = get_valid_rows(collapsed, key)
    canonical = (
        _to_canonical_users(valid_rows)
        if key == "user_id"
        else _to_canonical_movies(valid_rows)
    )
    stored_rows, rejected_rows = run_concurrently(
        output.spark,
        lambda: output.write(partition, canonical),
        lambda: output.write(
            f"set_aside/{layout.source}", get_rejected_rows(rows, collapsed, key)
        ),
    )
    return union_by_name(
        [
            lines.agg(*_line_counts()),
            valid_rows.selectExpr("n_rows - 1 AS n_copies"),
            rejected_rows.selectExpr("n_rows - 1 AS n_copies", "1 AS n_set_aside"),
            stored_rows.selectExpr("1 AS n_stored"),
        ]
    )


def _read_with_metrics(
    spark: SparkSession, data_dir: str, layout: FileLayout, tally: Observation | None
) -> DataFrame:
    default_observation = Observation()
    rows = read_rows(spark, data_dir, layout, tally or default_observation)
    if tally is None:
        threading.Thread(
            target=_log_parse_metrics,
            args=(default_observation, layout.source),
            daemon=True,
        ).start()
    return rows


def _log_parse_metrics(tally: Observation, source: str) -> None:
    """Block until the first action completes, then log a warning if any lines were malformed.

    An action that reads no rows, such as one on ``limit(0)``, records no counts.
    """
    with suppress(Py4JError):
        if (counts := tally.get).get("n_malformed"):
            log.warning(
                "%s: %d of %d rows came from malformed lines",
                source,
                counts["n_malformed"],
                counts["n_rows"],
            )


def _to_canonical_users(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id", "age", "gender", col("occupation").cast("string"), "zip_code"
    )


def _to_canonical_movies(movies: DataFrame) -> DataFrame:
    with_genre_bits = movies.withColumn("genre_bits", genre_bits_from_flags())
    return with_genre_bits.select(
        "movie_id", "title", genre_names_from_bits().alias("genres")
    )

"""Streaming file sources for ratings, and helpers for running queries over them."""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile, unix_date, when
from pyspark.sql.streaming import DataStreamWriter

from tastemap.functions.dates import utc_day
from tastemap.runtime import is_local
from tastemap.sources.layouts import FileLayout
from tastemap.sources.tables import SCHEMAS, read_table, table_path
from tastemap.sources.text_files import decode_lines, read_lines
from tastemap.storage.folders import TableFolder
from tastemap.storage.paths import SharedPath
from tastemap.storage.upserts import UpsertTable

REPLAY_BATCHES = 3
MIN_ROWS_PER_FILE = 100_000
# Spark treats files whose names start with an underscore or a dot as metadata.
_DATA_FILE_GLOB = "[!_.]*"

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Receives a batch's name and its rows.
BatchHandler = Callable[[str, DataFrame], None]

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A landing folder for rating files. Each file must appear atomically.

    A batch reads at most ``files_per_batch`` files. With ``poll_seconds`` a job keeps polling the
    folder; otherwise it processes the available files and stops.
    """

    path: str
    files_per_batch: int | None = None
    poll_seconds: int | None = None

    def ratings(self, spark: SparkSession) -> DataFrame:
        """Read the folder's Parquet rating files as a stream."""
        return (
            spark.readStream.options(**self._options)
            .schema(SCHEMAS["ratings"])
            .parquet(self.path)
        )

    def lines(self, spark: SparkSession, layout: FileLayout) -> DataFrame:
        """Read the folder's text files as a stream with the column ``line``."""
        return decode_lines(
            spark.readStream.options(**self._options).text(self.path), layout
        )

    def run(self, writer: DataStreamWriter, output: TableFolder) -> None:
        """Run a streaming query on this feed until it terminates, resuming from the checkpoint in ``output``."""
        spark = output.spark
        if self.poll_seconds:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        with _session_defaults(
            spark, {SHUFFLE_PARTITIONS: str(_get_num_state_partitions(spark))}
        ):
            query = writer.option(
                "checkpointLocation", output.path("checkpoint")
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_batches(self, handler: BatchHandler, output: TableFolder) -> None:
        """Pass each batch of ratings to ``handler``. A restart may replay the last batch under the same name."""
        writer = self.ratings(output.spark).writeStream
        self.run(
            writer.foreachBatch(
                lambda ratings, batch_id: handler(str(batch_id), ratings)
            ),
            output,
        )

    def run_updates(
        self, aggregate: DataFrame, handler: BatchHandler, output: TableFolder
    ) -> None:
        """Run a streaming aggregation in update mode, passing each batch's changed rows to ``handler``.

        A restart may replay the last batch under the same name.
        """

        def process_batch(updates: DataFrame, batch_id: int) -> None:
            # Spark commits a batch's state only if it is fully computed, so materialize it even if ``handler`` skips it.
            updates.persist()
            try:
                updates.count()
                handler(str(batch_id), updates)
            finally:
                updates.unpersist()

        self.run(
            aggregate.writeStream.outputMode("update").foreachBatch(process_batch),
            output,
        )

    @property
    def _options(self) -> dict[str, str]:
        # By default Spark ignores files more than a week older than the newest file it has seen.
        options = {"maxFileAge": "36500d"}
        return options | (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )


def get_or_create_lookup_table(
    output: TableFolder, name: str, schema: str, build: Callable[[], DataFrame]
) -> UpsertTable:
    """Return a lookup table keyed by its first column, building and storing it on the first run."""
    table = UpsertTable(output.subfolder(name), schema.split()[:1], schema)
    if table.is_empty():
        df = build()
        table.upsert("all", df, n_rows=df.count())
    return table


def replay_ratings(spark: SparkSession, data_dir: str, output: TableFolder) -> Feed:
    """Replay the stored ratings in several batches, for jobs whose result does not depend on batch boundaries."""
    return _replay(
        table_path(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "ratings"),
        "parquet",
        output,
    )


def replay_ratings_by_time(
    spark: SparkSession, data_dir: str, output: TableFolder
) -> Iterator[Feed]:
    """Replay the stored ratings in whole-day periods of roughly equal size, with undated ratings in the first.

    Drain each feed before requesting the next. Each period is then exactly one batch, regardless of
    row order, file layout or number of cores.
    """
    ratings = read_table(spark, data_dir, "ratings")
    day = unix_date(utc_day("ts"))
    if not output.has("periods"):
        quantiles = [i / REPLAY_BATCHES for i in range(1, REPLAY_BATCHES)]
        (bounds,) = ratings.select(percentile(day, quantiles)).first()
        period = sum(
            (when(day > bound, 1).otherwise(0) for bound in bounds or ()), lit(0)
        )
        output.write(
            "periods", ratings.withColumn("period", period), partition_by=["period"]
        )
    landing_dir = output.root / "inbox"
    feed = Feed((landing_dir / "*").uri)
    if landing_dir.count("*"):
        yield feed
    for partition_dir in output.root.glob("periods/period=*"):
        partition_dir.move_to(landing_dir / partition_dir.uri.rpartition("=")[2])
        yield feed


def replay_lines(
    spark: SparkSession, data_dir: str, layout: FileLayout, output: TableFolder
) -> Feed:
    """Replay the lines of a stored raw file in several batches of text files."""
    source = SharedPath(spark, str(data_dir)) / layout.file_name
    return _replay(source, read_lines(spark, data_dir, layout), "text", output)


def _replay(
    source: SharedPath, df: DataFrame, file_format: str, output: TableFolder
) -> Feed:
    """Return a feed that reads ``source`` in place if it has enough files, or else split ``df`` into files first."""
    if source.count(_DATA_FILE_GLOB) < REPLAY_BATCHES:
        source = output.root / "replay" / "files"
        if not output.has("replay"):
            output.retire("replay")
            _split_into_files(df, file_format, source)
            output.mark_finished("replay")
    return Feed(
        source.uri,
        files_per_batch=max(1, round(source.count(_DATA_FILE_GLOB) / REPLAY_BATCHES)),
    )


def _split_into_files(df: DataFrame, file_format: str, folder: SharedPath) -> None:
    """Write enough files for every batch to keep the cores busy, without a shuffle."""
    rows_per_batch = max(1, math.ceil(df.count() / REPLAY_BATCHES))
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows_per_batch / MIN_ROWS_PER_FILE),
    )
    df.write.option("maxRecordsPerFile", math.ceil(rows_per_batch / n_tasks)).save(
        folder.uri, file_format
    )


def _get_num_state_partitions(spark: SparkSession) -> int:
    """Choose the number of state partitions, which is fixed for the stream's lifetime and never coalesced.

    Local mode needs at most one per core. A cluster may still be scaling up when the stream
    starts, so it gets at least Spark's default.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset configs while a stream starts and copies the session config."""
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

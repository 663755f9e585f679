"""Directories of Parquet tables, used for job output and for scratch space on shared cluster storage."""

from __future__ import annotations

import logging
import tempfile
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemap.runtime import run_concurrently, is_local
from tastemap.storage.paths import SharedPath, input_digest

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    if (
        root := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _local_checkpoint_root()


@cache
def _local_checkpoint_root() -> str:
    return tempfile.mkdtemp(prefix="tastemap-")


def _generate_unique_name() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


class TableFolder:
    """A directory of named Parquet tables.

    Tables are never deleted. An overwrite swaps in the fully written new table and archives the old
    one under ``_replaced/``, so a failed rerun leaves the previous table intact.

    If no path is given, a new scratch directory is created under ``spark.checkpoint.dir`` and removed
    when the application exits.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.is_scratch = path is None
        if path is None:
            self.root = (
                SharedPath(spark, checkpoint_root(spark))
                / f"tastemap-{_generate_unique_name()}"
            )
            self.root.make_temporary_folder()
        else:
            self.root = SharedPath(spark, str(path))

    def path(self, name: str) -> str:
        """Return the URI of the table or subdirectory ``name``."""
        return (self.root / name).uri

    def subfolder(self, name: str) -> TableFolder:
        """Return a ``TableFolder`` for the subdirectory ``name``."""
        return TableFolder(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the table was fully written, based on its ``_SUCCESS`` marker."""
        return (self.root / name / "_SUCCESS").exists()

    def mark_finished(self, name: str) -> None:
        """Write a ``_SUCCESS`` marker so that ``has`` is true for a subdirectory of related tables."""
        (self.root / name / "_SUCCESS").touch()

    def tables(self) -> list[str]:
        """Return the sorted names of the completed tables directly under this directory."""
        return [marker.uri.split("/")[-2] for marker in self.root.glob("*/_SUCCESS")]

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the table ``name``. Pass ``schema`` to skip schema inference."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write the DataFrame as the table ``name`` and return a DataFrame backed by the written files."""
        target = self.root / name
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = writer.partitionBy(*partition_by)
        if target.exists():
            staging_path = self.root / "_drafts" / _generate_unique_name()
            writer.parquet(staging_path.uri)
            self.retire(name)
            staging_path.move_to(target)
        else:
            writer.parquet(target.uri)
        written_df = self.read(name, df.schema)
        return written_df.select(*df.columns) if partition_by else written_df

    def export(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table for downstream consumers, keeping only the latest successful export in the directory.

        Staging data and replaced exports go to the sibling ``<folder>.replaced``, which must be cleaned up manually.
        """
        target = self.root / name
        if not target.exists():
            return self.write(name, df, partition_by=partition_by)
        archive = TableFolder(
            self.spark, f"{self.root.absolute_uri()}.replaced/{_generate_unique_name()}"
        )
        archive.write("draft", df, partition_by=partition_by)
        target.move_to(archive.root / name)
        (archive.root / "draft").move_to(target)
        log.warning("The last export is now in %s; delete it there", archive.path(name))
        return self.read(name, df.schema).select(*df.columns)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several independent tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )

    def write_once(self, name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        """Return the table ``name``, building and writing it only if it is not already complete."""
        return self.read(name) if self.has(name) else self.write(name, builder())

    def write_missing(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Run ``write_once`` concurrently for several independent tables."""
        steps = (
            partial(self.write_once, name, builder)
            for name, builder in builders.items()
        )
        return dict(zip(builders, run_concurrently(self.spark, *steps)))

    def claim(
        self,
        job: str,
        names: Sequence[str],
        input_paths: Sequence[SharedPath],
        *settings: object,
    ) -> None:
        """Tag a job's outputs with a digest of its inputs and settings, so it never resumes from another run.

        Outputs from a different run are archived. Raises ``FileExistsError`` if any of ``names`` exists but was
        not written by this job. The last name is the subdirectory that holds the run marker.
        """
        if self.is_scratch:
            return
        marker = self.root / names[-1] / f"_run-{input_digest(input_paths, *settings)}"
        if marker.exists():
            log.info("Resuming the run in %s", self.root.uri)
            return
        existing_names = [name for name in names if (self.root / name).exists()]
        if existing_names and not self.root.count(f"{names[-1]}/_run-*"):
            raise FileExistsError(
                f"{self.root.uri} already holds {existing_names[0]!r}, which no {job} wrote"
            )
        for name in existing_names:
            self.retire(name)
        marker.touch()

    def retire(self, name: str) -> None:
        """Archive the table or subdirectory ``name`` under ``_replaced/``, if it exists."""
        current_path = self.root / name
        if current_path.exists():
            current_path.move_to(
                self.root / "_replaced" / _generate_unique_name() / name
            )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back to truncate its lineage.

    Later passes, and tasks retried after executor loss, read the stored rows instead of recomputing
    them from the source.
    """
    return TableFolder(df.sparkSession).write("rows", df)

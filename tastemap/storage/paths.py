"""Path utilities for any file system Spark supports: local disk, HDFS or an object store."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A Hadoop path wrapper with file system operations that the DataFrame API does not provide."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def glob(self, pattern: str) -> list[SharedPath]:
        """Return the paths under this one that match the glob pattern, sorted by URI."""
        statuses = self._system.globStatus((self / pattern)._path) or []
        return [
            SharedPath(self.spark, uri)
            for uri in sorted(status.getPath().toString() for status in statuses)
        ]

    def count(self, pattern: str) -> int:
        """Count the paths under this one that match the glob pattern."""
        return len(self._system.globStatus((self / pattern)._path) or [])

    def absolute_uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        self._system.createNewFile(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.uri} to {target.uri}")

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)


def input_digest(input_paths: Sequence[SharedPath], *settings: object) -> str:
    """Hash the settings and the path, size and modification time of every data file in the input paths.

    Spark lists the files recursively and XORs their metadata hashes without reading their contents.
    """
    reader = (
        input_paths[0]
        .spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
    )
    files_df = reader.load([path.uri for path in input_paths])
    file_summary = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return hashlib.sha256(repr((*file_summary, *settings)).encode()).hexdigest()[:32]

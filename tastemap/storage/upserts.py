"""A keyed Parquet table that applies each batch of upserts exactly once."""

import re
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from tastemap.storage.folders import TableFolder

BUCKET_ROWS_SETTING = "spark.tastemap.rowsPerBucket"
DEFAULT_BUCKET_ROWS = 500_000
RETENTION_SETTING = "spark.tastemap.retainedGenerations"
DEFAULT_RETAINED_GENERATIONS = 1


class _Commit(NamedTuple):
    """A subfolder holding one batch or snapshot. Its path encodes the commit's fields."""

    generation: int
    version: int
    n_buckets: int
    source: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.generation:06d}/{self.version:04d}-{self.n_buckets}-{self.source}-{self.label}"


class UpsertTable:
    """A merge-on-read table that writes one subfolder per batch and returns the latest row per key.

    A commit becomes visible only once it is fully written, and its path includes the batch name, which
    makes retries idempotent. Large commits are hash-partitioned by key, so a lookup of a few keys reads
    only their buckets. After ``snapshot_every`` batches the current rows are compacted into a snapshot
    that starts a new *generation*; older generations are never listed or read again. Assumes a single
    writer at a time.
    """

    def __init__(
        self,
        folder: TableFolder,
        keys: Sequence[str],
        schema: str,
        snapshot_every: int = 24,
    ):
        self._folder = folder
        self._keys = list(keys)
        self._schema = StructType.fromDDL(schema)
        self._snapshot_every = snapshot_every

    def is_empty(self) -> bool:
        """Return whether no batch has been committed yet."""
        return not self._live_parts()

    def has_batch(self, batch_name: str, source: str = "") -> bool:
        """Return whether this batch is committed. Raises if it was committed from a different ``source``."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_name):
            raise ValueError(
                f"A batch name may hold only letters, digits and '_.-', not {batch_name!r}"
            )
        if not re.fullmatch(r"[A-Za-z0-9]*", source):
            raise ValueError(
                f"A source may hold only letters and digits, not {source!r}"
            )
        sources = [
            commit.source
            for commit in self._live_parts()
            if commit.label == f"batch-{batch_name}"
        ]
        markers = (self._folder.root / "_folded" / f"batch-{batch_name}").glob("from-*")
        sources += [marker.uri.rpartition("-")[2] for marker in markers]
        if sources and source not in sources:
            raise FileExistsError(
                f"{self._folder.root.uri} already holds a batch {batch_name!r} made from other input"
            )
        return bool(sources)

    def upsert(
        self, batch_name: str, df: DataFrame, source: str = "", n_rows: int = 0
    ) -> None:
        """Upsert ``df``, which must have unique keys. Does nothing if the batch is already committed.

        ``source`` is a digest of the batch's input. ``n_rows`` is an estimated row count that determines
        the number of buckets; a table that is never looked up by key needs no bucketing.
        """
        if self.has_batch(batch_name, source):
            return
        commits = self._live_parts()
        if len(commits) > self._snapshot_every:
            commits = [self._fold(commits)]
        generation = commits[0].generation if commits else 0
        self._write(
            _Commit(
                generation,
                len(commits),
                self._n_buckets(n_rows),
                source,
                f"batch-{batch_name}",
            ),
            df,
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows, pruned to the buckets of the keys in ``near`` if it is given.

        Only the later commits are deduplicated by version. The base commit, which holds most rows, is
        just anti-joined on their keys, so it is not shuffled as long as those are small enough to broadcast.
        """
        commits, buckets = self._live_parts(), None
        if (
            near is not None
            and (
                max_buckets := max((commit.n_buckets for commit in commits), default=1)
            )
            > 1
        ):
            buckets = [
                bucket
                for (bucket,) in near.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
        df = self._scan(commits[:1], buckets).drop("_version")
        if len(commits) > 1:
            changes = self._scan(commits[1:], buckets)
            unchanged = df.join(
                changes,
                [df[key].eqNullSafe(changes[key]) for key in self._keys],
                "left_anti",
            )
            if len(commits) > 2:
                version_rank = row_number().over(
                    Window.partitionBy(*self._keys).orderBy(desc("_version"))
                )
                changes = changes.withColumn("_age", version_rank).where("_age = 1")
            df = unchanged.unionByName(changes.select(*df.columns))
        if buckets and len(commits) > 1:
            # A commit with fewer buckets can return stale rows whose newer versions are in pruned buckets.
            df = df.where(self._bucket(max_buckets).isin(buckets))
        return df

    def last_batch(self) -> DataFrame:
        """Return the rows of the latest batch."""
        return self._scan(self._live_parts()[-1:]).drop("_version")

    def expired(self) -> list[str]:
        """List the folders that are safe to delete. The table itself deletes nothing.

        These are the superseded generations except the latest ``spark.tastemap.retainedGenerations``,
        which are retained for in-flight readers.
        """
        n_retained = int(
            self._folder.spark.conf.get(
                RETENTION_SETTING, str(DEFAULT_RETAINED_GENERATIONS)
            )
        )
        oldest_retained = self._generation() - max(n_retained, 0)
        return [
            folder.uri
            for folder in self._folder.root.glob("[0-9]" * 6)
            if int(folder.uri[-6:]) < oldest_retained
        ]

    def _generation(self) -> int:
        """Find the latest generation with a marker file, using binary search."""

        def is_unused(generation: int) -> bool:
            return not (self._folder.root / "_generations" / str(generation)).exists()

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def _live_parts(self) -> list[_Commit]:
        generation = self._generation()
        names = (
            name.split("-", 3)
            for name in self._folder.subfolder(f"{generation:06d}").tables()
        )
        return sorted(
            _Commit(generation, int(version), int(n_buckets), *rest)
            for version, n_buckets, *rest in names
        )

    def _fold(self, commits: Sequence[_Commit]) -> _Commit:
        snapshot = _Commit(
            commits[0].generation + 1,
            0,
            self._n_buckets(self._scan(commits).count()),
            "",
            "snapshot",
        )
        self._write(snapshot, self.read())
        for commit in commits:
            (
                self._folder.root / "_folded" / commit.label / f"from-{commit.source}"
            ).touch()
        (self._folder.root / "_generations" / str(snapshot.generation)).touch()
        return snapshot

    def _n_buckets(self, n_rows: int) -> int:
        """Return a power-of-two bucket count, so a key's bucket in a large commit determines it in smaller ones."""
        rows_per_bucket = int(
            self._folder.spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))
        )
        return 1 << (n_rows // rows_per_bucket).bit_length()

    def _bucket(self, n_buckets: int) -> Column:
        keys = (col(key).cast(self._schema[key].dataType) for key in self._keys)
        return pmod(xxhash64(*keys), lit(n_buckets))

    def _scan(
        self, commits: Sequence[_Commit], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        paths = []
        for commit in commits:
            bucket_ids = (
                range(commit.n_buckets)
                if buckets is None
                else {bucket % commit.n_buckets for bucket in buckets}
            )
            if len(bucket_ids) == commit.n_buckets:
                paths.append(self._folder.path(commit.name))
            elif bucket_ids:
                bucket_dirs = (self._folder.root / commit.name).glob(
                    f"_bucket={{{','.join(map(str, bucket_ids))}}}"
                )
                paths += [folder.uri for folder in bucket_dirs]
        schema = StructType([*self._schema, StructField("_version", IntegerType())])
        return self._folder.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, commit: _Commit, df: DataFrame) -> None:
        df = df.to(self._schema).withColumn("_version", lit(commit.version))
        if commit.n_buckets == 1:
            self._folder.write(commit.name, df)
        else:
            bucketed = df.withColumn(
                "_bucket", self._bucket(commit.n_buckets)
            ).repartition("_bucket")
            self._folder.write(commit.name, bucketed, partition_by=["_bucket"])

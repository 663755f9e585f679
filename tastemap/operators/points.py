"""Distributed feature vectors, cached for iterative clustering."""

from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    col,
    explode,
    lit,
    posexplode,
    substring,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tastemap.functions.kernels import as_matrix
from tastemap.operators.scaling import StandardizedVectors
from tastemap.storage.folders import materialize

# Task overhead dominates a pass over fewer points than this.
MIN_ROWS_PER_PASS = 5_000

# Maximum number of partial sums to collect directly; above this, Spark aggregates them first.
MAX_COLLECTED_VALUES = 500_000

_SUMS_SCHEMA = StructType([StructField("sums", ArrayType(DoubleType()))])

Batches = Iterator[pa.RecordBatch]
MetricFn = Callable[[np.ndarray], Sequence[np.ndarray]]


@dataclass(frozen=True)
class Points:
    """``n_rows`` vectors of ``width`` features, in both row and block format.

    ``rows`` has one row of ``id`` and ``features`` per vector. ``blocks`` is cached and has one row
    per few thousand vectors: their ``ids`` and their serialized matrix, ``block``. Blocks load into
    NumPy without per-value conversion, so scanning them is about twice as fast as scanning rows.
    """

    rows: DataFrame
    blocks: DataFrame
    n_rows: int
    width: int

    def total(self, metric_fn: MetricFn) -> list[np.ndarray]:
        """Sum ``metric_fn`` over all points in a single pass, without shuffling the points.

        ``metric_fn`` runs on the executors. It maps a block of points to fixed-shape arrays, such as
        per-cluster counts and sums. Returning one array per fit lets any number of fits share
        the pass.
        """
        n_features = self.width
        zeros = list(metric_fn(np.empty((0, n_features))))
        if not self.n_rows or not any(array.size for array in zeros):
            return zeros
        end_offsets = np.cumsum([array.size for array in zeros])

        def sum_partition(batches: Batches) -> Batches:
            sums = np.zeros(end_offsets[-1])
            for batch in batches:
                for block in batch["block"]:
                    matrix = np.frombuffer(block.as_buffer()).reshape(-1, n_features)
                    sums += np.concatenate(metric_fn(matrix), axis=None)
            yield pa.record_batch({"sums": [sums]})

        partial_sums = self._matrices.mapInArrow(sum_partition, _SUMS_SCHEMA)
        if self._n_tasks * end_offsets[-1] <= MAX_COLLECTED_VALUES:
            sums = np.sum([row.sums for row in partial_sums.collect()], axis=0)
        else:
            sums_by_pos = (
                partial_sums.select(posexplode("sums")).groupBy("pos").sum("col")
            )
            sums = np.array([value for _, value in sorted(sums_by_pos.collect())])
        return [
            chunk.reshape(zero.shape)
            for chunk, zero in zip(np.split(sums, end_offsets[:-1]), zeros)
        ]

    def ids(self) -> DataFrame:
        """Return the ``id`` of every point from the cached blocks."""
        return self.blocks.select(explode("ids").alias("id"))

    def fetch(self, ids: Sequence[Hashable]) -> list[np.ndarray]:
        """Collect the vectors for a small number of ids from the cached blocks."""
        matched = self.blocks.withColumn(
            "id", explode(array_intersect("ids", lit(list(ids))))
        )
        vector_bytes = self.width * np.dtype(float).itemsize
        first_byte = (array_position("ids", col("id")) - 1) * vector_bytes + 1
        buffer_by_id = dict(
            matched.select("id", substring("block", first_byte, vector_bytes)).collect()
        )
        return [np.frombuffer(buffer_by_id[point_id]) for point_id in ids]

    @cached_property
    def _matrices(self) -> DataFrame:
        return self.blocks.select("block")

    @cached_property
    def _n_tasks(self) -> int:
        return self._matrices.rdd.getNumPartitions()


def repartition_if_needed(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition and materialize a table if it has too few files to use the available cores.

    An externally written file may not be splittable, which would limit every pass to a single task.
    """
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // MIN_ROWS_PER_PASS
    )
    return (
        df
        if len(df.inputFiles()) >= n_partitions
        else materialize(df.repartition(n_partitions, id_column))
    )


@contextmanager
def cached_points(vectors: StandardizedVectors) -> Iterator[Points]:
    """Cache the vectors, without a shuffle, for the duration of a ``with`` block.

    After executor loss, missing blocks are recomputed from the source table of ``vectors``.
    """
    n_features = len(vectors.scaler.names)

    def pack_blocks(batches: Batches) -> Batches:
        for batch in batches:
            ids = pa.ListArray.from_arrays([0, len(batch)], batch["id"])
            yield pa.record_batch(
                {
                    "ids": ids,
                    "block": [as_matrix(batch["features"], n_features).tobytes()],
                }
            )

    rows = vectors.frame.select(col(vectors.id_column).alias("id"), "features")
    blocks = rows.mapInArrow(
        pack_blocks, f"ids ARRAY<{dict(rows.dtypes)['id']}>, block BINARY"
    ).persist()
    try:
        yield Points(rows, blocks, vectors.n_rows, n_features)
    finally:
        blocks.unpersist()

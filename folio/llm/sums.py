"""Adding up arrays that the tasks of a job compute."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

DRIVER_BYTES = 16 << 20


def add_up(rows: DataFrame, compute: Callable[[Iterator[pa.RecordBatch]], np.ndarray], like: np.ndarray) -> np.ndarray:
    """The sum of what ``compute`` gives for each partition, an array like ``like``.

    Unless all of them fit into ``DRIVER_BYTES``, sums meet in stages, so that neither a task nor the
    driver gets those of all partitions. A task takes several partitions one after another and adds
    up their arrays itself, so what is sent depends on the number of cores, not on that of the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch([pa.array([np.ascontiguousarray(compute(batches), like.dtype).tobytes()], pa.binary())], names=["total"])

    dtype, zero = like.dtype, np.zeros(like.size, like.dtype)
    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    totals = rows.mapInArrow(run, "total binary").coalesce(tasks).rdd.map(lambda r: np.frombuffer(r.total, dtype))
    depth = 1 if totals.getNumPartitions() * like.nbytes <= DRIVER_BYTES else 2
    return totals.treeAggregate(zero, np.add, np.add, depth).reshape(like.shape)

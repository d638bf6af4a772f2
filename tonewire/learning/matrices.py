"""Cache training examples as matrices for iterative algorithms.

A matrix has one row per dimension and one column per example.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tonewire.columns import FEATURES, LABEL
from tonewire.execution import ensure_parallelism, compute_task_count
from tonewire.learning.parcels import gathered

# Position of a matrix's first example: (partition ID, batch index, row offset within the batch).
RowPosition = tuple[int, int, int]

_BYTES_AT_ONCE = 4 * 1024**2
_EXAMPLES_PER_TASK = 2_000_000

# Spark may deliver a whole partition as one batch. Batches are split at multiples of the unit size
# into matrices that fit in the CPU cache.
_EXAMPLES_PER_UNIT = 2**11
_EXAMPLES_PER_MATRIX = 2**16


@contextmanager
def cached_matrices(
    examples: DataFrame, encode: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[RDD]:
    """Yield a cached RDD of ``encode(features, labels)`` matrices for binary-labeled examples.

    Each matrix is keyed by its ``RowPosition``. Every pass waits for its slowest task, so matrices
    are balanced across cores regardless of the input partitioning. They stay persisted on the
    executors until the context exits. Lost partitions are recomputed.
    """
    df = ensure_parallelism(examples.select(*FEATURES, LABEL))
    sizes = dict(sorted(df.groupBy(F.spark_partition_id()).count().collect()))
    offsets = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    total = sum(sizes.values())
    num_tasks = compute_task_count(examples.sparkSession, total, _EXAMPLES_PER_TASK)

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = offsets.get(partition_id, 0)
        for batch_index, rows in enumerate(gathered(batches, _BYTES_AT_ONCE)):
            values = np.array([column.to_numpy() for column in rows.columns], float)
            if not (np.isfinite(values).all() and np.isin(values[-1], (0, 1)).all()):
                raise ValueError("examples need finite features and the label 0 or 1")
            matrix = encode(values[:-1], values[-1])
            starts = np.arange(0, len(rows), _EXAMPLES_PER_UNIT)
            task_ids = (offset + starts) * num_tasks // total
            is_split = (np.diff(task_ids, prepend=-1) > 0) | (
                starts % _EXAMPLES_PER_MATRIX == 0
            )
            for task_id, (start, stop) in zip(
                task_ids[is_split], pairwise([*starts[is_split], len(rows)])
            ):
                keys = {
                    "task": task_id,
                    "place": [partition_id, batch_index, int(start)],
                }
                data = matrix[:, start:stop].tobytes()
                payload = {
                    "cells": data,
                    "kind": matrix.dtype.str,
                    "height": len(matrix),
                }
                yield pa.RecordBatch.from_pylist([keys | payload])
            offset += len(rows)

    def deserialize(row: Row) -> tuple[RowPosition, np.ndarray]:
        return tuple(row.place), np.frombuffer(row.cells, row.kind).reshape(
            row.height, -1
        )

    schema = "task long, place array<long>, cells binary, kind string, height long"
    balanced = df.mapInArrow(serialize, schema).repartitionById(
        num_tasks, F.col("task").cast("int")
    )
    matrices = balanced.rdd.map(deserialize)
    matrices.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield matrices
    finally:
        matrices.unpersist()

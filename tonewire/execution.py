"""Spark execution helpers for partitioning, caching, session configuration and concurrency."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MIN_MESSAGES_PER_TASK = 4_000


def ensure_parallelism(rows: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Repartition across all cores if ``num_partitions`` would leave at least half of them idle.

    Large inputs already have enough partitions and are returned without a shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        rows.rdd.getNumPartitions() if num_partitions is None else num_partitions
    )
    return rows.repartition(num_cores) if 2 * num_partitions <= num_cores else rows


def ensure_batch_parallelism(batch_df: DataFrame) -> DataFrame:
    """Like ``ensure_parallelism``, but cap a micro-batch's partitions to avoid small files."""
    num_cores = batch_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = batch_df.rdd.getNumPartitions()
    if 2 * num_partitions > num_cores:
        return batch_df
    num_tasks = min(num_cores, batch_df.count() // MIN_MESSAGES_PER_TASK)
    return (
        batch_df.repartition(num_tasks)
        if num_tasks >= 2 * num_partitions > 0
        else batch_df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


def compute_task_count(
    spark: SparkSession, total_work: float, max_per_task: float
) -> int:
    """Return the task count needed for ``max_per_task``, rounded up to a core count multiple."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(total_work / max_per_task / num_cores))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate. For a plain scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` to unset session config keys for the duration of the context."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with ``spark``'s config plus ``overrides``, without affecting other jobs."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(overrides)
    ).items() - session.conf.getAll.items():
        if (
            key in overrides
            or not key.startswith("spark.")
            or session.conf.isModifiable(key)
        ):
            session.conf.set(key, value)
    return session


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a DataFrame of bounded size as an Arrow table, raising if it exceeds ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"{description}: expected at most {max_rows} rows")
    return table


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group, so stopping a stream cancels them too. Exceptions
    are raised only after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions using ``map_concurrently``."""
    return map_concurrently(spark, lambda action: action(), actions)

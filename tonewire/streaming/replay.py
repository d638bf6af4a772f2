"""Replay a stored table as an ordered stream."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.execution import estimate_size_bytes
from tonewire.sources import storage
from tonewire.sources.streams import BATCH_BYTES_PER_CORE
from tonewire.streaming.runner import STOP_WHEN_DRAINED, StopCondition

# Split even a small table into several micro-batches to simulate the live feed.
MIN_BATCHES = 3


class TableReplay:
    """Replay a table as a ``stream``, ordered by the non-null numeric column ``key``.

    Each micro-batch is the next key range, of roughly ``batch_bytes`` or less. Rows with the same
    key always arrive together but are never shuffled or coalesced into one file, so keys may be
    arbitrarily skewed. A single query run with ``until_done`` receives all rows.
    """

    def __init__(self, df: DataFrame, key: str, batch_bytes: int | None = None):
        self._spark = spark = df.sparkSession
        batch_bytes = (
            batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        num_batches = max(MIN_BATCHES, math.ceil(estimate_size_bytes(df) / batch_bytes))
        folder = storage.create_scratch_folder(spark, "replay")
        self._waiting_room = f"{folder}/waiting"
        self._inbox = f"{folder}/inbox"
        partitioned_df = df.withColumn("part", _key_range_index(df, key, num_batches))
        partitioned_df.write.partitionBy("part").parquet(self._waiting_room)
        self._waiting = storage.list_numeric_partitions(
            spark, self._waiting_room, "part"
        )
        storage.make_folder(spark, self._inbox)
        reader = spark.readStream.schema(df.schema)
        self.stream = reader.parquet(self._inbox, recursiveFileLookup=True)
        self._deliver_next()

    @property
    def until_done(self) -> StopCondition:
        """A stop condition that runs the replay to completion, or resumes an interrupted one."""
        return (
            StopCondition(follow=True, more=self._deliver_next)
            if self._under_way
            else STOP_WHEN_DRAINED
        )

    def _deliver_next(self) -> bool:
        self._under_way = bool(self._waiting)
        if self._under_way:
            partition = f"part={self._waiting.pop(0)}"
            storage.rename(
                self._spark,
                f"{self._waiting_room}/{partition}",
                f"{self._inbox}/{partition}",
            )
        return self._under_way


def _key_range_index(df: DataFrame, key: str, num_ranges: int) -> Column:
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    (bounds,) = df.agg(F.percentile_approx(key, quantiles, 50 * num_ranges)).first()
    bounds_array = F.lit(sorted(set(bounds or [0])))
    return F.size(F.filter(bounds_array, lambda bound: bound < F.col(key)))

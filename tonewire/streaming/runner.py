"""Run a checkpointed streaming query until its source is drained or its time limit is reached."""

import math
import threading
import time
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tonewire.execution import default_settings
from tonewire.sources import storage

BatchHandler = Callable[[DataFrame, int], None]

_POLL_SECONDS = 0.1
_STOP_SECONDS = 10

# With the default delay, an idle query lists its source almost constantly and never appears idle.
_POLLING_DELAY_CONF = {"spark.sql.streaming.pollingDelay": "250ms"}


@dataclass(frozen=True)
class StopCondition:
    """Settings that control when a streaming run stops.

    Unless ``follow`` is set, the run stops after processing the data available at startup. Any run
    stops at its ``time_limit``, after finishing the in-flight micro-batch. The remaining backlog
    is left for the next run, unless ``catch_up`` is set to process all data available by then.
    The ``more`` callback is called after each micro-batch and stops the run by returning False.
    """

    time_limit: timedelta | None = None
    follow: bool = False
    catch_up: bool = False
    more: Callable[[], bool] | None = None

    def __post_init__(self):
        if self.time_limit is not None and self.time_limit <= timedelta(0):
            raise ValueError(f"the time limit must be positive, got {self.time_limit}")


STOP_WHEN_DRAINED = StopCondition()


class StreamRun:
    """A single run of a streaming query. Later runs can resume from the same checkpoint.

    ``default_conf`` holds Spark settings for this query, applied unless the session sets them.
    """

    def __init__(
        self,
        stream: DataFrame,
        checkpoint: str,
        output_mode: str = "append",
        default_conf: Mapping[str, str] | None = None,
    ):
        self._spark = stream.sparkSession
        self._defaults = {**_POLLING_DELAY_CONF, **(default_conf or {})}
        self._writer = (
            stream.writeStream.queryName(f"tonewire {checkpoint}")
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
        )
        self._query: StreamingQuery | None = None
        self._gate = threading.Lock()
        self._has_batch = False
        self._finishing = False
        self._closed = False

    def run(
        self, handler: BatchHandler, stop: StopCondition = STOP_WHEN_DRAINED
    ) -> None:
        """Pass each micro-batch to ``handler`` at least once, blocking until the run ends.

        Handler exceptions stop the run and are propagated. An external stop does not raise.
        """
        self._run_query(handler, stop)
        if stop.catch_up and self._finishing:
            self._finishing = self._closed = False
            self._run_query(handler, STOP_WHEN_DRAINED)

    def _run_query(self, handler: BatchHandler, stop: StopCondition) -> None:
        writer = (
            self._writer if stop.follow else self._writer.trigger(availableNow=True)
        )
        with self._gate, default_settings(self._spark, self._defaults):
            self._query = writer.foreachBatch(
                partial(self._on_batch, handler, stop)
            ).start()
        timeout_seconds = (
            stop.time_limit.total_seconds() if stop.time_limit else math.inf
        )
        deadline = time.monotonic() + timeout_seconds
        try:
            while not (self._closed or self._query.awaitTermination(_POLL_SECONDS)):
                if time.monotonic() >= deadline and self._has_begun():
                    self.finish()
                if self._finishing:
                    self._close_if_idle()
        except StreamingQueryException:
            if not self._closed:
                raise
        finally:
            self._query.stop()

    def finish(self) -> None:
        """Request a graceful stop after the in-flight micro-batch. Safe to call from any thread."""
        self._finishing = True

    def is_stopping(self) -> bool:
        """Return whether the query was stopped, so handlers can tell cancellation from failure."""
        return self._query is not None and not self._query.isActive

    def _on_batch(
        self,
        handler: BatchHandler,
        stop: StopCondition,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        with self._gate:
            if self._closed:
                raise InterruptedError(
                    f"the run is over; micro-batch {batch_id} is left for later"
                )
            self._has_batch = True
        try:
            with storage.scratch_scope():
                handler(batch_df, batch_id)
        finally:
            self._closed = self.is_stopping()
        if stop.more and not stop.more():
            self.finish()
        if self._finishing and not self._closed:
            self._close_after(batch_df)

    def _close_after(self, batch_df: DataFrame) -> None:
        """Block in the JVM until Spark interrupts the thread to stop the query.

        Consuming the interrupt here lets Spark commit the batch cleanly without starting another.
        """
        query_manager = batch_df.sparkSession.streams
        self._closed = True
        with suppress(Py4JJavaError):
            query_manager.awaitAnyTermination(_STOP_SECONDS)

    def _close_if_idle(self) -> None:
        with self._gate:
            status = self._query.status
            if not (status["isTriggerActive"] or status["isDataAvailable"]):
                self._closed = True

    def _has_begun(self) -> bool:
        """Return whether the source has been polled, which must happen before a run times out."""
        return self._has_batch or self._query.lastProgress is not None


def archive_stream(
    stream: DataFrame,
    folder: str,
    stop: StopCondition = STOP_WHEN_DRAINED,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Write a stream to Parquet with exactly-once semantics and return all rows archived so far.

    ``transform`` is applied to each micro-batch first and may use any batch DataFrame operation.
    """
    spark = stream.sparkSession
    data_path = f"{folder}/rows"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        transform(batch_df).write.mode("overwrite").parquet(
            f"{data_path}/batch={batch_id}"
        )

    with storage.scratch_scope():
        schema = transform(spark.createDataFrame([], stream.schema).limit(0)).schema
    storage.make_folder(spark, data_path)
    StreamRun(stream, f"{folder}/checkpoint").run(write_batch, stop)
    return spark.read.schema(schema).parquet(data_path, recursiveFileLookup=True)

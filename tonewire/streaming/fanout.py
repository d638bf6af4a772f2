"""Fan out a stream to multiple sinks. Each message goes to every sink or to the error store."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.execution import cached, ensure_batch_parallelism
from tonewire.sources.output import OutputFolder
from tonewire.sources.storage import materialize
from tonewire.streaming.runner import STOP_WHEN_DRAINED, StopCondition, StreamRun
from tonewire.streaming.sinks import InvalidMessagesError, Sink

logger = logging.getLogger(__name__)


class _Failure(NamedTuple):
    step: str
    error: Exception


class FanOut:
    """Write each micro-batch of ``stream`` to all ``sinks``, in order.

    If a sink fails, the batch is rolled back in every sink and quarantined in the error store, and
    the stream continues. ``delivery`` may name a non-null integer column that identifies groups of
    rows that always arrive together. If set, only the failing deliveries are quarantined and the
    rest of the batch is written.

    Set ``carry_on=False`` to fail fast instead, e.g. for a backfill that must be complete.
    If ``run`` is omitted, the output folder's latest run is resumed. The checkpoint is stored in
    the output folder unless ``checkpoint`` is given.
    """

    def __init__(
        self,
        stream: DataFrame,
        output: OutputFolder,
        sinks: Sequence[Sink],
        run: int | str | None = None,
        delivery: str | None = None,
        carry_on: bool = True,
        checkpoint: str | None = None,
    ):
        self._output = output
        self._sinks = sinks
        self._run = output.current_run() if run is None else run
        self._delivery = delivery
        self._carry_on = carry_on
        self._stream_run = StreamRun(stream, checkpoint or output.checkpoint(self._run))

    def run(self, stop: StopCondition = STOP_WHEN_DRAINED) -> None:
        self._stream_run.run(self.process, stop)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch idempotently, replacing any earlier output and errors for it."""
        partition = f"run={self._run}/batch={batch_id}"
        with cached(ensure_batch_parallelism(batch_df)) as df:
            if not df.isEmpty():
                self._output.errors.retract(df, partition)
                self._deliver(df, partition)

    def _deliver(self, df: DataFrame, partition: str) -> None:
        failure = self._write(df, partition)
        if failure is None:
            return
        for sink in self._sinks:
            sink.retract(partition)
        if self._delivery is None:
            self._set_aside(df, partition, failure)
        else:
            self._isolate(df, partition, failure)

    def _write(self, df: DataFrame, partition: str) -> _Failure | None:
        for sink in self._sinks:
            try:
                sink.write(df, partition)
            except Exception as error:
                # An interruption is not a failure: the next run reprocesses the batch.
                interrupted = (
                    isinstance(error, InterruptedError)
                    or self._stream_run.is_stopping()
                )
                if interrupted or not self._carry_on:
                    raise
                return _Failure(type(sink).__name__, error)
        return None

    def _isolate(self, df: DataFrame, partition: str, failure: _Failure) -> None:
        """Quarantine only the failing deliveries, bisecting if the error does not identify them."""
        delivery = F.col(self._delivery)
        if (failed_ids := self._named_by(failure.error, df)) is not None:
            self._set_aside(
                df.join(failed_ids, self._delivery, "semi"), f"{partition}/bad", failure
            )
            if not (
                remaining_df := df.join(failed_ids, self._delivery, "anti")
            ).isEmpty():
                self._deliver(remaining_df, f"{partition}/rest")
            return
        min_id, max_id = df.agg(F.min(delivery), F.max(delivery)).first()
        if min_id == max_id:
            self._set_aside(df, partition, failure)
            return
        midpoint = (min_id + max_id) // 2
        for start, end in ((min_id, midpoint), (midpoint + 1, max_id)):
            self._deliver(
                df.filter(delivery.between(start, end)), f"{partition}/{start}to{end}"
            )

    def _named_by(self, error: Exception, df: DataFrame) -> DataFrame | None:
        """Return the IDs of the deliveries that ``error`` identifies as invalid, if any.

        The IDs are materialized so that Spark has size statistics for them.
        """
        if not isinstance(error, InvalidMessagesError):
            return None
        matching_ids = df.filter(error.condition).select(self._delivery).distinct()
        return (
            None
            if (failed_ids := materialize(matching_ids, "faulty")).isEmpty()
            else failed_ids
        )

    def _set_aside(self, df: DataFrame, partition: str, failure: _Failure) -> None:
        logger.warning("Setting %s aside: %s raised %r", partition, *failure)
        self._output.errors.save(df, partition, *failure)

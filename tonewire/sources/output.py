"""The output folder, which stores the results of all runs.

words/log                         partial word counts, one partition directory per micro-batch
words/report                      the vocabulary, sorted by count in descending order
predictions/model=<name>/log      time, text and predicted class, partitioned by micro-batch
predictions/model=<name>/merged   the same rows compacted into one file or a few large ones
errors/messages                   messages from failed batches
errors/traces                     stack traces of failed batches
errors/rejected                   error file lines that do not contain a complete message
errors/replayed                   the ledger of replayed error files
checkpoints/run=<number>          the streaming checkpoint for each run
"""

import traceback
from collections.abc import Callable, Sequence
from functools import partial, reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.execution import map_concurrently, run_concurrently
from tonewire.operators.monitoring import summarize_run
from tonewire.sources import storage
from tonewire.sources.logs import (
    PredictionLog,
    WordLog,
    read_word_report,
    build_string_schema,
)
from tonewire.sources.tables import create_empty_table, create_small_table

TRACE_SCHEMA = "slot string, step string, error string, trace string"


class ErrorStore:
    """Dead-letter store that saves each failed batch in full, using the same slots as the logs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.messages_path = f"{path}/messages"
        self.traces_path = f"{path}/traces"
        self.rejected_path = f"{path}/rejected"
        self.ledger_path = f"{path}/replayed"

    def save(
        self, messages_df: DataFrame, slot: str, step: str, error: Exception
    ) -> None:
        trace = "".join(traceback.format_exception(error))
        error_record = {
            "slot": slot,
            "step": step,
            "error": type(error).__name__,
            "trace": trace,
        }
        self._write(messages_df, [error_record], slot)

    def retract(self, messages_df: DataFrame, slot: str) -> None:
        """Clear any recorded failure for a batch before it is retried."""
        if storage.exists(self.spark, f"{self.messages_path}/{slot}"):
            self._write(messages_df.limit(0), [], slot)

    def messages(self, schema: str) -> DataFrame:
        return self._read(self.messages_path, schema)

    def traces(self) -> DataFrame:
        return self._read(self.traces_path, TRACE_SCHEMA)

    def _write(
        self, messages_df: DataFrame, error_records: list[dict], slot: str
    ) -> None:
        messages_df.write.mode("overwrite").parquet(f"{self.messages_path}/{slot}")
        traces_df = create_small_table(self.spark, error_records, TRACE_SCHEMA)
        traces_df.write.mode("overwrite").parquet(f"{self.traces_path}/{slot}")

    def _read(self, path: str, schema: str) -> DataFrame:
        if not storage.exists(self.spark, path):
            return create_empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


class OutputFolder:
    """The logs and final outputs stored under ``path``.

    ``tags`` lists message columns to pass through to every log, such as a delivery ID.
    ``files`` sets the number of files in each final output. The default is one, unless the
    output is written ``in_parts``, which avoids copying an entire log in a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tags: Sequence[str] = (),
        files: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.tags = tuple(tags)
        self.files = files
        self.word_log = WordLog(spark, f"{path}/words/log", tags)
        self.word_report_path = f"{path}/words/report"
        self.errors = ErrorStore(spark, f"{path}/errors")

    def prediction_log(self, model: str) -> PredictionLog:
        return PredictionLog(self.spark, f"{self._model_folder(model)}/log", self.tags)

    def merged_output(self, model: str) -> PredictionLog:
        return PredictionLog(
            self.spark, f"{self._model_folder(model)}/merged", self.tags
        )

    def model_names(self) -> list[str]:
        encoded_names = storage.list_partition_values(
            self.spark, f"{self.path}/predictions", "model"
        )
        return [unquote(name) for name in encoded_names]

    def checkpoint(self, run_id: int | str) -> str:
        return f"{self.path}/checkpoints/run={run_id}"

    def new_run(self) -> int:
        """Return an unused run ID, so new batches never overwrite those of earlier runs."""
        logs = [self.word_log, *map(self.prediction_log, self.model_names())]
        folders = [f"{self.path}/checkpoints", *[log.path for log in logs]]
        used_ids = (
            run_id
            for path in folders
            for run_id in storage.list_numeric_partitions(self.spark, path, "run")
        )
        return max(used_ids, default=0) + 1

    def current_run(self) -> int:
        """Return the ID of the latest resumable run, or a new ID if there is none."""
        resumable_ids = storage.list_numeric_partitions(
            self.spark, f"{self.path}/checkpoints", "run"
        )
        return resumable_ids[-1] if resumable_ids else self.new_run()

    def write_word_report(self, in_parts: bool = False) -> None:
        if in_parts and self.files is None:
            self.word_log.export_report_in_parts(self.word_report_path)
        else:
            self.word_log.export_report(self.word_report_path, self.files or 1)

    def merge_predictions(
        self, models: Sequence[str] = (), in_parts: bool = False
    ) -> None:
        """Rebuild the merged output for every model, including any ``models`` without a log."""

        def merge_model_log(model: str) -> None:
            log = self.prediction_log(model)
            target_path = self.merged_output(model).path
            if in_parts and self.files is None:
                log.merge_in_parts(target_path)
            else:
                log.merge_into(target_path, self.files or 1)

        map_concurrently(self.spark, merge_model_log, {*models, *self.model_names()})

    def consolidate(
        self,
        models: Sequence[str] = (),
        in_parts: bool = False,
        report_in_parts: bool = False,
    ) -> None:
        """Rebuild the word report and merged outputs from the logs, leaving the logs intact."""
        merge_task = partial(self.merge_predictions, models, in_parts)
        run_concurrently(
            self.spark, partial(self.write_word_report, report_in_parts), merge_task
        )

    def word_report(self) -> DataFrame:
        return read_word_report(self.spark, self.word_report_path)

    def logged_predictions(self) -> DataFrame:
        """Read all prediction logs as strings, adding a ``model`` column."""
        return self._by_model(self.prediction_log)

    def merged_predictions(self) -> DataFrame:
        """Read all merged outputs as strings, adding a ``model`` column."""
        return self._by_model(self.merged_output)

    def summary(self) -> DataFrame:
        """Summarise the word report and the merged outputs."""
        return summarize_run(
            self.word_report(), self.merged_predictions(), self.model_names()
        )

    def log_summary(self) -> DataFrame:
        """Compute ``summary`` directly from the logs, without consolidating them."""
        return summarize_run(
            self.word_log.totals(), self.logged_predictions(), self.model_names()
        )

    def _model_folder(self, model: str) -> str:
        return f"{self.path}/predictions/model={quote(model, safe='')}"

    def _by_model(self, get_log: Callable[[str], PredictionLog]) -> DataFrame:
        model_dfs = [
            get_log(name).read().select(F.lit(name).alias("model"), "*")
            for name in self.model_names()
        ]
        if not model_dfs:
            return create_empty_table(
                self.spark,
                build_string_schema("model", *PredictionLog.fields, *self.tags),
            )
        return reduce(DataFrame.union, model_dfs)

"""Reprocess failed batches and rescore outdated predictions from earlier runs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.columns import DATETIME, PREDICTION, TEXT
from tonewire.execution import run_concurrently, ensure_parallelism
from tonewire.functions.values import parse_time
from tonewire.learning.classifiers import Models
from tonewire.sources import storage, streams
from tonewire.sources.output import OutputFolder
from tonewire.streaming.fanout import FanOut
from tonewire.streaming.sinks import Sink

FAILURE_KEY = ("run_id", "error_no")
REPLAYED = "replayed"
REJECTED = "rejected"


def retry_failed_batches(output: OutputFolder, sinks: Sequence[Sink]) -> None:
    """Retry writing the messages in the error store to ``sinks``.

    The store is read as a stream with its own checkpoint, so recovered messages are never
    reprocessed. Messages that fail again are written back for the next retry. Call this only
    after the run that saved the errors has stopped cleanly.
    """
    spark = output.spark
    path = output.errors.messages_path
    if storage.exists(spark, path):
        schema = spark.read.parquet(path, recursiveFileLookup=True).schema
        FanOut(
            streams.read_parquet_stream(spark, path, schema), output, sinks, run="retry"
        ).run()


def read_error_files(spark: SparkSession, folder: str, run_id: int) -> DataFrame:
    """Read the lines of a run's unquoted ``*.csv`` error files, one numbered folder per failure."""
    lines_df = spark.read.text(folder, pathGlobFilter="*.csv", recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    error_no = F.coalesce(
        F.regexp_extract(path, r"(\d+)/[^/]*$", 1).try_cast("int"),
        F.raise_error(F.concat(path, F.lit(" lies in no numbered folder"))),
    )
    return lines_df.select(F.lit(run_id).cast("long"), error_no, "value").toDF(
        *FAILURE_KEY, "line"
    )


def parse_failed_lines(lines_df: DataFrame) -> DataFrame:
    """Parse unquoted error file lines, adding ``status``, ``datetime`` and ``sentences`` columns.

    Each ``line`` has the form ``<text>,<timestamp>``. The text may contain commas, so the line is
    split on the last one. Lines that do not end in a valid timestamp are marked as rejected.
    """
    last_field = F.substring_index("line", ",", -1)
    is_recoverable = F.col("line").contains(",") & parse_time(last_field).isNotNull()
    return lines_df.withColumn(
        DATETIME, F.when(is_recoverable, last_field)
    ).withColumns(
        {
            "status": F.when(F.isnull(DATETIME), REJECTED).otherwise(REPLAYED),
            TEXT: F.left("line", F.length("line") - F.length(DATETIME) - 1),
        }
    )


def _build_ledger_entries(lines_df: DataFrame) -> DataFrame:
    """Return one row per failure, with its line count and checksum in the ``content`` struct."""
    checksum = F.sum(F.xxhash64("line").cast("decimal(28)")).alias("checksum")
    fingerprint = F.struct(F.count("*").alias("lines"), checksum)
    return lines_df.groupBy(*FAILURE_KEY).agg(fingerprint.alias("content"))


def replay_failed_lines(
    lines_df: DataFrame, models: Models, output: OutputFolder
) -> DataFrame:
    """Classify messages from unquoted error files and log them with their original timestamps.

    ``lines_df`` must contain all lines of each failure, keyed by ``run_id`` and ``error_no``. A
    ledger tracks replayed failures so that they are not logged twice. Resubmitting one with
    different lines raises ``ValueError``. Returns all lines with their ``status`` and, unless
    rejected, each model's prediction.
    """
    is_replayed = F.col("status") == REPLAYED
    predictions_df = models.predict(
        parse_failed_lines(ensure_parallelism(lines_df))
    ).withColumns(
        {
            name.lower(): F.when(is_replayed, F.col(name.lower()))
            for name in models.names
        }
    )
    result_df = storage.materialize(predictions_df, "replay")

    spark = output.spark
    ledger_path = output.errors.ledger_path
    completed_ids = storage.list_complete_partitions(spark, ledger_path, "replay")
    partition, new_df = f"replay={max(completed_ids, default=0) + 1}", result_df
    if completed_ids:
        ledger_df = spark.read.parquet(
            *[f"{ledger_path}/replay={replay_id}" for replay_id in completed_ids]
        )
        matched_df = (
            _build_ledger_entries(result_df)
            .toDF(*FAILURE_KEY, "given")
            .join(ledger_df, list(FAILURE_KEY))
        )
        if (
            mismatch := matched_df.filter(F.col("given") != F.col("content"))
            .select(*FAILURE_KEY)
            .first()
        ):
            raise ValueError(
                f"the failure {mismatch.asDict()} was replayed before with other lines"
            )
        new_df = result_df.join(ledger_df, list(FAILURE_KEY), "anti")

    def append_to_log(model: str) -> None:
        log_df = new_df.filter(is_replayed).withColumnRenamed(model.lower(), PREDICTION)
        output.prediction_log(model).write(log_df, partition)

    def write_rejected() -> None:
        rejected_df = new_df.filter(~is_replayed).select(lines_df.columns)
        storage.overwrite_table(
            rejected_df, f"{output.errors.rejected_path}/{partition}"
        )

    run_concurrently(
        spark,
        write_rejected,
        *[partial(append_to_log, model) for model in models.names],
    )
    # Write the ledger last, so that if this replay crashes the next one reuses its partition.
    storage.overwrite_table(_build_ledger_entries(new_df), f"{ledger_path}/{partition}")
    return result_df


def rescore_predictions(
    log_df: DataFrame, models: Models, target: OutputFolder
) -> None:
    """Rescore each logged message with the current version of the model in its ``model`` column.

    Timestamps and text are preserved. The result overwrites any earlier rescoring in the logs of
    ``target``. To keep the old prediction next to the new one, give ``target`` the ``previous`` tag.
    """
    write_tasks = []
    for model in models.names:
        model_df = log_df.filter(F.col("model") == model).withColumnRenamed(
            PREDICTION, "previous"
        )
        rescored_df = (
            models.only(model)
            .predict(ensure_parallelism(model_df))
            .withColumnRenamed(model.lower(), PREDICTION)
        )
        write_tasks.append(
            partial(target.prediction_log(model).write, rescored_df, "rescored")
        )
    run_concurrently(target.spark, *write_tasks)

"""Application workflow: load the models, run a time-limited stream, and consolidate the output."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import timedelta
from enum import Enum

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from tonewire.columns import DATETIME, LABEL
from tonewire.execution import ensure_parallelism
from tonewire.learning.classifiers import DEFAULT_MODELS, Models
from tonewire.learning.store import ModelStore, ModelTables
from tonewire.operators import evaluation
from tonewire.operators.prepare import stamp_datetime, filter_valid_labels
from tonewire.sources import storage
from tonewire.sources.labelled import read_training_files
from tonewire.sources.output import OutputFolder
from tonewire.sources.tables import Tables, create_empty_table
from tonewire.streaming.fanout import FanOut
from tonewire.streaming.runner import StopCondition
from tonewire.streaming.sinks import PredictionWriter, Sink, WordCounter

logger = logging.getLogger(__name__)


class Start(Enum):
    """Starting position of a run. All modes append to the results of earlier runs."""

    RESUME = "where the latest run stopped"
    ANEW = "at the feed's start"
    ONCE = "with whatever comes next, on a feed that cannot be resumed"


@dataclass(frozen=True)
class ModelSource:
    """Configuration for loading models and training any that are missing.

    ``folder`` is a model store or a read-only folder of exported model tables. If ``stop_words``
    is None, newly fitted features use Spark's default English stop words.
    """

    folder: str
    names: Sequence[str] = DEFAULT_MODELS
    training_files: str | None = None
    stop_words: Collection[str] | None = None

    def open(self, spark: SparkSession, refit: bool = False) -> Models:
        exported_tables = ModelTables(Tables(spark, self.folder))
        if exported_tables.exist():
            if refit:
                raise ValueError(
                    f"{self.folder} holds exported tables, which cannot be refitted"
                )
            return exported_tables.load(self.names)

        store = ModelStore(spark, self.folder)
        if not refit:
            try:
                return store.load(self.names)
            except FileNotFoundError as error:
                logger.info("Training is needed: %s", error)
        stop_words = self.stop_words
        if stop_words is None:
            stop_words = StopWordsRemover.loadDefaultStopWords("english")
        # Clean up after training: intermediate tables are as large as the training data, and a
        # run may last for days.
        with storage.scratch_scope():
            store.fit_or_load(self.read_training(spark), stop_words, self.names, refit)
        return store.load(self.names)

    def read_training(self, spark: SparkSession) -> DataFrame:
        if self.training_files is None or not storage.exists(
            spark, self.training_files
        ):
            raise FileNotFoundError(
                f"models must be trained, but there are no training files at {self.training_files}"
            )
        return read_training_files(spark, self.training_files)

    def training_fit(self, spark: SparkSession) -> DataFrame:
        """Evaluate the models per class on the training set. Skip training if it is empty."""
        train_df = ensure_parallelism(filter_valid_labels(self.read_training(spark)))
        if train_df.isEmpty():
            return create_empty_table(
                spark, "model string, label double, train_rows long, correct long"
            )
        return evaluation.training_fit(self.open(spark).score(train_df, LABEL), LABEL)


def build_default_sinks(output: OutputFolder, models: Models) -> list[Sink]:
    """Return the word count sink followed by the prediction sink."""
    return [WordCounter(output, models.stop_words), PredictionWriter(output, models)]


def process_feed(
    stream_df: DataFrame,
    models: Models,
    output: OutputFolder,
    stop: StopCondition,
    start: Start = Start.RESUME,
    report_in_parts: bool = False,
) -> None:
    """Log word counts and predictions for a stream of ``sentences``, then consolidate all logs.

    If the stream has no ``datetime`` column, one is added with the processing time.
    """
    if DATETIME not in stream_df.columns:
        stream_df = stamp_datetime(stream_df)
    run_id = output.current_run() if start is Start.RESUME else output.new_run()
    checkpoint = (
        storage.create_scratch_folder(output.spark, "progress")
        if start is Start.ONCE
        else None
    )
    logger.info("Consuming the feed as run %d of %s", run_id, output.path)
    FanOut(
        stream_df,
        output,
        build_default_sinks(output, models),
        run_id,
        checkpoint=checkpoint,
    ).run(stop)
    output.consolidate(models.names, in_parts=True, report_in_parts=report_in_parts)


def run_application(
    stream_df: DataFrame,
    minutes: int,
    models: ModelSource,
    output: OutputFolder,
    follow: bool = True,
    start: Start = Start.RESUME,
    catch_up: bool = False,
    report_in_parts: bool = False,
) -> None:
    """Train or load the models, then process ``stream_df`` for ``minutes``.

    The time limit is measured from the start of the stream. If ``follow`` is false, the run also
    stops once the source is drained. ``catch_up`` processes the backlog that arrived before the
    deadline before stopping. ``report_in_parts`` splits a large word report into ordered files.
    """
    if isinstance(minutes, bool) or not isinstance(minutes, int) or minutes <= 0:
        raise ValueError(
            f"the time limit must be a positive whole number of minutes: {minutes!r}"
        )
    stop = StopCondition(timedelta(minutes=minutes), follow, catch_up)
    process_feed(
        stream_df,
        models.open(stream_df.sparkSession),
        output,
        stop,
        start,
        report_in_parts,
    )

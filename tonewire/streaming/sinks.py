"""Streaming sinks. Each sink writes a batch of messages to a slot in its output logs."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.columns import DATETIME, PREDICTION, TEXT
from tonewire.execution import cached, map_concurrently
from tonewire.learning.classifiers import Models
from tonewire.operators.words import count_words
from tonewire.sources.output import OutputFolder


class InvalidMessagesError(ValueError):
    """Raised when messages fail a sink's validation. ``condition`` matches the invalid rows."""

    def __init__(self, reason: str, condition: Column):
        super().__init__(reason)
        self.condition = condition


class Sink(Protocol):
    def write(self, messages: DataFrame, slot: str) -> None:
        """Write the batch to ``slot``, overwriting any existing output."""

    def retract(self, slot: str) -> None:
        """Remove all rows from ``slot``."""


@dataclass(frozen=True)
class WordCounter:
    """Sink that writes the number of messages containing each word, excluding stop words.

    Null text is treated as empty, or raises ``InvalidMessagesError`` if ``require_text`` is set.
    """

    output: OutputFolder
    stop_words: Collection[str]
    require_text: bool = False

    def write(self, messages: DataFrame, slot: str) -> None:
        if self.require_text and (
            null_count := messages.filter(F.isnull(TEXT)).count()
        ):
            raise InvalidMessagesError(
                f"{null_count} message(s) without text", F.isnull(TEXT)
            )
        counts = count_words(messages, self.stop_words, *self.output.tags)
        self.output.word_log.write_counts(counts, slot)

    def retract(self, slot: str) -> None:
        self.output.word_log.retract(slot)


@dataclass(frozen=True)
class PredictionWriter:
    """Sink that writes each message's ``datetime``, text and prediction to one log per model."""

    output: OutputFolder
    models: Models

    def write(self, messages: DataFrame, slot: str) -> None:
        predictions = self.models.predict(
            messages.select(DATETIME, TEXT, *self.output.tags)
        )

        def write_log(model_name: str) -> None:
            model_predictions = predictions.withColumnRenamed(
                model_name.lower(), PREDICTION
            )
            self.output.prediction_log(model_name).write(model_predictions, slot)

        # Run the first write on its own to populate the cache, so no message is scored twice.
        first_model, *remaining_models = self.models.names
        with cached(predictions):
            write_log(first_model)
            map_concurrently(messages.sparkSession, write_log, remaining_models)

    def retract(self, slot: str) -> None:
        for model_name in self.models.names:
            self.output.prediction_log(model_name).retract(slot)

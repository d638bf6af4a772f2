"""The nine scaled text features shared by all classifiers."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.columns import FEATURES
from tonewire.learning.embedding import Embedding
from tonewire.operators.terms import tokenize_messages
from tonewire.sources.storage import TEXT_CODEC, keeping_only, materialize
from tonewire.streaming.runner import STOP_WHEN_DRAINED, StopCondition, archive_stream


def feature_vector() -> Column:
    """Assemble the features into one MLlib vector: the word block, then the bigram block."""
    return array_to_vector(F.array(*FEATURES))


@dataclass(frozen=True)
class Ranges:
    """The minimum and maximum of each feature in the training data, for min-max scaling."""

    low: tuple[float, ...]
    high: tuple[float, ...]

    @classmethod
    def fit(cls, embedded: DataFrame) -> "Ranges":
        """Compute each feature's range. For empty input, all features are treated as constant."""
        bounds = [
            F.array([agg_fn(name) for name in FEATURES]) for agg_fn in (F.min, F.max)
        ]
        low, high = embedded.agg(*bounds).first()
        return cls(
            tuple(value or 0.0 for value in low), tuple(value or 0.0 for value in high)
        )

    def transform(self, embedded: DataFrame) -> DataFrame:
        """Scale each feature's range to [0, 1] without clipping. Constant features become 0.5."""
        return embedded.withColumns(
            {
                name: (F.col(name) - low) / (high - low) if high > low else F.lit(0.5)
                for name, low, high in zip(FEATURES, self.low, self.high, strict=True)
            }
        )


@dataclass(frozen=True)
class TextFeatures:
    embedding: Embedding
    ranges: Ranges

    def transform(self, messages: DataFrame) -> DataFrame:
        """Add the scaled features ``f0`` to ``f8``, computed from the ``sentences`` column."""
        return self.ranges.transform(self.embedding.transform(messages))

    def transform_stream(
        self, messages: DataFrame, folder: str, stop: StopCondition = STOP_WHEN_DRAINED
    ) -> DataFrame:
        """Write a stream's rows and features to ``folder``, and return all rows stored there."""
        return archive_stream(messages, folder, stop, self.transform)


def fit_features(
    messages: DataFrame, stop_words: Collection[str], *keep_cols: str
) -> tuple[TextFeatures, DataFrame]:
    """Fit the embedding and scaling ranges on ``messages``.

    Fitting the ranges already requires embedding the messages, so their features are returned
    too, along with ``keep_cols``.
    """
    # Training scans the messages several times, and parsing and tokenizing them is expensive.
    messages = materialize(
        tokenize_messages(messages, *keep_cols), "training", TEXT_CODEC
    )
    embedding = Embedding.learn(messages, stop_words)
    with keeping_only(messages.sparkSession, "embedded") as store:
        embedded = store(embedding.transform(messages).select(*keep_cols, *FEATURES))
    ranges = Ranges.fit(embedded)
    return TextFeatures(embedding, ranges), ranges.transform(embedded)

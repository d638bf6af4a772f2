"""Fitted classifiers.

Built-in model types are stored as small tables of trees or unit weights, whether trained here or
imported; other types remain MLlib models. Model size depends on hyperparameters rather than data
volume, and inference never requires a shuffle.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.columns import CLASSES, FEATURES, PREDICTION, TEXT
from tonewire.learning import kernels
from tonewire.learning.features import TextFeatures, feature_vector
from tonewire.operators.terms import tokenize_messages
from tonewire.sources.tables import SCHEMAS

FOREST = "RF"
LOGISTIC = "LR"
PERCEPTRON = "ANN"
SUPPORT_VECTOR = "SVC"
NAIVE_BAYES = "NB"

DEFAULT_MODELS = (FOREST, LOGISTIC, PERCEPTRON)
LINEAR_MODELS = (LOGISTIC, SUPPORT_VECTOR, NAIVE_BAYES)
ALL_MODELS = (*DEFAULT_MODELS, SUPPORT_VECTOR, NAIVE_BAYES)

MAX_PARAMETER_ROWS = 10_000


def _apply_kernel(
    kernel: Callable[[np.ndarray, list], np.ndarray], parameters: list
) -> Column:
    @F.arrow_udf("double")
    def classify(*features: pa.Array) -> pa.Array:
        return pa.array(
            kernel(np.array([column.to_numpy() for column in features]), parameters)
        )

    return classify(*FEATURES)


class Classifier(ABC):
    @abstractmethod
    def with_value(self, features_df: DataFrame, output_col: str) -> DataFrame:
        """Add the raw model output column used by ``margin``, ``score`` and ``prediction``."""

    @abstractmethod
    def margin(self, raw_output: Column) -> Column:
        """Return the decision margin, which is positive if and only if class 1 is predicted."""

    @abstractmethod
    def score(self, raw_output: Column) -> Column:
        """Return the confidence score for class 1, from 0 to 1."""

    def prediction(self, raw_output: Column) -> Column:
        return (self.margin(raw_output) > 0).cast("double")


class MLlibClassifier(Classifier):
    """Wrapper for a fitted MLlib classifier that maps prediction indices to ``classes``.

    For multiclass models, ``score`` and ``margin`` are one-vs-rest for the second class.
    """

    def __init__(self, model: PipelineModel, classes: Sequence = CLASSES):
        self.model = model
        self.classes = list(classes)

    def with_value(self, features_df: DataFrame, output_col: str) -> DataFrame:
        # Nest the input columns in a struct to avoid name collisions with MLlib's columns.
        nested_df = features_df.select(
            F.struct("*").alias("_row"), feature_vector().alias("features")
        )
        scored_df = self.model.transform(nested_df)
        if "probability" in scored_df.columns:
            score = F.get(vector_to_array(F.col("probability")), 1)
        else:
            score = 1 / (1 + F.exp(-F.get(vector_to_array(F.col("rawPrediction")), 1)))
        return scored_df.select(
            "_row.*", F.struct(score.alias("score"), PREDICTION).alias(output_col)
        )

    def margin(self, raw_output: Column) -> Column:
        return raw_output["score"] - 0.5

    def score(self, raw_output: Column) -> Column:
        return raw_output["score"]

    def prediction(self, raw_output: Column) -> Column:
        return F.get(F.lit(self.classes), raw_output[PREDICTION].cast("int"))


class TableBackedClassifier(Classifier):
    """Binary classifier with parameters stored in ``rows`` as dictionaries matching ``schema``."""

    schema: str

    def __init__(self, name: str, rows: list[dict]):
        if not rows:
            raise ValueError(f"the model {name} has no parameters")
        self.name = name
        self.rows = rows

    @property
    @abstractmethod
    def value(self) -> Column:
        """Column expression that computes the raw model output from the features."""

    def with_value(self, features_df: DataFrame, output_col: str) -> DataFrame:
        return features_df.withColumn(output_col, self.value)


class Forest(TableBackedClassifier):
    """Random forest with one tree per row. The score is the mean leaf probability of class 1."""

    schema = SCHEMAS["saved_trees"]

    @cached_property
    def value(self) -> Column:
        get_split = itemgetter("feature", "threshold", "left_at", "right_at")
        trees = []
        for tree in sorted(self.rows, key=itemgetter("tree_id")):
            probabilities = np.array(
                [node["share_one"] or 0.0 for node in tree["nodes"]]
            )
            trees.append(([get_split(node) for node in tree["nodes"]], probabilities))
        return _apply_kernel(kernels.forest_score, trees)

    def margin(self, raw_output: Column) -> Column:
        return raw_output - 0.5

    def score(self, raw_output: Column) -> Column:
        return raw_output


class Network(TableBackedClassifier):
    """Feedforward network with one unit per row. Linear models have a single layer.

    The output layer has either one unit, which outputs the margin, or one unit per class.
    """

    schema = SCHEMAS["saved_weights"]

    @classmethod
    def from_layers(cls, name: str, layers: list[kernels.Layer]) -> "Network":
        rows = [
            {
                "unit_key": f"{name}/{layer}/{unit}",
                "model": name,
                "layer": layer,
                "unit": unit,
                "bias": float(bias),
                "weights": [float(weight) for weight in weights],
            }
            for layer, (biases, weight_matrix) in enumerate(layers, start=1)
            for unit, (bias, weights) in enumerate(
                zip(biases, weight_matrix, strict=True)
            )
        ]
        return cls(name, rows)

    @cached_property
    def layers(self) -> list[kernels.Layer]:
        """Bias vector and weight matrix for each layer, with one matrix row per unit."""
        sorted_rows = sorted(self.rows, key=itemgetter("layer", "unit"))
        layers = (list(units) for _, units in groupby(sorted_rows, itemgetter("layer")))
        return [
            (
                np.array([u["bias"] for u in units]),
                np.array([u["weights"] for u in units]),
            )
            for units in layers
        ]

    @cached_property
    def value(self) -> Column:
        if len(self.layers) > 1:
            return _apply_kernel(kernels.network_margin, self.layers)
        inputs = (
            naive_bayes_inputs()
            if self.name == NAIVE_BAYES
            else list(map(F.col, FEATURES))
        )
        biases, weight_matrix = self.layers[0]
        outputs = [
            sum(
                (x * weight for x, weight in zip(inputs, weights, strict=True)),
                F.lit(bias),
            )
            for bias, weights in zip(biases.tolist(), weight_matrix.tolist())
        ]
        return outputs[0] if len(outputs) == 1 else outputs[1] - outputs[0]

    def margin(self, raw_output: Column) -> Column:
        return raw_output

    def score(self, raw_output: Column) -> Column:
        return 1 / (1 + F.exp(-raw_output))


def naive_bayes_inputs() -> list[Column]:
    """Clip values below the training range to 0, since Naive Bayes treats features as counts."""
    return [F.greatest(name, F.lit(0.0)) for name in FEATURES]


def classifier_type(name: str) -> type[TableBackedClassifier]:
    return Forest if name == FOREST else Network


@dataclass(frozen=True)
class Models:
    """Classifiers keyed by name, with the feature transformer used to train them."""

    features: TextFeatures
    classifiers: Mapping[str, Classifier]

    @property
    def names(self) -> list[str]:
        return list(self.classifiers)

    @property
    def stop_words(self) -> list[str]:
        return self.features.embedding.stop_words

    def only(self, *names: str) -> "Models":
        return Models(self.features, {name: self.classifiers[name] for name in names})

    def _with_values(self, messages_df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        output_cols = {
            name: f"_value{index}" for index, name in enumerate(self.classifiers)
        }
        scored_df = self.features.transform(messages_df)
        for name, model in self.classifiers.items():
            scored_df = model.with_value(scored_df, output_cols[name])
        return scored_df, output_cols

    def predict(self, messages_df: DataFrame) -> DataFrame:
        """Add one prediction column per model, using the lowercased model name."""
        scored_df, output_cols = self._with_values(messages_df)
        predictions = {
            name.lower(): model.prediction(F.col(output_cols[name]))
            for name, model in self.classifiers.items()
        }
        return scored_df.withColumns(predictions).drop(*FEATURES, *output_cols.values())

    def score(self, messages_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Score messages with every model, returning one row per message and model.

        The output has ``keep_cols``, ``model``, ``margin``, ``score`` and ``prediction``.
        """
        unique_cols = dict.fromkeys(keep_cols)
        input_df = (
            messages_df.select(*unique_cols)
            if TEXT in unique_cols
            else tokenize_messages(messages_df, *unique_cols)
        )
        scored_df, output_cols = self._with_values(input_df)
        result_structs = [
            F.struct(
                F.lit(name).alias("model"),
                model.margin(raw_output).alias("margin"),
                model.score(raw_output).alias("score"),
                model.prediction(raw_output).alias(PREDICTION),
            )
            for (name, model), raw_output in zip(
                self.classifiers.items(), map(F.col, output_cols.values())
            )
        ]
        return scored_df.select(*keep_cols, F.inline(F.array(result_structs)))

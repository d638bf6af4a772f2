"""Turning fitted MLlib models into this library's tables."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LinearSVCModel,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    NaiveBayesModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import (
    MinMaxScalerModel,
    NGram,
    RegexTokenizer,
    StopWordsRemover,
    VectorAssembler,
    Word2VecModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tonewire.columns import BIGRAM_DIMENSIONS, CLASSES, WORD_DIMENSIONS
from tonewire.execution import collect_bounded
from tonewire.functions.text import TOKEN_PATTERN
from tonewire.learning import classifiers, kernels
from tonewire.learning.classifiers import Classifier, Forest, Models, Network
from tonewire.learning.embedding import Embedding
from tonewire.learning.features import Ranges, TextFeatures
from tonewire.sources import storage

MODEL_CLASSES = {
    classifiers.FOREST: RandomForestClassificationModel,
    classifiers.LOGISTIC: LogisticRegressionModel,
    classifiers.PERCEPTRON: MultilayerPerceptronClassificationModel,
    classifiers.SUPPORT_VECTOR: LinearSVCModel,
    classifiers.NAIVE_BAYES: NaiveBayesModel,
}


def _convert_forest(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Forest:
    """Python can reach a fitted forest's nodes only through the table that MLlib saves."""
    inner = F.col("leftChild") >= 0
    zeros = F.get("impurityStats", 0)
    ones = F.get("impurityStats", 1)
    node = F.struct(
        F.when(inner, F.col("split.featureIndex")).alias("feature"),
        F.when(inner, F.get("split.leftCategoriesOrThreshold", 0)).alias("threshold"),
        F.when(inner, F.col("leftChild")).alias("left_at"),
        F.when(inner, F.col("rightChild")).alias("right_at"),
        F.when(~inner, F.coalesce(F.try_divide(ones, zeros + ones), F.lit(0.5))).alias(
            "share_one"
        ),
    )
    numbered_nodes = F.sort_array(F.collect_list(F.struct("id", node.alias("node"))))
    with storage.scratch_scope():
        path = f"{storage.create_scratch_folder(spark, 'forest')}/model"
        model.save(path)
        trees = (
            spark.read.parquet(f"{path}/data")
            .select(F.col("treeID").cast("long").alias("tree_id"), "nodeData.*")
            .groupBy("tree_id")
            .agg(numbered_nodes["node"].alias("nodes"))
        )
        rows = collect_bounded(
            trees, classifiers.MAX_PARAMETER_ROWS, "forest"
        ).to_pylist()
    return Forest(classifiers.FOREST, rows)


def _extract_perceptron_layers(
    model: MultilayerPerceptronClassificationModel,
) -> list[kernels.Layer]:
    """MLlib lists each layer's weights input by input, followed by the layer's biases."""
    layers, remaining = [], model.weights.toArray()
    for inputs, units in pairwise(model.getLayers()):
        weights, biases, remaining = np.split(
            remaining, [inputs * units, (inputs + 1) * units]
        )
        layers.append((biases, weights.reshape(inputs, units).T))
    return layers


def convert_classifier(spark: SparkSession, model: object) -> Classifier:
    """The same two-class model as a table, deciding at MLlib's default threshold."""
    name = next(
        (name for name, kind in MODEL_CLASSES.items() if isinstance(model, kind)), None
    )
    if name is None or model.numClasses != len(CLASSES):
        raise ValueError(
            f"{model} is none of the two-class models {classifiers.ALL_MODELS}"
        )
    if name == classifiers.FOREST:
        return _convert_forest(spark, model)
    if name == classifiers.PERCEPTRON:
        return Network.from_layers(name, _extract_perceptron_layers(model))
    if name != classifiers.NAIVE_BAYES:
        return Network.from_layers(
            name, [([model.intercept], [model.coefficients.toArray()])]
        )
    if model.getModelType() != "multinomial":
        raise ValueError(f"{model} is not multinomial")
    return Network.from_layers(name, [(model.pi.toArray(), model.theta.toArray())])


def convert_features(fitted: PipelineModel) -> TextFeatures:
    """The features of MLlib stages that compute what ``TextFeatures`` does.

    The stages are traced back from the assembler, and any that would give other values is refused.
    """
    by_output = {stage.getOutputCol(): stage for stage in fitted.stages}

    def producer(column: str, kind: type, **settings):
        stage = by_output.get(column)
        if not isinstance(stage, kind) or settings != {
            k: stage.getOrDefault(k) for k in settings
        }:
            raise ValueError(
                f"the column {column} must come from a {kind.__name__} {settings}"
            )
        return stage

    def block(column: str, dimensions: int, term_kind: type, **settings):
        scaler = producer(column, MinMaxScalerModel, min=0, max=1)
        learned = producer(scaler.getInputCol(), Word2VecModel, vectorSize=dimensions)
        terms = producer(learned.getInputCol(), term_kind, **settings)
        tokens = {
            "pattern": TOKEN_PATTERN,
            "gaps": False,
            "minTokenLength": 1,
            "toLowercase": True,
        }
        producer(terms.getInputCol(), RegexTokenizer, **tokens)
        return scaler, learned.getVectors(), terms

    assembler = producer(fitted.stages[-1].getOutputCol(), VectorAssembler)
    word_column, bigram_column = assembler.getInputCols()
    word_scaler, words, remover = block(word_column, WORD_DIMENSIONS, StopWordsRemover)
    bigram_scaler, bigrams, _ = block(bigram_column, BIGRAM_DIMENSIONS, NGram, n=2)

    vectors = words.union(bigrams).select("word", vector_to_array(F.col("vector")))
    low = tuple(map(float, (*word_scaler.originalMin, *bigram_scaler.originalMin)))
    high = tuple(map(float, (*word_scaler.originalMax, *bigram_scaler.originalMax)))
    embedding = Embedding(vectors.toDF("term", "vector"), remover.getStopWords())
    return TextFeatures(embedding, Ranges(low, high))


def load_saved(
    spark: SparkSession,
    features_path: str,
    classifier_folder: str,
    names: Sequence[str] = (),
) -> Models:
    """Reads models that MLlib saved, each classifier in a subfolder that bears its name.

    Without ``names``, all standard classifiers that the folder holds are read.
    """
    names = names or [
        n for n in MODEL_CLASSES if storage.exists(spark, f"{classifier_folder}/{n}")
    ]
    saved = {
        name: MODEL_CLASSES[name].load(f"{classifier_folder}/{name}") for name in names
    }
    return Models(
        convert_features(PipelineModel.load(features_path)),
        {name: convert_classifier(spark, model) for name, model in saved.items()},
    )

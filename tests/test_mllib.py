"""Check that table-backed features and models match the output of MLlib's stages and models."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, classification, feature
from pyspark.sql import functions as F
from pytest import approx

from tests.helpers import collect_column, messages, rows, read_table_rows
from tests.odd_rows import TEXTS
from tonewire.cli import main
from tonewire.columns import FEATURES
from tonewire.functions.text import TOKEN_PATTERN
from tonewire.learning import mllib
from tonewire.learning.store import ModelStore
from tonewire.operators.prepare import normalize_input, filter_valid_labels
from tonewire.plans.inputs import train_messages
from tonewire.sources.tables import Tables


def feature_stages():
    stages = [
        feature.RegexTokenizer(
            inputCol="sentences", outputCol="t", pattern=TOKEN_PATTERN
        ),
        feature.StopWordsRemover(inputCol="t", outputCol="word"),
        feature.NGram(inputCol="t", outputCol="bigram"),
    ]
    stages[0].setGaps(False)
    for input_col, vector_size in (("word", 3), ("bigram", 6)):
        mean_col = f"{input_col}_mean"
        scaled_col = f"{input_col}_scaled"
        word2vec = feature.Word2Vec(
            inputCol=input_col, outputCol=mean_col, vectorSize=vector_size, minCount=0
        )
        stages += [
            word2vec.setSeed(1),
            feature.MinMaxScaler(inputCol=mean_col, outputCol=scaled_col),
        ]
    scaled_cols = ["word_scaled", "bigram_scaled"]
    return [
        *stages,
        feature.VectorAssembler(inputCols=scaled_cols, outputCol="features"),
    ]


@pytest.fixture(scope="module")
def stock(spark, small_dir):
    """Return the fitted MLlib feature pipeline and a dict of fitted classifiers keyed by name."""
    train_df = filter_valid_labels(train_messages(Tables(spark, small_dir)))
    pipeline = Pipeline(stages=feature_stages()).fit(train_df)
    estimators = {
        "RF": classification.RandomForestClassifier(numTrees=12, seed=1),
        "LR": classification.LogisticRegression(maxIter=4),
        "ANN": classification.MultilayerPerceptronClassifier(
            layers=[9, 4, 3, 2], maxIter=3
        ),
        "SVC": classification.LinearSVC(maxIter=2),
        "NB": classification.NaiveBayes(),
    }
    return pipeline, {
        name: e.fit(pipeline.transform(train_df)) for name, e in estimators.items()
    }


@pytest.fixture(scope="module")
def converted(spark, stock, tmp_path_factory):
    (pipeline, models), model_dir = stock, tmp_path_factory.mktemp("models")
    for name, model in (models | {"stages": pipeline}).items():
        model.save(f"{model_dir}/saved/{name}")
    paths = [f"{model_dir}/saved/stages", f"{model_dir}/saved", f"{model_dir}/store"]
    main(["convert", *paths])
    return ModelStore(spark, f"{model_dir}/store").load(list(models))


@pytest.fixture(scope="module")
def feed(spark, small_dir):
    texts = [
        row["sentences"] for row in read_table_rows(small_dir, "classified_messages")
    ]
    return normalize_input(messages(spark, *TEXTS, *texts), "sentences")


def test_features_match_mllib(stock, converted, feed):
    expected = np.array(collect_column(stock[0].transform(feed).select("features")))
    assert np.array(
        rows(converted.features.transform(feed).select(*FEATURES))
    ) == approx(expected)


@pytest.mark.parametrize("name", mllib.MODEL_CLASSES)
def test_scores_and_predictions_match_mllib(stock, converted, feed, name):
    pipeline, models = stock
    features_df = pipeline.transform(feed)
    if name == "NB":
        # MLlib rejects negative features instead of clipping them to 0.
        valid_ids = [
            row.message_id for row in features_df.collect() if min(row.features) >= 0
        ]
        features_df = features_df.filter(F.col("message_id").isin(valid_ids))
    expected = models[name].transform(features_df).collect()
    result = converted.only(name).score(features_df.select("sentences")).collect()
    assert [row.prediction for row in result] == [row.prediction for row in expected]
    if name == "SVC":
        assert [row.margin for row in result] == approx(
            [row.rawPrediction[1] for row in expected]
        )
    else:
        assert [row.score for row in result] == approx(
            [row.probability[1] for row in expected]
        )


def test_rejects_incompatible_feature_stages(stock):
    pipeline = stock[0].copy()
    pipeline.stages[0].setPattern(r"\S+")
    with pytest.raises(ValueError, match="RegexTokenizer"):
        mllib.convert_features(pipeline)


def test_rejects_unsupported_model_types(spark, stock):
    with pytest.raises(ValueError, match="none of the two-class models"):
        mllib.convert_classifier(spark, stock[0])

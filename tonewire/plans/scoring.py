"""Batch inference jobs that score the captured feed with the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.columns import PREDICTION, TEXT
from tonewire.functions.text import text_or_empty
from tonewire.learning import classifiers
from tonewire.learning.store import ModelTables
from tonewire.operators.words import explode_content_words
from tonewire.plans import inputs, sql
from tonewire.sources.tables import Tables


def _score_feed(tables: Tables, *model_names: str) -> DataFrame:
    return (
        ModelTables(tables).load(model_names).score(inputs.feed(tables), "message_id")
    )


def predict_forest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each message's score and prediction from the saved random forest."""
    predictions = _score_feed(Tables(spark, table_dir), classifiers.FOREST)
    return predictions.select("message_id", "score", PREDICTION)


PREDICT_FOREST_SQL = f"""
SELECT message_id, score, prediction FROM {sql.with_predictions("feed_messages", ["RF"])}"""


def predict_perceptron(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each message's score and prediction from the saved multilayer perceptron."""
    predictions = _score_feed(Tables(spark, table_dir), classifiers.PERCEPTRON)
    return predictions.select("message_id", "score", PREDICTION)


PREDICT_PERCEPTRON_SQL = f"""
SELECT message_id, score, prediction FROM {sql.with_predictions("feed_messages", ["ANN"])}"""


def predict_linear(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each message's margin and prediction from each of the three saved linear models."""
    return _score_feed(Tables(spark, table_dir), *classifiers.LINEAR_MODELS).drop(
        "score"
    )


PREDICT_LINEAR_SQL = f"""
SELECT message_id, model, margin, prediction
FROM {sql.with_predictions("feed_messages", classifiers.LINEAR_MODELS)}"""


def predict(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each message's predictions from all five saved models, one column per model."""
    tables = Tables(spark, table_dir)
    models = ModelTables(tables).load(classifiers.ALL_MODELS)
    return models.predict(inputs.feed(tables).select("message_id", TEXT)).drop(TEXT)


PREDICT_SQL = f"""
SELECT message_id, rf, lr, ann, svc, nb
FROM {sql.predicted("feed_messages", classifiers.ALL_MODELS)}"""


def model_agreement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count feed messages for each combination of the three default models' predictions."""
    tables = Tables(spark, table_dir)
    models = ModelTables(tables).load()
    feed = tables.read("feed_messages")
    # The distinct count requires deduplication anyway, so do it first and score each text once.
    text_counts = feed.groupBy(text_or_empty(TEXT).alias(TEXT)).count()
    return (
        models.predict(text_counts)
        .groupBy([name.lower() for name in models.names])
        .agg(F.sum("count").alias("messages"), F.count("*").alias("distinct_texts"))
        .withColumn("share", F.col("messages") / feed.agg(F.count("*")).scalar())
    )


MODEL_AGREEMENT_SQL = f"""
SELECT rf, lr, ann, count(*) AS messages, count(DISTINCT coalesce(sentences, '')) AS distinct_texts,
    count(*) / (SELECT count(*) FROM feed_messages) AS share
FROM {sql.predicted("feed_messages")} GROUP BY rf, lr, ann"""


def word_sentiment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count messages and each saved model's class 1 predictions per content word."""
    tables = Tables(spark, table_dir)
    models = ModelTables(tables).load()
    prediction_cols = [name.lower() for name in models.names]
    return (
        explode_content_words(
            models.predict(inputs.feed(tables)), models.stop_words, *prediction_cols
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("messages"),
            *[
                F.count_if(F.col(column) == 1).alias(f"{column}_ones")
                for column in prediction_cols
            ],
        )
    )


WORD_SENTIMENT_SQL = f"""
SELECT word, count(*) AS messages, count(*) FILTER (rf = 1) AS rf_ones,
    count(*) FILTER (lr = 1) AS lr_ones, count(*) FILTER (ann = 1) AS ann_ones
FROM {sql.message_words(sql.predicted("feed_messages"))} GROUP BY word"""

"""Jobs that evaluate the models on the hand-labelled messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.columns import LABEL, PREDICTION, TEXT
from tonewire.execution import ensure_parallelism
from tonewire.functions import scores
from tonewire.functions.values import is_class_label
from tonewire.learning.classifiers import ALL_MODELS
from tonewire.learning.store import ModelTables
from tonewire.operators import evaluation, words
from tonewire.operators.monitoring import with_logged_day
from tonewire.operators.prepare import filter_valid_labels
from tonewire.plans import inputs, sql
from tonewire.sources.tables import Tables

_PRECISION_AND_RECALL = f"""
    {sql.percent("hits", "predicted")} AS precision, {sql.percent("hits", "support")} AS recall"""

_CLASS_COUNTS = """
    count(*) FILTER (label = class_label) AS support,
    count(*) FILTER (prediction = class_label) AS predicted,
    count(*) FILTER (label = class_label AND prediction = class_label) AS hits"""

_USABLE_HAND_LABELLED = f"(SELECT * FROM {sql.HAND_LABELLED} WHERE label IN (0, 1))"


def _report_sql(source: str) -> str:
    return f"""
    SELECT model, class_label, {_CLASS_COUNTS},
        {sql.percent("count(*) FILTER (label = prediction)", "count(row_id)")} AS accuracy,
        {_PRECISION_AND_RECALL}, {sql.f1()} AS f1
    FROM (SELECT *, unnest([0, 1])::DOUBLE AS class_label FROM {source})
    GROUP BY model, class_label"""


def _read_scored(spark: SparkSession, table_dir: str) -> DataFrame:
    return inputs.load_labelled_predictions(Tables(spark, table_dir))


def _class_label() -> Column:
    return F.col("class_label")


def classification_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report each model's accuracy and per-class counts, precision, recall and F1."""
    return evaluation.classification_report(_read_scored(spark, table_dir))


CLASSIFICATION_REPORT_SQL = _report_sql(sql.LABELLED_PREDICTIONS)


def confusion_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute confusion matrix counts by model, true label and predicted label."""
    return evaluation.compute_confusion_counts(_read_scored(spark, table_dir))


CONFUSION_COUNTS_SQL = f"""
SELECT model, label, prediction, count(*) AS messages
FROM {sql.LABELLED_PREDICTIONS} GROUP BY ALL"""


def fbeta_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute precision, recall and F-beta (beta = 0.5, 1, 2) per model and class."""
    return evaluation.compute_fbeta_scores(_read_scored(spark, table_dir))


FBETA_SCORES_SQL = f"""
WITH scored AS {sql.LABELLED_PREDICTIONS},
classes AS (SELECT DISTINCT model, unnest([label, prediction]) AS class_label FROM scored),
counts AS (
    SELECT model, class_label, {_CLASS_COUNTS}
    FROM scored JOIN classes USING (model) WHERE class_label IS NOT NULL GROUP BY ALL)
SELECT model, class_label, beta, hits, support, predicted, {_PRECISION_AND_RECALL},
    CASE WHEN hits > 0 THEN
        (1 + beta * beta) * precision * recall / (beta * beta * precision + recall) / 100
    END AS fscore
FROM (SELECT *, unnest([0.5, 1, 2])::DOUBLE AS beta FROM counts)"""


def filter_by_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """Select and tag the true positives, false negatives and false positives for class 1."""
    predictions = _read_scored(spark, table_dir).select(
        "row_id", "model", TEXT, LABEL, PREDICTION
    )
    return evaluation.get_class_outcomes(predictions, 1.0)


FILTER_BY_CLASS_SQL = f"""
SELECT row_id, model, sentences, label, prediction,
    CASE WHEN label = 1 AND prediction = 1 THEN 'hit' WHEN label = 1 THEN 'miss'
        ELSE 'false_alarm' END AS outcome
FROM {sql.LABELLED_PREDICTIONS} WHERE label = 1 OR prediction = 1"""


def daily_accuracy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute daily accuracy per model. Rows with no valid timestamp fall under a null day."""
    return evaluation.compute_accuracy_by(
        with_logged_day(_read_scored(spark, table_dir)), "model", "day"
    )


DAILY_ACCURACY_SQL = f"""
SELECT model, {sql.format_day(sql.parse_timestamp("datetime"))} AS day, count(*) AS messages,
    count(*) FILTER (label = prediction) AS correct,
    {sql.percent("correct", "messages")} AS accuracy
FROM {sql.LABELLED_PREDICTIONS} GROUP BY model, day"""


def error_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute per-model error rates for content words that occur in misclassified messages."""
    tables = Tables(spark, table_dir)
    predictions = inputs.load_labelled_predictions(tables).filter(
        is_class_label(LABEL) & is_class_label(PREDICTION)
    )
    return words.error_words(
        ensure_parallelism(predictions), tables.stop_words(), "model"
    )


ERROR_WORDS_SQL = f"""
SELECT model, word, count(*) AS messages, count(*) FILTER (label <> prediction) AS wrong,
    {sql.percent("wrong", "messages")} AS error_pct
FROM {sql.message_words(sql.LABELLED_PREDICTIONS)}
WHERE label IN (0, 1) AND prediction IN (0, 1)
GROUP BY model, word HAVING wrong > 0"""


def evaluate_saved_models(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build a classification report for all five saved models on the hand-labelled messages."""
    tables = Tables(spark, table_dir)
    models = ModelTables(tables).load(ALL_MODELS)
    predictions = models.score(
        filter_valid_labels(inputs.read_hand_labelled(tables)), LABEL
    )
    return evaluation.classification_report(predictions, models=models.names)


EVALUATE_SAVED_MODELS_SQL = _report_sql(
    sql.pad_missing_models(_USABLE_HAND_LABELLED, ALL_MODELS)
)


def threshold_sweep(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute class 1 precision, recall and F1 per saved model and decision threshold."""
    tables = Tables(spark, table_dir)
    models = ModelTables(tables).load()
    predictions = models.score(
        filter_valid_labels(inputs.read_hand_labelled(tables)), LABEL
    )
    return evaluation.sweep_thresholds(predictions, models=models.names)


THRESHOLD_SWEEP_SQL = f"""
SELECT model, threshold_pct, count(*) FILTER (label = 1) AS support,
    count(*) FILTER (score > threshold_pct / 100) AS predicted,
    count(*) FILTER (label = 1 AND score > threshold_pct / 100) AS hits,
    {_PRECISION_AND_RECALL}, {sql.f1()} AS f1
FROM (
    SELECT *, unnest(range(5, 100, 5))::INTEGER AS threshold_pct
    FROM {sql.pad_missing_models(_USABLE_HAND_LABELLED)})
GROUP BY model, threshold_pct"""


def row_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count labelled predictions per model, including invalid rows."""
    return (
        _read_scored(spark, table_dir)
        .groupBy("model")
        .agg(scores.count_rows().alias("messages"))
    )


ROW_COUNT_SQL = (
    "SELECT model, count(*) AS messages FROM classified_messages GROUP BY model"
)


def count_correct(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count correct predictions per model."""
    return (
        _read_scored(spark, table_dir)
        .groupBy("model")
        .agg(scores.count_correct().alias("correct"))
    )


COUNT_CORRECT_SQL = f"""
SELECT model, count(*) FILTER (label = prediction) AS correct
FROM {sql.LABELLED_PREDICTIONS} GROUP BY model"""


def accuracy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute each model's accuracy as a percentage of all its rows."""
    return (
        _read_scored(spark, table_dir)
        .groupBy("model")
        .agg(scores.accuracy().alias("accuracy"))
    )


ACCURACY_SQL = f"SELECT DISTINCT model, accuracy FROM ({CLASSIFICATION_REPORT_SQL})"


def class_hits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count true positives per model and class."""
    true_positives = scores.count_true_positives(_class_label())
    return evaluation.aggregate_per_class(
        _read_scored(spark, table_dir), hits=true_positives
    )


CLASS_HITS_SQL = f"SELECT model, class_label, hits FROM ({CLASSIFICATION_REPORT_SQL})"


def class_support(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute support (the number of rows with that true label) per model and class."""
    support = scores.count_support(_class_label())
    return evaluation.aggregate_per_class(
        _read_scored(spark, table_dir), support=support
    )


CLASS_SUPPORT_SQL = (
    f"SELECT model, class_label, support FROM ({CLASSIFICATION_REPORT_SQL})"
)


def class_predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count rows per model and predicted class."""
    predicted_count = scores.count_predicted(_class_label())
    return evaluation.aggregate_per_class(
        _read_scored(spark, table_dir), predicted=predicted_count
    )


CLASS_PREDICTIONS_SQL = (
    f"SELECT model, class_label, predicted FROM ({CLASSIFICATION_REPORT_SQL})"
)


def precision(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute precision per model and class, as a percentage."""
    metric = scores.precision(_class_label())
    return evaluation.aggregate_per_class(
        _read_scored(spark, table_dir), precision=metric
    )


PRECISION_SQL = (
    f"SELECT model, class_label, precision FROM ({CLASSIFICATION_REPORT_SQL})"
)


def recall(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute recall per model and class, as a percentage."""
    metric = scores.recall(_class_label())
    return evaluation.aggregate_per_class(_read_scored(spark, table_dir), recall=metric)


RECALL_SQL = f"SELECT model, class_label, recall FROM ({CLASSIFICATION_REPORT_SQL})"


def fscore(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the F1 score per model and class."""
    metric = scores.fscore(_class_label())
    return evaluation.aggregate_per_class(_read_scored(spark, table_dir), fscore=metric)


FSCORE_SQL = (
    f"SELECT model, class_label, f1 AS fscore FROM ({CLASSIFICATION_REPORT_SQL})"
)


def precision_recall_fscore(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and class in a single pass."""
    return evaluation.aggregate_per_class(
        _read_scored(spark, table_dir),
        precision=scores.precision(_class_label()),
        recall=scores.recall(_class_label()),
        fscore=scores.fscore(_class_label()),
    )


PRECISION_RECALL_FSCORE_SQL = f"""
SELECT model, class_label, precision, recall, f1 AS fscore FROM ({CLASSIFICATION_REPORT_SQL})"""

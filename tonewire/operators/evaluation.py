"""Evaluation reports for rows with a ``model`` and a numeric ``label`` and ``prediction``.

Each report scans its input once: it counts the combinations of label and prediction, and derives
the per-class metrics from those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.columns import CLASSES, LABEL, PREDICTION
from tonewire.functions import scores

THRESHOLDS_PCT = tuple(range(5, 100, 5))


def get_class_outcomes(scored: DataFrame, class_label: float) -> DataFrame:
    """Return the rows labelled or predicted as ``class_label``, each with its ``outcome``."""
    is_labelled = scores.is_labelled(class_label)
    is_predicted = scores.is_predicted(class_label)
    outcome = (
        F.when(is_labelled & is_predicted, "hit")
        .when(is_labelled, "miss")
        .otherwise("false_alarm")
    )
    return scored.filter(is_labelled | is_predicted).withColumn("outcome", outcome)


def compute_confusion_counts(scored: DataFrame) -> DataFrame:
    """Count ``messages`` per model, label and prediction. Nulls form their own groups."""
    return scored.groupBy("model", LABEL, PREDICTION).agg(
        F.count("*").alias("messages")
    )


def compute_accuracy_by(scored: DataFrame, *group_cols: str) -> DataFrame:
    return scored.groupBy(*group_cols).agg(
        scores.count_rows().alias("messages"),
        scores.count_correct().alias("correct"),
        scores.accuracy().alias("accuracy"),
    )


def aggregate_per_class(scored: DataFrame, **metrics: Column) -> DataFrame:
    """Aggregate ``metrics`` per model and class. The expressions can reference ``class_label``."""
    return (
        scored.withColumn("class_label", F.explode(F.lit(list(CLASSES))))
        .groupBy("model", "class_label")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )


def pad_missing_models(counts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Append a zero-count row for each of ``models``, so that reports always include them."""
    if not models:
        return counts
    models_df = counts.sparkSession.tvf.explode(F.lit(list(models))).toDF("model")
    return counts.unionByName(
        models_df.withColumn("messages", F.lit(0)), allowMissingColumns=True
    )


def _class_counts(class_label: scores.ClassLabel) -> list[Column]:
    return [
        scores.sum_if(scores.is_labelled(class_label), "messages").alias("support"),
        scores.sum_if(scores.is_predicted(class_label), "messages").alias("predicted"),
        scores.sum_if(scores.is_true_positive(class_label), "messages").alias("hits"),
    ]


def _with_precision_recall_fscore(
    counts: DataFrame, fscore_col: str = "f1", beta: float | Column = 1.0
) -> DataFrame:
    return counts.select(
        "*",
        scores.percent("hits", "predicted").alias("precision"),
        scores.percent("hits", "support").alias("recall"),
        scores.fscore_from_counts("hits", "support", "predicted", beta).alias(
            fscore_col
        ),
    )


def classification_report(
    scored: DataFrame, classes: Sequence = CLASSES, models: Sequence[str] = ()
) -> DataFrame:
    """Compute each model's accuracy, plus counts, precision, recall and F1 for each of ``classes``.

    Models listed in ``models`` are reported even if they have no rows.
    """
    correct_count = scores.sum_if(scores.is_correct(), "messages")
    return _with_precision_recall_fscore(
        pad_missing_models(compute_confusion_counts(scored), models)
        .withColumn("class_label", F.explode(F.lit(list(classes))))
        .groupBy("model", "class_label")
        .agg(
            *_class_counts(F.col("class_label")),
            scores.percent(correct_count, F.sum("messages")).alias("accuracy"),
        )
    )


def compare_models(scored: DataFrame) -> DataFrame:
    """Return the metrics of ``classification_report`` without the underlying counts."""
    return classification_report(scored).drop("support", "predicted", "hits")


def compute_fbeta_scores(
    scored: DataFrame, betas: Sequence[float] = (0.5, 1.0, 2.0)
) -> DataFrame:
    """Compute precision, recall and F-beta for every class in a model's labels or predictions."""
    classes = F.array_distinct(F.array_compact(F.array(LABEL, PREDICTION)))
    counts = (
        compute_confusion_counts(scored)
        .withColumn("class_label", F.explode(classes))
        .groupBy("model", "class_label")
        .agg(*_class_counts(F.col("class_label")))
        .withColumn("beta", F.explode(F.lit([float(beta) for beta in betas])))
        .select("model", "class_label", "beta", "hits", "support", "predicted")
    )
    return _with_precision_recall_fscore(counts, "fscore", F.col("beta"))


def sweep_thresholds(
    scored: DataFrame,
    thresholds_pct: Sequence[int] = THRESHOLDS_PCT,
    models: Sequence[str] = (),
) -> DataFrame:
    """Compute precision, recall and F1 of class 1, predicted where ``score`` exceeds a threshold.

    Rows are bucketed by the highest threshold they exceed, which avoids sorting the scores.
    """
    exceeded_thresholds = [
        F.when(F.col("score") > pct / 100, pct) for pct in thresholds_pct
    ]
    counts = scored.groupBy(
        "model", LABEL, F.array_max(F.array(exceeded_thresholds)).alias("passed")
    ).agg(F.count("*").alias("messages"))
    return _with_precision_recall_fscore(
        pad_missing_models(counts, models)
        .withColumn("threshold_pct", F.explode(F.lit(list(thresholds_pct))))
        .withColumn(
            PREDICTION, (F.col("passed") >= F.col("threshold_pct")).cast("double")
        )
        .groupBy("model", "threshold_pct")
        .agg(*_class_counts(1.0))
    )


def training_fit(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Count each model's ``train_rows`` and its ``correct`` predictions on them."""
    return scored.groupBy("model", *group_cols).agg(
        scores.count_rows().alias("train_rows"), scores.count_correct().alias("correct")
    )

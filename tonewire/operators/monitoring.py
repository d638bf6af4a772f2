"""Monitoring reports for a running deployment's logs, predictions and features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewire.columns import DATETIME, FEATURES, PREDICTION
from tonewire.functions import scores, values
from tonewire.operators.evaluation import pad_missing_models


def reconcile_logs(
    word_log: DataFrame, prediction_log: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Count rows per ``run_id`` and ``batch_id`` in all logs, to detect inconsistent writes.

    ``status`` is ``unscored`` if no model logged a row, ``even`` if all models have the same row
    count, and ``uneven`` otherwise.
    """
    batch_keys = ["run_id", "batch_id"]
    count_cols = {model: f"{model.lower()}_rows" for model in models}
    row_counts = F.array(*count_cols.values())
    status = (
        F.when(F.array_max(row_counts) == 0, "unscored")
        .when(F.array_max(row_counts) == F.array_min(row_counts), "even")
        .otherwise("uneven")
    )
    return (
        word_log.select(*batch_keys, F.lit(True).alias("is_word"))
        .unionByName(
            prediction_log.select(*batch_keys, "model"), allowMissingColumns=True
        )
        .groupBy(*batch_keys)
        .agg(
            F.count("is_word").alias("word_rows"),
            *[
                F.count_if(F.col("model") == model).alias(name)
                for model, name in count_cols.items()
            ],
        )
        .withColumn("status", status)
    )


def _sum_logged_words() -> Column:
    return F.coalesce(F.sum("count"), F.lit(0)).alias("logged_words")


def compute_delivery_totals(
    word_counts: DataFrame,
    predictions: DataFrame,
    delivery_col: str,
    models: Sequence[str],
) -> DataFrame:
    """Aggregate word log and prediction log totals by ``delivery_col``."""
    is_class_one = values.parse_number(PREDICTION) == 1
    return (
        predictions.select(
            delivery_col,
            "model",
            F.when(is_class_one, F.col("model")).alias("one_from"),
        )
        .unionByName(
            word_counts.select(delivery_col, "count"), allowMissingColumns=True
        )
        .groupBy(delivery_col)
        .agg(
            _sum_logged_words(),
            F.count("model").alias("logged_predictions"),
            *[
                F.count_if(F.col("one_from") == m).alias(f"{m.lower()}_ones")
                for m in models
            ],
        )
    )


def get_delivery_outcomes(
    sent: DataFrame, failed: DataFrame, word_counts: DataFrame, delivery_col: str
) -> DataFrame:
    """Report whether each delivery was saved as ``failed`` or written to the word log.

    ``sent`` only supplies the delivery keys, since a delivery without content words logs nothing.
    """
    failed_count = F.count("is_saved")
    return (
        failed.select(delivery_col, F.lit(True).alias("is_saved"))
        .unionByName(sent.select(delivery_col), allowMissingColumns=True)
        .unionByName(
            word_counts.select(delivery_col, "count"), allowMissingColumns=True
        )
        .groupBy(delivery_col)
        .agg(
            F.when(failed_count > 0, "failed").otherwise("done").alias("status"),
            failed_count.alias("saved_messages"),
            _sum_logged_words(),
        )
    )


def sentiment_timeline(prediction_log: DataFrame) -> DataFrame:
    """Compute each model's share of class 1 per clock hour and over a trailing 24-hour window.

    Rows with a malformed timestamp or prediction are excluded. The window runs over hourly totals.
    """
    hourly = (
        prediction_log.select(
            "model",
            values.format_hour(values.parse_time(DATETIME)).alias("hour_start"),
            values.parse_number(PREDICTION).alias(PREDICTION),
        )
        .groupBy("model", "hour_start")
        .agg(
            F.count_if(values.is_class_label(PREDICTION)).alias("messages"),
            scores.count_predicted(1.0).alias("ones"),
        )
        .filter(F.col("hour_start").isNotNull() & (F.col("messages") > 0))
    )
    epoch_hour = values.hours_since_epoch(values.parse_time("hour_start"))
    window_24h = Window.partitionBy("model").orderBy(epoch_hour).rangeBetween(-23, 0)
    return hourly.select(
        "model",
        "hour_start",
        "messages",
        (F.col("ones") / F.col("messages")).alias("share_one"),
        (F.sum("ones").over(window_24h) / F.sum("messages").over(window_24h)).alias(
            "share_one_24h"
        ),
    )


def count_predictions(prediction_log: DataFrame, *group_cols: str) -> DataFrame:
    """Count each model's logged ``messages``, including malformed ones, and class 1 predictions."""
    return prediction_log.groupBy("model", *group_cols).agg(
        F.count("*").alias("messages"),
        F.count_if(values.parse_number(PREDICTION) == 1).alias("predicted_one"),
    )


def summarize_run(
    word_counts: DataFrame, predictions: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Return the ``messages`` count of every word and model, keyed by ``kind`` and ``name``."""
    per_word = word_counts.select(
        F.lit("word"), "word", "count", F.lit(None).cast("long")
    )
    per_model = (
        pad_missing_models(count_predictions(predictions), models)
        .groupBy("model")
        .agg(F.sum("messages"), F.coalesce(F.sum("predicted_one"), F.lit(0)))
        .select(F.lit("model"), "*")
    )
    return per_word.union(per_model).toDF("kind", "name", "messages", "predicted_one")


def with_logged_day(df: DataFrame) -> DataFrame:
    """Add ``day``, parsed from the string column ``datetime``; null for an invalid timestamp."""
    return df.withColumn("day", values.format_day(values.parse_time(DATETIME)))


def compare_predictions(rescored: DataFrame, *group_cols: str) -> DataFrame:
    """Compare each model's ``previous`` and current ``prediction``, both raw log values."""
    previous = F.col("previous")
    current = F.col(PREDICTION)
    return (
        rescored.withColumns(
            {name: values.parse_number(name) for name in ("previous", PREDICTION)}
        )
        .groupBy(*group_cols, "model")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(previous == current).alias("unchanged"),
            F.count_if((previous == 0) & (current == 1)).alias("to_one"),
            F.count_if((previous == 1) & (current == 0)).alias("to_zero"),
            F.count_if(previous.isNull() | ~values.is_class_label(previous)).alias(
                "repaired"
            ),
        )
    )


def _unpivot_features(features: DataFrame, *keep_cols: str) -> DataFrame:
    return features.select(
        *keep_cols, F.posexplode(F.array(*FEATURES)).alias("feature", "value")
    )


def compute_feature_drift(features: DataFrame, *group_cols: str) -> DataFrame:
    """Summarize each scaled feature and count its values outside the training range of 0 to 1."""
    value = F.col("value")
    return (
        _unpivot_features(features, *group_cols)
        .groupBy(*group_cols, "feature")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(value < 0).alias("below"),
            F.count_if(value > 1).alias("above"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
        )
    )


def compute_feature_quantiles(
    features: DataFrame, num_bins: int = 32, accuracy: int = 1000
) -> DataFrame:
    """Approximate the quantiles that split each feature into ``num_bins`` equal-frequency bins.

    The relative rank error is at most ``1 / accuracy``; only sketches are shuffled.
    """
    probabilities = [i / num_bins for i in range(1, num_bins)]
    return (
        _unpivot_features(features)
        .groupBy("feature")
        .agg(
            F.count("*").alias("train_rows"),
            F.percentile_approx("value", probabilities, accuracy).alias("cuts"),
        )
        .select(
            "feature", "train_rows", F.posexplode("cuts").alias("position", "cut_value")
        )
        .select(
            "feature", (F.col("position") + 1).alias("cut"), "train_rows", "cut_value"
        )
    )

"""Classifier and hyperparameter selection by cross-validation."""

from collections import Counter
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.columns import LABEL, TEXT
from tonewire.execution import map_concurrently
from tonewire.functions.text import tokenize
from tonewire.learning.classifiers import Models
from tonewire.learning.features import TextFeatures
from tonewire.learning.store import ModelStore, materialize_examples
from tonewire.learning.training import ModelSpec, fit_classifiers
from tonewire.sources import storage
from tonewire.sources.tables import create_small_table

REPORT_SCHEMA = (
    "model string, setting double, fold int, train_rows long, test_rows long, correct long,"
    " brier double, chosen boolean"
)


class Candidate(NamedTuple):
    """A model spec, the name to save it under, and the hyperparameter value that identifies it."""

    model: str
    setting: float
    recipe: ModelSpec


def assign_fold(text_col: str, num_folds: int) -> Column:
    """Assign each row a fold, keeping duplicate texts together to prevent train/test leakage."""
    return F.length(F.array_join(tokenize(text_col), "")) % num_folds


def _evaluate_fold(
    examples: DataFrame, candidate: Candidate, fold: int, train_rows: int
) -> dict:
    """Train on the other folds and evaluate on ``fold``. With no training rows, scores are 0.5."""
    test_df = examples.filter(F.col("fold") == fold)
    score = F.lit(0.5)
    if train_rows:
        train_df = examples.filter(F.col("fold") != fold)
        (model,) = fit_classifiers(
            train_df, {candidate.model: candidate.recipe}
        ).values()
        test_df = model.with_value(test_df, "value")
        score = model.score(F.col("value"))
    metrics_df = test_df.agg(
        F.count("*").alias("test_rows"),
        F.count_if((score > 0.5).cast("double") == F.col(LABEL)).alias("correct"),
        F.avg((score - F.col(LABEL)) ** 2).alias("brier"),
    )
    metadata = {"model": candidate.model, "setting": candidate.setting, "fold": fold}
    return metadata | {"train_rows": train_rows} | metrics_df.first().asDict()


def select_model(
    store: ModelStore,
    features: TextFeatures,
    labelled_df: DataFrame,
    candidates: Sequence[Candidate],
    num_folds: int = 3,
) -> DataFrame:
    """Cross-validate the candidates on non-empty folds, then refit the best on all rows and save it.

    The best candidate has the most correct predictions; ties go to the first. Returns one row per
    candidate and fold, where ``brier`` is the mean squared error of the scores. Features are
    computed only once.
    """
    spark = labelled_df.sparkSession
    with storage.scratch_scope():
        folds_df = labelled_df.withColumn("fold", assign_fold(TEXT, num_folds))
        examples = materialize_examples(features, folds_df, "fold")
        fold_sizes = Counter(dict(examples.groupBy("fold").count().collect()))
        trials = list(product(candidates, sorted(fold_sizes)))
        results = map_concurrently(
            spark,
            lambda trial: _evaluate_fold(
                examples, *trial, fold_sizes.total() - fold_sizes[trial[1]]
            ),
            trials,
        )
        correct_counts = Counter()
        for (candidate, _), result in zip(trials, results):
            correct_counts[candidate] += result["correct"]
        best = max(candidates, key=correct_counts.__getitem__)
        if trials:
            store.save(
                Models(features, fit_classifiers(examples, {best.model: best.recipe}))
            )
    rows = [
        result | {"chosen": trial[0] is best} for trial, result in zip(trials, results)
    ]
    return create_small_table(spark, rows, REPORT_SCHEMA)

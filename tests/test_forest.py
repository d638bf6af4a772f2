"""Compare the random forest implementation for large training sets with MLlib's."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F
from pytest import approx

from tests.test_training import (
    compute_accuracy,
    create_examples_df,
    collect_mllib_outputs,
    generate_noisy_examples,
    collect_scores,
)
from tonewire.learning import training
from tonewire.learning.forest import train_random_forest


@pytest.fixture
def fit_as_large(monkeypatch):
    def fit(examples_df, **params):
        with monkeypatch.context() as patch:
            patch.setattr(training, "MATRIX_ROWS", 1)
            patch.setattr(RandomForestClassifier, "fit", None)
            return training.fit_forest(examples_df, **params)

    return fit


def test_single_tree_scores_match_mllib(spark):
    rng = np.random.default_rng(1)
    features = rng.integers(0, 6, (3000, 9)) / 5
    labels = (
        features[:, 0] * features[:, 3] + rng.normal(0, 0.2, 3000) > features[:, 7] / 2
    )
    train_df = create_examples_df(spark, np.column_stack([labels, features]))
    mllib_model = RandomForestClassifier(numTrees=1, maxDepth=4, bootstrap=False).fit(
        train_df
    )
    tree = train_random_forest(
        train_df, trees=1, depth=4, bins=32, seed=1, bootstrap=False
    )
    assert collect_scores(tree, train_df) == approx(
        collect_mllib_outputs(mllib_model, train_df)
    )


@pytest.mark.parametrize("depth", [5, 8])
def test_forest_scores_are_close_to_mllib(spark, fit_as_large, depth):
    train_df, test_df = (
        create_examples_df(spark, generate_noisy_examples(seed, 2000))
        for seed in (1, 2)
    )
    forest = fit_as_large(train_df, depth=depth)
    assert len({str(row["nodes"]) for row in forest.rows}) == training.FOREST_TREES
    assert max(len(row["nodes"]) for row in forest.rows) < 2 ** (depth + 1)
    expected = collect_scores(training.fit_forest(train_df, depth=depth), test_df)
    assert np.abs(np.subtract(collect_scores(forest, test_df), expected)).mean() < 0.03
    assert compute_accuracy(forest, test_df) > 0.88


def test_tree_can_split_on_rare_low_value(spark, fit_as_large):
    values = np.ones((1000, 10))
    values[:10, :2] = 0
    train_df = create_examples_df(spark, values)
    assert compute_accuracy(fit_as_large(train_df, trees=1, depth=1), train_df) == 1


def test_single_class_gives_constant_scores_and_non_binary_labels_are_rejected(
    spark, fit_as_large
):
    negatives_df = create_examples_df(spark, generate_noisy_examples(1)).filter(
        "label = 0"
    )
    assert set(
        collect_scores(fit_as_large(negatives_df, trees=3, depth=2), negatives_df)
    ) == {0.0}
    with pytest.raises(Exception, match="the label 0 or 1"):
        fit_as_large(negatives_df.withColumn("label", F.lit(2.0)))

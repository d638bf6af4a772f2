import numpy as np
import pytest
from pyspark.ml import classification as mllib
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pytest import approx

from tests.helpers import collect_column, create_df
from tonewire.columns import FEATURES
from tonewire.learning import classifiers, training
from tonewire.learning.features import feature_vector

SCHEMA = ", ".join(f"{name} double" for name in ("label", *FEATURES))


def generate_noisy_examples(seed, count=400):
    """Generate labelled examples with features near 0.5: one is constant, two are informative."""
    rng = np.random.default_rng(seed)
    features = rng.normal(0.5, 0.03, size=(count, len(FEATURES)))
    features[:, 8] = 0.5
    labels = features[:, 0] - features[:, 4] + rng.normal(0, 0.01, count) > 0
    return np.column_stack([labels, features])


def create_examples_df(spark, values):
    return create_df(spark, SCHEMA, *values.tolist()).withColumn(
        "features", feature_vector()
    )


@pytest.fixture(scope="module")
def examples(spark):
    return create_examples_df(spark, generate_noisy_examples(1))


@pytest.fixture(scope="module")
def held_out(spark):
    return create_examples_df(spark, generate_noisy_examples(2))


def collect_scores(model, df):
    return collect_column(df.select(model.score(model.value)))


def collect_mllib_outputs(model, df, output_col="probability"):
    return collect_column(
        model.transform(df).select(F.get(vector_to_array(F.col(output_col)), 1))
    )


def compute_accuracy(model, df):
    return np.mean(
        collect_column(df.select(model.prediction(model.value) == F.col("label")))
    )


def test_naive_bayes_scores_match_mllib(examples, held_out):
    expected = collect_mllib_outputs(mllib.NaiveBayes().fit(examples), held_out)
    assert collect_scores(training.fit_naive_bayes(examples), held_out) == approx(
        expected, rel=1e-10
    )


def test_support_vector_margins_match_mllib(examples, held_out):
    mllib_model = mllib.LinearSVC(regParam=1.0, tol=1e-3).fit(examples)
    margins = collect_column(
        held_out.select(training.fit_support_vector(examples).value)
    )
    assert margins == approx(
        collect_mllib_outputs(mllib_model, held_out, "rawPrediction"), abs=1e-9
    )


def test_perceptron_learns_from_low_variance_features(examples, held_out):
    network = training.fit_perceptron(examples, max_iterations=20)
    assert [weights.shape for _, weights in network.layers] == [
        (18, 9),
        (36, 18),
        (6, 36),
        (2, 6),
    ]
    assert compute_accuracy(network, held_out) > 0.85


def test_stalled_perceptron_restarts_with_remaining_iterations(
    examples, held_out, monkeypatch
):
    estimator_class = mllib.MultilayerPerceptronClassifier
    iteration_limits = []
    original_fit = estimator_class.fit

    def stall_first_fit(estimator, df):
        iteration_limits.append(estimator.getMaxIter())
        return original_fit(
            estimator,
            df,
            {estimator.maxIter: 1} if len(iteration_limits) == 1 else None,
        )

    monkeypatch.setattr(estimator_class, "fit", stall_first_fit)
    network = training.fit_perceptron(examples, max_iterations=30)
    assert (
        iteration_limits[:2] == [30, 29] and compute_accuracy(network, held_out) > 0.85
    )


def test_logistic_regression_converges_to_minimum_loss(examples):
    labels = generate_noisy_examples(1)[:, 0]
    features = generate_noisy_examples(1)[:, 1:]
    weights = np.zeros(len(FEATURES))
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        weights += np.linalg.solve(hessian, features.T @ (labels - probabilities))
    min_loss = np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).mean()
    summary = training.logistic_summary(
        examples, training.fit_logistic(examples)
    ).first()
    assert (summary.train_rows, summary.log_loss) == (400, approx(min_loss, rel=1e-3))


def test_training_supports_single_class_input(examples):
    single_class_df = examples.filter("label = 0")
    for model in training.fit_classifiers(
        single_class_df, classifiers.ALL_MODELS
    ).values():
        assert compute_accuracy(model, single_class_df) == 1, model.name


def test_training_rejects_empty_input(examples):
    with pytest.raises(ValueError, match="no training row"):
        training.fit_classifiers(examples.limit(0), classifiers.DEFAULT_MODELS)


def test_score_is_independent_of_row_position(spark, saved_models):
    duplicates_df = create_df(
        spark, SCHEMA, *[generate_noisy_examples(3, 1)[0].tolist()] * 37
    )
    for model in saved_models.classifiers.values():
        assert (
            len(
                {
                    *collect_scores(model, duplicates_df),
                    *collect_scores(model, duplicates_df.limit(1)),
                }
            )
            == 1
        )

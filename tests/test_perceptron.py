"""Tests for the multilayer perceptron implementation for large training sets."""

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pytest import approx

from tests.test_training import (
    compute_accuracy,
    create_examples_df,
    generate_noisy_examples,
)
from tonewire.learning import kernels, perceptron, training
from tonewire.learning.matrices import cached_matrices


def test_loss_and_gradient_match_full_batch_reference(spark, monkeypatch):
    monkeypatch.setattr(perceptron, "_EXAMPLES_AT_ONCE", 16)
    rng = np.random.default_rng(1)
    layer_sizes = [9, 4, 3, 2]
    features = rng.normal(size=(300, 9))
    labels = rng.integers(0, 2, 300)
    weights = rng.normal(size=10 * 4 + 5 * 3 + 4 * 2)

    def compute_loss(params):
        margins = kernels.network_margin(
            features.T, perceptron._unflatten_layers(params, layer_sizes)
        )
        return np.logaddexp(0, (1 - 2 * labels) * margins).mean()

    examples_df = create_examples_df(spark, np.column_stack([labels, features]))
    with cached_matrices(examples_df, perceptron.stacked) as matrices:
        loss, gradient = perceptron.mean_loss(matrices, layer_sizes, weights)
    deltas = 1e-5 * np.eye(len(weights))
    numerical_gradient = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-5
        for delta in deltas
    ]
    assert loss == approx(compute_loss(weights)) and gradient == approx(
        numerical_gradient, abs=1e-6
    )
    assert not matrices.is_cached


def test_optimiser_converges_on_rosenbrock_and_respects_max_iterations():
    def rosenbrock(point):
        x, y = point
        gradient = np.array([2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)])
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, gradient

    optimum, iterations = perceptron._minimize(rosenbrock, np.array([-1.2, 1.0]), 100)
    assert optimum == approx([1, 1]) and iterations < 100
    assert perceptron._minimize(rosenbrock, np.array([-1.2, 1.0]), 5)[1] == 5


def test_large_training_set_uses_matrix_implementation(spark, monkeypatch):
    monkeypatch.setattr(training, "MATRIX_ROWS", 1)
    monkeypatch.setattr(MultilayerPerceptronClassifier, "fit", None)
    network = training.fit_perceptron(
        create_examples_df(spark, generate_noisy_examples(1)), max_iterations=20
    )
    assert [weights.shape for _, weights in network.layers] == [
        (18, 9),
        (36, 18),
        (6, 36),
        (2, 6),
    ]
    assert (
        compute_accuracy(network, create_examples_df(spark, generate_noisy_examples(2)))
        > 0.85
    )

"""Train classifiers on *examples*: rows with the feature columns and a class index in ``label``.

MLlib runs the distributed optimisation, except for forests and perceptrons on large datasets:
``forest`` and ``perceptron`` implement the same algorithms at a fraction of the cost per row. The
built-in models are converted to the plain tables of ``tonewire.learning.classifiers``, so trained
and imported models share one representation.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.columns import CLASSES, FEATURES, LABEL, PREDICTION
from tonewire.execution import map_concurrently
from tonewire.functions import scores
from tonewire.learning import classifiers
from tonewire.learning.classifiers import Classifier, MLlibClassifier, Forest, Network
from tonewire.learning.features import feature_vector
from tonewire.learning.forest import train_random_forest
from tonewire.learning.matrices import cached_matrices
from tonewire.learning.mllib import convert_classifier
from tonewire.learning.perceptron import stacked, train_network

# Default hyperparameters.
FOREST_TREES = 200
FOREST_DEPTH = 5
FOREST_BINS = 32
HIDDEN_LAYERS = (18, 36, 6)
SVC_REGULARIZATION = 1.0
SVC_TOLERANCE = 1e-3
MAX_ITERATIONS = 100
SEED = 42

# Minimum number of rows that justifies the overhead of a task, by model type.
_FOREST_ROWS_PER_TASK = 4_000
_PERCEPTRON_ROWS_PER_TASK = 6_000
_LINEAR_ROWS_PER_TASK = 100_000

# Row count at which matrix-based training outweighs the cost of starting Python in every task.
MATRIX_ROWS = 100_000

# Row count at which perceptron training saturates all cores on its own.
_ALONE_ROWS = 1_000_000

# ``train_random_forest`` aggregates counts for all leaves at once. Larger forests fall back to
# MLlib, which processes the leaves in batches.
_MATRIX_FOREST_LEAVES = 2**17

# Maximum training attempts, in case the optimiser stops before the network has learned anything.
_PERCEPTRON_STARTS = 3

# Finite substitute for the infinite intercept produced by a single-class training set.
_CERTAIN_MARGIN = 50.0


# An MLlib estimator, or a function that trains a classifier on the examples.
ModelSpec = Estimator | Callable[[DataFrame], Classifier]


def _prepare_mllib_input(
    examples: DataFrame, classes: Sequence, min_rows_per_task: int
) -> DataFrame:
    row_count = examples.count()
    if row_count == 0:
        raise ValueError(
            f"there is no training row with one of the classes {list(classes)}"
        )
    # Class metadata saves MLlib a scan and stays correct even if a class has no rows.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(2, len(classes))}}
    features_metadata = {"ml_attr": {"num_attrs": len(FEATURES)}}
    # Each iteration is a Spark job, so coalesce small partitions to limit task startup overhead.
    return examples.coalesce(math.ceil(row_count / min_rows_per_task)).select(
        F.col(LABEL).alias(LABEL, metadata=label_metadata),
        feature_vector().alias("features", metadata=features_metadata),
    )


def _fit(
    estimator: Estimator, examples: DataFrame, min_rows_per_task: int
) -> Classifier:
    model = estimator.fit(_prepare_mllib_input(examples, CLASSES, min_rows_per_task))
    return convert_classifier(examples.sparkSession, model)


def fit_estimator(
    estimator: Estimator, examples: DataFrame, classes: Sequence = CLASSES
) -> MLlibClassifier:
    """Fit any MLlib classifier, or pipeline ending in one, that uses the default column names."""
    train_df = _prepare_mllib_input(examples, classes, _FOREST_ROWS_PER_TASK)
    return MLlibClassifier(Pipeline(stages=[estimator]).fit(train_df), classes)


def count_by_class(examples: DataFrame, classes: Sequence = CLASSES) -> dict:
    return dict(
        zip(
            classes,
            examples.agg(*map(scores.count_support, range(len(classes)))).first(),
        )
    )


def _forest_estimator(trees: int, depth: int) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=FOREST_BINS, impurity="gini", seed=SEED
    )


def fit_forest(
    examples: DataFrame, trees: int = FOREST_TREES, depth: int = FOREST_DEPTH
) -> Forest:
    if (
        0 < trees < trees * 2**depth <= _MATRIX_FOREST_LEAVES
        and examples.count() >= MATRIX_ROWS
    ):
        return train_random_forest(examples, trees, depth, FOREST_BINS, SEED)
    return _fit(_forest_estimator(trees, depth), examples, _FOREST_ROWS_PER_TASK)


def fit_logistic(
    examples: DataFrame,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = 1e-6,
    regularization: float = 0.0,
) -> Network:
    """Fit a logistic regression model.

    ``regularization`` is the L2 penalty on the weights of the standardised features.
    """
    estimator = LogisticRegression(
        regParam=regularization, maxIter=max_iterations, tol=tolerance
    )
    model = _fit(estimator, examples, _LINEAR_ROWS_PER_TASK)
    ((biases, weights),) = model.layers
    if np.isfinite(biases).all():
        return model
    bias = _CERTAIN_MARGIN if examples.first()[LABEL] == 1 else -_CERTAIN_MARGIN
    return Network.from_layers(model.name, [([bias], weights)])


def _has_unpredicted_class(predicted: DataFrame) -> bool:
    return predicted.agg(
        F.count_distinct(PREDICTION) < F.count_distinct(LABEL)
    ).first()[0]


def _train_perceptron_with_mllib(
    examples: DataFrame, sizes: list[int], iterations: int, seed: int
) -> tuple[Network, int]:
    estimator = MultilayerPerceptronClassifier(
        layers=sizes, maxIter=iterations, seed=seed
    )
    model = estimator.fit(
        _prepare_mllib_input(examples, CLASSES, _PERCEPTRON_ROWS_PER_TASK)
    )
    return (
        convert_classifier(examples.sparkSession, model),
        model.summary().totalIterations,
    )


def _train_perceptron_on_matrices(
    examples: DataFrame, sizes: list[int], iterations: int, seed: int
) -> tuple[Network, int]:
    with cached_matrices(examples, stacked) as matrices:
        layers, iterations_used = train_network(matrices, sizes, iterations, seed)
    return Network.from_layers(classifiers.PERCEPTRON, layers), iterations_used


def fit_perceptron(
    examples: DataFrame,
    hidden_layers: Sequence[int] = HIDDEN_LAYERS,
    max_iterations: int = MAX_ITERATIONS,
) -> Network:
    """Fit a multilayer perceptron with sigmoid hidden layers.

    Feature values cluster around the middle of their range, which slows early training. The network
    is therefore fitted on standardised features, and the scaling is folded into its first layer.
    If the model collapses to one class, training restarts with a new seed and the remaining
    iterations.
    """
    stat_exprs = [
        F.array([agg_fn(name) for name in FEATURES]) for agg_fn in (F.avg, F.stddev_pop)
    ]
    means, stddevs = np.nan_to_num(np.array(examples.agg(*stat_exprs).first(), float))
    stddevs[stddevs < 1e-12] = 1.0
    scaled_df = examples.withColumns(
        {
            name: (F.col(name) - mean) / stddev
            for name, mean, stddev in zip(FEATURES, means.tolist(), stddevs.tolist())
        }
    )
    train_fn = (
        _train_perceptron_on_matrices
        if examples.count() >= MATRIX_ROWS
        else _train_perceptron_with_mllib
    )
    layer_sizes = [len(FEATURES), *hidden_layers, len(CLASSES)]
    remaining_iterations = max_iterations
    for seed in range(SEED, SEED + _PERCEPTRON_STARTS):
        model, iterations_used = train_fn(
            scaled_df, layer_sizes, remaining_iterations, seed
        )
        remaining_iterations -= iterations_used
        predictions_df = scaled_df.withColumn(PREDICTION, model.prediction(model.value))
        if remaining_iterations <= 0 or not _has_unpredicted_class(predictions_df):
            break
    (biases, weights), *other_layers = model.layers
    weights = weights / stddevs
    return Network.from_layers(
        model.name, [(biases - weights @ means, weights), *other_layers]
    )


def fit_support_vector(
    examples: DataFrame, regularization: float = SVC_REGULARIZATION
) -> Network:
    estimator = LinearSVC(
        regParam=regularization, tol=SVC_TOLERANCE, maxIter=MAX_ITERATIONS
    )
    return _fit(estimator, examples, _LINEAR_ROWS_PER_TASK)


def fit_naive_bayes(examples: DataFrame, smoothing: float = 1.0) -> Network:
    """Fit multinomial naive Bayes in one aggregation. Empty classes still get an output unit."""
    value_exprs = [F.lit(1.0), *classifiers.naive_bayes_inputs()]
    class_conditions = [scores.is_labelled(label) for label in CLASSES]
    sum_exprs = [
        F.array([scores.sum_if(cond, expr) for expr in value_exprs])
        for cond in class_conditions
    ]
    smoothed = np.array(examples.agg(*sum_exprs).first()) + smoothing
    class_counts = smoothed[:, 0]
    totals = smoothed[:, 1:]
    layer = (
        np.log(class_counts / class_counts.sum()),
        np.log(totals / totals.sum(axis=1, keepdims=True)),
    )
    return Network.from_layers(classifiers.NAIVE_BAYES, [layer])


TRAINERS = {
    classifiers.FOREST: fit_forest,
    classifiers.LOGISTIC: fit_logistic,
    classifiers.PERCEPTRON: fit_perceptron,
    classifiers.SUPPORT_VECTOR: fit_support_vector,
    classifiers.NAIVE_BAYES: fit_naive_bayes,
}


def resolve_model_specs(
    models: Sequence[str] | Mapping[str, ModelSpec], classes: Sequence = CLASSES
) -> dict:
    """Return specs by model name: the supplied mapping, or the defaults for the names and classes."""
    if isinstance(models, Mapping):
        return dict(models)
    default_specs = (
        TRAINERS if tuple(classes) == CLASSES else _multiclass_estimators(len(classes))
    )
    if unknown := set(models) - set(default_specs):
        raise ValueError(
            f"unknown models {sorted(unknown)}; choose from {list(default_specs)}"
        )
    return {name: default_specs[name] for name in models}


def _multiclass_estimators(num_classes: int) -> dict[str, Estimator]:
    layers = [len(FEATURES), *HIDDEN_LAYERS, max(2, num_classes)]
    perceptron = MultilayerPerceptronClassifier(
        layers=layers, maxIter=MAX_ITERATIONS, seed=SEED
    )
    scaler = StandardScaler(withMean=True, inputCol="features", outputCol="scaled")
    return {
        classifiers.FOREST: _forest_estimator(FOREST_TREES, FOREST_DEPTH),
        classifiers.LOGISTIC: LogisticRegression(
            family="multinomial", maxIter=MAX_ITERATIONS
        ),
        classifiers.PERCEPTRON: Pipeline(
            stages=[scaler, perceptron.setFeaturesCol("scaled")]
        ),
    }


def fit_classifiers(
    examples: DataFrame,
    models: Sequence[str] | Mapping[str, ModelSpec],
    classes: Sequence = CLASSES,
) -> dict[str, Classifier]:
    """Fit the classifiers concurrently. Each one reads ``examples``, so persist it first."""

    def fit(spec: ModelSpec) -> Classifier:
        is_estimator = isinstance(spec, Estimator)
        return (
            fit_estimator(spec, examples, classes) if is_estimator else spec(examples)
        )

    specs = resolve_model_specs(models, classes)
    fitted = dict.fromkeys(specs)
    concurrent_specs = dict(specs)
    # With concurrent jobs, matrices are cached on whichever executor has a free core. An executor
    # holding more matrices than cores would be a straggler in every perceptron iteration.
    if (
        classifiers.PERCEPTRON in specs
        and len(specs) > 1
        and examples.count() >= _ALONE_ROWS
    ):
        fitted[classifiers.PERCEPTRON] = fit(
            concurrent_specs.pop(classifiers.PERCEPTRON)
        )
    return fitted | dict(
        zip(
            concurrent_specs,
            map_concurrently(examples.sparkSession, fit, concurrent_specs.values()),
        )
    )


def logistic_summary(examples: DataFrame, model: Network) -> DataFrame:
    """Return one row with a logistic model's ``train_rows``, mean ``log_loss`` and weights."""
    neg_margin = F.col("against")
    loss = F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
    (unit,) = model.rows
    return examples.select(((1 - 2 * F.col(LABEL)) * model.value).alias("against")).agg(
        F.count("*").alias("train_rows"),
        F.avg(loss).alias("log_loss"),
        F.lit(unit["bias"]).alias("intercept"),
        *[
            F.lit(weight).alias(f"w{index}")
            for index, weight in enumerate(unit["weights"])
        ],
    )

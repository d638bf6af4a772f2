"""A binary random forest classifier for large training sets.

Training follows MLlib: a Poisson bootstrap sample per tree, sqrt(number of features) candidate
features per node, and splits at the bin boundary that reduces Gini impurity most. Each Spark job
adds one level to every tree: tasks build histograms by node, bin and class, one matrix at a time,
and each tree's histograms are reduced in the task that splits its nodes.
"""

import math
import sys
from collections.abc import Iterator
from copy import deepcopy
from functools import partial
from operator import add

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tonewire.columns import FEATURES
from tonewire.learning.classifiers import FOREST, Forest
from tonewire.learning.kernels import predict_leaf
from tonewire.learning.matrices import RowPosition, cached_matrices

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF = (None, None, None, None)
_NODE_FIELDS = ("feature", "threshold", "left_at", "right_at", "share_one")

# Poisson(1) CDF scaled to 16 bits: a draw at or above entry k samples a row more than k times.
_POISSON_CDF_THRESHOLDS = [
    round(2**16 * sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)))
    for k in range(8)
]


class _Tree:
    """A decision tree being trained on *codes*, where ``code = 2 * bin + label``.

    ``open`` maps each leaf that can still be split to its candidate features.
    """

    def __init__(
        self, seed: tuple[int, int], bins: int, max_features: int, bootstrap: bool
    ):
        self.seed = seed
        self.bins = bins
        self.offered = max_features
        self.bootstrap = bootstrap
        self.nodes = [_LEAF]
        self.sizes = [(0.0, 0.0)]
        self.open = {}
        self._offer(0)

    def _offer(self, node_id: int) -> None:
        features = (
            np.random.default_rng([*self.seed, 0, node_id])
            .permutation(len(FEATURES))
            .tolist()
        )
        self.open[node_id] = features[: self.offered]

    def count(self, codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the sample weights by open leaf, candidate feature and code."""
        counts = np.empty((len(self.open), self.offered, 2 * self.bins))
        # Out-of-bag rows get leaf ID -1.
        leaf_ids = predict_leaf(codes, self.nodes) | -(weights == 0).view(np.int8)
        order = leaf_ids.argsort(kind="stable")
        leaves = np.array(list(self.open), leaf_ids.dtype)
        sorted_weights = weights.take(order).astype(float)
        bounds = leaf_ids.searchsorted([leaves - 1, leaves], "right", order).T.tolist()
        for (start, stop), features, hist in zip(bounds, self.open.values(), counts):
            rows = order[start:stop]
            row_weights = sorted_weights[start:stop]
            for candidate, feature in enumerate(features):
                hist[candidate] = np.bincount(
                    codes[feature].take(rows), row_weights, 2 * self.bins
                )
        return counts

    def split(self, counts: np.ndarray) -> "_Tree":
        """Split each open leaf at its best threshold, if that reduces impurity."""
        left = counts.reshape(len(counts), -1, self.bins, 2).cumsum(axis=2)
        left = left.reshape(len(counts), -1, 2)
        right = left[:, -1:] - left
        # For two classes, the decrease in Gini impurity is proportional to this gain.
        cross_diff = left[..., 0] * right[..., 1] - left[..., 1] * right[..., 0]
        gains = cross_diff**2 / np.maximum(left.sum(axis=2) * right.sum(axis=2), 1)
        leaves, self.open = self.open, {}
        for (node_id, features), gain, *sides in zip(
            leaves.items(), gains, left, right
        ):
            self.sizes[node_id], best = tuple(sides[0][-1].tolist()), int(gain.argmax())
            if gain[best] > 0:
                (candidate, split_bin), left_id = divmod(best, self.bins), len(
                    self.nodes
                )
                self.nodes[node_id] = (
                    features[candidate],
                    2 * split_bin + 1,
                    left_id,
                    left_id + 1,
                )
                for side in sides:
                    if side[best].all():
                        self._offer(len(self.nodes))
                    self.nodes.append(_LEAF)
                    self.sizes.append(tuple(side[best].tolist()))
        return self

    def listed(
        self, cuts: list[np.ndarray], node_id: int = 0, offset: int = 0
    ) -> list[dict]:
        """Flatten a subtree, numbering from ``offset`` and merging same-class sibling leaves."""
        (feature, code, left_id, right_id), (zeros, ones) = (
            self.nodes[node_id],
            self.sizes[node_id],
        )
        if feature is not None:
            left = self.listed(cuts, left_id, offset + 1)
            descendants = left + self.listed(cuts, right_id, offset + 1 + len(left))
            if (
                len(descendants) > 2
                or len({leaf["share_one"] > 0.5 for leaf in descendants}) > 1
            ):
                split = (
                    feature,
                    float(cuts[feature][code // 2]),
                    offset + 1,
                    offset + 1 + len(left),
                )
                return [dict(zip(_NODE_FIELDS, (*split, None))), *descendants]
        return [
            dict(
                zip(
                    _NODE_FIELDS,
                    (*_LEAF, ones / (zeros + ones) if zeros + ones else 0.5),
                )
            )
        ]


def _compute_bin_edges(quantiles: list[float]) -> np.ndarray:
    """Return distinct bin edges, adding one just below each repeated quantile to isolate it."""
    is_repeated = np.diff(quantiles, prepend=-np.inf) == 0
    return np.unique(np.where(is_repeated, np.nextafter(quantiles, -np.inf), quantiles))


def _encode_bins(
    cuts: list[np.ndarray], features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return (2 * np.array(list(map(np.searchsorted, cuts, features))) + labels).astype(
        np.uint8
    )


def _sample_poisson(
    seed: tuple[int, int], position: RowPosition, size: int
) -> np.ndarray:
    """Sample Poisson(1) bootstrap weights.

    Each batch uses one random stream, however it is sliced. Each 64-bit draw covers four rows.
    """
    *batch_key, start = position
    rng = np.random.PCG64([*seed, 1, *batch_key]).advance(start // 4)
    draws = rng.random_raw(size // 4 + 2).view(np.uint16)[start % 4 :][:size]
    weights = np.zeros(size, np.uint8)
    for threshold in _POISSON_CDF_THRESHOLDS:
        weights += (draws >= threshold).view(np.uint8)
    return weights


def _compute_histograms(
    trees: dict[int, _Tree], matrices: Iterator[tuple[RowPosition, np.ndarray]]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's histograms for one partition.

    Sample weights are seeded by row position, so every level sees the same bootstrap sample.
    """
    histograms = {}
    for position, codes in matrices:
        ones = np.ones(codes.shape[1], np.uint8)
        for tree_id, tree in trees.items():
            weights = (
                _sample_poisson(tree.seed, position, len(ones))
                if tree.bootstrap
                else ones
            )
            histograms[tree_id] = histograms.get(tree_id, 0) + tree.count(
                codes, weights
            )
    yield from histograms.items()


def _split_nodes(
    trees: dict[int, _Tree], counted: tuple[int, np.ndarray]
) -> tuple[int, _Tree]:
    """Split a copy of the tree, since a worker may reuse the same ``trees`` on a task retry."""
    tree_id, counts = counted
    return tree_id, deepcopy(trees[tree_id]).split(counts)


def train_random_forest(
    examples: DataFrame,
    trees: int,
    depth: int,
    bins: int,
    seed: int,
    bootstrap: bool = True,
) -> Forest:
    """Train a random forest with at most 128 ``bins``.

    Without ``bootstrap``, each tree uses every row once. In a single-tree forest, each node
    considers all features.
    """
    sc = examples.sparkSession.sparkContext
    probabilities = [i / bins for i in range(1, bins)]
    cuts = list(
        map(
            _compute_bin_edges,
            examples.approxQuantile(list(FEATURES), probabilities, 1e-3),
        )
    )
    max_features = len(FEATURES) if trees == 1 else math.ceil(math.sqrt(len(FEATURES)))
    forest = {i: _Tree((seed, i), bins, max_features, bootstrap) for i in range(trees)}
    with cached_matrices(examples, partial(_encode_bins, cuts)) as matrices:
        for _ in range(depth):
            active_trees = {
                tree_id: tree for tree_id, tree in forest.items() if tree.open
            }
            counts = matrices.mapPartitions(partial(_compute_histograms, active_trees))
            totals = counts.reduceByKey(add, min(trees, sc.defaultParallelism))
            forest |= totals.map(partial(_split_nodes, active_trees)).collectAsMap()
    rows = [
        {"tree_id": tree_id, "nodes": tree.listed(cuts)}
        for tree_id, tree in forest.items()
    ]
    return Forest(FOREST, rows)

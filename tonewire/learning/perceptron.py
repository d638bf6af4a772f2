"""A binary multilayer perceptron classifier for large training sets.

As in MLlib, L-BFGS (Liu and Nocedal 1989) minimises the mean cross-entropy of a network with
sigmoid hidden layers and softmax outputs. Each objective evaluation is one Spark job over all rows,
in which tasks accumulate the loss and gradient one matrix at a time. Only the weights and the
aggregated sums are sent between the driver and the executors.
"""

import math
import sys
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from operator import add

import numpy as np
from pyspark import RDD, cloudpickle

from tonewire.learning.kernels import Layer
from tonewire.learning.matrices import RowPosition

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Batch size small enough for activations to fit in the CPU cache and sum accurately in float32.
_EXAMPLES_AT_ONCE = 2048
_CACHE_LINE_BYTES = 64

# BLAS computes a matrix product of this size in place, but copies the operands of much larger ones.
_PRODUCTS_AT_ONCE = 800_000

_REMEMBERED_STEPS = 10
_LINE_SEARCH_TRIES = 20

# Training has converged once the loss stays within the tolerance for _PATIENCE iterations.
_TOLERANCE = 1e-6
_PATIENCE = 20


def stacked(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Stack the features above the labels to build an input matrix for ``train_network``."""
    return np.vstack([features, labels]).astype(np.float32)


def _unflatten_layers(weights: np.ndarray, sizes: Sequence[int]) -> list[Layer]:
    """Split a flat parameter array into views of each layer's biases and weights."""
    layers = []
    for fan_in, fan_out in pairwise(sizes):
        biases, matrix, weights = np.split(weights, [fan_out, (fan_in + 1) * fan_out])
        layers.append((biases, matrix.reshape(fan_out, fan_in)))
    return layers


def _aligned_ones(height: int, width: int) -> np.ndarray:
    """Allocate a cache-aligned matrix of ones, so that no SIMD access spans two cache lines."""
    buffer = np.ones(height * width + _CACHE_LINE_BYTES, np.float32)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize
    return buffer[offset : offset + height * width].reshape(height, width)


def _multiply(matrix: np.ndarray, columns: np.ndarray, out: np.ndarray) -> np.ndarray:
    step = max(1, _PRODUCTS_AT_ONCE // matrix.size // 256) * 256
    for start in range(0, columns.shape[1], step):
        np.matmul(
            matrix, columns[:, start : start + step], out=out[:, start : start + step]
        )
    return out


class _Backpropagation:
    """Backpropagation for a network with tanh hidden units, using preallocated activation buffers.

    The buffers are reused for every batch so that they stay in the CPU cache.
    A row of ones below each layer's inputs lets the matrix product add the biases.
    """

    def __init__(self, layers: list[Layer]):
        self._forward = [np.column_stack([matrix, biases]) for biases, matrix in layers]
        self._backward = [matrix.T.copy() for _, matrix in layers]
        heights = [len(matrix) for matrix in self._backward]
        self._inputs = [
            _aligned_ones(height + 1, _EXAMPLES_AT_ONCE) for height in heights
        ]
        self._spare = _aligned_ones(max(heights), _EXAMPLES_AT_ONCE)

    def add_gradient(self, batch: np.ndarray, gradient: list[Layer]) -> float:
        """Add the batch's gradient to ``gradient`` in place and return the batch's total loss."""
        batch_size = batch.shape[1]
        signs = 1 - 2 * batch[-1]
        activations = [buffer[:, :batch_size] for buffer in self._inputs]
        activations[0][:-1], ones = batch[:-1], activations[0][-1]
        for matrix, (inputs, outputs) in zip(self._forward, pairwise(activations)):
            np.tanh(_multiply(matrix, inputs, outputs[:-1]), out=outputs[:-1])
        logits_0, logits_1 = self._forward[-1] @ activations[-1]
        neg_margin = signs * (logits_1 - logits_0)
        output_delta = signs * (0.5 + 0.5 * np.tanh(0.5 * neg_margin))
        deltas = np.array([-output_delta, output_delta])
        for matrix, (bias_grad, weight_grad) in zip(
            self._backward[::-1], gradient[::-1]
        ):
            inputs = activations.pop()[:-1]
            bias_grad += deltas @ ones
            weight_grad += deltas @ inputs.T
            if activations:
                input_grad = _multiply(
                    matrix, deltas, self._spare[: len(matrix), :batch_size]
                )
                deltas = np.subtract(1, np.square(inputs, out=inputs), out=inputs)
                deltas *= input_grad
        return (np.maximum(neg_margin, 0) + np.log1p(np.exp(-np.abs(neg_margin)))).sum(
            dtype=float
        )


def _sum_losses_and_gradients(
    weights: np.ndarray,
    sizes: Sequence[int],
    matrices: Iterator[tuple[RowPosition, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Yield a partition's example count, total loss and summed gradient as one flat array.

    Uses sigmoid(x) = (1 + tanh(x / 2)) / 2, with the scaling applied to the weights, not per row.
    """
    layers, gradient, count, loss = (
        _unflatten_layers(weights.copy(), sizes),
        np.zeros_like(weights),
        0,
        0.0,
    )
    for (biases, matrix), (next_biases, next_matrix) in pairwise(layers):
        for param in (biases, matrix, next_matrix):
            param /= 2
        next_biases += next_matrix.sum(axis=1)
    layers = [
        (biases.astype(np.float32), matrix.astype(np.float32))
        for biases, matrix in layers
    ]
    network = _Backpropagation(layers)
    grads = _unflatten_layers(gradient, sizes)
    for _, examples in matrices:
        count += examples.shape[1]
        for start in range(0, examples.shape[1], _EXAMPLES_AT_ONCE):
            loss += network.add_gradient(
                examples[:, start : start + _EXAMPLES_AT_ONCE], grads
            )
    for (next_biases, next_matrix), (biases, matrix) in pairwise(grads[::-1]):
        next_matrix += next_biases[:, None]
        for grad in (biases, matrix, next_matrix):
            grad /= 2
    yield np.append([count, loss], gradient)


def mean_loss(
    matrices: RDD, sizes: Sequence[int], weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean cross-entropy over all examples and its gradient."""
    sums = matrices.mapPartitions(
        partial(_sum_losses_and_gradients, weights, sizes)
    ).reduce(add)
    return sums[1] / sums[0], sums[2:] / sums[0]


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (alphas.pop() - grad_diff @ direction / (step @ grad_diff))
    return direction


def _minimize(
    objective: Objective, weights: np.ndarray, max_iter: int
) -> tuple[np.ndarray, int]:
    """Run L-BFGS with a Wolfe line search and return the final weights and iteration count."""
    loss, gradient = objective(weights)
    history = deque(maxlen=_REMEMBERED_STEPS)
    losses = [loss]
    for n_iter in range(max_iter):
        converged = (
            n_iter >= _PATIENCE and losses[-_PATIENCE] - loss <= _TOLERANCE * losses[0]
        )
        if converged or np.linalg.norm(gradient) <= max(_TOLERANCE * loss, 1e-8):
            return weights, n_iter
        direction = _compute_search_direction(gradient, history)
        lower = 0.0
        step_size = 1.0
        upper = math.inf
        for _ in range(_LINE_SEARCH_TRIES):
            step = step_size * direction
            new_loss, new_gradient = objective(weights + step)
            if not new_loss <= loss + 1e-4 * (gradient @ step):
                upper = step_size
            elif new_gradient @ step < 0.9 * (gradient @ step):
                lower = step_size
            else:
                break
            step_size = min(2 * step_size, (lower + upper) / 2)
        else:
            if not history:
                return weights, n_iter + 1
            history.clear()
            losses.append(loss)
            continue
        history.append((step, new_gradient - gradient))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        losses.append(loss)
    return weights, max_iter


def train_network(
    matrices: RDD, sizes: Sequence[int], max_iter: int, seed: int
) -> tuple[list[Layer], int]:
    """Train a network with the given layer sizes and return its layers and the iteration count."""
    rng = np.random.default_rng(seed)
    initial = [
        rng.uniform(-2.4, 2.4, (fan_in + 1) * fan_out) / math.sqrt(fan_in)
        for fan_in, fan_out in pairwise(sizes)
    ]
    weights, n_iter = _minimize(
        partial(mean_loss, matrices, sizes), np.hstack(initial), max_iter
    )
    return _unflatten_layers(weights, sizes), n_iter

"""Vectorized kernels that run inside Spark tasks, on one Arrow batch at a time.

Matrices have one row per dimension and one column per term or message.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tonewire.columns import BIGRAM_DIMENSIONS, WORD_DIMENSIONS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Layer = tuple[np.ndarray, np.ndarray]


def split_tokens(joined: pa.Array) -> pa.ListArray:
    """Split space-delimited tokens into lists. A message with no tokens becomes null."""
    return pc.split_pattern(pc.if_else(pc.equal(joined, ""), None, joined), " ")


def extract_terms(
    tokens: pa.ListArray, stop_words: pa.Array
) -> Iterator[tuple[pa.DictionaryArray, np.ndarray]]:
    """Yield the terms and their messages' row indices, first for words and then for bigrams.

    Bigrams are deduplicated by token ID, so strings are built only for distinct pairs.
    """
    encoded = tokens.flatten().dictionary_encode()
    row_ids = pc.list_parent_indices(tokens).to_numpy()
    ids = encoded.indices.to_numpy()
    uniques = encoded.dictionary
    is_word = ~pc.is_in(uniques, value_set=stop_words).to_numpy(zero_copy_only=False)
    idx = np.flatnonzero(is_word.take(ids))
    yield encoded.take(idx), row_ids.take(idx)
    idx = np.flatnonzero(row_ids[:-1] == row_ids[1:])
    codes, pairs = pd.factorize(
        ids.take(idx).astype(np.int64) * len(uniques) + ids[1:].take(idx)
    )
    pair_tokens = map(uniques.take, np.divmod(pairs, len(uniques)))
    bigrams = pc.binary_join_element_wise(*pair_tokens, pa.scalar(" ", uniques.type))
    yield pa.DictionaryArray.from_arrays(codes, bigrams), row_ids.take(idx)


class Vocabulary(NamedTuple):
    """Stop words, plus the known terms and their vectors: words first, then bigrams.

    A pandas index builds its hash table on first use, so the cost is per worker, not per batch.
    Arrow arrays are cheaper to search when the terms are used for only a few large batches.
    """

    stop_words: pa.Array
    terms: list[pd.Index | pa.Array]
    vectors: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, stop_words: Sequence[str]) -> "Vocabulary":
        is_bigram = pc.match_substring(table["term"], " ")
        blocks = [table.filter(pc.invert(is_bigram)), table.filter(is_bigram)]
        terms = [pd.Index(block["term"].to_numpy(), object) for block in blocks]
        vectors = [
            pc.list_flatten(block["vector"])
            .to_numpy()
            .reshape(len(block), dimensions)
            .T.copy()
            for block, dimensions in zip(blocks, (WORD_DIMENSIONS, BIGRAM_DIMENSIONS))
        ]
        return cls(pa.array(stop_words, pa.string()), terms, vectors)

    def embed(self, tokens: pa.ListArray) -> list[np.ndarray]:
        """Return the messages' mean word and then bigram vectors, as one array per dimension."""
        means = []
        for (_, row_ids, term_ids), vectors in zip(self._look_up(tokens), self.vectors):
            divisor = np.maximum(np.bincount(row_ids, minlength=len(tokens)), 1)
            row_ids = row_ids[term_ids >= 0]
            term_ids = term_ids[term_ids >= 0]
            for component in vectors:
                means.append(
                    np.bincount(row_ids, component.take(term_ids), len(tokens))
                    / divisor
                )
        return means

    def find_unknown(self, tokens: pa.ListArray) -> list[np.ndarray | pa.ListArray]:
        """Return each message's term count and out-of-vocabulary terms, for words then bigrams."""
        columns = []
        for terms, row_ids, term_ids in self._look_up(tokens):
            offsets = np.searchsorted(row_ids[term_ids < 0], np.arange(len(tokens) + 1))
            columns.append(np.bincount(row_ids, minlength=len(tokens)))
            unknown = terms.filter(term_ids < 0).dictionary_decode()
            columns.append(pa.ListArray.from_arrays(offsets, unknown))
        return columns

    def _look_up(
        self, tokens: pa.ListArray
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield terms, row indices and vocabulary IDs (-1 if unknown), for words then bigrams."""
        for (terms, row_ids), known in zip(
            extract_terms(tokens, self.stop_words), self.terms
        ):
            if isinstance(known, pd.Index):
                term_ids = known.get_indexer(
                    terms.dictionary.to_numpy(zero_copy_only=False)
                )
            else:
                term_ids = pc.index_in(terms.dictionary, known).fill_null(-1).to_numpy()
            yield terms, row_ids, term_ids.astype(np.intp).take(
                terms.indices.to_numpy()
            )


def predict_leaf(features: np.ndarray, nodes: Sequence[tuple]) -> np.ndarray:
    # Use the narrowest integer type so that each SIMD instruction handles more rows.
    index_type = np.min_scalar_type(-len(nodes)).type

    def traverse(node_id: int) -> np.ndarray:
        feature, threshold, left_id, right_id = nodes[node_id]
        if feature is None:
            return index_type(node_id)
        left = traverse(left_id)
        right = traverse(right_id)
        return right + (features[feature] <= threshold).view(np.int8) * (left - right)

    return traverse(0)


def forest_score(features: np.ndarray, trees: Sequence[tuple]) -> np.ndarray:
    """Return the class 1 probability, averaged over all trees.

    In shallow trees, testing all rows at every split is faster than following each row's path.
    """
    total = np.zeros(features.shape[1])
    for nodes, probabilities in trees:
        total += probabilities.take(predict_leaf(features, nodes))
    return total / len(trees)


def _compute_layer_outputs(inputs: np.ndarray, layer: Layer) -> np.ndarray:
    # Avoid matmul: its summation order can depend on a message's position in the batch.
    outputs = np.empty((len(layer[0]), inputs.shape[1]))
    for output, bias, weights in zip(outputs, *layer):
        output.fill(bias)
        for weight, row in zip(weights, inputs):
            output += weight * row
    return outputs


def network_margin(features: np.ndarray, layers: Sequence[Layer]) -> np.ndarray:
    """Return the margin (output 1 minus output 0) of a network with sigmoid hidden layers."""
    outputs = _compute_layer_outputs(features, layers[0])
    with np.errstate(over="ignore"):
        for layer in layers[1:]:
            outputs = _compute_layer_outputs(1 / (1 + np.exp(-outputs)), layer)
    return outputs[1] - outputs[0]

"""Test that training optimizations for large inputs take effect without changing results.

All test messages are synthetic.
"""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.helpers import (
    STOP_WORDS,
    row_counts,
    bigrams_of,
    messages,
    create_df,
    words_of,
)
from tests.odd_rows import TEXTS
from tests.test_training import create_examples_df, generate_noisy_examples
from tonewire.columns import FEATURES
from tonewire.learning import matrices, perceptron, training
from tonewire.learning.embedding import BROADCAST_LIMIT_SETTING, Embedding
from tonewire.learning.forest import train_random_forest
from tonewire.learning.skipgram import SkipGram
from tonewire.learning.store import ModelStore
from tonewire.operators import terms
from tonewire.plans import inputs
from tonewire.sources.tables import Tables


def test_fitting_and_scoring_each_tokenize_once(
    spark, tmp_path, set_option, monkeypatch
):
    set_option(BROADCAST_LIMIT_SETTING, "-1")
    monkeypatch.setattr(
        F, "regexp_extract_all", tokenizer_spy := Mock(wraps=F.regexp_extract_all)
    )
    labelled_df = create_df(
        spark, "sentences string, label double", ("So good", 1.0), ("not good", 0.0)
    )
    models, _ = ModelStore(spark, str(tmp_path)).fit_or_load(
        labelled_df, STOP_WORDS, ["NB"]
    )
    assert tokenizer_spy.call_count == 1
    scores = row_counts(models.score(labelled_df))
    assert tokenizer_spy.call_count == 2
    assert scores == row_counts(
        models.score(labelled_df, "sentences").drop("sentences")
    )


def test_tokenized_and_raw_messages_produce_same_terms(spark):
    def collect_terms(df):
        sequence_dfs = (
            terms.word_sequences(df, STOP_WORDS),
            terms.bigram_sequences(df),
        )
        return [
            sequence_df.collect() for sequence_df in sequence_dfs
        ], terms.count_term_totals(df, STOP_WORDS)

    messages_df = messages(spark, *TEXTS, "", None)
    assert collect_terms(terms.tokenize_messages(messages_df)) == collect_terms(
        messages_df
    )


@pytest.mark.parametrize("precision", ["float", "double"])
def test_tokenized_and_raw_messages_produce_same_features(spark, set_option, precision):
    term_dimensions = {term: 3 for text in TEXTS[::2] for term in words_of(text)}
    term_dimensions |= {term: 6 for text in TEXTS[::2] for term in bigrams_of(text)}
    rng = np.random.default_rng(1)
    messages_df = messages(spark, *TEXTS, "", None)
    vector_rows = [
        (term, rng.normal(size=size).tolist()) for term, size in term_dimensions.items()
    ]
    vectors_df = create_df(
        spark, f"term string, vector array<{precision}>", *vector_rows
    )
    expected = row_counts(
        Embedding(vectors_df, STOP_WORDS).transform(messages_df).drop("sentences")
    )
    tokenized_df = terms.tokenize_messages(messages_df, "message_id")
    assert (
        row_counts(Embedding(vectors_df, STOP_WORDS).transform(tokenized_df))
        == expected
    )
    set_option(BROADCAST_LIMIT_SETTING, "-1")
    assert (
        row_counts(Embedding(vectors_df, STOP_WORDS).transform(tokenized_df))
        == expected
    )


def test_skewed_partitions_are_rebalanced_into_bounded_matrices(spark):
    cores = spark.sparkContext.defaultParallelism
    skewed_df = spark.range(0, 70_000 * cores, 1, 1).union(
        spark.range(0, cores, 1, cores)
    )
    examples_df = skewed_df.withColumns(
        dict.fromkeys([*FEATURES, "label"], F.col("id") % 2)
    )
    with matrices.cached_matrices(examples_df, perceptron.stacked) as matrices_rdd:
        sizes_by_partition = (
            matrices_rdd.map(lambda entry: entry[1].shape[-1]).glom().collect()
        )
    assert list(map(sum, sizes_by_partition)) == approx([70_001] * cores, rel=0.05)
    assert (
        sum(map(sum, sizes_by_partition)) == 70_001 * cores
        and max(map(max, sizes_by_partition)) <= 2**16
    )


def test_forest_is_independent_of_matrix_block_size(spark, monkeypatch):
    examples_df = create_examples_df(spark, generate_noisy_examples(1, 1000))
    baseline = train_random_forest(examples_df, trees=3, depth=3, bins=32, seed=1)
    monkeypatch.setattr(matrices, "_EXAMPLES_PER_UNIT", 7)
    monkeypatch.setattr(matrices, "_EXAMPLES_PER_MATRIX", 21)
    assert (
        train_random_forest(examples_df, trees=3, depth=3, bins=32, seed=1).rows
        == baseline.rows
    )


def test_single_large_row_group_is_repartitioned_across_cores(
    spark, tmp_path, set_option
):
    tables = Tables(spark, str(tmp_path))
    texts = [f"message {index}" for index in range(5000)]
    data = {"item_id": range(5000), "sentiment": ["1"] * 5000, "sentiment_text": texts}
    pq.write_table(pa.table(data), tables.path("train_messages"))
    set_option("spark.sql.files.openCostInBytes", "1")
    partitioned_df = inputs.read_partitioned_train_messages(tables)
    non_empty_partitions = (
        partitioned_df.select(F.spark_partition_id()).distinct().count()
    )
    assert non_empty_partitions == spark.sparkContext.defaultParallelism
    assert row_counts(partitioned_df) == row_counts(inputs.train_messages(tables))


def test_perceptron_is_fitted_before_other_models_on_large_input(spark, monkeypatch):
    monkeypatch.setattr(training, "_ALONE_ROWS", 1)
    completed_fits = []
    trainers = {
        "NB": lambda df: len(completed_fits),
        "ANN": lambda df: completed_fits.append(df.count()),
    }
    fitted = training.fit_classifiers(
        create_examples_df(spark, generate_noisy_examples(1)), trainers
    )
    assert list(fitted) == ["NB", "ANN"] and fitted["NB"] == 1


@pytest.mark.parametrize("dimensions", [1, 3, 4, 6])
def test_skipgram_updates_match_pairwise_reference(dimensions):
    rng = np.random.default_rng(1)
    model = SkipGram(dimensions, pairs_per_step=8)
    initial_vectors = rng.normal(size=(dimensions, 5))
    pairs = rng.integers(0, 5, (2, 25))
    weights = np.array([initial_vectors.T, np.zeros_like(initial_vectors.T)])
    grad_sq_sums = np.ones((2, 5))
    for batch in np.split(pairs, [8, 16, 24], axis=1):
        gradients = np.zeros((*batch.shape, dimensions))
        for centre_idx, shift in np.ndindex(batch.shape[1], model.negatives + 1):
            context_idx = (centre_idx - shift) % batch.shape[1]
            centre = weights[0, batch[0, centre_idx]]
            context = weights[1, batch[1, context_idx]]
            error = (shift == 0) - 1 / (1 + model.negatives * np.exp(-centre @ context))
            gradients[0, centre_idx] += error * context
            gradients[1, context_idx] += error * centre
        indices = (np.array([[0], [1]]), batch)
        np.add.at(grad_sq_sums, indices, (gradients**2).sum(axis=2))
        np.add.at(
            weights,
            indices,
            model.step_size * gradients / np.sqrt(grad_sq_sums[indices])[..., None],
        )
    assert model._optimize(initial_vectors, pairs).T == approx(weights[0], abs=1e-5)

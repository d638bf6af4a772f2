import random
import subprocess
import sys
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark import cloudpickle

from tests.helpers import get_executed_plan, create_df
from tonewire.learning import delivery, kernels
from tonewire.learning.skipgram import SkipGram, learn_vectors


def fit_term_vectors(spark, sequences, **params):
    sequences_df = create_df(spark, "terms array<string>", *zip(sequences))
    vectors_df = learn_vectors(sequences_df, SkipGram(**{"dimensions": 3} | params))
    return {row.term: row for row in vectors_df.collect()}


def generate_topic_sequences(count):
    """Generate sequences, each sampled from one of three disjoint topic vocabularies."""
    rng = random.Random(3)
    topics = [rng.choice("abc") for _ in range(count)]
    return [
        [f"{topic}{rng.randrange(12)}" for _ in range(8)] for topic in sorted(topics)
    ]


def test_every_term_has_finite_vector_and_exact_count(spark):
    sequences = [["alone"], [], None, ["é", "😀", "é"], ["x", "y"] * 5000]
    vectors = fit_term_vectors(spark, sequences, dimensions=6)
    occurrences = Counter(term for terms in sequences for term in terms or [])
    assert {term: row.occurrences for term, row in vectors.items()} == occurrences
    for row in vectors.values():
        assert (
            len(row.vector) == 6 and np.isfinite(row.vector).all() and any(row.vector)
        )


@pytest.mark.parametrize("sequences", [[], [[], []], [["alone"]]])
def test_handles_input_without_training_pairs(spark, sequences):
    assert set(fit_term_vectors(spark, sequences)) == {
        term for terms in sequences for term in terms
    }


def test_vectors_are_independent_of_row_order_and_shuffle_partitions(spark, set_option):
    sequences = generate_topic_sequences(900)
    results = []
    for num_partitions, input_sequences in (("3", sequences), ("11", sequences[::-1])):
        set_option("spark.sql.shuffle.partitions", num_partitions)
        vectors = fit_term_vectors(spark, input_sequences, terms_per_block=600)
        results.append([vectors[term].vector for term in sorted(vectors)])
    assert np.allclose(*results)


@pytest.mark.parametrize("blocks", [1, 2, 7, 50])
def test_vectors_cluster_by_topic_despite_heavily_duplicated_sequence(spark, blocks):
    duplicates = [["a0", "a1", "a2", "a3"]] * 2000
    vectors = fit_term_vectors(
        spark,
        generate_topic_sequences(4000) + duplicates,
        terms_per_block=40_000 // blocks + 1,
    )
    assert sum(row.occurrences for row in vectors.values()) == 4000 * 8 + 2000 * 4
    unit_vectors = {
        term: row.vector / np.linalg.norm(row.vector) for term, row in vectors.items()
    }
    similarities = {True: [], False: []}
    for left, right in combinations(unit_vectors, 2):
        similarities[left[0] == right[0]].append(
            unit_vectors[left] @ unit_vectors[right]
        )
    assert np.mean(similarities[True]) > 0.7
    assert np.mean(similarities[False]) < 0.3


def test_blocks_are_trained_once_and_vectors_shuffled_once(spark):
    sequences_df = create_df(
        spark, "terms array<string>", *zip(generate_topic_sequences(300))
    )
    vectors_df = learn_vectors(sequences_df, SkipGram(3, terms_per_block=600))
    assert len(vectors_df.collect()) == 36
    plan_lines = (
        get_executed_plan(vectors_df).partition("\n+- == Initial Plan")[0].splitlines()
    )
    assert (
        sum("ReusedExchange" in line and "vectors#" in line for line in plan_lines) == 1
    )
    assert not any("hashpartitioning(term#" in line for line in plan_lines)


def test_sequences_are_shuffled_once_and_never_materialized(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tonewire.sources.storage._shared_folder", lambda spark: str(tmp_path)
    )
    sequences = (
        generate_topic_sequences(300) + [["thrice"]] * 3 + [["viral", "text"]] * 101
    )
    sequences_df = create_df(spark, "terms array<string>", *zip(sequences))
    vectors_df = learn_vectors(sequences_df, SkipGram(3, terms_per_block=100))
    occurrences = Counter(term for terms in sequences for term in terms)
    assert {row.term: row.occurrences for row in vectors_df.collect()} == occurrences
    plan = get_executed_plan(vectors_df).partition("\n+- == Initial Plan")[0]
    assert plan.count("send_home") == 1 and not list(tmp_path.iterdir())


def test_arbitrary_strings_are_valid_terms(spark):
    sequences = [[""], ["", "a b", "\0", "\n", "\xff", ""], ["a", "b"], ["a b"]]
    vectors = fit_term_vectors(spark, sequences, terms_per_block=3)
    occurrences = Counter(term for terms in sequences for term in terms)
    assert {term: row.occurrences for term, row in vectors.items()} == occurrences


def test_executor_code_unpickles_without_package_installed(tmp_path):
    executor_code = [
        SkipGram(3),
        kernels.Vocabulary,
        kernels.forest_score,
        kernels.network_margin,
    ]
    executor_code += [delivery.ask, delivery.shelve, delivery.answer, delivery.received]
    script = "import pickle, sys; sys.modules['tonewire'] = None; pickle.load(sys.stdin.buffer)"
    command = [sys.executable, "-c", script]
    subprocess.run(
        command, input=cloudpickle.dumps(executor_code), cwd=tmp_path, check=True
    )

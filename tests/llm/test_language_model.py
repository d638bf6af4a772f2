import pytest
from pytest import approx

from tests.helpers import rows
from tests.llm.brute_force import Models
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_numbered_documents,
    create_edge_case_documents,
    generate_text,
)
from tonewire.llm.context_trie import log_probabilities
from tonewire.llm.language_model import LanguageModel

TRAINING = [
    generate_text(1),
    generate_text(1),
    generate_text(9, 300),
    None,
    "",
    "One two",
    "ha ha",
    "abracadabra",
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(create_numbered_documents(spark, *TRAINING))


def assert_matches_brute_force(scored, reference, expected_count):
    actual = rows(scored.select("text", "n_tokens", "n_known", "base_score", "score"))
    assert len(actual) == expected_count
    assert [row[1:] for row in actual] == [
        approx(reference.scores(row[0])) for row in actual
    ]


def test_scores_edge_cases_across_multiple_bundles(spark, model):
    scored = model.score(create_edge_case_documents(spark), bundle_bytes=5_000)
    assert_matches_brute_force(scored, Models(TRAINING, 4), len(EDGE_CASE_ROWS))


@pytest.mark.parametrize(("training", "order"), [(TRAINING, 6), (TRAINING, 0), ([], 2)])
def test_supports_custom_orders_and_empty_training_set(spark, training, order):
    fitted = LanguageModel.fit(create_numbered_documents(spark, *training), order)
    scored = fitted.score(create_numbered_documents(spark, "Abra ü", ""))
    assert_matches_brute_force(scored, Models(training, order), 2)


def test_empty_input(spark, model):
    assert model.score(create_numbered_documents(spark)).collect() == []


@pytest.mark.parametrize("context", [b"abra", b"?bra", b"????"])
def test_probabilities_sum_to_one_with_exclusion(spark, model, context):
    packed = int.from_bytes(context, "little")
    grams = spark.range(256).selectExpr(f"(id + 256) * {2**32} + {packed} AS gram")
    log_probs = log_probabilities(grams, model.trie, model.order).collect()
    assert sum(10**row.log_probability for row in log_probs) == approx(1)


def test_rejects_order_above_maximum(spark):
    with pytest.raises(ValueError, match="order"):
        LanguageModel.fit(create_numbered_documents(spark), order=7)

import numpy as np
import pytest
from pytest import approx

from tests.helpers import collect_column, create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_numbered_documents,
    create_edge_case_documents,
    generate_text,
)
from tonewire.llm.toxicity import (
    SparseFeatures,
    PositiveUnlabelledLearner,
    minimise_risk,
)

# Synthetic test data: placeholder words for insults.
INSULTS = ("zork", "Blargish,", "BLARGLY!")


def create_ids_df(spark, *doc_ids):
    return create_df(spark, "doc_id long", *zip(doc_ids))


def test_detects_unlabelled_toxic_texts(spark):
    texts = [
        generate_text(n, 40) + (f" {INSULTS[n % 3]} " * 2 if n % 5 == 0 else "")
        for n in range(1_000)
    ]
    positive_ids_df = create_ids_df(spark, *range(0, 1_000, 20))
    learner = PositiveUnlabelledLearner(block_rows=400)
    model = learner.fit(
        create_numbered_documents(spark, *texts), positive_ids_df, class_prior=0.2
    )
    unseen_texts = [
        f"{generate_text(-1, 20)} blargest blarged",
        generate_text(-2, 5_000) + " zork" * 200,
        None,
        "",
    ]
    scores = collect_column(
        model.score(create_numbered_documents(spark, *texts, *unseen_texts))
        .orderBy("doc_id")
        .select("score")
    )
    expected = [n % 5 == 0 for n in range(1_000)] + [True, True, False, False]
    assert [score >= 0.5 for score in scores] == expected


def test_handles_edge_case_rows_and_ids(spark):
    docs_df = create_edge_case_documents(spark)
    learner = PositiveUnlabelledLearner(min_evidence=0.1)
    model = learner.fit(
        docs_df, create_ids_df(spark, 7, 7, 2, 8, None, 999), class_prior=0.3
    )
    scored_rows = model.score(docs_df).select("text", "score").collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len(set(scored_rows)) == len({text for _, text in EDGE_CASE_ROWS})


def test_scores_equal_class_prior_without_training_data(spark):
    model = PositiveUnlabelledLearner().fit(
        create_numbered_documents(spark), create_ids_df(spark), class_prior=0.25
    )
    assert collect_column(
        model.score(create_numbered_documents(spark, "a", None)).select("score")
    ) == approx([0.25] * 2)
    assert model.score(create_numbered_documents(spark)).collect() == []


def test_negative_class_risk_stays_non_negative():
    # Each labelled positive has a unique feature that an unconstrained learner would overfit to.
    is_toxic = np.arange(1_000) < 100
    positive_indices = np.arange(100)
    features = SparseFeatures(positive_indices, positive_indices, np.full(100, 3.0))
    hyperparams = {"prior": 0.4, "penalty": 0, "steps": 300, "learning_rate": 0.1}
    model = minimise_risk(
        features, is_toxic, ~is_toxic, len(positive_indices), **hyperparams
    )
    scores = 1 / (1 + np.exp(-model[-1] - features.times(model, 1_000)))
    assert scores[~is_toxic].mean() - 0.4 * scores[is_toxic].mean() > -0.05


def test_rejects_out_of_range_class_prior(spark):
    with pytest.raises(ValueError, match="share"):
        PositiveUnlabelledLearner().fit(
            create_numbered_documents(spark), create_ids_df(spark), class_prior=1.5
        )

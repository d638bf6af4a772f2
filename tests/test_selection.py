from functools import partial

from pytest import approx

from tests.helpers import rows, create_df
from tonewire.learning.selection import Candidate, select_model
from tonewire.learning.store import ModelStore
from tonewire.learning.training import fit_logistic, fit_naive_bayes

SCHEMA = "sentences string, label double"
CANDIDATES = [
    Candidate("NB", 1e9, partial(fit_naive_bayes, smoothing=1e300)),
    Candidate("LR", 0.1, partial(fit_logistic, regularization=0.1)),
    Candidate("LR", 0.01, partial(fit_logistic, regularization=0.01)),
]


def test_saves_first_best_candidate_on_tie(spark, tmp_path, saved_models):
    # Total token lengths per message are 12, 15, 13 and 16, so the third fold is empty.
    data = [("love it so much", 1.0), ("so very sad today a", 0.0)] * 2
    data += [("I love it so much", 1.0), ("so so very sad today", 0.0), ("unused", 2.0)]
    store = ModelStore(spark, str(tmp_path))
    report = select_model(
        store, saved_models.features, create_df(spark, SCHEMA, *data), CANDIDATES
    )
    assert rows(report.drop("brier")) == [
        ("NB", 1e9, 0, 2, 4, 2, False),
        ("NB", 1e9, 1, 4, 2, 1, False),
        ("LR", 0.1, 0, 2, 4, 4, True),
        ("LR", 0.1, 1, 4, 2, 2, True),
        ("LR", 0.01, 0, 2, 4, 4, False),
        ("LR", 0.01, 1, 4, 2, 2, False),
    ]
    assert report.first().brier == approx(0.25) and store.load(["LR"]).names == ["LR"]


def test_single_fold_has_no_training_rows(spark, tmp_path, saved_models):
    labelled_df = create_df(spark, SCHEMA, (None, 0.0), ("abc", 1.0))
    store = ModelStore(spark, str(tmp_path))
    report = select_model(store, saved_models.features, labelled_df, CANDIDATES[:1])
    assert rows(report) == [("NB", 1e9, 0, 0, 2, 1, 0.25, True)]

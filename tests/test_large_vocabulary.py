"""Tests for fitting, storing and scoring with a vocabulary that is too large to broadcast."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import STOP_WORDS, row_counts, get_executed_plan, rows, create_df
from tonewire.learning.embedding import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from tonewire.learning.store import ModelStore, ModelTables
from tonewire.sources.tables import Tables

SCHEMA = "sentences string, label double"
ROWS = [("so good", 1.0), ("not good at all", 0.0), ("so good", 1.0), (None, 0.0)]


@pytest.fixture
def store(spark, tmp_path, set_option):
    set_option(BROADCAST_LIMIT_SETTING, "-1")
    return ModelStore(spark, str(tmp_path / "store"))


def collect_batch_scores(models, labelled_df):
    scored_df = models.score(labelled_df, "sentences")
    assert "hashpartitioning(term#" not in get_executed_plan(scored_df)
    return row_counts(scored_df)


def test_batch_scores_match_broadcast_scores_after_refit(spark, store, set_option):
    extended_df = create_df(spark, SCHEMA, *ROWS, ("new words", 1.0))
    for labelled_df in (create_df(spark, SCHEMA, *ROWS), extended_df):
        store.fit_or_load(labelled_df, STOP_WORDS, ["NB"], refit=True)
    scores = collect_batch_scores(store.load(["NB"]), extended_df)
    set_option(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    assert scores == row_counts(store.load(["NB"]).score(extended_df, "sentences"))


def test_loaded_and_fitted_models_give_same_batch_scores(spark, store):
    labelled_df = create_df(spark, SCHEMA, *ROWS)
    unseen_df = create_df(spark, SCHEMA, ("never seen", 1.0))
    (fitted, _), (loaded, _) = (
        store.fit_or_load(labelled_df, STOP_WORDS, ["NB"]) for _ in range(2)
    )
    assert collect_batch_scores(loaded, labelled_df) == collect_batch_scores(
        fitted, labelled_df
    )
    assert collect_batch_scores(loaded, unseen_df).total() == 1
    assert not collect_batch_scores(loaded, create_df(spark, SCHEMA))


def test_large_corpus_vectors_are_stored_in_single_precision(
    spark, tmp_path, store, monkeypatch
):
    labelled_df = create_df(spark, SCHEMA, *ROWS)
    export_tables = Tables(spark, str(tmp_path / "tables"))
    float64_vectors = dict(
        rows(
            store.fit_or_load(labelled_df, STOP_WORDS, [])[0].features.embedding.vectors
        )
    )
    monkeypatch.setattr("tonewire.learning.embedding.SINGLE_PRECISION_TERMS", 1)
    fitted, _ = store.fit_or_load(labelled_df, STOP_WORDS, ["NB"], refit=True)
    loaded = store.load(["NB"])
    float32_vectors = dict(rows(loaded.features.embedding.vectors))
    assert float32_vectors == {
        term: pytest.approx(vector, rel=1e-7)
        for term, vector in float64_vectors.items()
    }
    assert collect_batch_scores(loaded, labelled_df) == collect_batch_scores(
        fitted, labelled_df
    )
    ModelTables(export_tables).save(fitted)
    paths = (f"{store.folder('features')}/vectors", export_tables.path("saved_vectors"))
    types = [pq.read_table(path)["vector"].type.value_type for path in paths]
    assert types == [pa.float32(), pa.float64()]


def test_fitting_features_cleans_up_intermediate_sequences_and_chunks(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(
        "tonewire.sources.storage._shared_folder", lambda spark: str(tmp_path)
    )
    store.fit_or_load(create_df(spark, SCHEMA, *ROWS), STOP_WORDS, [])
    remaining_prefixes = {path.name.partition("-")[0] for path in tmp_path.iterdir()}
    assert remaining_prefixes == {"store", "training", "vectors", "embedded"}

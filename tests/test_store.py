import shutil
from functools import partial
from pathlib import Path

import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC

from tests.helpers import STOP_WORDS, row_counts, list_part_files, messages, create_df
from tests.odd_rows import TEXTS
from tonewire.learning.store import ModelStore, ModelTables
from tonewire.learning.training import fit_forest
from tonewire.sources.tables import Tables

NAMES = ["LR", "NB"]


def create_labelled_df(spark, *extra_rows):
    rows = [
        ("so good", 1.0),
        ("not good", 0.0),
        ("so good", 0.0),
        ("", 1.0),
        ("unused", 2.0),
    ]
    return create_df(spark, "sentences string, label double", *rows, *extra_rows)


def scores(spark, models):
    return row_counts(models.score(messages(spark, "so good", *TEXTS), "message_id"))


def collect_vocabulary(models):
    return {row.term for row in models.features.embedding.vectors.collect()}


@pytest.fixture(scope="module")
def first_fit(spark, tmp_path_factory):
    store = ModelStore(spark, str(tmp_path_factory.mktemp("store")))
    models, fitted_names = store.fit_or_load(
        create_labelled_df(spark), STOP_WORDS, NAMES
    )
    assert fitted_names == ["features", *NAMES]
    return store.path, models


@pytest.fixture
def copy_of_store(spark, tmp_path, first_fit):
    def copy_store(*exclude_patterns):
        shutil.copytree(
            first_fit[0],
            tmp_path / "copy",
            ignore=shutil.ignore_patterns(*exclude_patterns),
        )
        return ModelStore(spark, str(tmp_path / "copy"))

    return copy_store


def test_training_uses_only_rows_with_valid_labels(first_fit):
    assert collect_vocabulary(first_fit[1]) == {"so", "good", "so good", "not good"}


def test_existing_artefacts_are_loaded_and_not_rewritten(
    spark, first_fit, copy_of_store
):
    store = copy_of_store()
    files_before = list_part_files(store.path)
    models, fitted_names = store.fit_or_load(
        create_labelled_df(spark, ("new", 1.0)), [], NAMES
    )
    assert (fitted_names, list_part_files(store.path)) == ([], files_before)
    assert models.stop_words == STOP_WORDS
    assert scores(spark, models) == scores(spark, first_fit[1])


def test_only_missing_classifier_is_fitted(spark, copy_of_store):
    store = copy_of_store("NB")
    files_before = list_part_files(store.path)
    with pytest.raises(FileNotFoundError, match="lacks NB"):
        store.load(NAMES)
    assert store.fit_or_load(create_labelled_df(spark), STOP_WORDS, NAMES)[1] == ["NB"]
    assert set(files_before) < set(list_part_files(store.path))
    assert store.load(NAMES).names == NAMES


def test_refit_replaces_all_classifiers_and_invalidates_old_artefacts(
    spark, first_fit, copy_of_store
):
    store = copy_of_store()
    extended_df = create_labelled_df(spark, ("new", 1.0))
    models, fitted_names = store.fit_or_load(
        extended_df, STOP_WORDS, ["NB"], refit=True
    )
    assert (models.names, sorted(fitted_names)) == (["NB"], ["LR", "NB", "features"])
    assert "new" in collect_vocabulary(store.load(NAMES))

    (old_file,), (new_file,) = list_part_files(
        Path(first_fit[0], "LR")
    ), list_part_files(store.folder("LR"))
    new_file.write_bytes(old_file.read_bytes())
    new_file.with_name(f".{new_file.name}.crc").write_bytes(
        old_file.with_name(f".{old_file.name}.crc").read_bytes()
    )
    with pytest.raises(FileNotFoundError, match="lacks LR"):
        store.load(NAMES)


def test_artefacts_without_success_marker_are_treated_as_missing(copy_of_store):
    with pytest.raises(FileNotFoundError, match="lacks features"):
        copy_of_store("_SUCCESS").load(NAMES)


def test_rejects_unknown_model(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown model"):
        ModelStore(spark, str(tmp_path)).fit_or_load(
            create_labelled_df(spark), STOP_WORDS, ["GBT"]
        )


def test_custom_classifiers_are_fitted_once_and_stored_by_name(spark, copy_of_store):
    store = copy_of_store()
    trainers = {
        "my-tree": DecisionTreeClassifier(maxDepth=2),
        "margins": LinearSVC(maxIter=2),
        "RF": partial(fit_forest, trees=3),
    }
    models, fitted_names = store.fit_or_load(
        create_labelled_df(spark), STOP_WORDS, trainers
    )
    assert fitted_names == list(trainers) and len(models.classifiers["RF"].rows) == 3
    files_before = list_part_files(store.path)
    reloaded_models, fitted_names = store.fit_or_load(
        create_labelled_df(spark), STOP_WORDS, trainers
    )
    assert (fitted_names, list_part_files(store.path)) == ([], files_before)
    assert scores(spark, reloaded_models) == scores(spark, models)
    with pytest.raises(ValueError, match="standard"):
        ModelTables(Tables(spark, f"{store.path}-exported")).save(models)


@pytest.mark.parametrize("name", ["features", "", "..", "a/b"])
def test_rejects_reserved_or_invalid_model_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="cannot name a model"):
        ModelStore(spark, str(tmp_path)).fit_or_load(None, (), {name: fit_forest})


def test_models_round_trip_through_store_and_export(spark, tmp_path, saved_models):
    store = ModelStore(spark, str(tmp_path / "store"))
    model_tables = ModelTables(Tables(spark, str(tmp_path / "tables")))
    store.save(saved_models)
    model_tables.save(store.load())
    assert scores(spark, model_tables.load()) == scores(spark, saved_models)


def test_save_rejects_overwriting_source_vectors(spark, copy_of_store):
    store = copy_of_store()
    with pytest.raises(ValueError, match="apart"):
        store.save(store.load(NAMES))
    assert collect_vocabulary(store.load(NAMES))

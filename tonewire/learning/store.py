"""Persistence of fitted features and classifiers between runs."""

import json
import logging
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.columns import CLASSES, FEATURES, LABEL, TEXT
from tonewire.execution import (
    collect_bounded,
    map_concurrently,
    run_concurrently,
    ensure_parallelism,
)
from tonewire.learning import classifiers
from tonewire.learning.classifiers import (
    ALL_MODELS,
    DEFAULT_MODELS,
    Classifier,
    MLlibClassifier,
    Models,
)
from tonewire.learning.embedding import BLOCK_FEATURES, Embedding
from tonewire.learning.features import Ranges, TextFeatures, fit_features
from tonewire.learning.mllib import load_saved
from tonewire.learning.training import (
    ModelSpec,
    count_by_class,
    fit_classifiers,
    resolve_model_specs,
)
from tonewire.operators.prepare import encode_labels
from tonewire.sources import storage
from tonewire.sources.tables import SCHEMAS, Tables, create_small_table

logger = logging.getLogger(__name__)

FEATURES_ARTEFACT = "features"

_MANIFEST_SCHEMA = "features_id string, stop_words array<string>, low array<double>, high array<double>"
_ESTIMATED_SCHEMA = "features_id string, classes string"


def _collect_parameter_rows(df: DataFrame, name: str) -> list[dict]:
    return collect_bounded(
        df, classifiers.MAX_PARAMETER_ROWS, f"model {name}"
    ).to_pylist()


def materialize_examples(
    features: TextFeatures,
    labelled_df: DataFrame,
    *extra_cols: str,
    classes: Sequence = CLASSES,
) -> DataFrame:
    """Materialize the label and features of all valid rows for reuse across training passes."""
    valid_df = ensure_parallelism(
        encode_labels(labelled_df, classes).select(TEXT, LABEL, *extra_cols)
    )
    return storage.materialize(features.transform(valid_df).drop(TEXT), "examples")


class ModelStore:
    """A model directory with one subdirectory per artefact: ``features``, ``RF``, ``LR``, etc.

    A classifier is only valid for the features it was trained on. Every feature fit gets a new id,
    which each classifier records, and a classifier with a stale id is treated as missing. A refit
    that fails partway therefore cannot lead to wrong predictions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._vectors = f"{self.folder(FEATURES_ARTEFACT)}/vectors"
        self._manifest = f"{self.folder(FEATURES_ARTEFACT)}/manifest"

    def folder(self, artefact: str) -> str:
        if not re.fullmatch(r"[^\W_][\w-]*", artefact):
            raise ValueError(
                f"{artefact!r} cannot name a model: use letters, digits, _ and -"
            )
        return f"{self.path}/{artefact}"

    def load(self, names: Sequence[str] = DEFAULT_MODELS) -> Models:
        """Load the features and the named classifiers, all of which must exist."""
        return self.fit_or_load(None, (), dict.fromkeys(names))[0]

    def save(self, models: Models) -> None:
        features_id = self._save_features(models.features)
        self._save_classifiers(models.classifiers, features_id)

    def import_saved(
        self, features_path: str, folder: str, names: Sequence[str] = ()
    ) -> list[str]:
        """Import saved MLlib models without modifying the source, and return their names."""
        for source in (features_path, folder):
            storage.check_no_path_overlap(self.spark, self.path, source)
        models = load_saved(self.spark, features_path, folder, names)
        self.save(models)
        return models.names

    def fit_or_load(
        self,
        labelled_df: DataFrame | None,
        stop_words: Collection[str],
        names: Sequence[str] | Mapping[str, ModelSpec] = DEFAULT_MODELS,
        refit: bool = False,
        classes: Sequence = CLASSES,
    ) -> tuple[Models, list[str]]:
        """Load existing artefacts, and fit and save any that are missing.

        ``names`` lists standard models, or maps custom names to any MLlib classifiers. To override
        a standard model's hyperparameters, map its name to e.g. ``partial(fit_forest, trees=50)``.
        ``labelled_df`` has ``sentences`` and ``label`` columns and is read only if something needs
        fitting; rows with labels outside ``classes`` are dropped. ``refit`` forces a new feature
        fit. New features cause every standard binary model in the store to be refitted, even if it
        is not in ``names``.

        Returns the models and the names of the artefacts that were fitted.
        """
        specs = resolve_model_specs(names, classes)
        if self.folder(FEATURES_ARTEFACT) in map(self.folder, specs):
            raise ValueError(f"{FEATURES_ARTEFACT!r} cannot name a model")
        features_id, features = (None, None) if refit else self._load_features()
        loaded = self._load_classifiers(list(names), features_id) if features else {}
        missing = {name: spec for name, spec in specs.items() if name not in loaded}
        if features and not missing:
            return Models(features, loaded), []
        if labelled_df is None:
            missing_names = ", ".join(missing) if features else FEATURES_ARTEFACT
            raise FileNotFoundError(
                f"the model store {self.path} lacks {missing_names}"
            )

        if features:
            fitted_names = list(missing)
            examples = materialize_examples(features, labelled_df, classes=classes)
        else:
            if tuple(classes) == CLASSES:
                stored = [
                    n for n in ALL_MODELS if storage.exists(self.spark, self.folder(n))
                ]
                missing |= resolve_model_specs(
                    [name for name in stored if name not in names]
                )
            fitted_names = [FEATURES_ARTEFACT, *missing]
            valid_df = ensure_parallelism(encode_labels(labelled_df, classes))
            features, examples = fit_features(valid_df, stop_words, LABEL)
        logger.info(
            "Fitting %s; rows by class: %s",
            list(missing),
            count_by_class(examples, classes),
        )
        trained = fit_classifiers(examples, missing, classes)

        # Nothing in the store is overwritten until all fits have succeeded.
        if features_id is None:
            features_id = self._save_features(features)
        self._save_classifiers(trained, features_id)
        return (
            Models(features, {name: (loaded | trained)[name] for name in names}),
            fitted_names,
        )

    def _load_features(self) -> tuple[str, TextFeatures] | tuple[None, None]:
        if not storage.is_complete(self.spark, self._manifest):
            return None, None
        manifest = (
            self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest).first()
        )
        if manifest is None:
            return None, None
        vectors = self.spark.read.schema(SCHEMAS["saved_vectors"]).parquet(
            self._vectors
        )
        ranges = Ranges(tuple(manifest.low), tuple(manifest.high))
        return manifest.features_id, TextFeatures(
            Embedding(vectors, manifest.stop_words), ranges
        )

    def _save_features(self, features: TextFeatures) -> str:
        """Save the features and return their new id.

        The manifest is cleared before the vectors are overwritten, and is written last.
        """
        storage.check_target_not_input(features.embedding.vectors, self._vectors)
        if storage.exists(self.spark, self._manifest):
            self._write_rows([], _MANIFEST_SCHEMA, self._manifest)
        storage.overwrite_table(
            features.embedding.vectors, self._vectors, codec=storage.TEXT_CODEC
        )
        manifest = {
            "features_id": uuid.uuid4().hex,
            "stop_words": features.embedding.stop_words,
            "low": features.ranges.low,
            "high": features.ranges.high,
        }
        self._write_rows([manifest], _MANIFEST_SCHEMA, self._manifest)
        return manifest["features_id"]

    def _load_classifiers(
        self, names: Sequence[str], features_id: str
    ) -> dict[str, Classifier]:
        def read_current_rows(path: str, schema: str) -> list[dict]:
            if not storage.is_complete(self.spark, path):
                return []
            df = self.spark.read.schema(schema).parquet(path)
            current_df = df.filter(F.col("features_id") == features_id).drop(
                "features_id"
            )
            return _collect_parameter_rows(current_df, path)

        def load_classifier(name: str) -> Classifier | None:
            model_cls = classifiers.classifier_type(name)
            folder = self.folder(name)
            if rows := read_current_rows(f"{folder}/manifest", _ESTIMATED_SCHEMA):
                classes = json.loads(rows[0]["classes"])
                return MLlibClassifier(PipelineModel.load(f"{folder}/model"), classes)
            rows = read_current_rows(folder, f"{model_cls.schema}, features_id string")
            return model_cls(name, rows) if rows else None

        loaded = zip(names, map_concurrently(self.spark, load_classifier, names))
        return {name: model for name, model in loaded if model}

    def _save_classifiers(
        self, models: Mapping[str, Classifier], features_id: str
    ) -> None:
        def save_classifier(name: str) -> None:
            model, folder = models[name], self.folder(name)
            if isinstance(model, MLlibClassifier):
                # Overwrite the previous model with an empty table, and write the manifest last.
                self._write_rows([], _ESTIMATED_SCHEMA, folder)
                model.model.save(f"{folder}/model")
                manifest = {
                    "features_id": features_id,
                    "classes": json.dumps(model.classes),
                }
                self._write_rows([manifest], _ESTIMATED_SCHEMA, f"{folder}/manifest")
            elif model.name == name:
                rows = [row | {"features_id": features_id} for row in model.rows]
                self._write_rows(rows, f"{model.schema}, features_id string", folder)
            else:
                raise ValueError(
                    f"{name} needs an estimator: a {model.name} keeps its name"
                )

        map_concurrently(self.spark, save_classifier, models)

    def _write_rows(self, rows: list[dict], schema: str, path: str) -> None:
        storage.overwrite_table(create_small_table(self.spark, rows, schema), path)


class ModelTables:
    """Reads and writes models as plain tables, for exchange with other tools.

    The tables are ``stop_words``, ``saved_vectors``, ``saved_ranges``, ``saved_weights`` and
    ``saved_trees``. Each method reads only the tables it needs.
    """

    def __init__(self, tables: Tables):
        self.tables = tables

    def exist(self) -> bool:
        return self.tables.has("saved_vectors")

    def embedding(self) -> Embedding:
        return Embedding(self.tables.read("saved_vectors"), self.tables.stop_words())

    def ranges(self) -> Ranges:
        rows = collect_bounded(
            self.tables.read("saved_ranges"), len(BLOCK_FEATURES), "ranges"
        )
        rows_by_block = {row["block"]: row for row in rows.to_pylist()}
        low, high = (
            tuple(
                value
                for block in BLOCK_FEATURES
                for value in rows_by_block[block][bound]
            )
            for bound in ("low", "high")
        )
        return Ranges(low, high)

    def classifier(self, name: str) -> Classifier:
        if name == classifiers.FOREST:
            df = self.tables.read("saved_trees")
        else:
            df = self.tables.read("saved_weights").filter(F.col("model") == name)
        return classifiers.classifier_type(name)(
            name, _collect_parameter_rows(df, name)
        )

    def features(self) -> TextFeatures:
        return self.load(()).features

    def load(self, names: Sequence[str] = DEFAULT_MODELS) -> Models:
        loaders = [
            self.embedding,
            self.ranges,
            *[partial(self.classifier, name) for name in names],
        ]
        embedding, ranges, *models = run_concurrently(self.tables.spark, *loaders)
        return Models(TextFeatures(embedding, ranges), dict(zip(names, models)))

    def save(self, models: Models) -> None:
        if any(
            isinstance(model, MLlibClassifier) for model in models.classifiers.values()
        ):
            raise ValueError(
                "only the standard two-class models can be exported as tables"
            )
        ranges = models.features.ranges
        low = dict(zip(FEATURES, ranges.low))
        high = dict(zip(FEATURES, ranges.high))
        table_rows = {
            "stop_words": [{"word": word} for word in models.stop_words],
            "saved_ranges": [
                {
                    "block": block,
                    "low": [low[f] for f in names],
                    "high": [high[f] for f in names],
                }
                for block, names in BLOCK_FEATURES.items()
            ],
            "saved_weights": [],
            "saved_trees": [],
        }
        for name, model in models.classifiers.items():
            table_rows[
                "saved_trees" if name == classifiers.FOREST else "saved_weights"
            ] += model.rows

        vectors = models.features.embedding.vectors
        vectors_path = self.tables.path("saved_vectors")
        storage.check_target_not_input(vectors, vectors_path)
        export_df = vectors.withColumn("vector", F.col("vector").cast("array<double>"))
        storage.overwrite_table(export_df, vectors_path)
        for name, rows in table_rows.items():
            df = create_small_table(self.tables.spark, rows, SCHEMAS[name])
            storage.overwrite_table(df, self.tables.path(name))

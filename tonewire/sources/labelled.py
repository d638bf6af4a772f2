"""I/O for files with ground-truth labels: training sets and hand-labelled predictions."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.columns import DATETIME, LABEL, PREDICTION, TEXT
from tonewire.execution import cached, map_concurrently
from tonewire.functions.fields import field_value, split_fields
from tonewire.functions.values import parse_number
from tonewire.operators.prepare import normalize_input
from tonewire.sources import storage
from tonewire.sources.delimited import (
    FILE_PATH,
    HEADED_CSV,
    find_unsplittable_files,
    parse_records,
    read_records,
)
from tonewire.sources.logs import build_string_schema
from tonewire.sources.tables import create_empty_table

# Training file header fields: the data provider's ID, the class label and the message text.
ID_FIELD = "ItemID"
CLASS_FIELD = "Sentiment"
TEXT_FIELD = "SentimentText"
TRAINING_FIELDS = (ID_FIELD, CLASS_FIELD, TEXT_FIELD)

LINE_KINDS = ("header", "blank", "malformed", "bad_label", "label_zero", "label_one")


def _to_labelled_messages(records_df: DataFrame) -> DataFrame:
    return normalize_input(
        records_df.select(TEXT_FIELD, CLASS_FIELD), TEXT_FIELD, CLASS_FIELD
    )


def read_training_records(spark: SparkSession, path: str) -> DataFrame:
    """Read training CSV files as strings, dropping malformed lines.

    The header is a line, in any file, that contains the label and text field names. If there is
    no such line, the columns default to ``TRAINING_FIELDS``.
    """
    required_fields = (CLASS_FIELD, TEXT_FIELD)
    return read_records(
        spark, path, header=True, columns=TRAINING_FIELDS, naming=required_fields
    )


def read_training_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the output of ``read_training_records`` as ``sentences`` and ``label`` columns."""
    return _to_labelled_messages(read_training_records(spark, path))


def parse_training_lines(lines_df: DataFrame) -> DataFrame:
    """Like ``read_training_files``, but parse the ``line`` column of an existing DataFrame."""
    return _to_labelled_messages(parse_records(lines_df, TRAINING_FIELDS, header=True))


def audit_training_lines(lines_df: DataFrame) -> DataFrame:
    """Count lines per ``file_name``, categorised by their first match in ``LINE_KINDS``."""
    label = parse_number(
        field_value(F.get("fields", TRAINING_FIELDS.index(CLASS_FIELD)))
    )
    line_kind = (
        F.when(F.col("line") == ",".join(TRAINING_FIELDS), "header")
        .when(F.trim("line") == "", "blank")
        .when(F.size("fields") != len(TRAINING_FIELDS), "malformed")
        .when(F.col(LABEL) == 0, "label_zero")
        .when(F.col(LABEL) == 1, "label_one")
        .otherwise("bad_label")
    )
    return (
        lines_df.withColumn("fields", split_fields("line"))
        .withColumn(LABEL, label)
        .withColumn("kind", line_kind)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("total_lines"),
            *[F.count_if(F.col("kind") == name).alias(name) for name in LINE_KINDS],
        )
    )


def read_labelled_predictions(
    spark: SparkSession, paths_by_model: Mapping[str, str]
) -> DataFrame:
    """Read one CSV per model into the string columns ``model``, ``label`` and ``prediction``.

    Each file's header must include ``label`` and ``prediction``; other columns and column order
    are ignored. All records are kept, with missing fields set to null. Quoted values may span
    lines; only files containing such values are read by a single task.
    """

    def read_model_predictions(model: str) -> DataFrame:
        path = paths_by_model[model]
        unsplittable_files = find_unsplittable_files(spark, path)
        is_unsplittable = F.col(FILE_PATH).isin(unsplittable_files)
        df = spark.read.csv(path, header=True)
        if unsplittable_files:
            multiline_df = spark.read.csv(path, df.schema, header=True, multiLine=True)
            df = df.filter(~is_unsplittable).union(multiline_df.filter(is_unsplittable))
        return df.select(F.lit(model).alias("model"), LABEL, PREDICTION)

    model_dfs = map_concurrently(spark, read_model_predictions, paths_by_model)
    empty_df = create_empty_table(
        spark, f"model string, {LABEL} string, {PREDICTION} string"
    )
    return reduce(DataFrame.union, model_dfs, empty_df)


@dataclass(frozen=True)
class LabelledFolder:
    """Prediction CSVs with headers, in ``labelled/model=<name>`` and ``unlabelled/model=<name>``."""

    spark: SparkSession
    path: str

    def write(self, predictions_df: DataFrame) -> None:
        """Overwrite both outputs. Each model's labelled folder is the input to evaluation."""
        storage.check_target_not_input(predictions_df, self.path)
        df = predictions_df.select("model", DATETIME, TEXT, PREDICTION, LABEL)
        with cached(df):
            for subdir, predicate in (
                ("labelled", F.isnotnull(LABEL)),
                ("unlabelled", F.isnull(LABEL)),
            ):
                options = {
                    "partition_by": ["model"],
                    "partitionOverwriteMode": "static",
                }
                HEADED_CSV.write(
                    df.filter(predicate), f"{self.path}/{subdir}", **options
                )

    def read(self) -> DataFrame:
        """Return the union of the labelled and unlabelled outputs."""
        schema = f"{build_string_schema('model', DATETIME, TEXT, PREDICTION)}, {LABEL} double"
        dfs = (
            HEADED_CSV.read(
                self.spark, f"{self.path}/{subdir}", schema, recursiveFileLookup=False
            )
            for subdir in ("labelled", "unlabelled")
        )
        combined_df = reduce(DataFrame.unionByName, dfs).fillna({"model": ""})
        return combined_df.select("model", DATETIME, TEXT, PREDICTION, LABEL)

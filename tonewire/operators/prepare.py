"""Normalize input tables to the schema that the rest of the library expects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.columns import CLASSES, DATETIME, LABEL, PREDICTION, TEXT
from tonewire.functions import ColumnOrName
from tonewire.functions.text import text_or_empty
from tonewire.functions.values import format_time, is_class_label, parse_number


def _rename_with_overwrite(df: DataFrame, source: str, target: str) -> DataFrame:
    if source.lower() != target.lower():
        df = df.drop(target)
    return df.withColumnRenamed(source, target)


def normalize_input(
    df: DataFrame, text_col: str, label_col: str | None = None
) -> DataFrame:
    """Rename ``text_col`` to ``sentences`` and convert ``label_col`` to a numeric ``label``.

    Null text becomes an empty string and non-numeric labels become null. No row is dropped, and
    other columns pass through.
    """
    df = _rename_with_overwrite(df, text_col, TEXT).withColumn(
        TEXT, text_or_empty(TEXT)
    )
    if label_col is None:
        return df
    return _rename_with_overwrite(df, label_col, LABEL).withColumn(
        LABEL, parse_number(LABEL)
    )


def with_numeric_classes(df: DataFrame) -> DataFrame:
    """Parse ``label`` and ``prediction`` as numbers, so that ``1`` equals ``1.0``."""
    return df.withColumns({name: parse_number(name) for name in (LABEL, PREDICTION)})


def filter_valid_labels(messages: DataFrame) -> DataFrame:
    """Keep the rows usable for training or testing: those whose numeric label is 0 or 1."""
    return messages.filter(is_class_label(LABEL))


def encode_labels(messages: DataFrame, classes: Sequence = CLASSES) -> DataFrame:
    """Replace each ``label`` with its index in ``classes``, dropping rows with any other label."""
    class_index = F.array_position(F.lit(list(classes)), F.col(LABEL)) - 1
    return messages.filter(F.col(LABEL).isin(*classes)).withColumn(
        LABEL, class_index.cast("double")
    )


def stamp_datetime(
    messages: DataFrame, time_col: ColumnOrName | None = None, name: str = DATETIME
) -> DataFrame:
    """Add a timestamp string column with second precision.

    Without ``time_col`` this is the processing time, which all rows of a micro-batch share.
    """
    return messages.withColumn(
        name, format_time(F.current_timestamp() if time_col is None else time_col)
    )


def distinct_labels(messages: DataFrame) -> DataFrame:
    """Return the distinct non-null labels in ascending order."""
    return messages.select(LABEL).dropna().distinct().orderBy(LABEL)


def label_distribution(messages: DataFrame) -> DataFrame:
    """Count ``messages`` per label, including null, with each label's ``share`` of all rows."""
    total = messages.agg(F.count("*")).scalar()
    label_counts = messages.groupBy(LABEL).agg(F.count("*").alias("messages"))
    return label_counts.withColumn("share", F.col("messages") / total)

"""Classification metrics over numeric ``label`` and ``prediction`` columns.

Accuracy, precision and recall are percentages; the F-score is a fraction. Undefined metrics are
null. A null label or prediction never matches, so it counts as incorrect for accuracy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewire.columns import LABEL, PREDICTION
from tonewire.functions import ColumnOrName, as_column

ClassLabel = float | Column


def is_correct() -> Column:
    return F.col(LABEL) == F.col(PREDICTION)


def is_labelled(class_label: ClassLabel) -> Column:
    return F.col(LABEL) == class_label


def is_predicted(class_label: ClassLabel) -> Column:
    return F.col(PREDICTION) == class_label


def is_true_positive(class_label: ClassLabel) -> Column:
    return is_labelled(class_label) & is_predicted(class_label)


def sum_if(condition: Column, weight: ColumnOrName) -> Column:
    """Sum ``weight`` over matching rows: the equivalent of ``count_if`` for pre-aggregated data."""
    return F.coalesce(F.sum(F.when(condition, as_column(weight))), F.lit(0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def fscore_from_counts(
    true_positives: ColumnOrName,
    support: ColumnOrName,
    predicted: ColumnOrName,
    beta: float | Column = 1.0,
) -> Column:
    """Compute the F-beta score, weighting recall ``beta`` times as much as precision."""
    true_positives = as_column(true_positives)
    beta_sq = beta * beta
    return F.when(
        true_positives > 0,
        true_positives
        * (beta_sq + 1.0)
        / (as_column(support) * beta_sq + as_column(predicted)),
    )


def count_rows() -> Column:
    return F.count("*")


def count_correct() -> Column:
    return F.count_if(is_correct())


def count_true_positives(class_label: ClassLabel) -> Column:
    return F.count_if(is_true_positive(class_label))


def count_support(class_label: ClassLabel) -> Column:
    return F.count_if(is_labelled(class_label))


def count_predicted(class_label: ClassLabel) -> Column:
    return F.count_if(is_predicted(class_label))


def accuracy() -> Column:
    return percent(count_correct(), count_rows())


def precision(class_label: ClassLabel) -> Column:
    return percent(count_true_positives(class_label), count_predicted(class_label))


def recall(class_label: ClassLabel) -> Column:
    return percent(count_true_positives(class_label), count_support(class_label))


def fscore(class_label: ClassLabel, beta: float = 1.0) -> Column:
    return fscore_from_counts(
        count_true_positives(class_label),
        count_support(class_label),
        count_predicted(class_label),
        beta,
    )

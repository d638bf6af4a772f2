import pytest
from pytest import approx

from tests.helpers import collect_column, rows, create_df
from tonewire.functions import scores
from tonewire.operators import evaluation

TEN_ROWS = [(1.0, 1.0)] * 4 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 3


def create_predictions_df(spark, pairs):
    schema = "model string, label double, prediction double"
    return create_df(spark, schema, *[("m", *pair) for pair in pairs])


def test_metrics_are_percentages_except_fscore(spark):
    metrics = [
        scores.accuracy(),
        scores.precision(0),
        scores.recall(0),
        scores.fscore(0),
    ]
    result = create_predictions_df(spark, TEN_ROWS).agg(
        *metrics, scores.fscore(0, 2), scores.fscore(1, 2)
    )
    assert tuple(result.first()) == approx((70, 75, 60, 2 / 3, 0.625, 10 / 13))


@pytest.mark.parametrize(
    ("pairs", "class_zero", "class_one"),
    [
        (TEN_ROWS, (5, 4, 3, 70, 75, 60, 2 / 3), (5, 6, 4, 70, 200 / 3, 80, 8 / 11)),
        ([], (0, 0, 0, None, None, None, None), (0, 0, 0, None, None, None, None)),
        ([(0, 1), (1, 1)], (1, 0, 0, 50, None, 0, None), (1, 2, 1, 50, 50, 100, 2 / 3)),
        ([(0, 1), (1, 0)], (1, 1, 0, 0, 0, 0, None), (1, 1, 0, 0, 0, 0, None)),
        (
            [(1, 1), (None, 1)],
            (0, 0, 0, 50, None, None, None),
            (1, 2, 1, 50, 50, 100, 2 / 3),
        ),
        (
            [(2, 2), (None, None)],
            (0, 0, 0, 50, None, None, None),
            (0, 0, 0, 50, None, None, None),
        ),
    ],
)
def test_report_lists_both_classes_and_leaves_undefined_metrics_null(
    spark, pairs, class_zero, class_one
):
    report_df = evaluation.classification_report(
        create_predictions_df(spark, pairs), models=["m"]
    )
    result = rows(report_df.orderBy("class_label").drop("model", "class_label"))
    assert result == [approx(class_zero), approx(class_one)]


def test_fbeta_covers_all_observed_classes(spark):
    result = evaluation.compute_fbeta_scores(
        create_predictions_df(spark, [(2, 2), (2, 10), (None, None)]), [2]
    )
    assert sorted(rows(result.drop("model", "beta"))) == [
        approx((2, 1, 2, 1, 100, 50, 5 / 9)),
        approx((10, 0, 0, 1, 0, None, None)),
    ]


def test_prediction_outcomes_for_single_class(spark):
    pairs = [(1, 1), (1, None), (1, 0), (None, 1), (0, 0), (None, None)]
    outcomes_df = evaluation.get_class_outcomes(
        create_predictions_df(spark, pairs), 1.0
    ).select("outcome")
    assert collect_column(outcomes_df) == ["hit", "miss", "miss", "false_alarm"]


def test_score_threshold_is_exclusive(spark):
    schema = "model string, label double, score double"
    scores_df = create_df(
        spark, schema, ("m", 1.0, 0.5), ("m", 0.0, 0.3), ("m", 1.0, 0.0)
    )
    sweep_df = evaluation.sweep_thresholds(scores_df, [25, 30, 50])
    assert sorted(
        rows(sweep_df.select("threshold_pct", "support", "predicted", "hits"))
    ) == [
        (25, 2, 2, 1),
        (30, 2, 1, 1),
        (50, 2, 0, 0),
    ]

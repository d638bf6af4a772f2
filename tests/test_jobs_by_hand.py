"""Check job output on tiny tables against hand-computed values. All rows are synthetic.

The three models use only the first feature, the mean of a message's WORD_VALUES. ANN predicts
1 above -0.1, RF above 0.25 and LR above 0.75.
"""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.helpers import rows, create_df
from tonewire.plans.catalogue import discover_jobs
from tonewire.sources.tables import SCHEMAS

WORD_VALUES = {"good": 1.0, "bad": -1.0, "superb": 2.0}
FIRST_FEATURE = [1.0] + [0.0] * 8

TABLES = {
    "stop_words": [("the",)],
    "saved_vectors": [(word, [value, 0.0, 0.0]) for word, value in WORD_VALUES.items()],
    "saved_ranges": [("word", [0.0] * 3, [1.0] * 3), ("bigram", [0.0] * 6, [1.0] * 6)],
    "saved_trees": [
        (0, [(0, 0.25, 1, 2, None), (*[None] * 4, 0.0), (*[None] * 4, 1.0)])
    ],
    "saved_weights": [
        ("LR/1/0", "LR", 1, 0, -0.75, FIRST_FEATURE),
        ("ANN/1/0", "ANN", 1, 0, 0.0, [0.0] * 9),
        ("ANN/1/1", "ANN", 1, 1, 0.1, FIRST_FEATURE),
    ],
    "feed_messages": [
        (1, 1, datetime(2024, 5, 1, 9, 59, 59, 999_999), "good"),
        (2, 1, datetime(2024, 5, 1, 10), "The good day"),
        (3, 2, datetime(2024, 5, 9, 10), None),
        (4, 2, datetime(2024, 5, 9, 10), ""),
        (5, 3, datetime(2024, 5, 9, 10), "superb"),
        # The last delivery contains two messages that arrive eight days late.
        (6, 4, datetime(2024, 5, 1, 9), "bad BAD day"),
        (7, 4, datetime(2024, 5, 1, 9), "good"),
    ],
    "word_log": [(1, 0, "sun", "1"), (1, 0, None, "x"), (1, 9, "sun", "1")],
    "prediction_log": [
        (1, 0, "RF", "2024-05-01 00:30:00", "good day", "1.0"),
        (1, 0, "LR", "2024-05-01 00:30:00", "good day", "1.0"),
        (1, 0, "ANN", "2024-05-01 00:3", None, "0.0"),
        (2, 0, "RF", "2024-05-01 23:59:59", "good", "0"),
        (2, 0, "RF", "2024-05-02 00:00:00", "bad", "0.0"),
        (2, 0, "RF", "2024-05-02 00:00:00", "bad", "2"),
        (2, 1, "rf", None, "good", "1.0"),
    ],
    "classified_messages": [
        (1, "RF", "2024-05-01 00:00:00", "sun sun rain", "1.0", "1"),
        (2, "RF", "2024-05-01 23:59:59", "the sun, ok", "0.0", "1"),
        (3, "RF", "2024-02-30 10:00:00", "sun fog", "?", "?"),
        (4, "RF", None, "Sun", "0", " 0"),
        (5, "LR", "2024-05-02 10:00:00", "rain", "1", "0"),
    ],
    "train_messages": [
        (1, "1", "sun sun rain"),
        (1, "1.0", "sun"),
        (2, "1", None),
        (3, " 0", "the rain"),
        (4, "2", "sun fog"),
    ],
    "train_lines": [
        *[
            (0, "a", line)
            for line in ("ItemID,Sentiment,SentimentText", "  ", "1,1", "1,1,a,b")
        ],
        *[(0, "b", line) for line in ("x,1,", '2,1.0,"a,b"', "3, 0,c", "4,pos,d")],
    ],
}

HOURS = {"2024-05-01 09:00:00": 3, "2024-05-01 10:00:00": 1, "2024-05-09 10:00:00": 3}

EXPECTED = {
    "reconcile_run_logs": [
        (1, 0, 2, 1, 1, 1, "even"),
        (1, 9, 1, 0, 0, 0, "unscored"),
        (2, 0, 0, 3, 0, 0, "uneven"),
        (2, 1, 0, 0, 0, 0, "unscored"),
    ],
    # The first hour is still in the rolling window 23 hours later and drops out after 24.
    "sentiment_timeline": [
        ("LR", "2024-05-01 00:00:00", 1, 1.0, 1.0),
        ("RF", "2024-05-01 00:00:00", 1, 1.0, 1.0),
        ("RF", "2024-05-01 23:00:00", 1, 0.0, 0.5),
        ("RF", "2024-05-02 00:00:00", 1, 0.0, 0.0),
    ],
    "rescore_prediction_log": [
        (1, "ANN", 1, 0, 1, 0, 0),
        (1, "LR", 1, 0, 0, 1, 0),
        (1, "RF", 1, 1, 0, 0, 0),
        (2, "RF", 3, 1, 1, 0, 1),
    ],
    "daily_accuracy": [
        ("LR", "2024-05-02", 1, 0, 0.0),
        ("RF", None, 2, 1, 50.0),
        ("RF", "2024-05-01", 2, 1, 50.0),
    ],
    "error_words": [("LR", "rain", 1, 1, 100.0), ("RF", "sun", 3, 1, approx(100 / 3))],
    # One row of class 0 and three of class 1 make the smoothed denominators 3 and 5.
    "words_by_label": [("rain", 1, 1, approx(0.6)), ("sun", 0, 2, approx(1.8))],
    "train_file_audit": [("a", 4, 1, 1, 2, 0, 0, 0), ("b", 4, 0, 0, 0, 1, 1, 2)],
    "model_agreement": [
        (0.0, 0.0, 0.0, 1, 1, approx(1 / 7)),
        (0.0, 0.0, 1.0, 2, 1, approx(2 / 7)),
        (1.0, 0.0, 1.0, 1, 1, approx(1 / 7)),
        (1.0, 1.0, 1.0, 3, 2, approx(3 / 7)),
    ],
    "word_sentiment": [
        ("bad", 1, 0, 0, 0),
        ("day", 2, 1, 0, 1),
        ("good", 3, 3, 2, 3),
        ("superb", 1, 1, 1, 1),
    ],
    "stream_fanout": [
        (1, 3, 6, 2, 1, 2),
        (2, 0, 6, 0, 0, 2),
        (3, 1, 3, 1, 1, 1),
        (4, 3, 6, 1, 1, 1),
    ],
    "stream_hourly_sentiment": [
        (model, hour, message_count, positive_count)
        for model, positive_counts in (
            ("ANN", (2, 1, 3)),
            ("LR", (2, 0, 1)),
            ("RF", (2, 1, 1)),
        )
        for (hour, message_count), positive_count in zip(HOURS.items(), positive_counts)
    ],
    "feature_range_drift": [
        ("2024-05-01", 0, 4, 1, 0, approx(-2 / 3), 1.0, approx(11 / 24)),
        *[("2024-05-01", feature, 4, 0, 0, 0.0, 0.0, 0.0) for feature in range(1, 9)],
        ("2024-05-09", 0, 3, 0, 1, 0.0, 2.0, approx(2 / 3)),
        *[("2024-05-09", feature, 3, 0, 0, 0.0, 0.0, 0.0) for feature in range(1, 9)],
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("tiny")
    for name, records in TABLES.items():
        pq.write_table(
            create_df(spark, SCHEMAS[name], *records).toArrow(),
            table_dir / f"{name}.parquet",
        )
    return str(table_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_values(spark, tiny_dir, name):
    result_df = discover_jobs()[name](spark, tiny_dir)
    assert rows(result_df.orderBy(result_df.columns)) == EXPECTED[name]

import re

from tests.helpers import row_counts, collect_column, messages, rows, create_df
from tonewire.operators import prepare


def test_normalize_input_standardizes_text_and_label_columns(spark):
    input_df = create_df(
        spark, "id int, Body string, Mood string", (1, " Hi ", " 1"), (2, None, "pos")
    )
    result = prepare.normalize_input(input_df, "Body", "Mood")
    assert result.dtypes == [
        ("id", "int"),
        ("sentences", "string"),
        ("label", "double"),
    ]
    assert rows(result) == [(1, " Hi ", 1.0), (2, "", None)]


def test_label_column_is_optional(spark):
    result = prepare.normalize_input(
        create_df(spark, "body string, mood int", ("a", 1)), "body"
    )
    assert result.dtypes == [("sentences", "string"), ("mood", "int")]


def test_normalize_input_replaces_existing_standard_columns(spark):
    schema = "sentences string, label string, body string, mood double"
    input_df = create_df(
        spark, schema, ("old", "old", "new", 1.0), ("old", "old", "x", float("nan"))
    )
    assert rows(prepare.normalize_input(input_df, "body", "mood")) == [
        ("new", 1.0),
        ("x", None),
    ]


def test_labels_are_profiled_and_filtered(spark):
    labelled_df = create_df(
        spark, "label double", (1.0,), (1.0,), (2.0,), (0.0,), (None,)
    )
    assert collect_column(prepare.distinct_labels(labelled_df)) == [0.0, 1.0, 2.0]
    assert collect_column(prepare.filter_valid_labels(labelled_df)) == [1.0, 1.0, 0.0]
    assert set(row_counts(prepare.label_distribution(labelled_df))) == {
        (1.0, 2, 0.4),
        (2.0, 1, 0.2),
        (0.0, 1, 0.2),
        (None, 1, 0.2),
    }


def test_rows_share_one_processing_timestamp(spark):
    (timestamp,) = set(
        collect_column(
            prepare.stamp_datetime(messages(spark, "a", None)).select("datetime")
        )
    )
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", timestamp)

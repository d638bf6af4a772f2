from pathlib import Path

import pytest

from tests.helpers import row_counts, list_part_files, rows, create_df
from tonewire.sources.output import OutputFolder
from tonewire.streaming import recovery

NOON = "2024-02-28 12:00:00"
LINES_SCHEMA = "run_id long, error_no int, line string"


def test_lines_are_split_at_last_comma(spark):
    # Synthetic lines; the last four are deliberately malformed.
    lines = [f'a, "b\\,{NOON}', f",{NOON}", f"null,{NOON}"]
    lines += [NOON, "", f"x,{NOON} ", "x,2024-02-28 12"]
    parsed_df = recovery.parse_failed_lines(
        create_df(spark, "line string", *zip(lines))
    )
    assert rows(parsed_df.select("status", "datetime", "sentences")) == [
        ("replayed", NOON, 'a, "b\\'),
        ("replayed", NOON, ""),
        ("replayed", NOON, "null"),
        *[("rejected", None, None)] * 4,
    ]


def test_replay_is_idempotent_and_preserves_existing_rows(
    spark, tmp_path, saved_models
):
    output = OutputFolder(spark, str(tmp_path))
    models = saved_models.only("LR")
    log = output.prediction_log("LR")
    log.write(create_df(spark, log.schema, (NOON, "live", "1.0")), "run=1/batch=0")
    first_failure = [(1, 0, f"same,{NOON}"), (1, 0, f"same,{NOON}"), (1, 0, "cut of")]
    second_failure = [(2, 0, f"later,{NOON}")]
    for lines in (first_failure, first_failure + second_failure, second_failure):
        recovery.replay_failed_lines(
            create_df(spark, LINES_SCHEMA, *lines), models, output
        )
    logged_counts = row_counts(log.read().drop("prediction"))
    assert logged_counts == {(NOON, "live"): 1, (NOON, "same"): 2, (NOON, "later"): 1}
    rejected_df = spark.read.parquet(output.errors.rejected_path)
    assert rows(rejected_df.drop("replay")) == [(1, 0, "cut of")]


def test_replay_raises_if_replayed_failure_has_new_lines(spark, tmp_path, saved_models):
    output = OutputFolder(spark, str(tmp_path))
    models = saved_models.only("LR")
    lines = [(1, 0, f"first,{NOON}"), (1, 0, f"added,{NOON}")]
    recovery.replay_failed_lines(
        create_df(spark, LINES_SCHEMA, lines[0]), models, output
    )
    with pytest.raises(ValueError, match="other lines"):
        recovery.replay_failed_lines(
            create_df(spark, LINES_SCHEMA, *lines), models, output
        )
    assert output.prediction_log("LR").read().count() == 1


def test_retry_overwrites_replay_interrupted_before_ledger_commit(
    spark, tmp_path, saved_models
):
    output = OutputFolder(spark, str(tmp_path))
    models = saved_models.only("LR")
    log = output.prediction_log("LR")
    log.write(create_df(spark, log.schema, (NOON, "text", "1.0")), "replay=1")
    Path(output.errors.ledger_path, "replay=1").mkdir(parents=True)
    recovery.replay_failed_lines(
        create_df(spark, LINES_SCHEMA, (1, 0, f"text,{NOON}")), models, output
    )
    assert log.read().count() == 1


def test_replay_limits_output_file_count(spark, tmp_path, saved_models):
    output = OutputFolder(spark, str(tmp_path))
    lines_df = create_df(
        spark,
        LINES_SCHEMA,
        *[(1, error_no, f"text,{NOON}") for error_no in range(1000)],
    )
    recovery.replay_failed_lines(lines_df, saved_models.only("LR"), output)
    log = output.prediction_log("LR")
    assert log.read().count() == 1000
    assert len(list_part_files(log.path)) <= spark.sparkContext.defaultParallelism


def test_rescoring_overwrites_previous_output(spark, tmp_path, saved_models):
    predictions_df = create_df(
        spark,
        "model string, datetime string, sentences string, prediction string",
        ("LR", "garbled", ' love it so much, "great" ', "0.0"),
        ("RF", None, "so very sad today", "?"),
        ("other", NOON, "x", "1.0"),
    )
    output = OutputFolder(spark, str(tmp_path))
    for _ in range(2):
        recovery.rescore_predictions(predictions_df, saved_models, output)
    assert row_counts(output.logged_predictions()) == {
        ("LR", "garbled", ' love it so much, "great" ', "1.0"): 1,
        ("RF", None, "so very sad today", "0.0"): 1,
    }

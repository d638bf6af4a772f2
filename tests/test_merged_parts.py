"""Check that merged predictions use size-bounded part files, so no task reads an entire log."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from tests.helpers import row_counts, list_part_files
from tonewire import app
from tonewire.plans import inputs, streams
from tonewire.sources import logs
from tonewire.sources.output import OutputFolder
from tonewire.sources.tables import Tables

PART_BYTES = 20_000


@pytest.fixture
def output(spark, tmp_path, monkeypatch):
    output_folder = OutputFolder(spark, str(tmp_path / "output"))
    monkeypatch.setattr(logs, "MERGED_PART_BYTES", PART_BYTES)
    monkeypatch.setattr(inputs, "new_output", lambda spark: output_folder)
    return output_folder


def assert_split_into_parts(output, *models):
    for model in models:
        sizes = [
            file.stat().st_size
            for file in list_part_files(output.merged_output(model).path)
        ]
        assert len(sizes) > 2 and max(sizes) < 1.1 * PART_BYTES


def test_part_files_preserve_rows_and_explicit_file_count_takes_precedence(
    spark, output
):
    log = output.prediction_log("LR")
    Path(log.path).mkdir(parents=True)
    # Synthetic data: a file several times the part size, a truncated file and multiline records.
    contents = [
        "".join(f"t,text {n},1.0\n" for n in range(5_000)),
        't,"cut',
        't,"a\nb",0\n' * 999,
    ]
    for i, content in enumerate(contents):
        Path(log.path, f"{i}.csv").write_text(content)
    for _ in range(2):
        output.merge_predictions(in_parts=True)
    assert_split_into_parts(output, "LR")
    merged_counts = row_counts(output.merged_output("LR").read())
    assert merged_counts == row_counts(log.read()) and merged_counts.total() == 6_000
    OutputFolder(spark, output.path, files=1).merge_predictions(in_parts=True)
    assert len(list_part_files(output.merged_output("LR").path)) == 1


def test_run_with_saved_models_writes_bounded_part_files(spark, small_dir, output):
    result_df = streams.sentiment_app_saved_run(spark, small_dir)
    assert_matches_sql(result_df, streams.SENTIMENT_APP_SAVED_RUN_SQL, small_dir)
    assert_split_into_parts(output, "RF", "LR", "ANN")
    assert len(list_part_files(output.word_report_path)) == 1


def test_stream_classify_writes_bounded_part_files(spark, small_dir, output):
    result_df = streams.stream_classify(spark, small_dir)
    assert_matches_sql(result_df, streams.STREAM_CLASSIFY_SQL, small_dir)
    assert_split_into_parts(output, "RF", "LR", "ANN")


def test_timed_run_writes_bounded_part_files(spark, small_dir, output, monkeypatch):
    monkeypatch.setattr(
        app, "timedelta", lambda minutes: timedelta(milliseconds=minutes)
    )
    result_df = streams.stream_timed_run(spark, small_dir)
    assert_matches_sql(result_df, streams.SENTIMENT_APP_SAVED_RUN_SQL, small_dir)
    assert_split_into_parts(output, "RF", "LR", "ANN")


def test_timed_run_splits_large_word_report_into_sorted_part_files(
    spark, small_dir, output, monkeypatch
):
    monkeypatch.setattr(
        app, "timedelta", lambda minutes: timedelta(milliseconds=minutes)
    )
    monkeypatch.setattr(logs, "SMALL_LOG_BYTES", 8_000)
    result_df = streams.stream_timed_run(spark, small_dir)
    assert_matches_sql(result_df, streams.SENTIMENT_APP_SAVED_RUN_SQL, small_dir)
    files = list_part_files(output.word_report_path)
    assert len(files) > 2 and max(file.stat().st_size for file in files) < 12_000
    records = [
        line.split("\t") for file in files for line in file.read_text().splitlines()[1:]
    ]
    assert records == sorted(records, key=lambda record: (-int(record[1]), record[0]))


def test_run_with_training_writes_bounded_part_files(
    spark, small_dir, tmp_path, output
):
    tables = Tables(spark, small_dir)
    training_dir = str(tmp_path / "training")
    tables.read("train_lines").select("line").write.text(training_dir)
    model_source = app.ModelSource(str(tmp_path / "models"), ["NB"], training_dir)
    app.run_application(
        inputs.read_feed_stream(tables), 5, model_source, output, follow=False
    )
    assert output.merged_predictions().count() == tables.read("feed_messages").count()
    assert_split_into_parts(output, "NB")

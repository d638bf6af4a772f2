"""End-to-end tests for the command-line interface."""

import csv

import pytest
from pytest import approx

from tests.helpers import (
    list_part_files,
    rows,
    read_table_rows,
    read_stop_words,
    word_counts,
)
from tonewire import app
from tonewire.cli import main
from tonewire.sources.output import OutputFolder
from tonewire.sources.streams import read_file_stream
from tonewire.streaming.runner import STOP_WHEN_DRAINED

FEED = [
    "So very happy today, love it so much",
    "so very sad today",
    "",
    "so very sad today",
]


def read_output(folder, **dialect):
    (file,) = list_part_files(folder)
    return list(csv.reader(file.read_text("utf-8").splitlines(), **dialect))


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize("minutes", ["0", "-1", "1.5", "soon", "", "１"])
def test_cli_rejects_invalid_time_limit(capsys, minutes):
    with pytest.raises(SystemExit):
        main(["run", minutes, "--inbox", "inbox"])
    assert "not a positive whole number" in capsys.readouterr().err


@pytest.mark.parametrize("minutes", [0, -1, 1.5, "1", True, None])
def test_run_application_rejects_invalid_time_limit(minutes):
    with pytest.raises(ValueError, match="positive whole number"):
        app.run_application(None, minutes, app.ModelSource("models"), None)


@pytest.mark.parametrize(
    "feed", [[], ["--socket", "9000"], ["--socket", "a:1", "--inbox", "b"]]
)
def test_run_requires_exactly_one_valid_feed(feed):
    with pytest.raises(SystemExit):
        main(["run", "1", *feed])


def test_first_run_trains_and_later_runs_load_models_and_accumulate_output(
    spark, tmp_path, medium_dir, inbox
):
    lines = (row["line"] for row in read_table_rows(medium_dir, "train_lines"))
    (tmp_path / "train.csv").write_text("\n".join(lines), "utf-8")
    output_dir = tmp_path / "output"
    models_dir = tmp_path / "models"
    command = [
        "run",
        "10",
        "--until-drained",
        f"--inbox={inbox}",
        f"--output={output_dir}",
    ]
    command += [f"--models={models_dir}", "--classifiers", "LR", "NB"]

    (inbox / "first.txt").write_text("\n".join(FEED) + "\n")
    main([*command, f"--training={tmp_path / 'train.csv'}"])
    model_files = list_part_files(models_dir)
    (inbox / "second.txt").write_text("happy again\n")
    main([*command, f"--training={tmp_path / 'gone.csv'}"])

    assert list_part_files(models_dir) == model_files
    header, *report = read_output(output_dir / "words/report", delimiter="\t")
    counts = word_counts([*FEED, "happy again"], read_stop_words(medium_dir))
    assert header == ["word", "count"]
    assert report == [
        [w, str(counts[w])] for w in sorted(counts, key=lambda w: (-counts[w], w))
    ]
    merged = read_output(output_dir / "predictions/model=LR/merged")
    assert sorted(text for _, text, _ in merged) == sorted([*FEED, "happy again"])
    predictions_by_text = {text: prediction for _, text, prediction in merged}
    assert (predictions_by_text[FEED[0]], predictions_by_text[FEED[1]]) == (
        "1.0",
        "0.0",
    )


def test_run_without_messages_writes_empty_outputs(spark, tmp_path, small_dir, inbox):
    options = [f"--output={tmp_path}", f"--models={small_dir}"]
    main(["run", "1", "--until-drained", f"--inbox={inbox}", *options])
    main(["retry", *options])
    assert read_output(tmp_path / "words/report", delimiter="\t") == [["word", "count"]]
    for model in ("RF", "LR", "ANN"):
        assert read_output(tmp_path / f"predictions/model={model}/merged") == []


def test_non_resumable_run_does_not_affect_other_runs(
    spark, tmp_path, saved_models, inbox
):
    (inbox / "a.txt").write_text("sun\n")
    feed_df = read_file_stream(spark, str(inbox))
    output = OutputFolder(spark, str(tmp_path / "output"))
    counts = []
    for start_mode in (
        app.Start.ONCE,
        app.Start.RESUME,
        app.Start.RESUME,
        app.Start.ANEW,
    ):
        app.process_feed(
            feed_df, saved_models.only("LR"), output, STOP_WHEN_DRAINED, start_mode
        )
        counts.append(output.word_report().first()["count"])
    assert counts == [1, 2, 2, 3]


def test_train_raises_on_missing_training_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no training files"):
        main(["train", f"--models={tmp_path}", f"--training={tmp_path / 'gone.csv'}"])


def test_evaluate_requires_only_labelled_files(spark, tmp_path):
    (tmp_path / "RF.csv").write_text(
        'sentences,prediction,label\n"a, b",1.0,1\nc,1.0,0\n'
    )
    main(["evaluate", str(tmp_path / "RF.csv"), f"--to={tmp_path / 'report'}"])
    assert sorted(rows(spark.read.parquet(str(tmp_path / "report")))) == [
        ("RF", 0.0, 50.0, None, 0.0, None),
        ("RF", 1.0, 50.0, 50.0, 100.0, approx(2 / 3)),
    ]


@pytest.mark.parametrize("text", ["one line", '"two\nlines"'])
def test_evaluate_counts_single_line_and_multiline_records_consistently(
    spark, tmp_path, text
):
    # Synthetic test data: a valid record, then one with an extra field and one with a missing field.
    records = f"sentences,prediction,label\n{text},1.0,1\nb,0.0,0,extra\nc,1.0\nd,0,0\n"
    (tmp_path / "RF.csv").write_text(records)
    main(["evaluate", str(tmp_path / "RF.csv"), f"--to={tmp_path / 'report'}"])
    assert {
        row.accuracy for row in spark.read.parquet(str(tmp_path / "report")).collect()
    } == {75}


def test_training_files_without_valid_rows_produce_empty_report(spark, tmp_path):
    (tmp_path / "train.csv").write_text("1,maybe,text\n")
    source = app.ModelSource(
        str(tmp_path / "models"), training_files=str(tmp_path / "train.csv")
    )
    assert (
        source.training_fit(spark).collect() == []
        and not (tmp_path / "models").exists()
    )


def test_logged_predictions_are_labelled_by_majority_vote_and_evaluated(
    spark, tmp_path
):
    votes = ["1,1,yes", "2,1,yes", "3,0,yes", "4,0,no", "5,0,tie", "6,1,tie", "7,1,"]
    (tmp_path / "classes.csv").write_text("\n".join(votes))
    (log_dir := tmp_path / "output/predictions/model=RF/log").mkdir(parents=True)
    texts = ["yes", "yes", "yes", "no", "tie", "Yes", ""]
    (log_dir / "old.csv").write_text("".join(f"noon,{text},1.0\n" for text in texts))
    for _ in range(2):
        main(
            [
                "label",
                f"{tmp_path}/classes.csv",
                f"{tmp_path}/to",
                f"--output={tmp_path}/output",
            ]
        )
    main(["evaluate", f"{tmp_path}/to/labelled/model=RF", f"--to={tmp_path}/report"])
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert set(rows(report_df.select("model", "accuracy"))) == {("RF", 75.0)}
    _, *unlabelled = read_output(tmp_path / "to/unlabelled/model=RF")
    assert sorted(row[1] for row in unlabelled) == ["", "Yes", "tie"]


def test_compact_and_consolidate_run_standalone(spark, tmp_path):
    (tmp_path / "words/log").mkdir(parents=True)
    (tmp_path / "words/log/old.csv").write_text("word\tcount\nsun\t1\nsun\t1\n")
    main(["consolidate", f"--output={tmp_path}"])
    main(["compact", str(tmp_path / "compacted"), f"--output={tmp_path}"])
    for folder in ("words/report", "compacted"):
        assert read_output(tmp_path / folder, delimiter="\t") == [
            ["word", "count"],
            ["sun", "2"],
        ]


def test_error_files_are_replayed_once_and_can_be_rescored(spark, tmp_path, small_dir):
    timestamp = "2024-02-28 12:00:00"
    for i, text in enumerate(FEED[:2]):
        failure_dir = tmp_path / "errors" / f"failure{i}"
        failure_dir.mkdir(parents=True)
        # Synthetic test data: a complete line, a truncated line and a stack trace file.
        (failure_dir / "batch.csv").write_text(f"{text},{timestamp}\n{text},2024-\n")
        (failure_dir / "trace.txt").write_text(f"not a message,{timestamp}\n")
    options = [
        f"--output={tmp_path / 'output'}",
        f"--models={small_dir}",
        "--classifiers",
        "LR",
    ]
    for _ in range(2):
        main(["replay", str(tmp_path / "errors"), "1", *options])
    main(["rescore", str(tmp_path / "rescored"), *options])
    for folder in ("output", "rescored"):
        merged = read_output(tmp_path / folder / "predictions/model=LR/merged")
        assert sorted(merged) == [
            [timestamp, FEED[0], "1.0"],
            [timestamp, FEED[1], "0.0"],
        ]


def test_runs_job_by_name(spark, small_dir, capsys):
    main(["job", "row_count", small_dir])
    assert "ANN" in capsys.readouterr().out

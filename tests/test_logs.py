from collections import Counter
from pathlib import Path

import pytest

from tests.helpers import row_counts, list_part_files, rows, create_df
from tests.odd_rows import TEXTS
from tonewire.sources import logs
from tonewire.sources.output import OutputFolder

PREDICTIONS = [("2024-02-28 10:00:00", text, "1.0") for text in TEXTS] + [
    (None, None, None)
]


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


def counts(spark, **counts_by_word):
    return create_df(spark, "word string, count long", *counts_by_word.items())


def create_populated_log(spark, output, num_batches=3):
    log = output.prediction_log("LR")
    for batch_id in range(num_batches):
        log.write(create_df(spark, log.schema, *PREDICTIONS), f"run=1/batch={batch_id}")
    return log


def test_rewriting_partition_overwrites_only_that_partition(spark, output):
    log = output.word_log
    log.write(counts(spark, rain=1, sun=2), "run=1/batch=0")
    log.write(counts(spark, rain=99), "run=2/batch=0")
    log.write(counts(spark, rain=10), "run=2/batch=0")
    assert dict(rows(log.totals())) == {"rain": 11, "sun": 2}
    log.retract("run=1/batch=0")
    assert dict(rows(log.totals())) == {"rain": 10}


def test_report_skips_malformed_rows_in_unpartitioned_log(output):
    log_dir = Path(output.word_log.path)
    log_dir.mkdir(parents=True)
    # Synthetic data: a repeated header, malformed counts and rows with the wrong number of fields.
    (log_dir / "a.csv").write_text(
        "word\tcount\nsun\t1\nword\tcount\nrain\t 2\nrain\tx\n\t1\n"
    )
    (log_dir / "b.csv").write_text("word\tcount\nSun\t1\nrain\t01\nrain\nsun\t1\t1\n")
    output.consolidate()
    (report,) = list_part_files(output.word_report_path)
    assert report.read_text() == "word\tcount\nrain\t3\nSun\t1\nsun\t1\n"


@pytest.mark.parametrize(
    ("odd_word", "divided"), [(" é ", True), ("two\nlines", False)]
)
def test_large_report_is_sorted_and_round_trips(
    spark, output, monkeypatch, set_option, odd_word, divided
):
    monkeypatch.setattr(logs, "SMALL_LOG_BYTES", 100)
    set_option("spark.sql.files.maxPartitionBytes", "500")
    counts_by_word = {f"word{i}": i for i in range(300)} | {odd_word: 7}
    output.word_log.write(counts(spark, **counts_by_word), "run=1/batch=0")
    output.write_word_report()
    (file,) = list_part_files(output.word_report_path)
    assert file.read_text().startswith("word\tcount\nword299\t299\nword298\t298\n")
    assert sorted(rows(output.word_report())) == sorted(counts_by_word.items())
    assert (output.word_report().rdd.getNumPartitions() > 1) == divided


def test_compaction_preserves_runs_and_totals_without_int32_overflow(
    spark, tmp_path, output
):
    for partition in ("run=1/batch=0", "run=1/batch=1", "run=7/batch=0", "imported"):
        output.word_log.write(counts(spark, huge=2**31 - 1, sun=1), partition)
    source_files = list_part_files(output.word_log.path)
    for _ in range(2):
        compacted = output.word_log.compact_into(str(tmp_path / "compacted"))
    assert row_counts(compacted.totals()) == row_counts(output.word_log.totals())
    sun_counts_df = compacted.read_with_runs().filter("word = 'sun'")
    assert row_counts(sun_counts_df) == {
        (1, "sun", "2"): 1,
        (7, "sun", "1"): 1,
        (None, "sun", "1"): 1,
    }
    assert list_part_files(output.word_log.path) == source_files


@pytest.mark.parametrize("files", [1, 2, 5])
def test_merge_preserves_rows_and_source_files(spark, tmp_path, output, files):
    log = create_populated_log(spark, output)
    source_files = list_part_files(log.path)
    for _ in range(2):
        merged = log.merge_into(str(tmp_path / "merged"), files)
    assert len(list_part_files(merged.path)) == files
    assert row_counts(merged.read()) == Counter(
        (ts, text or None, pred) for ts, text, pred in PREDICTIONS * 3
    )
    assert list_part_files(log.path) == source_files


def test_merged_file_count_defaults_to_one_and_is_configurable(spark, output):
    create_populated_log(spark, output)
    for output_folder, num_files in (
        (output, 1),
        (OutputFolder(spark, output.path, files=2), 2),
    ):
        output_folder.consolidate()
        assert len(list_part_files(output.merged_output("LR").path)) == num_files


def test_unclosed_quote_in_truncated_file_does_not_corrupt_merge(tmp_path, output):
    log = output.prediction_log("LR")
    Path(log.path).mkdir(parents=True)
    # Synthetic data: a mix of complete files and files truncated by a crash.
    endings = [
        't,"cut off, here',
        "",
        't,"two\nlines, cut\n',
        't,"closed, \\"x\\"",0.0',
    ]
    for i, ending in enumerate(endings):
        Path(log.path, f"{i}.csv").write_text("t,text,1.0\n" * (100 - 9 * i) + ending)
    merged_counts = row_counts(log.merge_into(str(tmp_path / "merged")).read())
    assert merged_counts == row_counts(log.read()) and merged_counts.total() == 349


def test_rejects_target_path_overlapping_source_log(output):
    for target in (output.path, output.word_log.path, f"{output.word_log.path}/inside"):
        with pytest.raises(ValueError, match="apart"):
            output.word_log.compact_into(target)
    with pytest.raises(ValueError, match="apart"):
        output.prediction_log("LR").merge_into(f"{output.path}/predictions")


def test_missing_logs_produce_empty_outputs(output):
    output.consolidate(["RF"])
    assert [file.read_text() for file in list_part_files(output.word_report_path)] == [
        "word\tcount\n"
    ]
    assert [
        file.read_text() for file in list_part_files(output.merged_output("RF").path)
    ] == [""]
    assert rows(output.summary()) == [("model", "RF", 0, 0)]


def test_new_run_id_does_not_collide_with_logged_runs(spark, output):
    assert output.current_run() == 1
    output.word_log.write(counts(spark, sun=1), f"run={2**40}/batch=0")
    assert output.current_run() == output.new_run() == 2**40 + 1


def test_merge_copies_malformed_lines_without_splitting_files(
    tmp_path, output, set_option
):
    set_option("spark.sql.files.maxPartitionBytes", "16")
    log_dir = Path(output.prediction_log("LR").path)
    log_dir.mkdir(parents=True)
    # Synthetic data: too many fields, invalid UTF-8 and a multiline text field.
    multiline_text = b"".join(b"%d\n" % i for i in range(50))
    contents = [b"a,b,c,d,e\r\n\n\xff\xfe\n", b',"%b",\n' % multiline_text]
    for i, content in enumerate(contents):
        (log_dir / f"{i}.csv").write_bytes(content)
    output.prediction_log("LR").merge_into(str(tmp_path / "merged"))
    (merged_file,) = list_part_files(tmp_path / "merged")
    assert merged_file.read_bytes() in (
        contents[0] + contents[1],
        contents[1] + contents[0],
    )


def test_arbitrary_model_names_round_trip_through_directory_names(spark, output):
    names = ["", "_hidden", "a/b: c*%20"]
    output.merge_predictions(names)
    assert output.model_names() == names

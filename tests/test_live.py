import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from tests.helpers import (
    STOP_WORDS,
    FileStreamSource,
    list_part_files,
    rows,
    create_df,
    word_counts,
)
from tonewire.streaming import live

SCHEMA = "received_at timestamp_ntz, sentences string"
EARLY = datetime(2024, 2, 1, 9, 59, 59, 999_999)
LATE = datetime(2024, 3, 1, 10)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox", SCHEMA)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "live")


def list_versions(state_dir):
    return sorted(path.name for path in Path(state_dir).glob("version=*"))


def test_totals_are_upserted_and_last_seen_never_decreases(spark, inbox, folder):
    totals = live.WordTotals(spark, folder, STOP_WORDS)
    initial_df = create_df(
        spark, "word string, count int", ("sun", 5), ("sun", 1), ("Old", 2)
    )
    totals.start_from(initial_df)
    inbox.deliver((LATE, "sun sun"), (LATE, None))
    inbox.deliver((EARLY, "sun rain"))
    totals.consume(inbox.stream)
    totals.start_from(initial_df)
    assert sorted(rows(totals.read())) == [
        ("Old", 2, None),
        ("rain", 1, "2024-02-01 09:59:59"),
        ("sun", 8, "2024-03-01 10:00:00"),
    ]


def test_small_batches_rewrite_only_affected_buckets(spark, folder):
    totals = live.WordTotals(spark, folder, STOP_WORDS, buckets=16)
    totals.kept_versions = 1
    totals.start_from(
        spark.range(500).selectExpr("format_string('w%03d', id) word", "1 count")
    )
    initial_files = set(list_part_files(folder))
    totals.merge(batch_df := create_df(spark, SCHEMA, (LATE, "w007")), 0)
    live.WordTotals(spark, folder, STOP_WORDS, buckets=5).merge(batch_df, 1)
    assert (
        len(initial_files) == 16
        and len(initial_files - set(list_part_files(folder))) == 1
    )
    assert totals.read().count() == 500
    assert rows(totals.read().filter("count > 1").drop("last_seen")) == [("w007", 3)]


def test_batch_merge_is_idempotent(spark, folder):
    totals = live.WordTotals(spark, folder, STOP_WORDS)
    batch_df = create_df(spark, SCHEMA, (LATE, "sun"))
    for batch_id in (0, 0, 1, 0, 1):
        totals.merge(batch_df, batch_id)
    assert rows(totals.read().drop("last_seen")) == [("sun", 2)]


def test_uncommitted_version_is_ignored_and_overwritten(spark, folder):
    totals = live.WordTotals(spark, folder, STOP_WORDS)
    batch_df = create_df(spark, SCHEMA, (LATE, "sun"))
    totals.merge(batch_df, 0)
    Path(folder, "version=2").mkdir()
    # Simulate a partial file left by a crash during a write.
    Path(folder, "version=2", "part-0.parquet").write_text("cut off")
    assert rows(totals.read().drop("last_seen")) == [("sun", 1)]
    totals.merge(batch_df, 1)
    assert rows(totals.read().drop("last_seen")) == [("sun", 2)]


def test_retention_removes_only_versions_written_by_same_instance(spark, folder):
    batch_df = create_df(spark, SCHEMA, (LATE, "sun"))
    live.WordTotals(spark, folder, STOP_WORDS).merge(batch_df, 0)
    reopened_totals = live.WordTotals(spark, folder, STOP_WORDS)
    reopened_totals.kept_versions = 1
    for batch_id in (1, 2):
        reopened_totals.merge(batch_df, batch_id)
    assert list_versions(folder) == ["version=1", "version=3"]


def test_late_data_updates_top_words_of_old_window(spark, inbox, folder):
    top_words = live.HourlyTopWords(spark, folder, STOP_WORDS, size=1)
    inbox.deliver((EARLY, "sun wind"), (EARLY, "sun"), (LATE, "rain fog"))
    top_words.consume(inbox.stream)
    assert sorted(rows(top_words.read())) == [
        ("2024-02-01 09:00:00", 1, "sun", 2),
        ("2024-03-01 10:00:00", 1, "fog", 1),
    ]
    inbox.deliver((EARLY, "wind"))
    inbox.deliver((EARLY, "wind"))
    top_words.consume(inbox.stream)
    assert sorted(rows(top_words.read()))[0] == ("2024-02-01 09:00:00", 1, "wind", 3)


def test_state_recovers_from_crash_between_version_commit_and_checkpoint(
    spark, inbox, folder
):
    class CrashingTopWords(live.HourlyTopWords):
        def merge(self, batch_df, batch_id):
            super().merge(batch_df, batch_id)
            raise RuntimeError("lost before the checkpoint was written")

    inbox.deliver((LATE, "sun"))
    inbox.deliver((LATE, "sun"))
    with pytest.raises(StreamingQueryException):
        CrashingTopWords(spark, folder, STOP_WORDS).consume(inbox.stream)
    top_words = live.HourlyTopWords(spark, folder, STOP_WORDS)
    assert rows(top_words.read().select("word", "count")) == [("sun", 1)]
    top_words.consume(inbox.stream)
    assert rows(top_words.read().select("word", "count")) == [("sun", 2)]


def test_running_scores_aggregate_all_rows_instead_of_averaging_batches(
    spark, tmp_path, folder
):
    source = FileStreamSource(
        spark, tmp_path / "labelled", "model string, label string, prediction string"
    )
    running_scores = live.RunningScores(spark, folder)
    source.deliver(("m", "1", "1.0"))
    running_scores.consume(source.stream)
    assert rows(running_scores.read()) == [("m", 1, 1, 100.0, None, 1.0)]
    source.deliver(("m", "0", "1"), ("m", "1", "?"), ("m", None, None))
    running_scores.consume(source.stream)
    assert rows(running_scores.read()) == [("m", 4, 1, 25.0, None, approx(0.5))]


@pytest.mark.parametrize(
    "order", [sorted, lambda texts: sorted(texts, reverse=True), list]
)
def test_frequent_words_error_bounds_hold_for_any_input_order(spark, folder, order):
    rng = random.Random(5)
    texts = order([f"w{int(rng.paretovariate(0.4)):03}" for _ in range(1200)])
    sketch = live.FrequentWords(spark, folder, STOP_WORDS, tolerance=0.05)
    for batch_id, batch_texts in enumerate(
        [[None], texts[:500], texts[500:900], [], texts[900:]]
    ):
        sketch.merge(create_df(spark, "sentences string", *zip(batch_texts)), batch_id)

    exact_counts = word_counts(texts)
    result = sketch.read().collect()
    assert sketch.stored().count() <= sketch.counters + 1 < len(exact_counts)
    assert {row.total for row in result} == {1200}
    assert {word for word in exact_counts if exact_counts[word] >= 120} <= {
        row.word for row in result
    }
    assert all(
        exact_counts[word] >= 60 and 0 <= exact_counts[word] - estimate <= 60
        for word, estimate, _ in result
    )

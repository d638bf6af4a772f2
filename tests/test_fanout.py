import threading
import time
from contextlib import nullcontext
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import (
    STOP_WORDS,
    FileStreamSource,
    row_counts,
    collect_column,
    list_part_files,
    rows,
    create_df,
    word_counts,
)
from tonewire.sources.output import OutputFolder
from tonewire.streaming.fanout import FanOut
from tonewire.streaming.recovery import retry_failed_batches
from tonewire.streaming.sinks import PredictionWriter, WordCounter

SCHEMA = "delivery long, datetime string, sentences string"
NOON = "2024-02-28 12:00:00"


class Probe:
    """Spy sink that records each slot and calls ``action`` on the messages without writing output."""

    def __init__(self, action=lambda messages: None):
        self.action, self.slots = action, []

    def write(self, messages, slot):
        self.slots.append(slot)
        self.action(messages)

    def retract(self, slot):
        pass


def fail_on_poison(messages):
    if "poison" in collect_column(messages.select("sentences")):
        raise RuntimeError("cannot stomach this")


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox", SCHEMA)


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def counter(output):
    return WordCounter(output, STOP_WORDS)


def deliver(inbox, *batches):
    for delivery_id, texts in enumerate(batches):
        inbox.deliver(*[(delivery_id, NOON, text) for text in texts])


def read_logged_word_counts(output):
    return dict(rows(output.word_log.totals()))


def read_error_texts(output):
    return sorted(
        collect_column(output.errors.messages(SCHEMA).select("sentences")), key=str
    )


def test_empty_batch_writes_nothing(inbox, output, counter):
    deliver(inbox, [], ["sun"], [])
    FanOut(inbox.stream, output, [counter]).run()
    assert [slot.name for slot in Path(output.word_log.path, "run=1").iterdir()] == [
        "batch=1"
    ]


def test_report_preserves_batch_word_count_exceeding_int32(
    spark, output, counter, monkeypatch
):
    counts_df = create_df(spark, "word string, count long", ("sun", 2**31 + 5))
    monkeypatch.setattr("tonewire.streaming.sinks.count_words", lambda *_: counts_df)
    counter.write(create_df(spark, SCHEMA), "run=1/batch=0")
    output.write_word_report()
    assert rows(output.word_report()) == [("sun", 2**31 + 5)]


def test_resumed_run_skips_committed_batches_and_new_run_appends(
    inbox, output, counter
):
    probe = Probe()
    for text in ("sun rain", "sun"):
        deliver(inbox, [text])
        FanOut(inbox.stream, output, [counter, probe]).run()
    assert probe.slots == ["run=1/batch=0", "run=1/batch=1"]
    FanOut(inbox.stream, output, [counter], output.new_run()).run()
    assert read_logged_word_counts(output) == {"sun": 4, "rain": 2}


def test_failed_batch_is_rolled_back_from_all_logs_and_dead_lettered(
    inbox, output, counter, saved_models
):
    deliver(inbox, ["sun"], ["rain", "poison", None], ["wind"])
    writer = PredictionWriter(output, saved_models.only("LR"))
    FanOut(inbox.stream, output, [counter, writer, Probe(fail_on_poison)]).run()

    assert read_logged_word_counts(output) == {"sun": 1, "wind": 1}
    assert sorted(collect_column(output.logged_predictions().select("sentences"))) == [
        "sun",
        "wind",
    ]
    failed_row_counts = row_counts(output.errors.messages(SCHEMA))
    assert failed_row_counts == {
        (1, NOON, "rain"): 1,
        (1, NOON, "poison"): 1,
        (1, NOON, None): 1,
    }
    (report,) = output.errors.traces().collect()
    assert (report.slot, report.step, report.error) == (
        "run=1/batch=1",
        "Probe",
        "RuntimeError",
    )
    assert "fail_on_poison" in report.trace and "cannot stomach this" in report.trace


def test_task_error_fails_batch(inbox, output):
    deliver(inbox, [None])
    null_check_sink = Probe(
        lambda batch_df: batch_df.select(
            F.assert_true(F.isnotnull("sentences"))
        ).collect()
    )
    FanOut(inbox.stream, output, [null_check_sink]).run()
    assert read_error_texts(output) == [None]


def test_isolates_failing_deliveries_within_batch(inbox, output, counter):
    texts = {-4: ["sun"], 3: ["rain", "poison"], 4: ["sun wind"], 2**40: ["poison"]}
    inbox.deliver(
        *[
            (delivery_id, NOON, text)
            for delivery_id in texts
            for text in texts[delivery_id]
        ]
    )
    FanOut(
        inbox.stream, output, [counter, Probe(fail_on_poison)], delivery="delivery"
    ).run()
    assert read_logged_word_counts(output) == {"sun": 2, "wind": 1}
    assert read_error_texts(output) == ["poison", "poison", "rain"]


def test_job_count_is_independent_of_invalid_delivery_count(spark, inbox, output):
    strict_counter = WordCounter(output, STOP_WORDS, True)
    sc = spark.sparkContext
    job_counts = []
    for num_invalid in (5, 5_000):
        batch_df = create_df(
            spark,
            SCHEMA,
            *[(n, NOON, None if n < num_invalid else "sun") for n in range(5_001)],
        )
        sc.setLocalProperty("spark.jobGroup.id", f"{num_invalid} bad")
        FanOut(
            inbox.stream, output, [strict_counter], run=num_invalid, delivery="delivery"
        ).process(batch_df, 0)
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"{num_invalid} bad"))
        )
    assert job_counts[0] == job_counts[1] and read_logged_word_counts(output) == {
        "sun": 4_997
    }
    assert (len(read_error_texts(output)), output.errors.traces().count()) == (5_005, 2)


def test_null_text_fails_only_its_own_delivery(inbox, output):
    texts = {1: [None, "rain"], 2: ["", "sun"], 3: [None]}
    inbox.deliver(
        *[
            (delivery_id, NOON, text)
            for delivery_id in texts
            for text in texts[delivery_id]
        ]
    )
    strict_counter = WordCounter(output, STOP_WORDS, require_text=True)
    FanOut(inbox.stream, output, [strict_counter], delivery="delivery").run()
    assert (read_logged_word_counts(output), read_error_texts(output)) == (
        {"sun": 1},
        [None, None, "rain"],
    )


def test_reprocessed_batch_overwrites_previous_failure(
    spark, tmp_path, inbox, output, counter
):
    inbox.deliver((1, NOON, "sun"), (2, NOON, "poison"))
    batch_df = spark.read.parquet(str(tmp_path / "inbox"))
    for sinks in ([counter, Probe(fail_on_poison)], [counter]):
        FanOut(inbox.stream, output, sinks, run=1, delivery="delivery").process(
            batch_df, 0
        )
    assert (read_logged_word_counts(output), read_error_texts(output)) == (
        {"sun": 1, "poison": 1},
        [],
    )
    assert output.errors.traces().isEmpty()


def raise_interruption(spark):
    raise InterruptedError


def stop_from_outside(spark):
    (query,) = spark.streams.active
    threading.Thread(target=query.stop).start()
    while query.isActive:
        time.sleep(0.01)
    raise RuntimeError("job cancelled")


@pytest.mark.parametrize(
    ("interrupt", "ending"),
    [
        (raise_interruption, pytest.raises(StreamingQueryException)),
        (stop_from_outside, nullcontext()),
    ],
)
def test_interrupted_run_resumes_with_exactly_once_output(
    spark, inbox, output, counter, saved_models, interrupt, ending
):
    batches = [["sun", "sun"], ["rain sun"], ["wind", None]]
    deliver(inbox, *batches)
    probe = Probe(lambda _: len(probe.slots) == 2 and interrupt(spark))
    sinks = [counter, probe, PredictionWriter(output, saved_models.only("LR"))]

    with ending:
        FanOut(inbox.stream, output, sinks).run()
    assert (read_logged_word_counts(output), output.logged_predictions().count()) == (
        {"sun": 3, "rain": 1},
        2,
    )

    FanOut(inbox.stream, output, sinks).run()
    files = list_part_files(output.path)
    FanOut(inbox.stream, output, sinks).run()
    assert list_part_files(output.path) == files
    assert [slot[-1] for slot in probe.slots] == ["0", "1", "1", "2"]
    assert read_logged_word_counts(output) == word_counts(
        text for batch in batches for text in batch
    )
    assert (output.logged_predictions().count(), read_error_texts(output)) == (5, [])


def test_retry_recovers_each_failed_message_once(inbox, output, counter):
    retry_failed_batches(output, [counter])
    deliver(inbox, ["sun"], ["sun", "poison"])
    FanOut(inbox.stream, output, [counter, Probe(fail_on_poison)]).run()
    retry_failed_batches(output, [counter, Probe(fail_on_poison)])
    assert read_logged_word_counts(output) == {"sun": 1}
    for _ in range(2):
        retry_failed_batches(output, [counter])
        assert read_logged_word_counts(output) == {"sun": 2, "poison": 1}

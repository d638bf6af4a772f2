import os
import threading
import time
from collections import Counter
from datetime import timedelta

import pytest

from tests.helpers import (
    FileStreamSource,
    row_counts,
    collect_column,
    list_part_files,
    create_df,
)
from tonewire.sources import streams
from tonewire.sources.tables import Tables
from tonewire.streaming.replay import TableReplay
from tonewire.streaming.runner import StopCondition, StreamRun, archive_stream


def test_lines_are_archived_unchanged_exactly_once(spark, tmp_path):
    lines = ["", ' "quoted", \\ \t', "same", "same", "ζ 😀\u2028x"]
    (tmp_path / "inbox").mkdir()
    stream = streams.read_file_stream(spark, str(tmp_path / "inbox"))
    assert archive_stream(stream, str(tmp_path / "archive")).isEmpty()
    for name in ("a.txt", "b.txt"):
        (tmp_path / "inbox" / name).write_text("\n".join(lines) + "\n", "utf-8")
        archived_df = archive_stream(stream, str(tmp_path / "archive"))
    assert Counter(collect_column(archived_df)) == Counter(lines * 2)


def test_file_stream_reads_backfilled_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream = streams.read_file_stream(spark, str(tmp_path / "inbox"))
    for name, age_days in (("new", 0), ("old", 31)):
        (file := tmp_path / "inbox" / name).write_text(f"\ufeff\ufeff{name}\n", "utf-8")
        os.utime(file, (time.time() - age_days * 86_400,) * 2)
        archived_df = archive_stream(stream, str(tmp_path / "archive"))
    assert sorted(collect_column(archived_df)) == ["\ufeffnew", "\ufeffold"]


def test_socket_stream_has_sentences_column(spark):
    stream = streams.read_socket_stream(spark, "feed.example", 9)
    assert stream.isStreaming and stream.dtypes == [("sentences", "string")]


def test_table_stream_supports_different_file_layouts(
    spark, tmp_path, small_dir, odd_dir
):
    single_file = Tables(spark, small_dir)
    partitioned = Tables(spark, str(tmp_path))
    single_file.read("failed_lines").write.parquet(
        partitioned.path("failed_lines"), None, "run_id"
    )
    for index, tables in enumerate((single_file, Tables(spark, odd_dir), partitioned)):
        archived_df = archive_stream(
            streams.read_table_stream(tables, "failed_lines"),
            str(tmp_path / str(index)),
        )
        assert row_counts(archived_df) == row_counts(tables.read("failed_lines"))


def replayed_batches(replay, checkpoint_dir):
    batches = []
    for _ in range(2):
        run = StreamRun(replay.stream, str(checkpoint_dir))
        run.run(
            lambda batch_df, _: batches.append(sorted(collect_column(batch_df))),
            replay.until_done,
        )
    return batches


def test_replay_splits_table_into_bounded_batches(spark, tmp_path):
    spark.range(7_000, numPartitions=1).write.parquet(path := str(tmp_path / "table"))
    (part_file,) = list_part_files(path)
    replay = TableReplay(
        spark.read.parquet(path), "id", batch_bytes=part_file.stat().st_size // 7 + 1
    )
    batch_sizes = list(map(len, replayed_batches(replay, tmp_path / "checkpoint")))
    assert sum(batch_sizes) == 7_000 and batch_sizes == pytest.approx(
        [1_000] * 7, rel=0.1
    )


@pytest.mark.parametrize(
    ("keys", "arrivals"),
    [([], 0), ([5] * 4, 1), ([9, 1, 1, 4, 4, 4, 4, 7, -3, 2**40], 2), (range(60), 3)],
)
def test_replay_orders_keys_without_splitting_them_across_batches(
    spark, tmp_path, keys, arrivals
):
    batches = replayed_batches(
        TableReplay(create_df(spark, "key long", *zip(keys)), "key"), tmp_path
    )
    assert [key for batch in batches for key in batch] == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))
    assert len(batches) == arrivals


def test_follow_mode_reads_files_added_during_run(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox", "id long")
    processed_ids = []
    source.deliver((1,))
    run = StreamRun(source.stream, str(tmp_path / "checkpoint"))

    def process_batch(batch_df, batch_id):
        processed_ids.extend(collect_column(batch_df))
        if batch_id == 0:
            source.deliver((2,))
        else:
            run.finish()

    run.run(process_batch, StopCondition(timedelta(minutes=2), follow=True))
    assert processed_ids == [1, 2] and not spark.streams.active


def test_graceful_stop_completes_current_batch_and_restart_resumes(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox", "id long")
    processed_ids = []
    for row_id in range(3):
        source.deliver((row_id,))
    run = StreamRun(source.stream, str(tmp_path / "checkpoint"))

    def stop_during_batch(batch_df, batch_id):
        threading.Thread(target=run.finish).start()
        time.sleep(1.5)
        processed_ids.extend(collect_column(batch_df))

    run.run(stop_during_batch)
    assert processed_ids == [0]
    StreamRun(source.stream, str(tmp_path / "checkpoint")).run(
        lambda df, _: processed_ids.extend(collect_column(df))
    )
    assert processed_ids == [0, 1, 2]


def test_catch_up_mode_drains_multi_batch_backlog(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox", "id long")
    timeout = timedelta(milliseconds=1)
    for row_id in range(8):
        source.deliver((row_id,))
    archived_df = archive_stream(
        source.stream, str(tmp_path), StopCondition(timeout, follow=True, catch_up=True)
    )
    assert (
        sorted(collect_column(archived_df)) == list(range(8))
        and not spark.streams.active
    )


def test_idle_stream_stops_at_timeout(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox", "id long")
    start_time = time.monotonic()
    archived_df = archive_stream(
        source.stream,
        str(tmp_path / "archive"),
        StopCondition(timedelta(seconds=1), True),
    )
    assert (
        archived_df.isEmpty()
        and time.monotonic() - start_time >= 1
        and not spark.streams.active
    )


def test_timeout_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        StopCondition(timedelta(0))

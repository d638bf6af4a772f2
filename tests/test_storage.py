from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_counts
from tonewire import execution
from tonewire.sources import storage
from tonewire.sources.tables import Tables


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_path, second_path = (
        storage.create_scratch_folder(spark, "test") for _ in range(2)
    )
    configured_dir = spark.conf.get(storage.CHECKPOINT_SETTING, None)
    shared_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    assert first_path != second_path and first_path.startswith(shared_dir)
    assert Path(urlparse(first_path).path).is_dir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://a.example:7077", "local-cluster[2,1,512]"]
)
def test_cluster_requires_shared_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.create_scratch_folder(session, "test")


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        storage.OwnedFolder(spark, str(tmp_path))


def test_materialized_rows_are_computed_once(spark):
    materialized_df = storage.materialize(
        spark.range(5).select("id", F.current_timestamp()), "test"
    )
    assert row_counts(materialized_df) == row_counts(materialized_df)


def test_collect_bounded_enforces_row_limit(spark):
    assert execution.collect_bounded(spark.range(3), 3, "numbers").num_rows == 3
    with pytest.raises(ValueError, match="numbers: expected at most 3 rows"):
        execution.collect_bounded(spark.range(4), 3, "numbers")


def test_input_with_enough_partitions_is_not_shuffled(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert execution.ensure_parallelism(df) is df


def test_single_row_group_file_is_repartitioned_across_cores(
    spark, small_dir, set_option
):
    set_option("spark.sql.files.openCostInBytes", "1")
    df = Tables(spark, small_dir).read_spread("documents")
    non_empty_partitions = df.select(F.spark_partition_id()).distinct().count()
    assert non_empty_partitions == spark.sparkContext.defaultParallelism


def test_micro_batch_parallelism_respects_min_messages_per_task(spark):
    for size in (0, 1, 2 * execution.MIN_MESSAGES_PER_TASK - 1):
        batch_df = spark.range(size, numPartitions=1)
        assert execution.ensure_batch_parallelism(batch_df) is batch_df
    batch_df = spark.range(2 * execution.MIN_MESSAGES_PER_TASK, numPartitions=1)
    expected_partitions = min(2, spark.sparkContext.defaultParallelism)
    assert (
        execution.ensure_batch_parallelism(batch_df).rdd.getNumPartitions()
        == expected_partitions
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(9).count())
        )
    assert results == [9]


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    before = storage.create_scratch_folder(spark, "test")
    with storage.scratch_scope():
        inside = storage.create_scratch_folder(spark, "test")
        assert storage.exists(spark, inside)
    after = storage.create_scratch_folder(spark, "test")
    assert [storage.exists(spark, path) for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_default_settings_preserve_session_config_and_reset_on_exit(spark, set_option):
    set_option("spark.tonewire.chosen", "mine")
    keys = ["spark.tonewire.chosen", "spark.tonewire.open"]
    with execution.default_settings(spark, dict.fromkeys(keys, "default")):
        assert [spark.conf.get(key) for key in keys] == ["mine", "default"]
    assert [spark.conf.get(key, None) for key in keys] == ["mine", None]


def test_cloned_session_inherits_config_and_isolates_overrides(spark, set_option):
    set_option("fs.example.endpoint", "storage.example")
    clone = execution.clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert clone.conf.get("fs.example.endpoint") == "storage.example"
    assert [
        session.conf.get("spark.sql.shuffle.partitions") for session in (clone, spark)
    ] == ["3", "8"]


def test_success_marker_is_written_even_if_disabled_in_session(
    spark, tmp_path, set_option
):
    set_option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    storage.overwrite_table(spark.range(1), str(tmp_path))
    assert storage.is_complete(spark, str(tmp_path))

"""Utilities for the session's Hadoop file system and scratch storage shared by all executors."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tonewire.execution import default_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Compresses text-heavy scratch tables much better than Spark's default codec.
TEXT_CODEC = "zstd"

_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def get_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, for libraries unaware of the session's file system."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker written by ``overwrite_table``."""
    return exists(spark, f"{folder}/_SUCCESS")


def check_no_path_overlap(spark: SparkSession, target: str, source: str) -> None:
    """Raise if the paths are equal or nested, since Spark clears the target before writing."""
    resolved = (_resolve_path(spark, path) for path in (target, source))
    outer, inner = sorted(
        fs.makeQualified(path).toString().rstrip("/") + "/" for fs, path in resolved
    )
    if inner.startswith(outer):
        raise ValueError(
            f"{target} must lie apart from {source}, from which it is made"
        )


def check_target_not_input(rows: DataFrame, target: str) -> None:
    for source in {posixpath.dirname(unquote(file)) for file in rows.inputFiles()}:
        check_no_path_overlap(rows.sparkSession, target, source)


def overwrite_table(
    rows: DataFrame, folder: str, *partition_by: str, codec: str | None = None
) -> None:
    """Overwrite a Parquet table, writing the ``_SUCCESS`` marker that ``is_complete`` checks.

    The marker is enabled explicitly because some clusters disable it.
    """
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(folder, "overwrite", partition_by, codec)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return fs.getContentSummary(hadoop_path).getLength()


def list_partition_values(spark: SparkSession, folder: str, key: str) -> list[str]:
    """Return the sorted values of ``<key>=<value>`` partitions, or [] if ``folder`` is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        name.removeprefix(f"{key}=") for name in names if name.startswith(f"{key}=")
    )


def list_numeric_partitions(spark: SparkSession, folder: str, key: str) -> list[int]:
    """Return the numeric partition values of ``key`` in ascending order."""
    return sorted(
        int(value)
        for value in list_partition_values(spark, folder, key)
        if value.isdecimal()
    )


def list_complete_partitions(spark: SparkSession, folder: str, key: str) -> list[int]:
    """Return the values of the numeric partitions that have a ``_SUCCESS`` marker."""
    values = list_numeric_partitions(spark, folder, key)
    return [value for value in values if is_complete(spark, f"{folder}/{key}={value}")]


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def rename_part_files(spark: SparkSession, folder: str, suffix: str) -> None:
    """Replace the ``.txt`` extension of Spark's part files in ``folder`` with ``suffix``."""
    fs, hadoop_path = _resolve_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        if (name := status.getPath().getName()).endswith(".txt"):
            rename(
                spark,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix('.txt')}{suffix}",
            )


class OwnedFolder:
    """A folder created by this process. The library only removes folders that it owns."""

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, self._location = _resolve_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)
        self.path = path

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete the folder, or only ``subfolder`` if given."""
        hadoop_path = (
            self._location.suffix(f"/{subfolder}") if subfolder else self._location
        )
        self._file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = OwnedFolder(
        spark, Path(tempfile.gettempdir(), f"tonewire-{uuid.uuid4().hex}").as_uri()
    )
    temp_dir.remove_at_exit()
    sc.setCheckpointDir(temp_dir.path)
    return sc.getCheckpointDir()


_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so they do not accumulate."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder under ``spark.checkpoint.dir`` and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits, or on shutdown if there is none.
    """
    folder = OwnedFolder(spark, f"{_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}")
    if (cleanup_stack := _scope.get()) is None:
        folder.remove_at_exit()
    else:
        cleanup_stack.callback(folder.remove)
    return folder.path


def _write_and_reload(
    folder: str, rows: DataFrame, codec: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame, purpose: str, codec: str | None = None) -> DataFrame:
    """Compute ``rows`` once into a shared scratch table that survives executor loss."""
    return _write_and_reload(
        create_scratch_folder(rows.sparkSession, purpose), rows, codec
    )


@contextmanager
def keeping_only(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that materializes one result, and clean up the block's intermediate files.

    Shuffle files are deleted after each action, and scratch folders on exit.
    """
    folder = create_scratch_folder(spark, purpose)
    with scratch_scope(), default_settings(spark, _DROP_SHUFFLE_FILES):
        yield partial(_write_and_reload, folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``materialize``, this preserves partitions and their order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_shared_folder(rows.sparkSession))
    return rows.checkpoint()

"""Streaming message sources: text files, sockets and Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tonewire.columns import TEXT
from tonewire.sources import storage
from tonewire.sources.tables import SCHEMAS, Tables

# Input size per core for each micro-batch when processing a backlog of files.
BATCH_BYTES_PER_CORE = 128 * 1024**2

# By default Spark skips files a week older than the newest one, which would drop backfill data.
_UNLIMITED_FILE_AGE = "365000d"


def _file_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * cores)


def read_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new UTF-8 text files in ``folder``, one message per line.

    Files must be added atomically, by a rename, and are read regardless of age. A leading
    byte-order mark is stripped from a file's first message.
    """
    return (
        _file_reader(spark, files_per_batch)
        .text(folder, recursiveFileLookup=True)
        .toDF(TEXT)
    )


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream text from a TCP socket, one message per line.

    Sockets are not replayable: a run cannot be resumed, and lines that arrive during its last
    micro-batch are lost. Use a file source for feeds that need fault tolerance.
    """
    return (
        spark.readStream.format("socket")
        .options(host=host, port=port)
        .load()
        .toDF(TEXT)
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files in ``folder``."""
    reader = _file_reader(spark, files_per_batch).schema(schema)
    return reader.parquet(folder, recursiveFileLookup=True)


def read_table_stream(tables: Tables, name: str) -> DataFrame:
    """Read a stored table as a stream without copying it."""
    path = tables.path(name)
    if not storage.is_folder(tables.spark, path):
        # The file source only accepts a single file as a glob, so append an empty glob group.
        path += "{}"
    return _file_reader(tables.spark).schema(SCHEMAS[name]).parquet(path)

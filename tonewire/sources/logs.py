"""Streaming output logs: folders of delimited files that accumulate across runs.

Each write overwrites a single *slot*, a partition directory such as ``run=3/batch=7``. Writes are
therefore idempotent: retrying a micro-batch after a crash creates no duplicates. Readers load
all files under the log recursively, so a flat folder of part files is also a valid log.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.columns import DATETIME, PREDICTION, TEXT
from tonewire.operators import words
from tonewire.sources import storage
from tonewire.sources.delimited import (
    FILE_PATH,
    HEADED_TSV,
    PLAIN_CSV,
    Dialect,
    find_unsplittable_files,
    read_lines,
    read_unsplit_lines,
)
from tonewire.sources.tables import create_empty_table

WORD_COUNTS_SCHEMA = "word string, count long"

MAX_ROWS_PER_FILE = 1_000_000
SMALL_LOG_BYTES = 16 * 1024**2
MERGED_PART_BYTES = 128 * 1024**2


def build_string_schema(*columns: str) -> str:
    return ", ".join(f"`{name}` string" for name in columns)


class DelimitedLog:
    """A log whose schema is its own ``fields`` followed by the caller's ``tags`` columns."""

    dialect: Dialect
    fields: tuple[str, ...]
    parse_mode = "PERMISSIVE"

    def __init__(self, spark: SparkSession, path: str, tags: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.tags = tuple(tags)
        self.columns = (*self.fields, *self.tags)
        self.schema = build_string_schema(*self.columns)

    def write(self, rows: DataFrame, slot: str) -> None:
        self.dialect.write(
            rows.select(*self.columns),
            f"{self.path}/{slot}",
            maxRecordsPerFile=MAX_ROWS_PER_FILE,
        )

    def retract(self, slot: str) -> None:
        """Roll back a write by overwriting its slot with an empty DataFrame."""
        if storage.exists(self.spark, f"{self.path}/{slot}"):
            self.write(create_empty_table(self.spark, self.schema), slot)

    def read(self) -> DataFrame:
        """Read all rows as strings. Return an empty DataFrame if the log does not exist."""
        return self.read_with_runs().select(*self.columns)

    def read_with_runs(self) -> DataFrame:
        """Read all rows, adding a ``run`` column parsed from the file path (null if absent)."""
        if not storage.exists(self.spark, self.path):
            return create_empty_table(self.spark, f"run long, {self.schema}")
        log_df = self.dialect.read(
            self.spark, self.path, self.schema, mode=self.parse_mode
        )
        run_id = F.regexp_extract(
            "_metadata.file_path", r".*/run=(-?\d+)/", 1
        ).try_cast("long")
        return log_df.select(run_id.alias("run"), *self.columns)


class WordLog(DelimitedLog):
    """Partial word counts, stored as TSV files with a header."""

    dialect = HEADED_TSV
    fields = ("word", "count")
    parse_mode = "DROPMALFORMED"

    def write_counts(self, counts_df: DataFrame, slot: str) -> None:
        """Write counts, splitting any that overflow int32 across rows so they stay readable."""
        self.write(words.split_int32_overflow(counts_df), slot)

    def totals(self) -> DataFrame:
        return words.sum_counts(words.parse_valid_counts(self.read()))

    def totals_by_run(self) -> DataFrame:
        """Return the total ``count`` and number of ``log_rows`` per ``run`` and ``word``."""
        grouped = words.parse_valid_counts(self.read_with_runs()).groupBy("run", "word")
        return grouped.agg(
            F.sum("count").alias("count"), F.count("*").alias("log_rows")
        )

    def export_report(self, path: str, files: int = 1) -> None:
        """Overwrite ``path`` with the full vocabulary, sorted by count in descending order."""
        storage.check_no_path_overlap(self.spark, path, self.path)
        is_small = storage.size_in_bytes(self.spark, self.path) <= SMALL_LOG_BYTES
        self.dialect.export_sorted(
            self.totals(), path, words.report_order(), files, is_small
        )

    def export_report_in_parts(self, path: str) -> None:
        """Like ``export_report``, but with one file and task per ``SMALL_LOG_BYTES`` of input."""
        num_files = math.ceil(
            storage.size_in_bytes(self.spark, self.path) / SMALL_LOG_BYTES
        )
        self.export_report(path, max(1, num_files))

    def compact_into(self, path: str) -> "WordLog":
        """Overwrite ``path`` with a compacted log: same totals, fewest rows per run and word."""
        storage.check_no_path_overlap(self.spark, path, self.path)
        counts_df = words.sum_counts(
            words.parse_valid_counts(self.read_with_runs()), "run"
        )
        self.dialect.write(
            words.split_int32_overflow(counts_df),
            path,
            partition_by=["run"],
            partitionOverwriteMode="static",
            maxRecordsPerFile=MAX_ROWS_PER_FILE,
        )
        return WordLog(self.spark, path)


def read_word_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a word report, splitting a large one across tasks unless quoted words may span lines."""
    is_large = storage.size_in_bytes(spark, path) > SMALL_LOG_BYTES
    can_split = (
        is_large
        and spark.read.text(path).filter(F.col("value").contains('"')).isEmpty()
    )
    return HEADED_TSV.read(spark, path, WORD_COUNTS_SCHEMA, multiLine=not can_split)


class PredictionLog(DelimitedLog):
    """One model's predictions, stored as CSV files without a header."""

    dialect = PLAIN_CSV
    fields = (DATETIME, TEXT, PREDICTION)

    def merge_into(self, path: str, files: int = 1) -> "PredictionLog":
        """Overwrite ``path`` with the log's rows in ``files`` part files. The source log is kept.

        Whole files are copied line by line without a shuffle, even if malformed. An unclosed quote
        could absorb the next file's records, so unsplittable files are parsed and rewritten.
        """
        storage.check_no_path_overlap(self.spark, path, self.path)
        storage.make_folder(self.spark, self.path)
        lines_df = self._whole_records(read_unsplit_lines(self.spark, self.path, files))
        if files == 1 or files <= lines_df.rdd.getNumPartitions():
            lines_df.coalesce(files).write.mode("overwrite").text(path, lineSep="\n")
        else:
            self.dialect.write(self.read().repartition(files), path)
        return PredictionLog(self.spark, path, self.tags)

    def merge_in_parts(self, path: str) -> "PredictionLog":
        """Like ``merge_into``, but with roughly one file and task per ``MERGED_PART_BYTES``."""
        if storage.size_in_bytes(self.spark, self.path) <= MERGED_PART_BYTES:
            return self.merge_into(path)
        storage.check_no_path_overlap(self.spark, path, self.path)
        lines_df = self._whole_records(
            read_lines(self.spark, self.path, MERGED_PART_BYTES)
        )
        lines_df.write.mode("overwrite").text(path, lineSep="\n")
        return PredictionLog(self.spark, path, self.tags)

    def _whole_records(self, lines_df: DataFrame) -> DataFrame:
        """Replace the raw lines of unsplittable files with parsed and re-serialised records."""
        if not (unsplittable_files := find_unsplittable_files(self.spark, self.path)):
            return lines_df
        is_unsplittable = F.col(FILE_PATH).isin(unsplittable_files)
        parsed_df = self.dialect.read(
            lines_df.sparkSession, self.path, self.schema
        ).filter(is_unsplittable)
        return lines_df.filter(~is_unsplittable).union(
            parsed_df.select(self.dialect.record(*self.columns))
        )

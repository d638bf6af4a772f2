"""Readers and writers for delimited text files.

External files contain one record per line and may have malformed lines, which ``read_records``
drops. Files written by this library may contain arbitrary text, including line breaks, which
``Dialect`` round-trips unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.execution import clone_session
from tonewire.functions import ColumnOrName
from tonewire.functions.fields import ends_inside_quotes, field_value, split_fields
from tonewire.sources import storage

FILE_PATH = "_metadata.file_path"


def parse_records(
    lines_df: DataFrame, columns: Sequence[str], header: bool = False, sep: str = ","
) -> DataFrame:
    """Parse the ``line`` column into the given string ``columns``.

    Lines with the wrong field count are dropped, regardless of column pruning. Header lines are
    matched by content, so no records are lost from files that were concatenated or split.
    """
    if header:
        lines_df = lines_df.filter(F.col("line") != sep.join(columns))
    # Wrap the split in explode so it is evaluated once for both the filter and the projection.
    fields_df = lines_df.select(
        F.explode(F.array(split_fields("line", sep))).alias("fields")
    )
    return fields_df.filter(F.size("fields") == len(columns)).select(
        [field_value(F.get("fields", i)).alias(name) for i, name in enumerate(columns)]
    )


def read_records(
    spark: SparkSession,
    path: str,
    header: bool = False,
    sep: str = ",",
    columns: Sequence[str] | None = None,
    naming: Sequence[str] = (),
) -> DataFrame:
    """Read single-line records from a file or folder as strings, dropping malformed lines.

    If ``columns`` is omitted, they are inferred from the first non-blank line: a header supplies
    the names, otherwise they default to ``_c0``, ``_c1`` and so on. If ``naming`` is given, the
    header is any line containing those fields, with ``columns`` as the fallback if none matches.
    """
    lines_df = spark.read.text(path).toDF("line")
    if columns is None or naming:
        values = F.transform(split_fields("line", sep), field_value)
        candidates_df = lines_df.filter(F.trim("line") != "")
        for name in naming:
            candidates_df = candidates_df.filter(
                F.col("line").contains(name) & F.array_contains(values, name)
            )
        if first_row := candidates_df.select("line", values).first():
            columns = [
                (header and name) or f"_c{i}" for i, name in enumerate(first_row[1])
            ]
            lines_df = (
                lines_df.filter(F.col("line") != first_row["line"])
                if header
                else lines_df
            )
        elif columns is None:
            raise ValueError(f"{path} has no line to take the columns from")
    return parse_records(lines_df, columns, header, sep)


def find_unsplittable_files(spark: SparkSession, path: str) -> list[str]:
    """Return the CSV files under ``path`` that have a multiline record or an unclosed quote.

    All other files can be split or concatenated at any line boundary. The scan runs in parallel.
    """
    line = F.col("value")
    has_bare_cr = line.contains("\r") & line.rlike(r"\r(?!\z)")
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    paths_df = (
        lines_df.filter(ends_inside_quotes(line) | has_bare_cr)
        .select(FILE_PATH)
        .distinct()
    )
    return [row[0] for row in paths_df.collect()]


@dataclass(frozen=True)
class Dialect:
    """A UTF-8 CSV dialect that round-trips any text. Nulls and empty strings both read as null."""

    header: bool = False
    sep: str = ","

    @property
    def _options(self) -> dict[str, str | bool]:
        # An explicit line separator preserves carriage returns inside field values.
        return {
            "header": self.header,
            "sep": self.sep,
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    def read(
        self, spark: SparkSession, path: str, schema: str | None = None, **options
    ) -> DataFrame:
        """Read a file, or all files under a folder recursively.

        Records may span multiple lines, so each file is read by a single task. Logs cap their
        file size for this reason.
        """
        reader = spark.read.options(
            multiLine=True, recursiveFileLookup=True, **self._options
        )
        return reader.options(**options).csv(path, schema=schema)

    def write(
        self,
        rows: DataFrame,
        path: str,
        mode: str = "overwrite",
        partition_by: Sequence[str] = (),
        **options,
    ) -> None:
        """Write ``rows`` to a folder of part files in parallel."""
        writer = rows.write.mode(mode).partitionBy(*partition_by)
        writer.options(**self._options, **options).csv(path)

    def record(self, *columns: str) -> Column:
        """Serialise ``columns`` to a delimited record in the same format as ``write``."""
        options = {name: str(value) for name, value in self._options.items()}
        return F.to_csv(F.struct(*columns), options)

    def export_sorted(
        self,
        rows: DataFrame,
        path: str,
        sort_keys: Sequence[ColumnOrName],
        files: int = 1,
        small: bool = False,
    ) -> None:
        """Overwrite ``path`` with ``files`` part files, globally sorted in file name order.

        A single file is written by one task. Unless ``small`` is set, the rows are sorted in
        parallel first, so that task only has to concatenate the sorted partitions.
        """
        if files == 1 and not small:
            sorted_df = storage.checkpoint(rows.orderBy(*sort_keys)).coalesce(1)
        else:
            sorted_df = rows.repartitionByRange(files, *sort_keys).sortWithinPartitions(
                *sort_keys
            )
        self.write(sorted_df, path)

    def read_numbered(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a single-file export, adding each record's 1-based position as ``record_no``."""
        records_df = self.read(spark, path, schema)
        if len(records_df.inputFiles()) > 1:
            raise ValueError(f"{path} holds more than one file")
        return records_df.select(
            (F.monotonically_increasing_id() + 1).alias("record_no"), "*"
        )


def read_unsplit_lines(
    spark: SparkSession, folder: str, num_partitions: int
) -> DataFrame:
    """Read raw lines from all files under ``folder`` into about ``num_partitions`` even partitions.

    Files are never split, so the lines of a multiline record stay together and in order.
    """
    partition_bytes = 2**60
    if num_partitions > 1:
        files_df = spark.read.format("binaryFile").load(
            folder, recursiveFileLookup=True
        )
        max_file_bytes, total_bytes = files_df.agg(
            F.max("length"), F.sum("length")
        ).first()
        partition_bytes = max(max_file_bytes or 1, (total_bytes or 0) // num_partitions)
    return read_lines(spark, folder, partition_bytes)


def read_lines(spark: SparkSession, folder: str, partition_bytes: int) -> DataFrame:
    """Read all raw lines under ``folder``, combining small files and splitting large ones."""
    settings = {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "0",
    }
    reader = clone_session(spark, settings).read
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True)


PLAIN_CSV = Dialect()
HEADED_CSV = Dialect(header=True)
HEADED_TSV = Dialect(header=True, sep="\t")

"""Test helpers: small DataFrames, file streams and pure-Python reference text processing."""

import os
import re
from collections import Counter
from collections.abc import Collection, Iterable
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonewire.sources.streams import read_parquet_stream
from tonewire.sources.tables import create_small_table

STOP_WORDS = ["a", "and", "i", "it", "not", "of", "s", "t", "the", "this"]


def create_df(spark: SparkSession, schema: str, *records: tuple) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_small_table(
        spark, [dict(zip(columns, row, strict=True)) for row in records], schema
    )


def messages(spark: SparkSession, *texts: str | None) -> DataFrame:
    return create_df(spark, "message_id long, sentences string", *enumerate(texts))


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def row_counts(df: DataFrame) -> Counter:
    return Counter(rows(df))


def collect_column(df: DataFrame) -> list:
    return [row[0] for row in df.collect()]


def read_table_rows(table_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{table_dir}/{name}.parquet").to_pylist()


def read_stop_words(table_dir: str) -> set[str]:
    return {row["word"] for row in read_table_rows(table_dir, "stop_words")}


def list_part_files(folder: str | Path) -> list[Path]:
    return sorted(Path(folder).rglob("part-*"))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tokenize_text(text: str | None) -> list[str]:
    return re.findall(r"[a-z0-9_]+(?:-[a-z0-9_]+)?", (text or "").lower())


def words_of(text: str | None, stop_words: Collection[str] = STOP_WORDS) -> list[str]:
    return [token for token in tokenize_text(text) if token not in stop_words]


def bigrams_of(text: str | None) -> list[str]:
    return [" ".join(pair) for pair in pairwise(tokenize_text(text))]


def word_counts(
    texts: Iterable[str | None], stop_words: Collection[str] = STOP_WORDS
) -> Counter:
    return Counter(
        w for text in texts for w in set(words_of(text, stop_words)) if len(w) >= 3
    )


class FileStreamSource:
    """A directory of Parquet files read as a stream, one file per micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        folder.mkdir()
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._files = 0
        self.stream = read_parquet_stream(spark, str(folder), schema, files_per_batch=1)

    def deliver(self, *records: tuple) -> None:
        self._files += 1
        temp_path = self._folder / f".{self._files}"
        pq.write_table(
            create_df(self._spark, self._schema, *records).toArrow(), temp_path
        )
        os.utime(temp_path, (self._files, self._files))
        temp_path.rename(self._folder / f"{self._files}.parquet")

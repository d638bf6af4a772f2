"""Schemas and readers for Parquet tables, each stored as a file or folder ``<name>.parquet``."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonewire.execution import collect_bounded, ensure_parallelism
from tonewire.sources import storage

SCHEMAS = {
    "feed_messages": "message_id long, batch_id long, received_at timestamp_ntz, sentences string",
    "train_lines": "line_id long, file_name string, line string",
    "train_messages": "item_id long, sentiment string, sentiment_text string",
    "word_log": "run_id long, batch_id long, word string, word_count string",
    "prediction_log": (
        "run_id long, batch_id long, model string, datetime string, sentences string,"
        " prediction string"
    ),
    "classified_messages": (
        "row_id long, model string, datetime string, sentences string, prediction string,"
        " label string"
    ),
    "failed_lines": "line_id long, run_id long, error_no int, line string",
    "documents": "doc_id long, text string",
    "stop_words": "word string",
    "saved_vectors": "term string, vector array<double>",
    "saved_ranges": "block string, low array<double>, high array<double>",
    "saved_weights": (
        "unit_key string, model string, layer int, unit int, bias double, weights array<double>"
    ),
    "saved_trees": (
        "tree_id long, nodes array<struct<"
        "feature int, threshold double, left_at int, right_at int, share_one double>>"
    ),
}

# Stop words are embedded in the query plan as a literal, so the list must stay small.
MAX_STOP_WORDS = 50_000


def create_small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as model parameters."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    return create_small_table(spark, [], schema)


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return storage.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table with enough partitions for expensive per-row work, such as scoring."""
        df = self.read(name)
        cores = self.spark.sparkContext.defaultParallelism
        num_partitions = df.rdd.getNumPartitions()
        if cores / 2 < num_partitions <= 4 * cores:
            # Parquet row groups are not splittable, so very large ones leave most partitions empty.
            num_partitions = df.select(F.spark_partition_id()).distinct().count()
        return ensure_parallelism(df, num_partitions)

    def read_divided(self, name: str) -> DataFrame:
        """Read a table for callers that apply ``ensure_parallelism`` themselves.

        That function cannot detect empty partitions, so they are accounted for here.
        """
        df = self.read(name)
        cores = self.spark.sparkContext.defaultParallelism
        return self.read_spread(name) if 2 * df.rdd.getNumPartitions() > cores else df

    def stop_words(self) -> list[str]:
        return collect_bounded(self.read("stop_words"), MAX_STOP_WORDS, "stop list")[
            "word"
        ].to_pylist()

"""Input readers and temporary outputs shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.columns import DATETIME, LABEL, TEXT
from tonewire.execution import ensure_parallelism
from tonewire.operators import prepare
from tonewire.sources import streams
from tonewire.sources.output import OutputFolder
from tonewire.sources.storage import create_scratch_folder
from tonewire.sources.tables import Tables
from tonewire.streaming.fanout import FanOut
from tonewire.streaming.sinks import Sink


def feed(tables: Tables) -> DataFrame:
    """Read the feed messages and add the received date as ``day``."""
    return tables.read_spread("feed_messages").withColumn(
        "day", F.col("received_at").cast("date")
    )


def cast_day_to_string(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", F.col("day").cast("string"))


def stamp_received_time(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, the original received time and the text of replayed messages."""
    return prepare.stamp_datetime(messages, "received_at").select(
        *extra_cols, DATETIME, TEXT
    )


def read_feed_stream(tables: Tables, *extra_cols: str) -> DataFrame:
    return stamp_received_time(
        streams.read_table_stream(tables, "feed_messages"), *extra_cols
    )


def stream_feed_into(output: OutputFolder, tables: Tables, *sinks: Sink) -> None:
    """Stream the entire feed to ``sinks``, failing the job if any micro-batch fails."""
    FanOut(read_feed_stream(tables, *output.tags), output, sinks, carry_on=False).run()


def train_messages(tables: Tables) -> DataFrame:
    return prepare.normalize_input(
        tables.read("train_messages"), "sentiment_text", "sentiment"
    )


def read_partitioned_train_messages(tables: Tables) -> DataFrame:
    messages = tables.read_divided("train_messages")
    return prepare.normalize_input(messages, "sentiment_text", "sentiment")


def read_valid_train_messages(tables: Tables) -> DataFrame:
    return ensure_parallelism(prepare.filter_valid_labels(train_messages(tables)))


def read_hand_labelled(tables: Tables) -> DataFrame:
    """Read the hand-labelled messages, dropping the predictions from earlier models."""
    messages = tables.read_spread("classified_messages").select("row_id", TEXT, LABEL)
    return prepare.normalize_input(messages, TEXT, LABEL)


def load_labelled_predictions(tables: Tables) -> DataFrame:
    return prepare.with_numeric_classes(tables.read("classified_messages"))


def word_log(tables: Tables) -> DataFrame:
    return tables.read("word_log").withColumnRenamed("word_count", "count")


def new_output(spark: SparkSession, tags: Sequence[str] = ()) -> OutputFolder:
    return OutputFolder(spark, create_scratch_folder(spark, "output"), tags)

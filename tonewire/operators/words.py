"""Word statistics. A word's ``count`` is the number of messages that contain it.

All counts are partially aggregated before the shuffle, so a very common word or a viral
message costs one row per task.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewire.columns import TEXT
from tonewire.functions import scores, text
from tonewire.functions.values import parse_integer
from tonewire.operators.ranking import top_per_group

_INT_MAX = 2**31 - 1


def explode_content_words(
    messages: DataFrame, stop_words: Collection[str], *keep_cols: str
) -> DataFrame:
    """Explode to one row per message and distinct content ``word``, retaining ``keep_cols``."""
    words = F.explode(F.array_distinct(text.tokenize(TEXT))).alias("word")
    return messages.select(*keep_cols, words).filter(
        text.is_content_word("word", stop_words)
    )


def count_words(
    messages: DataFrame, stop_words: Collection[str], *group_cols: str
) -> DataFrame:
    """Compute the ``count`` of each content ``word``, grouped by ``group_cols``."""
    return (
        explode_content_words(messages, stop_words, *group_cols)
        .groupBy(*group_cols, "word")
        .count()
    )


def compute_term_frequencies(sequences: DataFrame) -> DataFrame:
    """Count the ``messages`` and total ``occurrences`` of each ``term`` in the ``terms`` arrays.

    Each array is prefixed with its distinct terms. This yields both counts in a single shuffle,
    without requiring a message id.
    """
    in_prefix = F.col("position") < F.col("different")
    # With an inner explode, Spark would add a filter that evaluates the arrays a second time.
    return (
        sequences.select("terms", F.array_distinct("terms").alias("once"))
        .select(
            F.size("once").alias("different"), F.concat("once", "terms").alias("listed")
        )
        .select("different", F.posexplode_outer("listed").alias("position", "term"))
        .dropna(subset="term")
        .groupBy("term")
        .agg(
            F.count_if(in_prefix).alias("messages"),
            F.count_if(~in_prefix).alias("occurrences"),
        )
    )


def compute_word_frequencies(
    messages: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Compute the ``count`` and total ``occurrences`` of each content ``word``."""
    frequencies = compute_term_frequencies(
        messages.select(text.tokenize(TEXT).alias("terms"))
    )
    content_words = frequencies.filter(text.is_content_word("term", stop_words))
    return content_words.toDF("word", "count", "occurrences")


def parse_valid_counts(word_log: DataFrame) -> DataFrame:
    """Parse a word log's ``count`` as an integer, dropping embedded headers and malformed rows."""
    parsed = word_log.withColumn("count", parse_integer("count"))
    return parsed.filter((F.col("word") != "") & F.col("count").isNotNull())


def sum_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the partial counts of each word, grouped by ``group_cols``."""
    return counts.groupBy(*group_cols, "word").agg(F.sum("count").alias("count"))


def split_int32_overflow(counts: DataFrame) -> DataFrame:
    """Split a ``count`` that overflows the word log's int32 range into as few rows as possible."""
    count = F.col("count")
    limit = F.when(count < 0, -_INT_MAX - 1).otherwise(_INT_MAX).cast("long")
    num_full_rows = F.call_function("div", F.abs(count) - 1, F.abs(limit)).cast("int")
    parts = F.array_append(
        F.array_repeat(limit, num_full_rows), count - num_full_rows * limit
    )
    return counts.withColumn("count", F.explode(parts))


def report_order() -> list[Column]:
    """Return the report sort order: count descending, then word in code point order."""
    return [F.desc("count"), F.asc("word")]


def words_by_label(messages: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Count each content word's messages in class 0 and 1, and compute its likelihood ratio.

    ``ratio`` is the word's message share in class 1 over class 0, both with add-one smoothing.
    """
    class_counts = messages.agg(
        F.array(scores.count_support(0.0), scores.count_support(1.0))
    ).scalar()
    class_zero_share = (F.col("zero_messages") + 1) / (F.get("sizes", 0) + 2)
    class_one_share = (F.col("one_messages") + 1) / (F.get("sizes", 1) + 2)
    return (
        explode_content_words(messages, stop_words, "label")
        .groupBy("word")
        .agg(
            scores.count_support(0.0).alias("zero_messages"),
            scores.count_support(1.0).alias("one_messages"),
        )
        .withColumn("sizes", class_counts)
        .withColumn("ratio", class_one_share / class_zero_share)
        .drop("sizes")
    )


def find_trending_words(
    messages: DataFrame, stop_words: Collection[str], k: int = 20
) -> DataFrame:
    """Find the ``k`` words with the largest day-over-day count increase for each date in ``day``.

    A day is skipped if the previous day has no messages to compare with.
    """
    previous_day_window = (
        Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    increase = F.col("messages") - F.col("previous_messages")
    trending = (
        count_words(messages, stop_words, "day")
        .withColumnRenamed("count", "messages")
        .withColumn(
            "previous_messages",
            F.coalesce(F.sum("messages").over(previous_day_window), F.lit(0)),
        )
        .filter(increase > 0)
    )
    comparable_days = messages.select(F.date_add("day", 1).alias("day")).distinct()
    return (
        top_per_group(trending, ["day"], [increase.desc(), "word"], k)
        .join(comparable_days, "day")
        .select("day", "rank", "word", "messages", "previous_messages")
    )


def error_words(
    scored: DataFrame, stop_words: Collection[str], *group_cols: str
) -> DataFrame:
    """Compute the prediction error rate for each content word found in a misclassified message."""
    return (
        explode_content_words(
            scored.withColumn("wrong", ~scores.is_correct()),
            stop_words,
            *group_cols,
            "wrong"
        )
        .groupBy(*group_cols, "word")
        .agg(F.count("*").alias("messages"), F.count_if("wrong").alias("wrong"))
        .filter(F.col("wrong") > 0)
        .withColumn("error_pct", scores.percent("wrong", "messages"))
    )

"""Batch jobs that compute word and phrase frequencies."""

from pyspark.sql import DataFrame, SparkSession

from tonewire.columns import TEXT
from tonewire.functions.values import format_day
from tonewire.operators import terms, words
from tonewire.operators.ranking import rank_by_count
from tonewire.plans import inputs, sql
from tonewire.sources.tables import Tables


def word_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the feed messages that contain each content word."""
    tables = Tables(spark, table_dir)
    return words.count_words(inputs.feed(tables), tables.stop_words())


WORD_FREQUENCY_SQL = (
    f"SELECT word, count(*) AS count FROM {sql.FEED_WORDS} GROUP BY word"
)


def word_ranking(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rank the feed's vocabulary by message count. Words with equal counts share a rank."""
    return rank_by_count(word_frequency(spark, table_dir))


WORD_RANKING_SQL = f"""
SELECT *, rank() OVER (ORDER BY count DESC) AS rank FROM ({WORD_FREQUENCY_SQL})"""


def document_word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute document frequency and total occurrences for each content word in ``documents``."""
    tables = Tables(spark, table_dir)
    documents_df = tables.read_spread("documents").withColumnRenamed("text", TEXT)
    return words.compute_word_frequencies(documents_df, tables.stop_words())


DOCUMENT_WORD_COUNTS_SQL = f"""
SELECT word, count(DISTINCT doc_id) AS count, count(*) AS occurrences
FROM (SELECT doc_id, unnest({sql.tokens("text")}) AS word FROM documents)
WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM stop_words)
GROUP BY word"""


def bigram_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the message count and total occurrences for each bigram in the feed."""
    bigrams_df = terms.bigram_sequences(inputs.feed(Tables(spark, table_dir)))
    return words.compute_term_frequencies(bigrams_df).withColumnRenamed(
        "term", "bigram"
    )


BIGRAM_FREQUENCY_SQL = f"""
SELECT term AS bigram, count(DISTINCT message_id) AS messages, count(*) AS occurrences
FROM {sql.message_terms("feed_messages")} WHERE block = 'bigram' GROUP BY term"""


def words_by_label(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare each content word's frequency across the labels of the training set."""
    tables = Tables(spark, table_dir)
    return words.words_by_label(
        inputs.read_valid_train_messages(tables), tables.stop_words()
    )


WORDS_BY_LABEL_SQL = f"""
WITH train AS {sql.VALID_TRAIN_MESSAGES}
SELECT word, count(*) FILTER (label = 0) AS zero_messages,
    count(*) FILTER (label = 1) AS one_messages,
    ((count(*) FILTER (label = 1) + 1) / (SELECT count(*) + 2 FROM train WHERE label = 1))
    / ((count(*) FILTER (label = 0) + 1) / (SELECT count(*) + 2 FROM train WHERE label = 0))
    AS ratio
FROM {sql.message_words("train")} GROUP BY word"""


def trending_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each day's top twenty words by day-over-day increase in message count."""
    tables = Tables(spark, table_dir)
    return inputs.cast_day_to_string(
        words.find_trending_words(inputs.feed(tables), tables.stop_words())
    )


TRENDING_WORDS_SQL = f"""
WITH daily AS (
    SELECT received_at::DATE AS day, word, count(*) AS messages FROM {sql.FEED_WORDS} GROUP BY ALL),
compared AS (
    SELECT today.*, coalesce(previous.messages, 0) AS previous_messages
    FROM daily today
    LEFT JOIN daily previous ON previous.word = today.word AND previous.day = today.day - 1
    WHERE today.day - 1 IN (SELECT received_at::DATE FROM feed_messages))
SELECT day::VARCHAR AS day,
    (row_number() OVER (PARTITION BY day ORDER BY previous_messages - messages, word))::INTEGER
        AS rank,
    word, messages, previous_messages
FROM compared WHERE messages > previous_messages QUALIFY rank <= 20"""


def approx_vocabulary_size(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate the number of distinct words and bigrams in the feed, per day and overall."""
    tables = Tables(spark, table_dir)
    feed_df = inputs.feed(tables).withColumn("period", format_day("received_at"))
    return terms.estimate_vocabulary_size(feed_df, tables.stop_words(), "period")

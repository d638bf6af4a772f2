"""Message preprocessing jobs: tokenization, column normalization and label profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.columns import TEXT
from tonewire.functions import text
from tonewire.operators import prepare, words
from tonewire.plans import inputs, sql
from tonewire.sources.labelled import LINE_KINDS, audit_training_lines
from tonewire.sources.tables import Tables

_FEED_TOKENS = f"""(
    SELECT message_id, {sql.tokens("sentences")} AS t, (SELECT list(word) FROM stop_words) AS stop
    FROM feed_messages)"""


def _tokenize_feed(tables: Tables) -> DataFrame:
    return inputs.feed(tables).select("message_id", text.tokenize(TEXT).alias("tokens"))


def _joined_tokens(tokenized: DataFrame) -> DataFrame:
    return tokenized.withColumns(
        {"tokens": F.array_join("tokens", " "), "token_count": F.size("tokens")}
    )


def tokenize(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each message's space-separated lowercase tokens and token count."""
    return _joined_tokens(_tokenize_feed(Tables(spark, table_dir)))


TOKENIZE_SQL = f"""
SELECT message_id, coalesce(array_to_string(t, ' '), '') AS tokens, len(t)::INTEGER AS token_count
FROM {_FEED_TOKENS}"""


def tokenize_min_length(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each message's tokens of at least three characters and their count."""
    tokenized = _tokenize_feed(Tables(spark, table_dir))
    return _joined_tokens(
        tokenized.withColumn("tokens", text.filter_by_min_length("tokens"))
    )


TOKENIZE_MIN_LENGTH_SQL = f"""
SELECT message_id, coalesce(array_to_string(t, ' '), '') AS tokens, len(t)::INTEGER AS token_count
FROM (SELECT message_id, [x FOR x IN t IF length(x) >= 3] AS t FROM {_FEED_TOKENS})"""


def remove_stop_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Remove stop words from each message and count the removed tokens."""
    tables = Tables(spark, table_dir)
    return (
        _tokenize_feed(tables)
        .withColumn("kept", text.without_stop_words("tokens", tables.stop_words()))
        .select(
            "message_id",
            F.array_join("kept", " ").alias("filtered"),
            (F.size("tokens") - F.size("kept")).alias("removed"),
        )
    )


REMOVE_STOP_WORDS_SQL = f"""
SELECT message_id, coalesce(array_to_string(kept, ' '), '') AS filtered,
    (len(t) - len(kept))::INTEGER AS removed
FROM (SELECT *, [x FOR x IN t IF NOT list_contains(stop, x)] AS kept FROM {_FEED_TOKENS})"""


def message_bigrams(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each message's ``|``-separated bigrams and bigram count."""
    return (
        _tokenize_feed(Tables(spark, table_dir))
        .select("message_id", text.ngrams("tokens").alias("bigrams"))
        .withColumns(
            {"bigrams": F.array_join("bigrams", "|"), "bigram_count": F.size("bigrams")}
        )
    )


MESSAGE_BIGRAMS_SQL = f"""
SELECT message_id, coalesce(array_to_string(b, '|'), '') AS bigrams, len(b)::INTEGER AS bigram_count
FROM (SELECT message_id, {sql.bigrams_expr("t")} AS b FROM {_FEED_TOKENS})"""


def ngrams(spark: SparkSession, table_dir: str) -> DataFrame:
    """Explode each message into one row per bigram, with the position of its first token."""
    tokenized = _tokenize_feed(Tables(spark, table_dir))
    exploded_bigrams = F.posexplode(text.ngrams("tokens")).alias("position", "ngram")
    return tokenized.select("message_id", exploded_bigrams)


NGRAMS_SQL = f"""
SELECT message_id, unnest(range(len(b)))::INTEGER AS position, unnest(b) AS ngram
FROM (SELECT message_id, {sql.bigrams_expr("t")} AS b FROM {_FEED_TOKENS})"""


def content_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Filter each message's tokens by minimum length, count them, then remove stop words."""
    tables = Tables(spark, table_dir)
    return _tokenize_feed(tables).select(
        "message_id",
        F.size(text.filter_by_min_length("tokens")).alias("long_tokens"),
        F.array_join(
            text.filter_content_words("tokens", tables.stop_words()), " "
        ).alias("words"),
    )


CONTENT_WORDS_SQL = f"""
SELECT message_id, len(t)::INTEGER AS long_tokens,
    coalesce(array_to_string([x FOR x IN t IF NOT list_contains(stop, x)], ' '), '') AS words
FROM (SELECT message_id, stop, [x FOR x IN t IF length(x) >= 3] AS t FROM {_FEED_TOKENS})"""


def explode_distinct_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Explode each message into one row per distinct content word, with a count of 1."""
    tables = Tables(spark, table_dir)
    message_words = words.explode_content_words(
        inputs.feed(tables), tables.stop_words(), "message_id"
    )
    return message_words.withColumn("count", F.lit(1))


EXPLODE_DISTINCT_WORDS_SQL = (
    f"SELECT message_id, word, 1 AS count FROM {sql.FEED_WORDS}"
)


def project_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Select the raw label and text columns from the training set."""
    return (
        Tables(spark, table_dir)
        .read("train_messages")
        .select("sentiment", "sentiment_text")
    )


PROJECT_COLUMNS_SQL = "SELECT sentiment, sentiment_text FROM train_messages"


def normalize_input(spark: SparkSession, table_dir: str) -> DataFrame:
    """Normalize the training set to the standard schema of text and numeric label."""
    return inputs.train_messages(Tables(spark, table_dir)).select(
        "item_id", TEXT, "label"
    )


NORMALIZE_INPUT_SQL = f"""
SELECT item_id, coalesce(sentiment_text, '') AS sentences, {sql.parse_number("sentiment")} AS label
FROM train_messages"""


def distinct_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the distinct training labels in ascending order."""
    return prepare.distinct_labels(inputs.train_messages(Tables(spark, table_dir)))


DISTINCT_LABELS_SQL = f"""
SELECT DISTINCT label FROM ({NORMALIZE_INPUT_SQL}) WHERE label IS NOT NULL ORDER BY label"""


def label_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the row count and share of each training label, including invalid labels."""
    return prepare.label_distribution(inputs.train_messages(Tables(spark, table_dir)))


LABEL_DISTRIBUTION_SQL = f"""
SELECT label, count(*) AS messages, count(*) / (SELECT count(*) FROM train_messages) AS share
FROM ({NORMALIZE_INPUT_SQL}) GROUP BY label"""


def train_file_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count each training file's valid and rejected lines, broken down by rejection reason."""
    return audit_training_lines(Tables(spark, table_dir).read("train_lines"))


TRAIN_FILE_AUDIT_SQL = f"""
SELECT file_name, count(*) AS total_lines,
    {", ".join(f"count(*) FILTER (kind = '{kind}') AS {kind}" for kind in LINE_KINDS)}
FROM (
    SELECT file_name, {sql.parse_number(sql.unquote_field("fields[2]"))} AS label,
        CASE WHEN is_header THEN 'header'
            WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN len(fields) <> 3 THEN 'malformed'
            WHEN label = 0 THEN 'label_zero'
            WHEN label = 1 THEN 'label_one'
            ELSE 'bad_label' END AS kind
    FROM {sql.SPLIT_TRAIN_LINES})
GROUP BY file_name"""

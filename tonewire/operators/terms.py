"""Term extraction: the words and bigrams used to build features.

Words are tokens of any length, excluding stop words. Bigrams are adjacent tokens with
stop words included, so that a negation such as "not good" is preserved.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.columns import TEXT
from tonewire.functions import scores, text

WORD = "word"
BIGRAM = "bigram"

# Columns that replace the text in the output of ``tokenize_messages``.
JOINED_TOKENS = "_joined_tokens"
TEXT_BYTES = "_text_bytes"

# 2^14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14


def tokenize_messages(messages: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` plus the joined tokens and text size that embedding requires.

    Tokenization is the most expensive part of a pass over messages; storing this output avoids
    repeating it. Sequences, totals and embeddings accept either raw or tokenized messages.
    """
    tokens = joined_tokens(messages)
    size_bytes = text_bytes(messages)
    return messages.select(
        *keep_cols, tokens.alias(JOINED_TOKENS), size_bytes.alias(TEXT_BYTES)
    )


def joined_tokens(messages: DataFrame) -> Column:
    """Return each message's tokens as a space-delimited string. Tokens never contain spaces."""
    if JOINED_TOKENS in messages.columns:
        return F.col(JOINED_TOKENS)
    return F.concat_ws(" ", text.tokenize(TEXT))


def token_array(messages: DataFrame) -> Column:
    if JOINED_TOKENS in messages.columns:
        return F.when(
            F.col(JOINED_TOKENS) != "", F.split(JOINED_TOKENS, " ")
        ).otherwise(F.array())
    return text.tokenize(TEXT)


def text_bytes(messages: DataFrame) -> Column:
    if TEXT_BYTES in messages.columns:
        return F.col(TEXT_BYTES)
    return F.coalesce(F.octet_length(TEXT), F.lit(0))


def word_sequences(messages: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return each message's words in order, as the array column ``terms``."""
    words = text.without_stop_words(token_array(messages), stop_words)
    return messages.select(words.alias("terms"))


def bigram_sequences(messages: DataFrame) -> DataFrame:
    """Return each message's bigrams in order, as the array column ``terms``."""
    tokens = messages.select(token_array(messages).alias("tokens"))
    return tokens.select(text.ngrams("tokens").alias("terms"))


def count_term_totals(
    messages: DataFrame, stop_words: Collection[str]
) -> tuple[int, int]:
    """Return the total word count and bigram count of the messages, including duplicates."""
    tokens = messages.select(
        F.posexplode_outer(token_array(messages)).alias("position", "token")
    )
    is_word = F.isnotnull("token") & ~text.is_stop_word("token", stop_words)
    return tuple(
        tokens.agg(F.count_if(is_word), F.count_if(F.col("position") > 0)).first()
    )


def explode_term_positions(
    messages: DataFrame, tokens: Column, stop_words: Collection[str], *keep_cols: str
) -> DataFrame:
    """Explode to one row per message, token ``position`` and ``block``, with its ``term``.

    ``term`` is null where no term starts: at a stop word, or at the last token for bigrams. Every
    message has a position 0, so that messages without terms can still be counted.
    """
    token = F.col("token")
    word = F.when(~text.is_stop_word(token, stop_words), token)
    bigram = F.concat(token, F.lit(" "), F.get("tokens", F.col("position") + 1))
    return (
        messages.select(*keep_cols, tokens.alias("tokens"))
        .select(
            *keep_cols,
            "tokens",
            F.posexplode_outer("tokens").alias("position", "token")
        )
        .select(
            *keep_cols,
            "position",
            F.posexplode(F.array(word, bigram)).alias("block", "term")
        )
        .withColumn("block", F.when(F.col("block") == 0, WORD).otherwise(BIGRAM))
        .fillna({"position": 0})
    )


def estimate_vocabulary_size(
    messages: DataFrame, stop_words: Collection[str], period_col: str
) -> DataFrame:
    """Compute exact ``occurrences`` and approximate ``distinct_terms`` per ``block`` and period.

    ``period_col`` must be a string column without nulls. The per-period sketches are merged into
    an extra period, ``all``, so the messages are scanned once and no terms are shuffled.
    """
    sketches = (
        explode_term_positions(messages, text.tokenize(TEXT), stop_words, period_col)
        .groupBy(period_col, "block")
        .agg(
            F.count("term").alias("occurrences"),
            F.hll_sketch_agg("term", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        sketches.withColumn(period_col, F.explode(F.array(period_col, F.lit("all"))))
        .groupBy(period_col, "block")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_terms"),
        )
    )


def summarize_unknown_terms(messages: DataFrame, *group_cols: str) -> DataFrame:
    """Summarize out-of-vocabulary terms from per-message ``terms`` counts and ``unknown`` arrays."""
    is_first_row = F.coalesce("position", F.lit(0)) == 0
    per_term = (
        messages.withColumn("blind", F.size("unknown") == F.col("terms"))
        .select(
            *group_cols,
            "terms",
            "blind",
            F.posexplode_outer("unknown").alias("position", "term")
        )
        .groupBy(*group_cols, "term")
        .agg(
            scores.sum_if(is_first_row, "terms").alias("terms"),
            F.count("term").alias("unknown"),
            F.count_if(is_first_row & F.col("blind")).alias("blind"),
        )
    )
    return per_term.groupBy(*group_cols).agg(
        F.sum("terms").alias("terms"),
        F.sum("unknown").alias("unknown_terms"),
        F.count("term").alias("distinct_unknown"),
        F.sum("blind").alias("blind_messages"),
    )

"""Tokenization, stop word removal and n-gram generation."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewire.functions import ColumnOrName, as_column

# A token is a sequence of ASCII letters, digits and underscores, with at most one internal hyphen.
TOKEN_PATTERN = r"\w+(-\w+)?"

# Shorter tokens are excluded from the word statistics.
MIN_WORD_LENGTH = 3


def text_or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode collation so the result does not depend on the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def tokenize(text: ColumnOrName, pattern: str = TOKEN_PATTERN) -> Column:
    """Extract ``pattern`` matches from the lowercased text, in order. Null yields no tokens."""
    return F.regexp_extract_all(lower_case(text_or_empty(text)), F.lit(pattern), 0)


def is_stop_word(token: ColumnOrName, stop_words: Collection[str]) -> Column:
    return as_column(token).isin([F.lit(word) for word in stop_words])


def is_content_word(token: ColumnOrName, stop_words: Collection[str]) -> Column:
    """Check that a token meets the minimum length for word statistics and is not a stop word."""
    return (F.length(token) >= MIN_WORD_LENGTH) & ~is_stop_word(token, stop_words)


def filter_by_min_length(
    tokens: ColumnOrName, min_length: int = MIN_WORD_LENGTH
) -> Column:
    return F.filter(tokens, lambda token: F.length(token) >= min_length)


def without_stop_words(tokens: ColumnOrName, stop_words: Collection[str]) -> Column:
    """Remove stop words. Unlike ``array_except``, this preserves duplicate tokens."""
    return F.filter(tokens, lambda token: ~is_stop_word(token, stop_words))


def filter_content_words(tokens: ColumnOrName, stop_words: Collection[str]) -> Column:
    return F.filter(tokens, lambda token: is_content_word(token, stop_words))


def ngrams(tokens: ColumnOrName, n: int = 2) -> Column:
    """Return all sequences of ``n`` consecutive tokens as space-separated strings.

    ``tokens`` is referenced several times, so pass a column name rather than a costly expression.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    num_ngrams = F.greatest(F.size(tokens) - (n - 1), F.lit(0))
    grams = F.slice(tokens, n, num_ngrams)
    for start in range(n - 1, 0, -1):
        heads = F.slice(tokens, start, num_ngrams)
        grams = F.zip_with(
            heads, grams, lambda head, tail: F.concat(head, F.lit(" "), tail)
        )
    return grams


def is_bigram(term: ColumnOrName) -> Column:
    """Check whether a term is a bigram. Bigrams contain a space; unigrams never do."""
    return as_column(term).contains(" ")

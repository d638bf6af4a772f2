import pytest
from pyspark.ml.feature import NGram, RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from tests.helpers import (
    STOP_WORDS,
    collect_column,
    messages,
    read_stop_words,
    tokenize_text,
)
from tests.odd_rows import TEXTS
from tonewire.functions import text


def tokenize_texts(spark, *texts):
    return messages(spark, *texts).select(text.tokenize("sentences").alias("tokens"))


def test_tokens_are_lowercase_ascii_with_at_most_one_hyphen(spark):
    result = tokenize_texts(
        spark, "State-of-the-ART!", "@bob_1 don't #fail", "Café naïve 123", None
    )
    assert collect_column(result) == [
        ["state-of", "the-art"],
        ["bob_1", "don", "t", "fail"],
        ["caf", "na", "ve", "123"],
        [],
    ]


@pytest.mark.parametrize("language", ["tr-TR", "lt-LT"])
def test_tokenize_is_locale_independent(spark, language):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag(language))
    try:
        result = collect_column(tokenize_texts(spark, "I LIKE IT café Ìx İy \u212a"))
    finally:
        locale_class.setDefault(original_locale)
    assert result == [["i", "like", "it", "caf", "x", "i", "y", "k"]]


def test_tokenize_matches_reference_on_edge_cases(spark):
    assert collect_column(tokenize_texts(spark, *TEXTS)) == [
        tokenize_text(value) for value in TEXTS
    ]


def test_tokenize_is_idempotent(spark):
    tokens_df = tokenize_texts(spark, *TEXTS)
    assert collect_column(
        tokens_df.select(text.tokenize(F.array_join("tokens", " ")))
    ) == collect_column(tokens_df)


def test_tokenize_accepts_custom_pattern(spark):
    result = messages(spark, "Café au-lait").select(
        text.tokenize("sentences", r"\p{L}+")
    )
    assert collect_column(result) == [["café", "au", "lait"]]


def test_filters_preserve_order_and_duplicates(spark):
    result = tokenize_texts(spark, "Go go the GOOD and good, isn't it").select(
        text.without_stop_words("tokens", STOP_WORDS),
        text.filter_by_min_length("tokens"),
        text.filter_content_words("tokens", STOP_WORDS),
        F.size(text.without_stop_words("tokens", [])),
    )
    assert tuple(result.first()) == (
        ["go", "go", "good", "good", "isn"],
        ["the", "good", "and", "good", "isn"],
        ["good", "good", "isn"],
        9,
    )


@pytest.mark.parametrize("n", [1, 2, 3])
def test_ngrams_match_mllib(spark, n):
    tokens_df = tokenize_texts(spark, *TEXTS)
    expected_df = (
        NGram(n=n, inputCol="tokens", outputCol="grams")
        .transform(tokens_df)
        .select("grams")
    )
    assert collect_column(tokens_df.select(text.ngrams("tokens", n))) == collect_column(
        expected_df
    )


def test_ngram_length_must_be_positive():
    with pytest.raises(ValueError, match="at least 1"):
        text.ngrams("tokens", 0)


def test_content_words_match_mllib(spark, small_dir):
    messages_df = spark.read.parquet(f"{small_dir}/feed_messages.parquet").dropna()
    tokenizer = RegexTokenizer(pattern=text.TOKEN_PATTERN, gaps=False, minTokenLength=3)
    tokens_df = (
        tokenizer.setInputCol("sentences").setOutputCol("tokens").transform(messages_df)
    )
    expected_df = StopWordsRemover(inputCol="tokens", outputCol="words").transform(
        tokens_df
    )
    words_col = text.filter_content_words(
        text.tokenize("sentences"), read_stop_words(small_dir)
    )
    assert collect_column(messages_df.select(words_col)) == collect_column(
        expected_df.select("words")
    )

from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from tests.helpers import (
    STOP_WORDS,
    bigrams_of,
    messages,
    rows,
    create_df,
    word_counts,
    words_of,
)
from tests.odd_rows import TEXTS
from tonewire.functions.text import tokenize
from tonewire.operators import terms, words
from tonewire.operators.ranking import rank_by_count, top_per_group


def test_count_words_deduplicates_within_but_not_across_messages(spark):
    messages_df = messages(
        spark, "Good, GOOD phone", "good", "good", "the and of go", None
    )
    assert dict(rows(words.count_words(messages_df, STOP_WORDS))) == {
        "good": 3,
        "phone": 1,
    }


def test_frequencies_count_messages_and_occurrences(spark):
    result = rows(words.compute_word_frequencies(messages(spark, *TEXTS), STOP_WORDS))
    occurrences = Counter(word for text in TEXTS for word in words_of(text))
    assert sorted(result) == sorted(
        (word, count, occurrences[word]) for word, count in word_counts(TEXTS).items()
    )


def test_overlapping_bigrams_are_counted_separately(spark):
    bigrams_df = terms.bigram_sequences(
        messages(spark, "ha ha ha", "Ha, HA", "ha", None)
    )
    assert rows(words.compute_term_frequencies(bigrams_df)) == [("ha ha", 2, 3)]


def test_explode_term_positions_preserves_all_terms_and_messages(spark):
    messages_df = messages(spark, *TEXTS)
    tokens_col = tokenize("sentences")
    term_rows = terms.explode_term_positions(
        messages_df, tokens_col, STOP_WORDS, "message_id"
    ).collect()
    for block, extract_terms in ((terms.WORD, words_of), (terms.BIGRAM, bigrams_of)):
        block_rows = [row for row in term_rows if row.block == block]
        assert Counter(
            (row.message_id, row.term) for row in block_rows if row.term
        ) == Counter(
            (message_id, term)
            for message_id, text in enumerate(TEXTS)
            for term in extract_terms(text)
        )
        assert sum(row.position == 0 for row in block_rows) == len(TEXTS)


def test_ties_share_a_rank_and_leave_a_gap(spark):
    counts_df = create_df(
        spark, "word string, count long", ("a", 5), ("b", 3), ("c", 3), ("d", 1)
    )
    ranked_rows = sorted(rows(rank_by_count(counts_df)))
    assert ranked_rows == [("a", 5, 1), ("b", 3, 2), ("c", 3, 2), ("d", 1, 4)]


def test_top_words_break_ties_by_code_point(spark):
    tied_rows = [(1, word, 2) for word in ("😀", "\ufffd", "b", "B")]
    counts_df = create_df(spark, "day int, word string, count long", *tied_rows)
    top_df = top_per_group(counts_df, ["day"], words.report_order(), 3)
    assert sorted(rows(top_df.select("rank", "word"))) == [
        (1, "B"),
        (2, "b"),
        (3, "\ufffd"),
    ]


def test_counts_overflowing_int32_are_split_across_rows(spark):
    totals = {
        "small": 7,
        "zero": 0,
        "edge": 2**31 - 1,
        "large": 2**33,
        "negative": -(2**32),
    }
    split_df = words.split_int32_overflow(
        create_df(spark, "word string, count long", *totals.items())
    )
    assert split_df.filter(~F.col("count").between(-(2**31), 2**31 - 1)).isEmpty()
    min_row_counts = {"small": 1, "zero": 1, "edge": 1, "large": 5, "negative": 2}
    assert dict(rows(split_df.groupBy("word").count())) == min_row_counts
    assert dict(rows(words.sum_counts(split_df))) == totals


def test_trending_words_require_messages_on_previous_day(spark):
    messages_df = create_df(
        spark,
        "day date, sentences string",
        (date(2024, 2, 28), None),
        (date(2024, 2, 29), "rain wind"),
        (date(2024, 3, 1), "rain sun"),
        (date(2024, 3, 1), "sun"),
        (date(2024, 3, 1), "wind wind"),
        (date(2024, 3, 1), "wind"),
        (date(2024, 3, 3), "snow"),
    )
    assert sorted(rows(words.find_trending_words(messages_df, STOP_WORDS))) == [
        (date(2024, 2, 29), 1, "rain", 1, 0),
        (date(2024, 2, 29), 2, "wind", 1, 0),
        (date(2024, 3, 1), 1, "sun", 2, 0),
        (date(2024, 3, 1), 2, "wind", 2, 1),
    ]

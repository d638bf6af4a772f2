"""Quality filtering with two fixed rules and robust outlier detection per language and source."""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.llm import arrays, frames
from tonewire.llm.frames import ROW_KEY
from tonewire.llm.robust import (
    RobustCovarianceEstimator,
    chi_square_quantile,
    with_robust_distance,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WHITE_SPACE = b" \t\n\v\f\r"
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# The byte values included in each character count.
_COUNTED_BYTES = {
    "word_chars": bytes(range(256)).translate(
        None, _WHITE_SPACE + _UTF8_CONTINUATION_BYTES
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_word_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def _flag_repeated_words(words: pa.Array, row_indices: np.ndarray) -> np.ndarray:
    """Flag each word that is part of a trigram occurring more than once in the same text."""
    codes, vocabulary = arrays.factorize(words)
    starts = np.flatnonzero(row_indices[2:] == row_indices[:-2])
    ngram_ids = row_indices[starts]
    for offset in range(3):
        ngram_keys = (
            ngram_ids.astype(np.int64) * len(vocabulary) + codes[starts + offset]
        )
        ngram_ids, _ = arrays.factorize(ngram_keys)
        is_repeated_ngram = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated_ngram]
        ngram_ids = ngram_ids[is_repeated_ngram]
    is_repeated_word = np.zeros(len(row_indices), bool)
    is_repeated_word[starts[:, None] + np.arange(3)] = True
    return is_repeated_word


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    words, row_indices = arrays.split_words(texts)
    histograms = np.zeros((len(texts), 256), np.int64)
    line_counts = np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(arrays.as_bytes(texts).to_pylist()):
        histograms[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        non_blank = [line for line in text.split(b"\n") if line.strip()]
        line_counts[:, row] = len(non_blank), len(non_blank) - len(set(non_blank))
    return [
        np.bincount(row_indices, minlength=len(texts)),
        *[
            histograms[:, list(byte_values)].sum(axis=1)
            for byte_values in _COUNTED_BYTES.values()
        ],
        *line_counts,
        np.bincount(
            row_indices[_flag_repeated_words(words, row_indices)], minlength=len(texts)
        ),
    ]


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns and ``base_failed``, which flags texts failing a fixed rule.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in trigrams that occur more than once.
    A text fails if it has fewer than 50 words, or if more than half are in repeated trigrams.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    fails_rules = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    stats_df = frames.with_computed_columns(
        documents, "text", _compute_statistics, schema
    )
    return stats_df.withColumn("base_failed", fails_rules)


def _outlier_features() -> list[tuple[Column, float]]:
    """Return roughly normal features, each with a standard deviation floor typical of clean prose."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return [
        (F.log1p("n_words"), 1.0),
        (F.log1p(safe_ratio("word_chars", "n_words")), 0.06),
        (F.sqrt(safe_ratio("n_symbols", "word_chars")), 0.03),
        (F.sqrt(safe_ratio("n_capitals", "word_chars")), 0.04),
        (F.sqrt(safe_ratio("n_digits", "word_chars")), 0.08),
        (F.sqrt(safe_ratio("n_punctuation", "word_chars")), 0.03),
        (F.sqrt(safe_ratio("n_dup_lines", "n_word_lines")), 0.2),
        (F.sqrt(safe_ratio("n_repeat_words", "n_words")), 0.2),
    ]


def assess_quality(
    documents: DataFrame,
    confidence: float = 0.999999,
    block_rows: int = RobustCovarianceEstimator.block_rows,
) -> DataFrame:
    """Add the ``with_statistics`` columns, ``distance`` and ``kept``.

    A minimum covariance determinant estimate is fitted per ``lang`` and ``source`` on all documents
    that pass the fixed rules. A document is kept if it passes those rules and its Mahalanobis
    ``distance`` is within the ``confidence`` quantile for normally distributed features.

    Null is treated as a regular language or source. Null and empty texts fail the fixed rules. If a
    group has no estimate, its distances are null and only the fixed rules apply. Duplicate rows all
    contribute to the fit and get the same result. ``block_rows`` limits the vectors held per task.
    """
    features, std_floors = zip(*_outlier_features())
    max_distance = math.sqrt(chi_square_quantile(confidence, len(std_floors)))
    keyed = frames.with_row_keys(documents)
    passes_rules = ~F.col("base_failed")
    with frames.workspace(documents.sparkSession, "quality") as persist_result:
        features_df = with_statistics(
            keyed.select(*ROW_KEY, "text", "lang", "source")
        ).select(
            *ROW_KEY,
            *STATISTICS,
            "base_failed",
            F.to_json(F.struct("lang")).alias("family"),
            F.to_json(F.struct("lang", "source")).alias("group"),
            F.array(*features).alias("vector"),
        )
        estimator = RobustCovarianceEstimator(std_floors, block_rows=block_rows)
        scored = with_robust_distance(
            frames.materialize(features_df, "statistics"), estimator, passes_rules
        )
        flagged = scored.withColumn(
            "kept", passes_rules & (F.coalesce("distance", F.lit(0)) <= max_distance)
        )
        return frames.join_on_row_key(
            keyed, persist_result(flagged.drop("family", "group", "vector"))
        )

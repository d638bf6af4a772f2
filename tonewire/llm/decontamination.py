"""Detect benchmark contamination in documents with a single Aho-Corasick automaton.

Documents and benchmark text share one normalisation: A-Z are lower-cased, and a word is a run of
ASCII letters, digits and non-ASCII characters. Matching therefore ignores ASCII case, punctuation
and whitespace.
"""

from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.llm import arrays
from tonewire.llm.frames import with_computed_columns

# The automaton uses about 500 times the benchmark's size in memory in every Python worker.
MAX_BENCHMARK_BYTES = 2 * 1024**2

_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 32 for code in range(256)
).lower()

_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start int, stop int>>"


def _pad_with_spaces(words: Sequence[bytes]) -> str:
    """Join words with spaces and pad both ends, so that patterns match whole words only."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(items: pa.Table, ngram_size: int) -> ahocorasick.Automaton:
    """Build an automaton mapping each n-gram to its word count and the items that contain it."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in zip(*items.to_pydict().values()):
        if words := text.translate(_NORMALIZATION_TABLE).split():
            for start in range(max(1, len(words) - ngram_size + 1)):
                item_ids_by_ngram[
                    _pad_with_spaces(words[start : start + ngram_size])
                ].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in item_ids_by_ngram.items():
        automaton.add_word(
            pattern, (pattern.count(" ") - 1, frozenset(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _scan(automaton: ahocorasick.Automaton, text: bytes) -> tuple:
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    matches = list(automaton.iter(_pad_with_spaces(words))) if len(automaton) else []
    if not matches:
        return len(words), 0, [], []
    match_ends, payloads = zip(*matches)
    ngram_sizes, item_id_sets = zip(*payloads)
    # Normalisation preserves byte positions, so these word offsets also apply to the original text.
    data = np.frombuffer(normalized, np.uint8)
    word_starts, word_stops = arrays.find_true_runs(data != 0x20)
    span_stops = (
        np.searchsorted(np.cumsum(word_stops - word_starts + 1), match_ends) + 1
    )
    span_starts, span_stops = arrays.merge_spans(span_stops - ngram_sizes, span_stops)
    char_offsets = arrays.sizes_to_offsets(data & 0xC0 != 0x80)
    spans = zip(
        char_offsets[word_starts[span_starts]].tolist(),
        char_offsets[word_stops[span_stops - 1]].tolist(),
    )
    return (
        len(words),
        int((span_stops - span_starts).sum()),
        sorted(set().union(*set(item_id_sets))),
        list(spans),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = 13,
    min_overlap_ratio: Fraction = Fraction(1, 20),
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Scan each text for benchmark n-grams in a single pass, without a shuffle.

    An n-gram is ``ngram_size`` consecutive words from one of an item's ``fields``, such as its
    question or answer; a shorter field counts as a single n-gram. Adds these columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``item_ids``: the items with a matching n-gram, sorted as strings;
    - ``spans``: the matched passages, as half-open character offsets into the original text;
    - ``contaminated``: whether matches exist and cover at least ``min_overlap_ratio`` of the words.

    Null and empty texts have no words in either input. Rows sharing an ``item_id`` form one item;
    items with a null id still match but are not listed. Duplicate documents are preserved. The
    benchmark is broadcast, so exceeding ``max_benchmark_bytes`` raises ``ValueError``; it is never
    truncated.
    """
    text_col = F.explode(F.array(*[F.col(name).cast("binary") for name in fields]))
    items_df = benchmark.select(F.col("item_id").cast("string"), text_col.alias("text"))
    items_df = items_df.filter(F.length("text") > 0)
    total_bytes = items_df.agg(F.sum(F.length("text"))).first()[0] or 0
    if total_bytes > max_benchmark_bytes:
        raise ValueError(
            f"the benchmark has {total_bytes} bytes; the limit is {max_benchmark_bytes}"
        )
    automaton = _build_automaton(items_df.toArrow(), ngram_size)
    broadcast_automaton = documents.sparkSession.sparkContext.broadcast(automaton)

    def scan_batch(texts: pa.Array) -> list:
        return list(
            zip(
                *[
                    _scan(broadcast_automaton.value, text)
                    for text in arrays.as_bytes(texts).to_pylist()
                ]
            )
        )

    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    is_contaminated = (n_hit > 0) & (
        n_hit * min_overlap_ratio.denominator >= n_words * min_overlap_ratio.numerator
    )
    scanned_df = with_computed_columns(documents, "text", scan_batch, _SCHEMA)
    return scanned_df.withColumn("contaminated", is_contaminated)

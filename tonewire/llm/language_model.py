"""Text scoring with a prediction by partial matching (PPM) model and a unigram baseline.

The model scales with the corpus, so it is stored in tables. For scoring, documents are
hash-partitioned into bundles of bounded size. Each bundle looks up its distinct n-grams and words
once, so even the most frequent cause no skew, and then sums the results for each text.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tonewire.execution import get_shuffle_partitions
from tonewire.llm import arrays, frames
from tonewire.llm.context_trie import (
    MAX_ORDER,
    build_trie,
    extract_ngrams,
    log_probabilities,
)
from tonewire.llm.frames import ROW_KEY, ROW_KEY_SCHEMA, materialize

BUNDLE_BYTES = 16 * 1024**2

_COUNTS_SCHEMA = "gram long, word binary, count long"
_SCORES_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, n_tokens long, n_known long, log_counts double, score double"
)

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END = b""

_PENDING_COUNTS = 1_000_000


def _tokenize(lowercased: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the word and end-of-text tokens, with the row index of each."""
    words, row_indices = arrays.split_words(lowercased)
    tokens = pa.concat_arrays(
        [words.cast(pa.binary()), pa.repeat(_END, len(lowercased))]
    )
    return tokens, np.concatenate(
        [row_indices, np.arange(len(lowercased))], dtype=np.int32
    )


def _count_ngrams_and_words(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams and words per chunk, pre-aggregating as many chunks as fit in memory."""
    key_types = {"gram": pa.int64(), "word": pa.binary()}
    pending: dict[str, list[pa.Table]] = defaultdict(list)

    def flush_counts(column: str) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(pending.pop(column)).group_by(
            "key", use_threads=False
        )
        sums = grouped.aggregate([("count", "sum")])
        null_columns = {
            name: pa.nulls(len(sums), dtype) for name, dtype in key_types.items()
        }
        return pa.table(
            null_columns | {column: sums["key"], "count": sums["count_sum"]}
        ).to_batches()

    for chunk in arrays.iter_chunks(batches):
        lowercased = pc.ascii_lower(chunk["text"])
        ngram_counts = np.unique(
            extract_ngrams(lowercased, order)[0], return_counts=True
        )
        word_counts = pc.value_counts(_tokenize(lowercased)[0]).flatten()
        for column, counts in zip(key_types, (ngram_counts, word_counts)):
            pending[column].append(pa.table(list(counts), ["key", "count"]))
            if sum(map(len, pending[column])) > _PENDING_COUNTS:
                yield from flush_counts(column)
    for column in list(pending):
        yield from flush_counts(column)


def _build_lookup_requests(order: int, bundle: pa.Table) -> pa.Table:
    requests = pa.Table.from_batches(
        _count_ngrams_and_words(order, bundle.to_batches())
    ).drop_columns("count")
    return requests.append_column(
        "bundle", pa.repeat(bundle["bundle"][0], len(requests))
    )


def _aggregate_scores(
    order: int, bundle: pa.Table, lookup_results: pa.Table
) -> pa.Table:
    """Aggregate a bundle's lookup results into per-document scores.

    ``value`` is the log probability for an n-gram, and the training count for a word.
    """
    ngrams, words = (
        lookup_results.select([column, "value"]).drop_null()
        for column in ("gram", "word")
    )
    distinct_ngrams, first_indices = np.unique(
        ngrams["gram"].to_numpy(), return_index=True
    )
    ngram_index = pd.Index(distinct_ngrams)
    log_probs = ngrams["value"].to_numpy()[first_indices]
    chunks = list(arrays.iter_chunks(bundle.to_batches()))
    tokens, token_rows = zip(
        *[_tokenize(pc.ascii_lower(chunk["text"])) for chunk in chunks]
    )
    # Look up the tokens of all chunks in one call so the hash table is built only once.
    word_indices = pc.index_in(pa.chunked_array(tokens), words["word"])
    score_batches = []
    for chunk, row_indices in zip(chunks, token_rows):
        counts = (
            words["value"]
            .take(word_indices[: len(row_indices)])
            .fill_null(0)
            .to_numpy()
        )
        word_indices = word_indices[len(row_indices) :]
        chunk_ngrams, sizes = extract_ngrams(pc.ascii_lower(chunk["text"]), order)
        chunk_log_probs = log_probs[ngram_index.get_indexer(chunk_ngrams)]
        sums = {
            "n_tokens": np.bincount(row_indices),
            "n_known": np.bincount(row_indices[counts > 0], minlength=len(chunk)),
            "log_counts": np.bincount(row_indices, np.log10(counts + 1)),
            "score": np.add.reduceat(
                chunk_log_probs, arrays.sizes_to_offsets(sizes)[:-1]
            ),
        }
        score_batches.append(
            pa.record_batch({name: chunk[name] for name in ROW_KEY} | sums)
        )
    return pa.Table.from_batches(score_batches)


@dataclass(frozen=True)
class LanguageModel:
    """A context ``trie`` of the given ``order``, and the training ``words`` with their counts."""

    order: int
    trie: DataFrame
    words: DataFrame
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, documents: DataFrame, order: int = 4) -> "LanguageModel":
        """Fit the model on every byte and token of every text, without deduplicating rows."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 0 to {MAX_ORDER}, got {order}")
        partial_counts = documents.select("text").mapInArrow(
            partial(_count_ngrams_and_words, order), _COUNTS_SCHEMA
        )
        counts = materialize(
            partial_counts.groupBy("gram", "word").agg(F.sum("count").alias("count")),
            "counts",
        )
        trie = materialize(build_trie(counts.dropna(subset="gram"), order), "trie")
        words = counts.select("word", "count").dropna()
        num_tokens, vocab_size = words.agg(F.sum("count"), F.count("*")).first()
        return cls(order, trie, words, num_tokens or 0, vocab_size)

    def score(
        self, documents: DataFrame, bundle_bytes: int = BUNDLE_BYTES
    ) -> DataFrame:
        """Add base-10 log probabilities for each full text, after ASCII lowercasing.

        ``score`` is the PPM log probability of the text's bytes and end marker; its negative is
        the code length in decimal digits. ``base_score`` is the log probability of the
        ``n_tokens`` tokens under a unigram model with add-one smoothing. Tokens are words split on
        ASCII whitespace, plus one end-of-text token; ``n_known`` of them were seen in training.

        Null text is treated as empty, so only its end marker is scored. Duplicate rows each get
        their own result. A model fitted on no rows assigns equal probability to all bytes.
        """
        spark = documents.sparkSession
        order = self.order
        keyed = frames.with_row_keys(documents)
        total_bytes = (
            keyed.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[
                0
            ]
            or 0
        )
        num_bundles = max(
            spark.sparkContext.defaultParallelism, math.ceil(total_bytes / bundle_bytes)
        )
        bundle_id = (
            F.pmod(F.xxhash64(*ROW_KEY), F.lit(num_bundles)).cast("int").alias("bundle")
        )

        def group_by_bundle(rows: DataFrame) -> GroupedData:
            num_partitions = min(num_bundles, get_shuffle_partitions(spark))
            return rows.repartitionById(num_partitions, "bundle").groupBy("bundle")

        bundles = group_by_bundle(keyed.select(bundle_id, *ROW_KEY, "text"))
        with frames.workspace(spark, "scores") as save_result:
            requests = bundles.applyInArrow(
                lambda texts: _build_lookup_requests(order, texts),
                "gram long, word binary, bundle int",
            )
            scores = bundles.cogroup(
                group_by_bundle(self._answers(requests))
            ).applyInArrow(
                lambda texts, lookup_results: _aggregate_scores(
                    order, texts, lookup_results
                ),
                _SCORES_SCHEMA,
            )
            log_denominator = math.log10(self.train_tokens + self.distinct_tokens + 1)
            base_score = F.col("log_counts") - F.col("n_tokens") * log_denominator
            scores = scores.withColumn("base_score", base_score)
            return frames.join_on_row_key(keyed, save_result(scores.drop("log_counts")))

    def _answers(self, requests: DataFrame) -> DataFrame:
        with frames.workspace(requests.sparkSession, "answers") as save_result:
            requests = materialize(requests, "questions")
            ngrams, words = (
                requests.select("bundle", column).dropna()
                for column in ("gram", "word")
            )
            distinct_ngrams = materialize(ngrams.select("gram").distinct(), "grams")
            log_probs = materialize(
                log_probabilities(distinct_ngrams, self.trie, self.order), "codes"
            )
            ngram_results = ngrams.join(log_probs.toDF("gram", "value"), "gram")
            word_results = words.join(self.words.toDF("word", "value"), "word")
            return save_result(
                ngram_results.unionByName(word_results, allowMissingColumns=True)
            )

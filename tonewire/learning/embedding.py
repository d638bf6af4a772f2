"""Embed messages as the mean vectors of their words and of their bigrams."""

from collections.abc import Callable, Collection, Iterator
from contextvars import copy_context
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonewire.columns import BIGRAM_DIMENSIONS, FEATURES, TEXT, WORD_DIMENSIONS
from tonewire.execution import run_concurrently, compute_task_count
from tonewire.learning import delivery
from tonewire.learning.kernels import Vocabulary, split_tokens
from tonewire.learning.skipgram import SkipGram, learn_vectors
from tonewire.operators import terms
from tonewire.sources.storage import TEXT_CODEC, keeping_only, materialize

BLOCK_FEATURES = {
    terms.WORD: FEATURES[:WORD_DIMENSIONS],
    terms.BIGRAM: FEATURES[WORD_DIMENSIONS:],
}

BROADCAST_LIMIT_SETTING = "spark.tonewire.vectors.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024**2

# For corpora with at least this many terms, store vectors as float32, their training precision.
SINGLE_PRECISION_TERMS = 2_000_000

# A chunk is a run of consecutive messages in one partition. Larger chunks share more terms.
_CHUNK_BYTES = 24 * 1024**2
_BYTES_PER_MESSAGE = 8

# Target size per task: its vocabulary shard plus its lookup responses for all chunks.
_BUCKET_BYTES = 64 * 1024**2
_RESPONSE_BYTES_PER_TEXT_BYTE = 6

# Worst case: every second byte of text starts a word and a bigram, each a row of about 32 bytes.
_TERM_BYTES_PER_TEXT_BYTE = 32.0


def learn_word_vectors(
    messages: DataFrame, stop_words: Collection[str], total: int | None = None
) -> DataFrame:
    sequences = terms.word_sequences(messages, stop_words)
    return learn_vectors(sequences, SkipGram(WORD_DIMENSIONS), total)


def learn_bigram_vectors(messages: DataFrame, total: int | None = None) -> DataFrame:
    return learn_vectors(
        terms.bigram_sequences(messages), SkipGram(BIGRAM_DIMENSIONS), total
    )


def _fits_broadcast(spark: SparkSession, num_bytes: float) -> bool:
    return num_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _assign_chunks(messages: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the messages with a ``_chunk`` ID, an upper bound on the IDs, and total text bytes."""
    chunk_bytes = _CHUNK_BYTES
    size = terms.text_bytes(messages)

    @F.arrow_udf("int")
    def chunk_index(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offset = 0
        for sizes in batches:
            starts = np.cumsum(np.append(offset, sizes))
            offset = starts[-1]
            yield pa.array(starts[:-1] // chunk_bytes, pa.int32())

    # Materialize the chunk assignments so that they are stable across task retries.
    index_cols = {
        "_part": F.spark_partition_id(),
        "_stretch": chunk_index(size + _BYTES_PER_MESSAGE),
    }
    indexed = materialize(messages.withColumns(index_cols), "chunks", TEXT_CODEC)
    totals = indexed.agg(F.max("_part") + 1, F.max("_stretch") + 1, F.sum(size)).first()
    num_partitions, chunks_per_partition, text_bytes = (total or 1 for total in totals)
    chunked = indexed.withColumn(
        "_chunk", F.col("_stretch") * num_partitions + F.col("_part")
    )
    return chunked.drop(*index_cols), num_partitions * chunks_per_partition, text_bytes


class Embedding:
    """A lookup table of ``term`` and ``vector``, with the stop words used to train it.

    The table's size is computed once. A small table is broadcast, so messages are embedded
    without a shuffle. A larger table stays distributed, and each chunk of messages is joined
    with only the vectors it needs.
    """

    def __init__(self, vectors: DataFrame, stop_words: Collection[str]):
        self.vectors = vectors.select("term", "vector")
        self.stop_words = sorted(stop_words)

    @classmethod
    def learn(cls, messages: DataFrame, stop_words: Collection[str]) -> "Embedding":
        word_total, bigram_total = terms.count_term_totals(messages, stop_words)
        precision = (
            "float" if word_total + bigram_total >= SINGLE_PRECISION_TERMS else "double"
        )
        with keeping_only(messages.sparkSession, "vectors") as store:
            # Copy the context so that the threads' scratch tables are scoped to this block too.
            words, bigrams = run_concurrently(
                messages.sparkSession,
                partial(
                    copy_context().run,
                    learn_word_vectors,
                    messages,
                    stop_words,
                    word_total,
                ),
                partial(
                    copy_context().run, learn_bigram_vectors, messages, bigram_total
                ),
            )
            vector = F.col("vector").cast(f"array<{precision}>")
            return cls(
                store(words.union(bigrams).select("term", vector), TEXT_CODEC),
                stop_words,
            )

    @cached_property
    def _bytes(self) -> int:
        bytes_per_row = F.octet_length("term") + 8 * (F.size("vector") + 1)
        return self.vectors.agg(F.sum(bytes_per_row)).first()[0] or 0

    @cached_property
    def _dtype(self) -> type:
        """The NumPy dtype used to shuffle vectors, matching their stored precision."""
        is_float32 = dict(self.vectors.dtypes)["vector"] == "array<float>"
        return np.float32 if is_float32 else np.float64

    @cached_property
    def is_small(self) -> bool:
        return _fits_broadcast(self.vectors.sparkSession, self._bytes)

    def transform(self, messages: DataFrame) -> DataFrame:
        """Add the unscaled feature columns ``f0`` to ``f8``.

        Out-of-vocabulary terms count as zero vectors in the mean, and a block without terms is
        all zeros. For a stream, call this on each micro-batch. If the input comes from
        ``terms.tokenize_messages``, the features replace its token columns.
        """
        return self._look_up(
            messages, Vocabulary.embed, [f"{name} double" for name in FEATURES]
        )

    def coverage(self, messages: DataFrame, *group_cols: str) -> DataFrame:
        """Summarize out-of-vocabulary terms and messages with no known term, per ``block``."""
        fields, blocks = [], []
        for block in BLOCK_FEATURES:
            fields += [f"{block}_terms long", f"{block}_unknown array<string>"]
            blocks += [F.lit(block), f"{block}_terms", f"{block}_unknown"]
        result = self._look_up(
            messages.select(*group_cols, TEXT), Vocabulary.find_unknown, fields
        )
        stacked = F.stack(F.lit(len(BLOCK_FEATURES)), *blocks).alias(
            "block", "terms", "unknown"
        )
        return terms.summarize_unknown_terms(
            result.select(*group_cols, stacked), *group_cols, "block"
        )

    def _look_up(
        self, messages: DataFrame, method: Callable, fields: list[str]
    ) -> DataFrame:
        """Apply a ``Vocabulary`` method to the messages' tokens and add its output columns."""
        schema = StructType.fromDDL(", ".join(fields))
        if messages.isStreaming:
            raise ValueError(
                "embed each micro-batch, as TextFeatures.transform_stream does"
            )
        if self.is_small:
            return self._look_up_in_place(messages, method, schema)
        return self._look_up_by_join(messages, method, schema)

    @cached_property
    def _broadcast(self) -> Broadcast:
        vocabulary = Vocabulary.of(self.vectors.toArrow(), self.stop_words)
        # A plain tuple can be unpickled on executors that do not have this package.
        return self.vectors.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def _look_up_in_place(
        self, messages: DataFrame, method: Callable, schema: StructType
    ) -> DataFrame:
        broadcast_vocabulary = self._broadcast

        @F.arrow_udf(schema)
        def look_up(tokens: pa.Array) -> pa.Array:
            columns = method(
                Vocabulary(*broadcast_vocabulary.value), split_tokens(tokens)
            )
            return pa.StructArray.from_arrays(columns, schema.names)

        result = messages.withColumn("_found", look_up(terms.joined_tokens(messages)))
        return result.select("*", "_found.*").drop(
            "_found", terms.JOINED_TOKENS, terms.TEXT_BYTES
        )

    def _look_up_by_join(
        self, messages: DataFrame, method: Callable, schema: StructType
    ) -> DataFrame:
        """Join on each chunk's distinct terms to avoid skew from common words or viral messages."""
        stop_words = self.stop_words
        keep_cols = messages.drop(terms.JOINED_TOKENS, terms.TEXT_BYTES).columns
        chunked, num_chunks, text_bytes = _assign_chunks(messages)
        if _fits_broadcast(
            messages.sparkSession, text_bytes * _TERM_BYTES_PER_TEXT_BYTE
        ):
            responses, build_vocabulary = self._answer_few(chunked), Vocabulary.of
        else:
            responses = self._answer_many(chunked, text_bytes)
            build_vocabulary = partial(delivery.received, self._dtype)

        def look_up(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
            vocabulary = build_vocabulary(chunk_responses, stop_words)
            batches = delivery.token_batches(chunk["_tokens"])
            result = pa.concat_tables(
                pa.table(method(vocabulary, t), schema.names) for t in batches
            )
            return pa.table(
                [*chunk.select(keep_cols).columns, *result.columns],
                [*keep_cols, *schema.names],
            )

        # If the text column is present, re-tokenize after the shuffle to avoid shuffling both.
        shuffled = chunked.repartitionById(num_chunks, "_chunk").sortWithinPartitions(
            "_chunk"
        )
        return (
            shuffled.withColumn("_tokens", terms.joined_tokens(shuffled))
            .drop(terms.JOINED_TOKENS, terms.TEXT_BYTES)
            .groupBy("_chunk")
            .cogroup(
                responses.repartitionById(num_chunks, "asked_by").groupBy("asked_by")
            )
            .applyInArrow(
                look_up, StructType([*chunked.select(keep_cols).schema, *schema])
            )
        )

    def _answer_few(self, chunked: DataFrame) -> DataFrame:
        """Broadcast join a small batch's distinct terms to avoid shuffling the vector table."""
        exploded = terms.explode_term_positions(
            chunked, terms.token_array(chunked), self.stop_words, "_chunk"
        )
        requests = exploded.select(F.col("_chunk").alias("asked_by"), "term").distinct()
        return F.broadcast(requests).join(self.vectors, "term")

    def _answer_many(self, chunked: DataFrame, text_bytes: int) -> DataFrame:
        """Cogroup terms and vectors by hash bucket, shuffling inputs and responses as parcels."""
        total_bytes = self._bytes + text_bytes * _RESPONSE_BYTES_PER_TEXT_BYTE
        num_buckets = compute_task_count(
            chunked.sparkSession, total_bytes, _BUCKET_BYTES
        )
        dtype = self._dtype
        requests = chunked.select(
            "_chunk", terms.joined_tokens(chunked).alias("_tokens")
        ).mapInArrow(
            partial(delivery.ask, self.stop_words, num_buckets),
            delivery.LOOKUP_REQUEST_SCHEMA,
        )
        shards = self.vectors.dropna(subset="term").mapInArrow(
            partial(delivery.shelve, dtype, num_buckets), delivery.VECTOR_SHARD_SCHEMA
        )
        return (
            requests.repartitionById(num_buckets, "bucket")
            .groupBy("bucket")
            .cogroup(shards.repartitionById(num_buckets, "shelf").groupBy("shelf"))
            .applyInArrow(
                lambda request, shard: delivery.answer(dtype, request, shard),
                delivery.LOOKUP_RESPONSE_SCHEMA,
            )
        )

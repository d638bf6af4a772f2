"""Executor-side embedding lookup for message chunks against a distributed vocabulary.

``shelve`` hash-partitions the vectors into buckets. ``ask`` builds lookup requests for each chunk's
distinct terms, ``answer`` resolves them against each bucket's vectors, and ``received`` builds a
chunk-local vocabulary from the responses.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tonewire.columns import BIGRAM_DIMENSIONS, WORD_DIMENSIONS
from tonewire.learning import parcels
from tonewire.learning.kernels import Vocabulary, split_tokens, extract_terms

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOOKUP_REQUEST_SCHEMA = "bucket int, terms binary, asked_by int"
VECTOR_SHARD_SCHEMA = "shelf int, terms binary, vectors binary"
LOOKUP_RESPONSE_SCHEMA = "asked_by int, terms binary, vectors binary"

# Shorter vectors are zero-padded to this width for the shuffle.
_WIDTH = max(WORD_DIMENSIONS, BIGRAM_DIMENSIONS)

_TOKENS_PER_BATCH = 2_000_000
_VECTORS_PER_BATCH = 500_000


def token_batches(joined_tokens: pa.ChunkedArray) -> Iterator[pa.ListArray]:
    """Yield tokenized messages in order, batching by token count to limit batch size."""
    tokens = split_tokens(joined_tokens.combine_chunks())
    batch_ids = tokens.offsets.to_numpy()[:-1] // _TOKENS_PER_BATCH
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    yield from (
        tokens.take(np.arange(*bounds)) for bounds in pairwise([*starts, len(tokens)])
    )


def _build_lookup_requests(
    chunk: pa.Table, stop_words: Sequence[str], buckets: int
) -> pa.Table:
    stop_word_array = pa.array(stop_words, pa.string())
    batches = token_batches(chunk["_tokens"])
    term_arrays = [
        terms.dictionary
        for tokens in batches
        for terms, _ in extract_terms(tokens, stop_word_array)
    ]
    distinct_terms = pc.unique(pa.chunked_array(term_arrays))
    requests = parcels.pack(
        "bucket", parcels.hash_terms(distinct_terms) % buckets, distinct_terms
    )
    return requests.append_column(
        "asked_by", pa.repeat(chunk["_chunk"][0], len(requests))
    )


def ask(
    stop_words: Sequence[str], buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield lookup requests for each group of consecutive rows with the same ``_chunk``."""
    buffer = []
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["_chunk"].to_numpy(), prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            if buffer and buffer[0]["_chunk"][0] != batch["_chunk"][start]:
                yield from _build_lookup_requests(
                    pa.Table.from_batches(buffer), stop_words, buckets
                ).to_batches()
                buffer = []
            buffer.append(batch[start:stop])
    if buffer:
        yield from _build_lookup_requests(
            pa.Table.from_batches(buffer), stop_words, buckets
        ).to_batches()


def shelve(
    dtype: type, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffer, num_rows = [first_batch], len(first_batch)
        while (
            num_rows < _VECTORS_PER_BATCH and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
            num_rows += len(batch)
        terms, vectors = (
            c.combine_chunks() for c in pa.Table.from_batches(buffer).columns
        )
        value_mask = (
            np.arange(_WIDTH) < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        padded = np.zeros(value_mask.shape, dtype)
        padded[value_mask] = vectors.flatten().to_numpy()
        bucket_ids = parcels.hash_terms(terms) % buckets
        yield from parcels.pack("shelf", bucket_ids, terms, vectors=padded).to_batches()


def answer(dtype: type, asked: pa.Table, shelved: pa.Table) -> pa.Table:
    (requested_terms, request_sizes), (shard_terms, _) = parcels.unpack_terms(
        asked
    ), parcels.unpack_terms(shelved)
    indices = pc.index_in(requested_terms, shard_terms).fill_null(-1).to_numpy()
    chunk_ids = np.repeat(asked["asked_by"].to_numpy(), request_sizes)[indices >= 0]
    vectors = parcels.unpack_numbers(shelved["vectors"], dtype, _WIDTH).take(
        indices[indices >= 0], 0
    )
    return parcels.pack(
        "asked_by", chunk_ids, requested_terms.filter(indices >= 0), vectors=vectors
    )


def received(dtype: type, answers: pa.Table, stop_words: Sequence[str]) -> Vocabulary:
    """Build a chunk-local vocabulary from lookup responses.

    A chunk read by multiple tasks may receive duplicate terms, which is harmless.
    """
    terms, _ = parcels.unpack_terms(answers)
    padded = parcels.unpack_numbers(answers["vectors"], dtype, _WIDTH)
    is_bigram = pc.match_substring(terms, " ").to_numpy(zero_copy_only=False)
    term_groups = [(~is_bigram, WORD_DIMENSIONS), (is_bigram, BIGRAM_DIMENSIONS)]
    return Vocabulary(
        pa.array(stop_words, pa.string()),
        [terms.filter(mask) for mask, _ in term_groups],
        [
            padded.compress(mask, axis=0).T[:dimensions].copy()
            for mask, dimensions in term_groups
        ],
    )

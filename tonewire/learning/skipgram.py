"""Distributed skip-gram embeddings for a vocabulary of any size.

MLlib's ``Word2Vec`` holds the whole vocabulary on one machine and broadcasts it to every task. Here
every term gets a vector, and handles and links make the vocabulary grow with the data, so
training runs as a plain shuffle-and-aggregate job instead:

1. Sequences are hash-partitioned by their terms into blocks of bounded size. Duplicates are
   distributed round-robin to avoid skew from viral messages. Block assignment depends only on
   the data.
2. Each block is trained independently, with only its own terms in memory (skip-gram with negative
   sampling, Mikolov et al. 2013; AdaGrad updates, Duchi et al. 2011). A term has the same initial
   vector in every block.
3. A solution is only unique up to a rotation. To align the blocks, each is rotated onto its
   initial vectors, and then onto the mean of all blocks (generalised Procrustes analysis).
4. A term's vector is the mean over the blocks, weighted by its occurrences in each.

The per-block vectors are much larger than the text, so they are shuffled only once, packed by
``parcels`` in the single precision used for training. Steps 3 and 4 both read that shuffle output.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.execution import compute_task_count
from tonewire.learning import parcels

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum blocks trained per task. Also caps how many blocks' worth of vectors a task averages.
_BLOCKS_PER_TASK = 20

_SEQUENCE_BYTES_PER_BATCH = 32 * 1024**2

_TRAINED_SCHEMA = "bucket int, terms binary, weights binary, vectors binary, block int, rotation array<double>"


class _AdaGradVectors:
    """An embedding table updated with AdaGrad.

    Inputs and outputs have one column per term. Internally, a term's vector and its sum of squared
    gradients are stored contiguously, so accessing a term costs one cache miss. Rows are padded to
    a power of two, which NumPy copies fastest.
    """

    def __init__(self, start: np.ndarray, step_size: float):
        self._dimensions = len(start)
        self._step_size = step_size
        self._rows = np.ones((start.shape[1], 2 ** len(start).bit_length()), np.float32)
        self._rows[:, : len(start)] = start.T
        self._squares = self._rows[:, -1]
        # Scatter-add costs the same for any dtype, so pack two floats into one complex number.
        self._couples = self._rows.reshape(-1).view(np.complex64)
        self._offsets = np.arange((len(start) + 1) // 2)[:, None]

    def of(self, term_ids: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(
            self._rows.take(term_ids, axis=0).T[: self._dimensions]
        )

    def ascend(self, term_ids: np.ndarray, gradients: np.ndarray) -> None:
        np.add.at(self._squares, term_ids, np.einsum("dp,dp->p", gradients, gradients))
        updates = gradients * (self._step_size / np.sqrt(self._squares[term_ids]))
        indices = term_ids * (self._rows.shape[1] // 2) + self._offsets
        packed = np.zeros(indices.shape, np.complex64)
        packed.real, packed.imag[: self._dimensions // 2] = updates[::2], updates[1::2]
        np.add.at(self._couples, indices.ravel(), packed.ravel())


class _Bucket:
    """A bucket's distinct ``terms``, their ``weights``, and the ``means`` of their rotated vectors.

    ``by_block`` holds each block's term ids and its weighted, unrotated vectors.
    """

    def __init__(self, trained: pa.Table, dimensions: int):
        terms, sizes = parcels.unpack_terms(trained)
        encoded = terms.dictionary_encode()
        offsets = np.cumsum(sizes)[:-1]
        term_ids = encoded.indices.to_numpy()
        self.terms = encoded.dictionary
        weights = parcels.unpack_numbers(trained["weights"], np.int32, 1).astype(float)
        weighted = (
            parcels.unpack_numbers(trained["vectors"], np.float32, dimensions) * weights
        )
        self.weights = np.bincount(term_ids, weights[:, 0]).astype(np.int64)
        self.by_block = list(
            zip(np.split(term_ids, offsets), np.split(weighted, offsets))
        )
        rotations = pc.list_flatten(trained["rotation"]).to_numpy()
        self.means = np.zeros((len(self.terms), dimensions))
        for (ids, vectors), rotation in zip(
            self.by_block, np.split(rotations, len(sizes))
        ):
            rotated = vectors @ rotation.reshape(dimensions, -1).T
            self.means[ids] = self.means.take(ids, axis=0) + rotated
        self.means /= self.weights[:, None]


@dataclass(frozen=True)
class SkipGram:
    """Skip-gram hyperparameters and the training steps that run within a task."""

    dimensions: int
    window: int = 5
    negatives: int = 2
    step_size: float = 0.5
    pairs_per_step: int = 1024
    terms_per_block: int = 100_000
    seed: int = 1

    def train(self, block: pa.Table, num_buckets: int) -> pa.Table:
        """Train on one block and return its terms, weights and vectors, packed by bucket.

        Each sequence is repeated ``copies`` times. The ``rotation`` onto the initial vectors is
        included in the result but not yet applied.
        """
        block = block.sort_by("hash")
        sequences = parcels.split(block["terms"].combine_chunks())
        sequences = sequences.take(np.repeat(np.arange(len(block)), block["copies"]))
        encoded = sequences.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        terms = encoded.dictionary
        block_id = block["block"][0]
        rng = np.random.default_rng([self.seed, block_id.as_py()])
        pairs = self._context_pairs(
            ids, pc.list_parent_indices(sequences).to_numpy(), rng
        )
        hashes = parcels.hash_terms(terms)
        start = self._start_vectors(hashes)
        weights = np.bincount(ids).astype(np.int32)
        vectors = self._optimize(start, pairs).T
        rotation = _solve_procrustes((start * weights) @ vectors).ravel()
        packed = parcels.pack(
            "bucket", hashes % num_buckets, terms, weights=weights, vectors=vectors
        )
        packed = packed.append_column("block", pa.repeat(block_id, len(packed)))
        return packed.append_column(
            "rotation", pa.repeat(pa.scalar(rotation), len(packed))
        )

    def compare(self, bucket: pa.Table) -> pa.Table:
        """Return the weighted ``products`` of the bucket's means with each block's vectors."""
        merged = _Bucket(bucket, self.dimensions)
        products = [
            (merged.means.take(ids, 0).T @ vecs).ravel()
            for ids, vecs in merged.by_block
        ]
        return pa.table({"block": bucket["block"], "products": products})

    def average(self, bucket: pa.Table) -> pa.Table:
        """Return the bucket's distinct terms with their occurrence counts and mean vectors."""
        merged = _Bucket(bucket, self.dimensions)
        offsets = np.arange(len(merged.terms) + 1) * self.dimensions
        vectors = pa.ListArray.from_arrays(offsets, merged.means.ravel())
        return pa.table(
            {"term": merged.terms, "occurrences": merged.weights, "vector": vectors}
        )

    def _start_vectors(self, hashes: np.ndarray) -> np.ndarray:
        draws = [
            pd.util.hash_array(hashes + self.seed + axis)
            for axis in range(self.dimensions)
        ]
        return (np.array(draws) / 2.0**64 - 0.5) / self.dimensions

    def _context_pairs(
        self, ids: np.ndarray, seq_ids: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return shuffled pairs, with centre term ids in row 0 and context term ids in row 1.

        Each centre samples its window size from 1 to ``window``, so nearer terms get more weight.
        """
        window_sizes = rng.integers(1, self.window, len(ids), endpoint=True)
        chunks = []
        for distance in range(1, self.window + 1):
            left = slice(None, -distance)
            right = slice(distance, None)
            same_sequence = seq_ids[left] == seq_ids[right]
            in_window = window_sizes >= distance
            for centre, context in ((left, right), (right, left)):
                idx = np.flatnonzero(same_sequence & in_window[centre])
                chunks.append(
                    np.column_stack([ids[centre].take(idx), ids[context].take(idx)])
                )
        pairs = np.concatenate(chunks, dtype=np.int32)
        # View each int32 pair as one int64 to shuffle the pairs in place.
        rng.shuffle(pairs.reshape(-1).view(np.int64))
        return pairs.T

    def _optimize(self, start: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Train the vectors with ``negatives`` negative samples per pair.

        The pairs are already shuffled, so the preceding pairs' contexts serve as negative samples.
        """
        vectors = _AdaGradVectors(start, self.step_size)
        contexts = _AdaGradVectors(np.zeros_like(start), self.step_size)
        # Use the prior log-odds as a fixed bias so that they do not use up an embedding dimension.
        prior = float(-np.log(self.negatives))
        padding = self.negatives
        shifts = range(self.negatives, -1, -1)
        labels = np.eye(padding + 1, 1, dtype=np.float32)
        for offset in range(0, pairs.shape[1], self.pairs_per_step):
            batch = pairs[:, offset : offset + self.pairs_per_step]
            size, wrapped = (
                batch.shape[1],
                batch[:, np.arange(-padding, padding) % batch.shape[1]],
            )
            # Wrap-pad the batch at both ends so that every circular shift is a slice.
            padded = np.concatenate(
                [wrapped[:, :padding], batch, wrapped[:, padding:]], axis=1
            )
            centre_ids, context_ids = padded.astype(np.intp, order="C")
            centre, context = vectors.of(centre_ids[padding:]), contexts.of(context_ids)
            samples = np.array([context[:, i : i + size + padding] for i in shifts])
            logits = np.einsum("dp,sdp->sp", centre, samples) + prior
            errors = labels - (0.5 + 0.5 * np.tanh(0.5 * logits))
            centre_grad = np.einsum("sp,sdp->dp", errors[:, :size], samples[..., :size])
            context_grads = [
                g[:, i : i + size] for i, g in enumerate(errors[:, None] * centre)
            ]
            vectors.ascend(centre_ids[padding : padding + size], centre_grad)
            contexts.ascend(
                context_ids[padding : padding + size], reduce(np.add, context_grads)
            )
        return vectors.of(np.arange(start.shape[1]))


def _solve_procrustes(products: np.ndarray) -> np.ndarray:
    """Solve the orthogonal Procrustes problem, given the products of targets and vectors."""
    u, _, vh = np.linalg.svd(products)
    return u @ vh


def _compute_block_rotation(compared: pa.Table) -> pa.Table:
    products = (
        pc.list_flatten(compared["products"])
        .to_numpy()
        .reshape(len(compared), -1)
        .sum(0)
    )
    rotation = _solve_procrustes(products.reshape(math.isqrt(len(products)), -1))
    return pa.table({"block": compared["block"][:1], "rotation": [rotation.ravel()]})


def _sum_counts(tables: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(tables).group_by(["hash", "terms"], use_threads=False)
    totals = grouped.aggregate([("count", "sum")])
    return totals.select(["hash", "terms"]).append_column("count", totals["count_sum"])


@dataclass(frozen=True)
class _RoundRobinPartitioner:
    """Distributes each sequence's copies round-robin, starting at the block given by its hash.

    Copies are counted in the task that trains that first block, identified by the ``home`` column.
    Only duplicates assigned to subsequent blocks need a second shuffle.
    """

    blocks: int
    tasks: int

    def send_home(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sequences in parcels.gathered(batches, _SEQUENCE_BYTES_PER_BATCH):
            counts = _sum_counts([sequences.filter(pc.greater(sequences["count"], 0))])
            partition_ids = counts["hash"].to_numpy() % self.blocks % self.tasks
            yield from parcels.pack_rows("home", partition_ids, counts).to_batches()

    def pass_on(self, local_rows: pa.Table) -> pa.Table:
        counts = _sum_counts(parcels.unpack_rows(local_rows))
        extra_blocks = np.minimum(counts["count"].to_numpy(), self.blocks) - 1
        idx = np.repeat(np.arange(len(counts)), extra_blocks)
        assigned = self._dealt(
            counts.take(idx), np.cumsum(extra_blocks)[idx] - np.arange(len(idx))
        )
        return parcels.pack_rows(
            "task", assigned["block"].to_numpy() % self.tasks, assigned
        )

    def blocks_in(
        self, local_rows: pa.Table, forwarded_rows: pa.Table
    ) -> Iterator[pa.Table]:
        tables = parcels.unpack_rows(forwarded_rows)
        if len(local_rows):
            tables.append(self._dealt(_sum_counts(parcels.unpack_rows(local_rows)), 0))
        assigned = pa.concat_tables(tables)
        for block_id in assigned["block"].unique().sort():
            yield assigned.filter(pc.equal(assigned["block"], block_id))

    def _dealt(self, counts: pa.Table, offsets: np.ndarray | int) -> pa.Table:
        block_ids = (counts["hash"].to_numpy() % self.blocks + offsets) % self.blocks
        copies = -((offsets - counts["count"].to_numpy()) // self.blocks)
        sequences = {name: counts[name] for name in ("hash", "terms")}
        return pa.table(
            sequences | {"block": block_ids.astype(np.int32), "copies": copies}
        )


def learn_vectors(
    sequences: DataFrame, model: SkipGram, num_terms: int | None = None
) -> DataFrame:
    """Train embeddings on the ``terms`` array column.

    Returns one row per distinct ``term``, with its ``occurrences`` and ``vector``.

    Every sequence is trained on exactly once. Up to rounding, the result depends only on the
    sequences and the model, not on row order, partitioning or the session. Pass ``num_terms``,
    the sum of the sequence lengths, to save a pass over the data.
    """
    size = F.greatest(F.size("terms"), F.lit(0))
    if num_terms is None:
        num_terms = sequences.agg(F.sum(size)).first()[0]
    num_blocks = math.ceil((num_terms or 1) / model.terms_per_block)
    num_tasks = min(
        num_blocks,
        compute_task_count(sequences.sparkSession, num_blocks, _BLOCKS_PER_TASK),
    )
    partitioner = _RoundRobinPartitioner(num_blocks, num_tasks)

    def train_partition(local_rows: pa.Table, forwarded_rows: pa.Table) -> pa.Table:
        blocks = partitioner.blocks_in(local_rows, forwarded_rows)
        return pa.concat_tables(model.train(block, num_tasks) for block in blocks)

    # Give empty sequences a count of 0, because filtering them would evaluate the arrays twice.
    packed_df = sequences.select(
        F.xxhash64("terms", F.lit(model.seed)).alias("hash"),
        parcels.join_terms("terms").alias("terms"),
        (size > 0).cast("long").alias("count"),
    )
    keyed_df = packed_df.mapInArrow(partitioner.send_home, "home int, rows binary")
    grouped = keyed_df.repartitionById(num_tasks, "home").groupBy("home")
    forwarded_df = grouped.applyInArrow(
        lambda rows: partitioner.pass_on(rows), "task int, rows binary"
    )
    cogrouped = grouped.cogroup(
        forwarded_df.repartitionById(num_tasks, "task").groupBy("task")
    )
    trained_df = cogrouped.applyInArrow(train_partition, _TRAINED_SCHEMA)
    bucketed_df = trained_df.repartitionById(num_tasks, "bucket")
    rotations_df = (
        bucketed_df.groupBy("bucket")
        .applyInArrow(
            lambda bucket: model.compare(bucket), "block int, products array<double>"
        )
        .groupBy("block")
        .applyInArrow(_compute_block_rotation, "block int, rotation array<double>")
    )
    # Broadcast the rotations (one small matrix per block) to avoid reshuffling the vectors.
    aligned_df = bucketed_df.withColumnRenamed("rotation", "first_rotation").join(
        F.broadcast(rotations_df), "block", "left"
    )
    return aligned_df.groupBy("bucket").applyInArrow(
        lambda bucket: model.average(bucket),
        "term string, occurrences long, vector array<double>",
    )

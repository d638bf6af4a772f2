"""Near-duplicate detection by exact, tiled comparison of SimHash fingerprints.

Distinct fingerprints are grouped into tiles by popcount. Tile pairs are compared by Hamming
distance, skipping pairs whose popcounts already differ by more than the radius. To keep the work
linear, tiles are built within shards, with every matching pair guaranteed to share a shard.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.execution import get_shuffle_partitions
from tonewire.llm import arrays, frames
from tonewire.llm.components import (
    STARS_SCHEMA,
    connected_components,
    contract_to_stars,
)
from tonewire.llm.frames import RANK, ROW_KEY, materialize
from tonewire.operators.joins import lookup

HASH_SEED = 42
TILE_SIZE = 2_048
SHARD_SIZE = 16_384

# Limit the comparisons per chunk so that the XOR results fit in the CPU cache.
_MAX_CHUNK_COMPARISONS = 65_536
_MAX_PENDING_EDGES = 500_000


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[offset:] for offset in range(shingle_size)]))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint`` without a shuffle.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    including duplicates. Words are split on ASCII whitespace, with A-Z lower-cased. A text with
    fewer than ``shingle_words`` words is one shingle. Null texts and texts without words hash to zero.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            [
                _compute_simhash(text, shingle_words)
                for text in arrays.as_bytes(texts).to_pylist()
            ]
        ]

    return frames.with_computed_columns(
        documents, "text", compute_fingerprints, "fingerprint long"
    )


def build_shard_masks(shard_bits: int, radius: int) -> list[int]:
    """Build masks of at least ``shard_bits`` bits, so any ``radius`` bit flips miss at least one."""
    num_blocks = next(
        n
        for n in count(radius + 1)
        if (n - radius) * (63 // n) >= shard_bits or n >= 63
    )
    width = min(63 // num_blocks, math.ceil(shard_bits / (num_blocks - radius)))
    block_masks = [(2**width - 1) << (block * width) for block in range(num_blocks)]
    return sorted(
        {sum(selected) for selected in combinations(block_masks, num_blocks - radius)}
    )


def build_tile_pairs(
    distinct_df: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return the candidate pairs of ``left`` and ``right`` tiles of distinct fingerprints."""
    shard_bits = math.ceil(math.log2(max(1, distinct_df.count() / shard_size)))
    fingerprint = F.col("fingerprint")
    masks = build_shard_masks(shard_bits, radius)
    shard_keys = [
        F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks
    ]
    bucketed = distinct_df.select(
        fingerprint, F.explode(F.array(*shard_keys)).alias("shard")
    ).select(
        fingerprint,
        F.struct("shard", F.bit_count(fingerprint).alias("ones")).alias("stack"),
    )
    # "stack" is the (shard, popcount) bucket, and "height" is the number of tiles it needs.
    tile_counts = bucketed.groupBy("stack").agg(
        F.ceil(F.count("*") / tile_size).alias("height")
    )
    tile_counts = materialize(tile_counts, "stacks")
    tiles = (
        lookup(bucketed, tile_counts, "stack", fingerprint)
        .groupBy("stack", F.pmod(F.xxhash64(fingerprint), "height").alias("level"))
        .agg(F.collect_list(fingerprint).alias("tile"))
    )
    tiles = materialize(tiles, "tiles")

    popcount_diff = F.explode(F.sequence(F.lit(0), F.lit(radius)))
    target_bucket = F.struct(
        "stack.shard", (F.col("stack.ones") + F.col("gap")).alias("ones")
    )
    min_tile_index = F.when(F.col("gap") == 0, F.col("level")).otherwise(0)
    return (
        tiles.select("*", popcount_diff.alias("gap"))
        .withColumns({"stack": target_bucket, "left": F.col("tile")})
        .transform(lookup, tile_counts, "stack", "level")
        .withColumn("level", F.explode(F.sequence(min_tile_index, F.col("height") - 1)))
        .select("stack", "level", "left")
        .repartition(get_shuffle_partitions(distinct_df.sparkSession), "stack", "level")
        .join(tiles, ["stack", "level"])
        .select("left", F.col("tile").alias("right"))
    )


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    chunk_size = max(1, _MAX_CHUNK_COMPARISONS // len(right))
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        distances = np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
        if distances.min() <= radius:
            left_indices, right_indices = np.divmod(
                np.flatnonzero(distances <= radius), len(right)
            )
            pairs = np.stack([chunk[left_indices], right[right_indices]])
            yield pairs[:, pairs[0] != pairs[1]]


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare tile pairs, emitting only the edges needed to preserve connectivity."""
    pending_edges, pending_size = [], 0
    for batch in batches:
        for left, right in zip(*batch.columns):
            for pairs in _find_pairs_within_radius(
                left.values.to_numpy(), right.values.to_numpy(), radius
            ):
                pending_edges.append(pairs)
                if (
                    pending_size := pending_size + 1 + pairs.shape[1]
                ) > _MAX_PENDING_EDGES:
                    yield contract_to_stars(*np.hstack(pending_edges))
                    pending_edges, pending_size = [], 0
    if pending_edges:
        yield contract_to_stars(*np.hstack(pending_edges))


def cluster_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    tile_size: int = TILE_SIZE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the smallest in its connected component.

    Two fingerprints share an edge if their Hamming distance is at most ``radius``. ``tile_size``
    and ``shard_size`` only affect how the work is partitioned, not the result.
    """
    distinct_df = materialize(fingerprints.select("fingerprint").distinct(), "distinct")
    tile_pairs = build_tile_pairs(distinct_df, radius, tile_size, shard_size)
    edges = tile_pairs.mapInArrow(partial(_compare_tiles, radius), STARS_SCHEMA)
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``fingerprint``, ``component_id`` and ``kept``.

    Each connected component is identified by its smallest ``doc_id``. Exactly one row with that id
    is marked ``kept``, even if ids or entire rows are duplicated. Null ids sort last, so a
    component's id is null only if all its ids are. Texts without words are duplicates of each
    other. Exact duplicates share a fingerprint and are compared only once.
    """
    keyed = frames.with_row_keys(documents)
    with frames.workspace(documents.sparkSession, "components") as persist_result:
        hashed = with_fingerprints(keyed.select(*ROW_KEY, "text"), shingle_words)
        hashed = materialize(hashed.drop("text"), "fingerprints")
        row_key = F.struct(*ROW_KEY)
        clustered = lookup(
            hashed, cluster_fingerprints(hashed, radius), "fingerprint", row_key
        )
        clustered = materialize(
            clustered.withColumn("root", F.coalesce("root", "fingerprint")), "roots"
        )
        assignments = frames.with_earliest(clustered, "root", row_key).select(
            *ROW_KEY,
            "fingerprint",
            frames.rank_to_id(F.col("earliest")[RANK]).alias("component_id"),
            (F.col("earliest") == row_key).alias("kept"),
        )
        return frames.join_on_row_key(keyed, persist_result(assignments))

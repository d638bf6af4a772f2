import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.helpers import create_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    sort_in_corpus_order,
    create_numbered_documents,
    create_edge_case_documents,
)
from tonewire.llm import simhash
from tonewire.llm.components import STARS_SCHEMA, connected_components


def signed(value):
    return int(np.uint64(value).view(np.int64))


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    ids, texts = zip(*sort_in_corpus_order(EDGE_CASE_ROWS))
    fingerprints = list(map(brute_force.fingerprint, texts))
    expected = [
        (ids[i], signed(fingerprints[i]), ids[root], i == root)
        for i, root in enumerate(brute_force.find_components(fingerprints))
    ]
    result = simhash.find_near_duplicates(create_edge_case_documents(spark))
    assert_rows(result, "doc_id fingerprint component_id kept", expected)


def test_empty_input(spark):
    assert (
        simhash.find_near_duplicates(create_numbered_documents(spark)).collect() == []
    )


def test_finds_transitive_and_dense_clusters_across_tiles_and_shards(spark):
    rng = random.Random(1)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    hashes = [0, 7, 15, 255, 2**64 - 1, 2**63 - 1]
    for _ in range(400):
        hashes.append(flip_bits(hashes[-1], rng.choice([1, 2, 3, 3, 3, 4, 30])))
    hashes += [flip_bits(hashes[200], rng.randint(0, 4)) for _ in range(500)]
    hashes = sorted(map(signed, hashes))
    roots = {
        hashes[i]: hashes[root]
        for i, root in enumerate(brute_force.find_components(hashes))
    }
    input_df = create_df(spark, "fingerprint long", *zip(hashes))
    clusters = simhash.cluster_fingerprints(input_df, tile_size=16, shard_size=32)
    assert_rows(
        clusters,
        "fingerprint root",
        [pair for pair in roots.items() if pair[0] != pair[1]],
    )


def test_prunes_tile_pairs_by_popcount_difference(spark):
    input_df = create_df(
        spark, "fingerprint long", *[(2**popcount - 1,) for popcount in (1, 4, 5, 20)]
    )
    pairs = simhash.build_tile_pairs(input_df, radius=3).collect()
    popcounts = {(left.bit_count(), right.bit_count()) for (left,), (right,) in pairs}
    assert popcounts == {(1, 1), (1, 4), (4, 4), (4, 5), (5, 5), (20, 20)}


@pytest.mark.parametrize("bits", [0, 1, 15, 16, 24, 30])
def test_fingerprints_at_hamming_distance_three_share_a_shard(bits):
    masks = simhash.build_shard_masks(bits, 3)
    assert min(mask.bit_count() for mask in masks) >= bits
    for diff_bits in map(sum, combinations([1 << bit for bit in range(64)], 3)):
        assert not all(mask & diff_bits for mask in masks)


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path = random.Random(2).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in pairwise(path)]
    edges += [(2000, n) for n in range(1000, 2000)]
    result = connected_components(
        create_df(spark, STARS_SCHEMA, *edges), links_per_task=400
    )
    expected = [(n, 0) for n in range(1, 300)] + [(n, 1000) for n in range(1001, 2001)]
    assert_rows(result, "node root", expected)

import numpy as np
import pytest
from pytest import approx

from tests.helpers import collect_column, rows, create_df
from tonewire.operators.neighbours import find_nearest_terms, join_on_cell

RANDOM = np.random.default_rng(7)

VECTOR_DISTRIBUTIONS = {
    "mixed": np.vstack(
        [
            RANDOM.normal(size=(150, 3)) * RANDOM.uniform(1e-3, 1e3, size=(150, 1)),
            [1, 2, 3] + RANDOM.normal(size=(100, 3)) * 1e-4,
            [[0.3, -0.1, 0.2]] * 150,
            np.eye(3),
            -np.eye(3),
            2 * np.eye(3),
        ]
    ),
    "lone outlier": np.vstack(
        [[1, 1, 1] + RANDOM.normal(size=(40, 3)) * 1e-3, [[-1, -1, -1]]]
    ),
    "nearly equal": [1, 2, 3] + RANDOM.normal(size=(300, 3)) * 1e-9,
    "too few": RANDOM.normal(size=(3, 3)),
    "single": np.ones((1, 3)),
    "flat": RANDOM.normal(size=(60, 2)),
}


def brute_force_neighbours(vectors, k=5):
    def dot(left, right):
        return np.cumsum(left * right)[-1]

    unit_vectors = {
        term: vector / np.sqrt(dot(vector, vector)) for term, vector in vectors.items()
    }
    for term, unit_vector in sorted(unit_vectors.items()):
        candidates = sorted(
            (-dot(unit_vector, unit_vectors[other]), other)
            for other in unit_vectors
            if other != term
        )
        for rank, (neg_similarity, neighbour) in enumerate(candidates[:k], start=1):
            yield term, rank, neighbour, approx(-neg_similarity)


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_nearest_neighbours_match_brute_force(spark, shape):
    vectors = {f"w{i}": vector for i, vector in enumerate(VECTOR_DISTRIBUTIONS[shape])}
    records = [(term, vector.tolist()) for term, vector in vectors.items()]
    vectors_df = create_df(spark, "term string, vector array<double>", *records)
    result_df = find_nearest_terms(vectors_df, VECTOR_DISTRIBUTIONS[shape].shape[1])
    assert sorted(rows(result_df)) == list(brute_force_neighbours(vectors))


def test_skewed_cell_pairs_are_spread_across_partitions(spark):
    probes_df = spark.range(8_000).selectExpr("array(0L) AS cell", "id AS term")
    pairs_df = join_on_cell(probes_df, probes_df.limit(100).toDF("cell", "neighbour"))
    partition_counts_df = (
        pairs_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    sizes = collect_column(partition_counts_df.select("count"))
    assert sum(sizes) == 800_000 and len(sizes) >= 8 and max(sizes) < 250_000

"""Exact nearest-neighbour search by cosine similarity in a low-dimensional embedding.

For unit vectors, the highest cosine similarity is the shortest Euclidean distance. Vectors are
indexed in a multi-level grid whose cell width halves at each level. Each term uses the finest level
at which its own cell still contains enough terms; these bound the distance to its k-th neighbour,
and only the cells within that radius are searched. Few terms can select the same cell, or they
would have selected a finer one, so the number of candidate pairs usually grows linearly with the
vocabulary rather than quadratically. The exception is vectors too close for even the finest grid to
separate. They need an all-pairs comparison, which is distributed across all tasks.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.execution import get_shuffle_partitions
from tonewire.operators.joins import lookup
from tonewire.operators.ranking import top_per_group
from tonewire.sources.storage import materialize

# Double-precision cosine similarity cannot resolve distances below this.
_RESOLUTION = 1e-7
_MAX_LEVEL = 24

# The grid needs no further refinement once no cell contains more terms than this.
_CELL_CAPACITY = 128


def _dot(left: str, right: str, dimensions: int) -> Column:
    return reduce(
        add, (F.get(left, axis) * F.get(right, axis) for axis in range(dimensions))
    )


def _grid_index(coordinate: Column) -> Column:
    """Map a coordinate between -1 and 1 to its cell index at the row's ``level``."""
    num_cells = F.call_function("shiftleft", F.lit(1), "level")
    return F.floor(
        F.greatest(F.lit(0.0), F.least((coordinate + 1) / 2 * num_cells, num_cells - 1))
    )


def _with_grid_cell(points: DataFrame, dimensions: int) -> DataFrame:
    indices = [_grid_index(F.get("unit", axis)) for axis in range(dimensions)]
    return points.withColumn("cell", F.array("level", *indices))


def _choose_finest_level(points: DataFrame, dimensions: int) -> int:
    """Choose the grid depth, checking every third level since each costs a copy of the terms."""
    candidate_levels = F.explode(F.lit(list(range(0, _MAX_LEVEL, 3))))
    indexed_points = _with_grid_cell(
        points.withColumn("level", candidate_levels), dimensions
    )
    cell_counts = indexed_points.groupBy("level", "cell").count()
    (max_overfull_level,) = (
        cell_counts.filter(F.col("count") > _CELL_CAPACITY).agg(F.max("level")).first()
    )
    return 0 if max_overfull_level is None else max_overfull_level + 3


def _with_search_bounds(
    points: DataFrame,
    indexed_points: DataFrame,
    dimensions: int,
    finest_level: int,
    min_terms: int,
) -> DataFrame:
    """Add the search ``level`` and ``least_cosine``, a lower bound met by ``min_terms`` terms."""
    top_terms_by_cell = top_per_group(
        indexed_points, ["level", "cell"], ["term"], min_terms
    ).groupBy("level", "cell")
    cells = materialize(
        top_terms_by_cell.agg(F.collect_list("unit").alias("members")), "cells"
    )
    levels = (
        cells.filter(F.size("members") < min_terms)
        .select("level", F.explode("members").alias("unit"))
        .groupBy("unit")
        .agg(F.greatest(F.min("level") - 1, F.lit(0)).alias("level"))
    )
    points_with_level = lookup(points, materialize(levels, "levels"), "unit", "term")
    points_with_cell = _with_grid_cell(
        points_with_level.fillna({"level": finest_level}), dimensions
    )
    cosines = F.transform("members", lambda member: _dot("unit", member, dimensions))
    return lookup(points_with_cell, cells.drop("level"), "cell", "term").select(
        "term", "unit", "level", F.array_min(cosines).alias("least_cosine")
    )


def join_on_cell(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join on ``cell``, salting the probes of skewed cells by ``term`` to balance the tasks."""
    num_partitions = get_shuffle_partitions(probes.sparkSession)
    num_salts = F.least(
        F.ceil(F.count("*") / _CELL_CAPACITY), F.lit(8 * num_partitions)
    ).alias("shares")
    skewed_cells = materialize(
        probes.groupBy("cell").agg(num_salts).filter("shares > 1"), "crowded"
    )

    def salt_and_repartition(df: DataFrame, spread_by: str, salt: Column) -> DataFrame:
        with_salt_counts = lookup(df, skewed_cells, "cell", spread_by).fillna(
            {"shares": 1}
        )
        return (
            with_salt_counts.withColumn("share", salt)
            .drop("shares")
            .repartition(num_partitions, "cell", "share")
        )

    salted_probes = salt_and_repartition(
        probes, "term", F.pmod(F.xxhash64("term"), "shares")
    )
    replicated_candidates = salt_and_repartition(
        candidates, "neighbour", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    return salted_probes.join(replicated_candidates, ["cell", "share"])


def find_nearest_terms(vectors: DataFrame, dimensions: int, k: int = 5) -> DataFrame:
    """Find each ``term``'s ``k`` nearest other terms by cosine similarity of their ``vector``.

    Ties are broken by ``neighbour`` in code point order. All vectors must be non-zero.
    """
    norm = F.sqrt(_dot("vector", "vector", dimensions))
    unit_vector = F.array([F.get("vector", axis) / norm for axis in range(dimensions)])
    points = vectors.select("term", unit_vector.alias("unit"))

    # Terms with the same unit vector always tie, so only the first k + 1 can ever be selected.
    eligible = top_per_group(points, ["unit"], ["term"], k + 1).drop("rank")
    finest_level = _choose_finest_level(eligible, dimensions)
    all_levels = F.explode(F.sequence(F.lit(0), F.lit(finest_level)))
    indexed_points = _with_grid_cell(
        eligible.withColumn("level", all_levels), dimensions
    )

    distance = F.sqrt(F.greatest(2 - 2 * F.col("least_cosine"), F.lit(0.0)))
    probes = _with_search_bounds(
        points, indexed_points, dimensions, finest_level, k + 1
    )
    probes = probes.withColumns(
        {"radius": distance + _RESOLUTION, "cell": F.array("level")}
    )
    for axis in range(dimensions):
        centre = F.get("unit", axis)
        radius = F.col("radius")
        index_range = F.sequence(
            _grid_index(centre - radius), _grid_index(centre + radius)
        )
        probes = probes.withColumn("index", F.explode(index_range))
        probes = probes.withColumn("cell", F.array_append("cell", F.col("index")))

    candidates = indexed_points.select("cell", "term", "unit").toDF(
        "cell", "neighbour", "other"
    )
    pairs = (
        join_on_cell(probes, candidates)
        .withColumn("cosine", _dot("unit", "other", dimensions))
        .filter(
            (F.col("cosine") >= F.col("least_cosine"))
            & (F.col("term") != F.col("neighbour"))
        )
        .select("term", "neighbour", "cosine")
    )
    nearest = top_per_group(pairs, ["term"], [F.desc("cosine"), "neighbour"], k)
    return nearest.select("term", "rank", "neighbour", "cosine")

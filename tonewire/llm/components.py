"""Distributed connected components, computed without collecting the graph."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.llm.frames import materialize
from tonewire.operators.joins import lookup

STARS_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Rewrite the edges so that each node points to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    is_non_root = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]}
    )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        yield contract_to_stars(
            *[
                column.to_numpy()
                for column in pa.Table.from_batches(edge_batches).columns
            ]
        )


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the minimum root of each node that has several roots, or both is and has a root."""
    endpoints_df = edges_df.union(edges_df.select("root", F.lit(None)))
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("root").alias("lower"), F.count("*").alias("links")
    )
    unconverged_df = nodes_df.filter(F.col("lower").isNotNull() & (F.col("links") > 1))
    return unconverged_df.select(F.col("node").alias("root"), "lower")


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each input edge must point from a ``node`` to a smaller ``root``. Each iteration redirects edges
    to their root's root, then contracts each partition in memory (after Kiveris et al. 2014). Edges
    are partitioned by their larger endpoint, so even a giant component is spread across tasks.
    """
    edges_df = materialize(edges_df, "links")
    while not (
        unconverged_df := materialize(_find_unconverged_nodes(edges_df), "unsettled")
    ).isEmpty():
        redirected_df = lookup(edges_df, unconverged_df, "root", "node")
        redirected_df = redirected_df.select(
            "node", F.coalesce("lower", "root").alias("root")
        )
        partitioned_df = redirected_df.repartition(
            math.ceil(edges_df.count() / links_per_task), "node"
        )
        edges_df = materialize(
            partitioned_df.mapInArrow(_contract, STARS_SCHEMA), "links"
        )
    return edges_df

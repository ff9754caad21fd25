"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from reviewmill.llm.steps import store
from reviewmill.operators.arrow import as_numbers
from reviewmill.operators.joins import join_lookup

EDGE_SCHEMA = "node long, root long"


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map nodes 0 to ``num_nodes`` - 1 to the smallest node in their task-local component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def to_star_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Convert edges given as indices into ``nodes`` to one node-to-root edge per non-root node."""
    roots = nodes[find_local_roots(len(nodes), left, right)]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = np.concatenate(
            [as_numbers(col) for col in pa.Table.from_batches(batches).columns]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        yield to_star_edges(nodes, *np.split(indices, 2))


def _contract_each_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _contract_partition([batch])


def _find_unconverged_nodes(stars_df: DataFrame) -> DataFrame:
    """Return the nodes that have multiple parents, or both a parent and children."""
    children_df = stars_df.select(
        F.col("node").alias("root"), F.col("root").alias("parent")
    )
    endpoints_df = children_df.unionByName(
        stars_df.select("root"), allowMissingColumns=True
    )
    nodes_df = endpoints_df.groupBy("root").agg(
        F.min("parent").alias("parent"), count("*").alias("links")
    )
    return nodes_df.filter(F.col("parent").isNotNull() & (F.col("links") > 1))


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component.

    Root nodes are omitted. Each iteration reparents children to their grandparents and then merges
    each node's parents, as in the alternating star algorithm of Kiveris et al. (2014), so the
    iteration count is logarithmic in component size. Tasks also contract their local edges. Each
    node therefore emits at most one edge per task, and the children of a high-degree root are
    never collected into a single task.
    """
    stars_df = store(edges_df.mapInArrow(_contract_each_batch, EDGE_SCHEMA))
    while not (unconverged_df := store(_find_unconverged_nodes(stars_df))).isEmpty():
        num_partitions = -(-stars_df.count() // edges_per_task)
        reparented_df = join_lookup(stars_df, unconverged_df, "root", "links")
        reparented_df = reparented_df.select(
            "node", coalesce("parent", "root").alias("root")
        )
        stars_df = store(
            reparented_df.repartition(num_partitions, "node").mapInArrow(
                _contract_partition, EDGE_SCHEMA
            )
        )
    return stars_df


def with_roots(df: DataFrame, edges_df: DataFrame, node_col: str) -> DataFrame:
    """Set the ``root`` column to the smallest id reachable from ``node_col``, including itself."""
    components_df = connected_components(edges_df).toDF(node_col, "reached")
    joined_df = df.join(components_df, node_col, "left")
    return joined_df.withColumn("root", coalesce("reached", node_col)).drop("reached")

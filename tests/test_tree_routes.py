"""Tests for routing synthetic rows to leaves of random trees, against row-by-row traversal."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from reviewmill.models.trees import THRESHOLDS, TreeNodes
from reviewmill.operators.arrow import SparseRows, matrix_to_list_column


def test_routes_rows_to_leaves_at_any_depth_with_bounded_memory():
    rng = np.random.default_rng(0)
    nodes = TreeNodes.leaves(np.ones((100, 2), np.int64))
    for _ in range(8):
        leaves = np.flatnonzero(nodes.left == 0)
        parents = leaves[rng.random(len(leaves)) < 0.4]
        features, threshold_indices = rng.integers(
            [[40], [len(THRESHOLDS)]], size=(2, len(parents))
        )
        splits = {"node": parents, "feature": features, "cut": threshold_indices}
        nodes = nodes.split(
            pa.table(splits | {"above": matrix_to_list_column(nodes.counts[parents])})
        )
    matrix = rng.random((2_100, 40)) * (rng.random((2_100, 40)) < 0.1)
    matrix[:, ::9] = 0
    vectors = SparseRows(*matrix.nonzero(), matrix[matrix > 0], len(matrix))
    rows, roots = np.divmod(np.arange(100 * len(matrix)), 100)

    tracemalloc.start()
    try:
        leaf_ids = nodes.route(vectors, rows, roots)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    for row, node, leaf in zip(rows[::7], roots[::7], leaf_ids[::7]):
        while nodes.left[node]:
            node = nodes.left[node] + (
                matrix[row, nodes.feature[node]] > THRESHOLDS[nodes.cut[node]]
            )
        assert leaf == node
    assert peak_bytes < 3 * leaf_ids.nbytes

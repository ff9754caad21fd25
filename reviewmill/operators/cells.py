"""An inverted file (IVF) index for cosine search, where each query probes its nearest cells.

Centroids are fitted with k-means on about ``FITTED_ROWS`` vectors, then every vector is assigned
to a cell. A search shuffles a vector once to compare it with an entire cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reviewmill.operators.arrow import (
    matrix_to_list_column,
    as_matrix,
    as_numbers,
    sum_by_id,
)
from reviewmill.sources.tables import repartition_small_scan
from reviewmill.workspace import materialize

CELL_ROWS = 16_384
FITTED_ROWS = 16_384
# Index ranges into a vector's nearest cells, one per round. The last bound caps work per vector.
PROBES = tuple(
    range(*bounds) for bounds in pairwise((0, 2, 4, 8, 16, 32, 48, 64, 96, 128))
)

_MAX_CELLS = 1_024
_FITTING_STEPS = 10


def get_cell_count(num_vectors: int) -> int:
    return min(math.ceil(num_vectors / CELL_ROWS), _MAX_CELLS)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix.astype(np.float64), axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def assign_cells(vectors: DataFrame, num_vectors: int) -> DataFrame:
    """Materialize ``id``, ``vector`` and the nearest ``cells``, with the assigned cell first."""
    is_sampled = (
        pmod(xxhash64(lit("cells"), "id"), lit(math.ceil(num_vectors / FITTED_ROWS)))
        == 0
    )
    sample = _normalize_rows(
        as_matrix(vectors.filter(is_sampled).toArrow().sort_by("id")["vector"])
    )
    centroids = np.random.default_rng(0).permutation(sample)[
        : get_cell_count(num_vectors)
    ]
    for _ in range(_FITTING_STEPS):
        nonempty_cells, sums = sum_by_id((sample @ centroids.T).argmax(axis=1), sample)
        centroids[nonempty_cells] = _normalize_rows(sums)

    @arrow_udf("array<int>")
    def find_nearest_cells(column: pa.Array) -> pa.Array:
        order = np.argsort(-as_matrix(column) @ centroids.T, axis=1, kind="stable")
        return matrix_to_list_column(order[:, : PROBES[-1].stop].astype(np.int32))

    assigned = repartition_small_scan(vectors).select(
        "id", "vector", find_nearest_cells("vector").alias("cells")
    )
    return materialize(assigned)


def merge_probe_rounds(
    vectors: DataFrame, ground_truth: DataFrame, probes: list[range], recall: float
) -> list[range]:
    """Merge the later probe rounds needed to reach ``recall`` on a small ``ground_truth`` sample.

    Every round shuffles all neighbour lists. The first round stays separate because its similarity
    thresholds prune the hits of later rounds.
    """
    assignments = vectors.select(
        col("id").alias("neighbour"), col("cells")[0].alias("cell")
    )
    target_cells = assignments.join(broadcast(ground_truth), "neighbour").select(
        col("query").alias("id"), "cell"
    )
    cell_rank = array_position(array_append("cells", col("cell")), col("cell"))
    ranks = as_numbers(
        vectors.join(broadcast(target_cells), "id").select(cell_rank).toArrow()[0]
    )
    required = [probe for probe in probes[1:] if np.mean(ranks <= probe.start) < recall]
    if not required:
        return probes
    return [
        probes[0],
        range(required[0].start, required[-1].stop),
        *probes[1 + len(required) :],
    ]


def search_cells(
    vectors: DataFrame,
    probes: range,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``search_fn`` on the vectors that probe each cell and the vectors assigned to it.

    Probing vectors are passed as ``query`` with their ``floor``, assigned vectors as ``neighbour``.
    Both sides of an oversized cell are hash-partitioned into blocks, and every pair of blocks is
    compared in a task.
    """
    probed_cell = explode(F.slice("cells", probes.start + 1, len(probes)))
    queries = vectors.select("id", "vector", "floor", probed_cell).toDF(
        "query", "vector", "floor", "cell"
    )
    candidates = vectors.select("id", "vector", col("cells")[0]).toDF(
        "neighbour", "vector", "cell"
    )

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / (2 * CELL_ROWS)).alias(output_col)
        )

    grid = materialize(
        count_blocks(queries, "down").join(count_blocks(candidates, "across"), "cell")
    )
    num_partitions = 2 * (grid.agg(F.sum(col("down") * col("across"))).first()[0] or 1)

    def group_by_tile(
        df: DataFrame, key: str, hash_axis: str, replica_axis: str
    ) -> GroupedData:
        tiled = df.join(broadcast(grid), "cell").withColumn(
            hash_axis, pmod(xxhash64(key), hash_axis)
        )
        tiled = tiled.withColumn(
            replica_axis, explode(sequence(lit(0), col(replica_axis) - 1))
        )
        return tiled.repartition(num_partitions, *grid.columns).groupBy(*grid.columns)

    tiles = group_by_tile(queries, "query", "down", "across")
    tiles = tiles.cogroup(group_by_tile(candidates, "neighbour", "across", "down"))
    return tiles.applyInArrow(search_fn, schema)

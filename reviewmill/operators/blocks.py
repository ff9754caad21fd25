"""Exhaustive similarity search over pairs of large query and candidate blocks."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 32 << 20

_MAX_TASKS = 50_000


def estimate_block_count(rows: DataFrame, row_bytes: Column) -> int:
    return math.ceil((rows.agg(F.sum(row_bytes)).first()[0] or 1) / BLOCK_BYTES)


def search_in_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    row_bytes: Column,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Run ``search_fn`` on every block pair and return ``query``, ``neighbour``, ``similarity``.

    Both inputs must be materialized. They are hash-partitioned by ``query`` and ``neighbour`` into
    blocks of about ``BLOCK_BYTES``. Each row is shuffled once per block of the other input.
    """
    schema = StructType([queries.schema["query"], candidates.schema["neighbour"]])
    schema = schema.add("similarity", "double").toNullable()
    arrow_schema = to_arrow_schema(schema)

    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = estimate_block_count(candidates, row_bytes)
    query_blocks = max(
        estimate_block_count(queries, row_bytes), parallelism // candidate_blocks
    )

    def group_by_tile(
        rows: DataFrame, first_tile: Column, step: int, num_tiles: int
    ) -> GroupedData:
        tiles = explode(
            sequence(first_tile, first_tile + step * (num_tiles - 1), lit(step))
        )
        tiled = rows.withColumn("tile", tiles).withColumn(
            "tile", col("tile").cast("int")
        )
        return tiled.repartitionById(
            min(candidate_blocks * query_blocks, _MAX_TASKS), "tile"
        ).groupBy("tile")

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not (query_table.num_rows and candidate_table.num_rows):
            return arrow_schema.empty_table()
        return search_fn(query_table, candidate_table).cast(arrow_schema)

    query_tiles = group_by_tile(
        queries,
        candidate_blocks * pmod(xxhash64("query"), lit(query_blocks)),
        1,
        candidate_blocks,
    )
    candidate_tiles = group_by_tile(
        candidates,
        pmod(xxhash64("neighbour"), lit(candidate_blocks)),
        candidate_blocks,
        query_blocks,
    )
    return query_tiles.cogroup(candidate_tiles).applyInArrow(search_tile, schema)

"""Iterative passes over training data, where each shard receives only its own features' weights.

Tasks emit partial sums as sparse chunks, keyed by the ``piece`` column. Each chunk holds the sums
for a fixed range of features. Chunks with negative ids hold totals that are not tied to a feature.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from reviewmill.models.matrices import ROWS, InMemoryMatrix, Matrix, StoredMatrix
from reviewmill.models.shards import (
    PACKED_SHARD_SCHEMA,
    Shard,
    pack,
    task_count,
    unpack,
)
from reviewmill.operators.arrow import matrix_to_list_column
from reviewmill.workspace import Scratch, with_setting

# Maps a shard and its features' weights to optional per-feature sums and additional totals.
Kernel = Callable[[Shard, np.ndarray], tuple[np.ndarray | None, np.ndarray]]
_Chunk = tuple[int, np.ndarray, np.ndarray]

SHARD_BYTES = 4 << 20

_ENTRY_BYTES = 12
_PIECES = "piece int, arrays binary"
_PIECE_LENGTH = 8_192
_DIRECT_COLLECT_BYTES = 32 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class TrainingShards:
    """Stored rows with ``features``, hash-partitioned by ``key`` into fixed-size shards.

    Each shard is sorted by that hash (the ``draw`` column), so neither shard assignment nor row
    order depends on the cluster. When only sums over all rows matter, ``min_shard_rows`` allows
    smaller shards to make use of idle cores. Rows are shuffled once and cached; shards on a lost
    executor are recomputed. Use as a context manager to unpersist the cache on exit. Within the
    context, Arrow batches are limited so that a Python worker receives one or two shards at a time.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        shard_bytes: int = SHARD_BYTES,
        min_shard_rows: int = 0,
    ):
        is_sparse = isinstance(rows.schema["features"].dataType, StructType)
        num_entries = F.sum(F.size("features.indices" if is_sparse else "features") + 1)
        num_rows, num_entries = rows.agg(count("*"), num_entries).first()
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        self.count = math.ceil(_ENTRY_BYTES * (num_entries or 1) / shard_bytes)
        if min_shard_rows:
            self.count = max(
                self.count, min(num_cores, math.ceil(num_rows / min_shard_rows))
            )
        self.tasks = task_count(rows.sparkSession, self.count)
        self._rows, self._shard_rows = rows.drop(key), max(
            1, math.ceil(num_rows / self.count)
        )

        def pack_shard(group_key: tuple, table: pa.Table) -> pa.Table:
            (sorted_batch,) = (
                table.drop_columns("shard")
                .sort_by("draw")
                .combine_chunks()
                .to_batches()
            )
            return pa.Table.from_batches([pack(group_key[0].as_py(), sorted_batch)])

        hashed_df = rows.withColumn("draw", xxhash64(key)).drop(key)
        sharded_df = hashed_df.withColumn(
            "shard", pmod("draw", lit(self.count)).cast("int")
        )
        grouped = sharded_df.repartitionById(self.tasks, "shard").groupBy("shard")
        self._packed = grouped.applyInArrow(pack_shard, PACKED_SHARD_SCHEMA).persist()

    def __enter__(self) -> TrainingShards:
        spark, self._settings = self._packed.sparkSession, ExitStack()
        self._settings.enter_context(
            with_setting(spark, _BATCH_BYTES_SETTING, str(SHARD_BYTES))
        )
        return self

    def __exit__(self, *_) -> None:
        self._settings.close()
        self._packed.unpersist()

    def map(self, func: Callable[[Shard], pa.RecordBatch], schema: str) -> DataFrame:
        """Apply ``func`` to each shard and return the resulting rows."""
        return self._packed.mapInArrow(
            lambda batches: map(func, unpack(batches)), schema
        )

    def by_task(self) -> RDD:
        """Return (task id, packed shard fields) pairs, for callers that manage their own cache.

        These shards are only suitable for sums over all rows. They are packed within the source
        partitions, without a ``draw`` column, so each row is shuffled only once, to its task.
        """
        num_tasks = self.tasks

        def assign_tasks(
            partition_index: int, packed_shards: Iterable[Row]
        ) -> Iterator[tuple]:
            for shard_id, (_, ids, rows) in enumerate(packed_shards, partition_index):
                yield shard_id % num_tasks, (shard_id, np.int32(ids), rows)

        packed_df = self._rows.mapInArrow(
            partial(_pack_shards, self._shard_rows), PACKED_SHARD_SCHEMA
        )
        return packed_df.rdd.mapPartitionsWithIndex(assign_tasks).partitionBy(num_tasks)

    def total(
        self,
        kernel: Kernel,
        weights: Matrix,
        width: int,
        totals: int,
        part: tuple[int, int] = (0, 1),
    ) -> tuple[Matrix | None, np.ndarray]:
        """Sum the output of ``kernel`` over the shards.

        ``width`` is the number of sums per feature, and ``totals`` the number of additional totals.
        ``part=(i, n)`` restricts the pass to the i-th of n shard ranges.
        """

        def aggregate_partition(
            inputs: Iterator[tuple[Shard, np.ndarray]],
        ) -> Iterator[pa.RecordBatch]:
            results = (
                _split_into_chunks(shard.ids, *kernel(shard, shard_weights))
                for shard, shard_weights in inputs
            )
            return _serialize_chunks(
                _sum_chunks(chunk for chunks in results for chunk in chunks)
            )

        shards_df, (part_index, num_parts) = self._packed, part
        if num_parts > 1:
            shards_df = shards_df.filter(
                floor(col("shard") * num_parts / self.count) == part_index
            )
        as_table = width and isinstance(weights, StoredMatrix)
        estimated_bytes = 8 * (self.tasks - 1) * (weights.height * width + totals)
        with weights.visit(
            shards_df, self.tasks, aggregate_partition, _PIECES
        ) as chunks_df:
            if as_table or estimated_bytes > _DIRECT_COLLECT_BYTES:
                chunks_df = chunks_df.repartition(self.tasks, "piece").mapInArrow(
                    _reduce_chunks, _PIECES
                )
            if not as_table:
                sums, global_totals = _collected(
                    chunks_df, (weights.height, width), totals
                )
                return (
                    InMemoryMatrix(weights.spark, sums) if width else None
                ), global_totals
            scratch = Scratch(chunks_df)
        _, global_totals = _collected(scratch.rows.filter("piece < 0"), (0, 0), totals)
        feature_sums_df = scratch.rows.filter("piece >= 0").mapInArrow(
            _chunks_to_rows, ROWS
        )
        sums = StoredMatrix.filled(feature_sums_df, weights.height, width)
        scratch.release()
        return sums, global_totals


def _pack_shards(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        while len(buffer) >= size:
            yield pack(0, buffer[:size])
            buffer = buffer[size:]
    if buffer:
        yield pack(0, buffer)


def _split_into_chunks(
    ids: np.ndarray, sums: np.ndarray | None, totals: np.ndarray
) -> Iterator[_Chunk]:
    for start in range(0, len(totals), _PIECE_LENGTH):
        yield ~start, np.zeros(1, int), totals[None, start : start + _PIECE_LENGTH]
    if sums is not None:
        chunk_ids, offsets = np.unique(ids // _PIECE_LENGTH, return_index=True)
        yield from zip(
            chunk_ids.tolist(), np.split(ids, offsets[1:]), np.split(sums, offsets[1:])
        )


def _sum_chunks(pieces: Iterable[_Chunk]) -> Iterable[_Chunk]:
    """Sum chunks by chunk id, in double precision to minimise the effect of summation order."""
    chunks_by_id: dict[int, _Chunk] = {}
    for chunk_id, ids, sums in pieces:
        if chunk_id in chunks_by_id:
            _, previous_ids, previous_sums = chunks_by_id[chunk_id]
            merged_ids = np.union1d(previous_ids, ids)
            merged_sums = np.zeros((len(merged_ids), sums.shape[1]))
            merged_sums[np.searchsorted(merged_ids, previous_ids)] = previous_sums
            merged_sums[np.searchsorted(merged_ids, ids)] += sums
            ids, sums = merged_ids, merged_sums
        chunks_by_id[chunk_id] = chunk_id, ids, sums
    return chunks_by_id.values()


def _serialize_chunks(pieces: Iterable[_Chunk]) -> Iterator[pa.RecordBatch]:
    for chunk_id, ids, sums in pieces:
        np.save(sink := io.BytesIO(), ids)
        np.save(sink, sums)
        yield pa.record_batch(
            {"piece": np.int32([chunk_id]), "arrays": [sink.getvalue()]}
        )


def _deserialize_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[_Chunk]:
    for batch in batches:
        for chunk_id, payload in zip(batch["piece"], batch["arrays"]):
            source = io.BytesIO(payload.as_py())
            yield chunk_id.as_py(), np.load(source), np.load(source)


def _reduce_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _serialize_chunks(_sum_chunks(_deserialize_chunks(batches)))


def _chunks_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, ids, sums in _deserialize_chunks(batches):
        yield pa.record_batch(
            {"row": ids, "values": matrix_to_list_column(sums.astype(np.float64))}
        )


def _collected(
    pieces: DataFrame, shape: tuple[int, int], totals: int
) -> tuple[np.ndarray, np.ndarray]:
    feature_sums = np.zeros(shape)
    global_totals = np.zeros(totals)
    for chunk_id, ids, sums in _deserialize_chunks(pieces.toArrow().to_batches()):
        if chunk_id < 0:
            global_totals[~chunk_id : ~chunk_id + _PIECE_LENGTH] += sums[0]
        else:
            feature_sums[ids] += sums
    return feature_sums, global_totals

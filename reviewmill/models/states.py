"""Optimiser state kept between training passes, as several arrays with one row per feature.

Small state is held in driver memory. Large state is cached on the executors in row blocks and stays
in place: within a single job, the blocks send each task the weights for its features and receive
its partial sums. Only a few totals are collected. Both implementations run the same NumPy steps.

Blocks are RDDs because a union of co-partitioned RDDs streams cached partitions through one task,
whereas a DataFrame join would shuffle or collect them.
"""

from __future__ import annotations

import math
import weakref
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql.functions import col, floor

from reviewmill.models.matrices import ROWS, InMemoryMatrix, Matrix
from reviewmill.models.passes import TrainingShards
from reviewmill.models.shards import Shard, deserialize_shard
from reviewmill.operators.arrow import matrix_to_list_column, as_matrix
from reviewmill.workspace import get_shared_folder

Arrays = tuple[np.ndarray, ...]

_BLOCK_BYTES = 32 << 20
_PASSES_PER_CHECKPOINT = 20


class TrainingPass(NamedTuple):
    """The callbacks that define one training pass.

    ``offer`` maps a block of state rows to their weights and their contribution to a small shared
    array. ``kernel`` maps that array, a shard and its weights to one sum per weight and an array of
    length ``totals``. ``absorb`` maps a block of state rows, their sums and the totals to their
    updated state and their contribution to a few small metrics.
    """

    offer: Callable[[Arrays], Arrays]
    kernel: Callable[[np.ndarray, Shard, np.ndarray], Arrays]
    absorb: Callable[[Arrays, np.ndarray, np.ndarray], tuple[Arrays, Arrays]]
    totals: int


@dataclass(frozen=True, eq=False)
class LocalState:
    shards: TrainingShards
    origin: Matrix
    arrays: Arrays

    def after(self, steps: TrainingPass) -> tuple[LocalState, np.ndarray, Arrays]:
        """Run one training pass and return the updated state, totals and metrics."""
        weights, shared = steps.offer(self.arrays)
        kernel = partial(steps.kernel, shared)
        weight_matrix = InMemoryMatrix(self.origin.spark, weights)
        sums, totals = self.shards.total(
            kernel, weight_matrix, weight_matrix.width, steps.totals
        )
        arrays, metrics = steps.absorb(self.arrays, sums.values, totals)
        return replace(self, arrays=arrays), totals, metrics

    def matrix(self, func: Callable[[Arrays], np.ndarray], width: int) -> Matrix:
        """Build a matrix by applying the row-wise function ``func`` to the state."""
        return InMemoryMatrix(self.origin.spark, func(self.arrays))


@dataclass(frozen=True, eq=False)
class DistributedState:
    """Optimiser state partitioned into ``blocks`` of ``length`` rows each.

    ``wanted`` lists the rows that each task needs from each block. ``shards`` has one partition per
    task, and the matching partition of ``ids`` holds that task's feature ids.
    """

    shards: RDD
    ids: RDD
    wanted: RDD
    origin: Matrix
    length: int
    blocks: RDD
    passes: int = 0

    def __post_init__(self):
        weakref.finalize(self, self.blocks.unpersist).atexit = False

    def after(self, steps: TrainingPass) -> tuple[DistributedState, np.ndarray, Arrays]:
        """Run one training pass and return the updated state, totals and metrics."""
        blocks_with_routing = self.wanted.union(self.blocks)
        weights = _shuffle_messages(
            blocks_with_routing, partial(_scatter_weights, steps), self.shards
        )
        sums = _shuffle_messages(
            weights.union(self.ids).union(self.shards),
            partial(_aggregate_shard_results, steps),
            blocks_with_routing,
        )
        blocks = _map_and_persist(
            sums.union(blocks_with_routing), partial(_apply_updates, steps)
        )
        if (self.passes + 1) % _PASSES_PER_CHECKPOINT == 0:
            blocks.checkpoint()
        totals, metrics = zip(*blocks.map(lambda block: block[1:]).collect())
        next_state = replace(self, blocks=blocks, passes=self.passes + 1)
        return next_state, totals[0], tuple(map(sum, zip(*metrics)))

    def matrix(self, func: Callable[[Arrays], np.ndarray], width: int) -> Matrix:
        """Build a matrix by applying the row-wise function ``func`` to the state."""
        block_size = self.length

        def serialize_blocks(
            block_id: int, blocks: Iterable[tuple]
        ) -> list[tuple[int, bytes]]:
            return [
                (block_id * block_size, func(block[0]).tobytes()) for block in blocks
            ]

        def blocks_to_rows(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset, data in zip(*batch.columns):
                    values = np.frombuffer(data.as_py()).reshape(-1, width)
                    row_ids = offset.as_py() + np.arange(len(values), dtype=np.int32)
                    yield pa.record_batch(
                        {"row": row_ids, "values": matrix_to_list_column(values)}
                    )

        serialized_blocks = self.blocks.mapPartitionsWithIndex(serialize_blocks)
        blocks_df = self.origin.spark.createDataFrame(
            serialized_blocks, "first int, data binary"
        )
        return Matrix.of(
            blocks_df.mapInArrow(blocks_to_rows, ROWS), self.origin.height, width
        )


State = LocalState | DistributedState


@contextmanager
def first_state(
    shards: TrainingShards,
    origin: Matrix,
    start: Callable[[np.ndarray], Arrays],
    widest: int,
) -> Iterator[State]:
    """Yield the initial state, built by applying ``start`` to the rows of ``origin``.

    ``widest`` is the maximum width that a state row can reach, and is used to size the blocks.
    """
    if isinstance(origin, InMemoryMatrix):
        yield LocalState(shards, origin, start(origin.values))
        return

    sc = origin.spark.sparkContext
    width = origin.width
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_folder(origin.spark))
    block_size = math.ceil(
        min(origin.height / sc.defaultParallelism, _BLOCK_BYTES / 8 / widest)
    )
    boundaries = np.arange(block_size, origin.height, block_size)

    def pack_block(group_key: tuple, table: pa.Table) -> pa.Table:
        values = as_matrix(table.sort_by("row")["values"])
        return pa.table({"block": [group_key[0].as_py()], "data": [values.tobytes()]})

    def init_blocks(pairs: Iterable[tuple[int, bytes]]) -> list[tuple[Arrays]]:
        return [(start(np.frombuffer(data).reshape(-1, width)),) for _, data in pairs]

    def get_distinct_ids(packed_shards: Iterable[tuple]) -> list[np.ndarray]:
        return [
            np.unique(
                np.concatenate([np.int32([]), *(ids for _, ids, _ in packed_shards)])
            )
        ]

    def split_ids_by_block(parts: Iterable[np.ndarray]) -> list[np.ndarray]:
        (ids,) = parts
        return np.split(ids % block_size, np.searchsorted(ids, boundaries))

    rows_df = origin.table().withColumn("block", floor(col("row") / block_size))
    blocks_df = rows_df.groupBy("block").applyInArrow(
        pack_block, "block long, data binary"
    )
    blocks = _map_and_persist(
        blocks_df.rdd.map(tuple).partitionBy(len(boundaries) + 1), init_blocks
    )
    task_shards = _map_and_persist(
        shards.by_task(), lambda pairs: (shard for _, shard in pairs)
    )
    ids = _map_and_persist(task_shards, get_distinct_ids)
    routing_table = _map_and_persist(
        _shuffle_messages(ids, split_ids_by_block, blocks), iter
    )
    try:
        yield DistributedState(
            task_shards, ids, routing_table, origin, block_size, blocks
        )
    finally:
        for rdd in (task_shards, ids, routing_table):
            rdd.unpersist()


def _map_and_persist(parts: RDD, func: Callable[[Iterable], Iterable]) -> RDD:
    mapped = parts.mapPartitions(func, preservesPartitioning=True)
    return mapped.persist(StorageLevel.MEMORY_AND_DISK)


def _shuffle_messages(
    senders: RDD, build_messages: Callable[[Iterator], list], receivers: RDD
) -> RDD:
    """Run an all-to-all exchange, giving each receiver partition a message list in sender order."""

    def key_by_receiver(sender: int, parts: Iterator) -> Iterator[tuple]:
        return enumerate((sender, message) for message in build_messages(parts))

    def gather(pairs: Iterable[tuple]) -> list[list]:
        messages_by_sender = dict(sender_and_message for _, sender_and_message in pairs)
        return [[messages_by_sender[sender] for sender in sorted(messages_by_sender)]]

    shuffled = senders.mapPartitionsWithIndex(key_by_receiver).partitionBy(
        receivers.getNumPartitions()
    )
    return shuffled.mapPartitions(gather, preservesPartitioning=True)


def _scatter_weights(steps: TrainingPass, parts: Iterator) -> list[Arrays]:
    routing_table, (arrays, *_) = parts
    weights, contribution = steps.offer(arrays)
    return [(weights[indices], contribution) for indices in routing_table]


def _aggregate_shard_results(steps: TrainingPass, parts: Iterator) -> list[Arrays]:
    (weight_chunks, contributions), ids = zip(*next(parts)), next(parts)
    weights = np.concatenate(weight_chunks)
    shared = sum(contributions)
    sums, totals = np.zeros_like(weights), np.zeros(steps.totals)
    for packed_shard in parts:
        shard = deserialize_shard(*packed_shard)
        indices = np.searchsorted(ids, shard.ids)
        shard_sums, shard_totals = steps.kernel(shared, shard, weights[indices])
        sums[indices] += shard_sums
        totals += shard_totals
    end_offsets = np.cumsum([len(chunk) for chunk in weight_chunks])
    return [(chunk, totals) for chunk in np.split(sums, end_offsets[:-1])]


def _apply_updates(
    steps: TrainingPass, parts: Iterator
) -> list[tuple[Arrays, np.ndarray, Arrays]]:
    messages, routing_table, (arrays, *_) = parts
    partial_sums, partial_totals = zip(*messages)
    sums = np.zeros((len(arrays[0]), partial_sums[0].shape[1]))
    totals = sum(partial_totals)
    for indices, task_sums in zip(routing_table, partial_sums):
        sums[indices] += task_sums
    arrays, metrics = steps.absorb(arrays, sums, totals)
    return [(arrays, totals, metrics)]

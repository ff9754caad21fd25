"""Serialize a shard of examples as a single row, with its features reindexed from 0."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from reviewmill.operators.arrow import (
    matrix_to_list_column,
    as_numbers,
    flatten_list_column,
)

PACKED_SHARD_SCHEMA = "shard long, ids array<int>, rows binary"

_SHARDS_PER_TASK = 32


class Shard(NamedTuple):
    """A batch of ``rows`` whose ``features`` index into ``ids``, the sorted global feature ids."""

    number: int
    ids: np.ndarray
    rows: pa.RecordBatch


def task_count(spark: SparkSession, num_shards: int) -> int:
    """Return a task count that caps the shards per task, in full waves to avoid idle cores."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            num_shards,
            num_cores * math.ceil(num_shards / (num_cores * _SHARDS_PER_TASK)),
        ),
    )


def pack(shard_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize a batch as one shard row. ``features`` may be sparse vectors or lists of ids."""
    features = batch["features"]
    is_sparse = pa.types.is_struct(features.type)
    flat_ids, lengths = flatten_list_column(
        features.field("indices") if is_sparse else features
    )
    ids, local_indices = np.unique(flat_ids, return_inverse=True)
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    local_features = pa.ListArray.from_arrays(offsets, local_indices.astype(np.int32))
    if is_sparse:
        local_features = pa.StructArray.from_arrays(
            [local_features, features.field("values")], ["indices", "values"]
        )
    batch = batch.drop_columns("features").append_column("features", local_features)

    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    columns = [
        [shard_id],
        matrix_to_list_column(ids.astype(np.int32)[None]),
        [sink.getvalue().to_pybytes()],
    ]
    return pa.record_batch(columns, ["shard", "ids", "rows"])


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for shard_id, ids, payload in zip(batch["shard"], batch["ids"], batch["rows"]):
            yield deserialize_shard(
                shard_id.as_py(), as_numbers(ids.values), payload.as_buffer()
            )


def deserialize_shard(
    shard_id: int, ids: np.ndarray, payload: pa.Buffer | bytes
) -> Shard:
    return Shard(shard_id, ids, pa.ipc.open_stream(payload).read_next_batch())

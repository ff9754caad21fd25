"""Test how many weights of a stored matrix are transferred to each task, using synthetic data."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import lit, sequence

from reviewmill.models import matrices
from reviewmill.models.passes import TrainingShards
from tests.support import session_settings, collect_matrix, override_core_count


def test_task_receives_each_weight_row_once_across_shards(spark, monkeypatch):
    weights_received = spark.sparkContext.accumulator(0)

    def count_weights(convert):
        def wrapper(column):
            values = convert(column)
            weights_received.add(values.size * (values.dtype == np.float64))
            return values

        return wrapper

    def kernel(shard, weights):
        return None, shard.ids @ weights

    df = spark.range(200).select("id", sequence(lit(10), lit(38)).alias("features"))
    with session_settings(spark, {matrices.HELD_BYTES_SETTING: 0}):
        weights = matrices.Matrix.uniform(spark, 50, 3, seed=0)
    expected = np.arange(10, 39) @ collect_matrix(weights)[10:39]
    for name in ("as_numbers", "as_matrix"):
        monkeypatch.setattr(matrices, name, count_weights(getattr(matrices, name)))
    small_batches = session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 8}
    )
    with override_core_count(2), small_batches, TrainingShards(
        df, "id", 7_200
    ) as shards:
        _, totals = shards.total(kernel, weights, 0, 3)
    assert shards.count == 10 and np.allclose(totals, 10 * expected)
    assert weights_received.value == 2 * 29 * 3

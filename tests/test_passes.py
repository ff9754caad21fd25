"""Tests for per-task batch sizes on synthetic training data."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import array, col

from reviewmill.models import passes
from reviewmill.models.matrices import Matrix
from reviewmill.models.shards import unpack
from tests.support import override_core_count


def test_task_receives_shards_in_small_batches(spark, monkeypatch):
    def unpack_with_batch_size(batches):
        for batch in batches:
            yield from (
                shard._replace(number=batch.num_rows) for shard in unpack([batch])
            )

    def kernel(shard, _):
        return None, np.array([1.0, shard.number > 2])

    monkeypatch.setattr(passes, "SHARD_BYTES", 4_800)
    monkeypatch.setattr("reviewmill.models.matrices.unpack", unpack_with_batch_size)
    df = spark.range(4_000).select("id", array(col("id").cast("int")).alias("features"))
    original_limit = spark.conf.get(
        conf_key := "spark.sql.execution.arrow.maxBytesPerBatch"
    )
    with override_core_count(1), passes.TrainingShards(df, "id", 4_800) as shards:
        _, totals = shards.total(kernel, Matrix.uniform(spark, 4_000, 1, seed=0), 0, 2)
    assert list(totals) == [20, 0] and spark.conf.get(conf_key) == original_limit

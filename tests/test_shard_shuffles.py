"""Tests for shuffling synthetic rows to tasks for executor-side optimisation."""

from __future__ import annotations

from pyspark.sql.functions import array, col

from reviewmill.models.passes import TrainingShards
from reviewmill.models.shards import deserialize_shard
from tests.support import session_settings, override_core_count


def test_by_task_distributes_all_rows_in_single_shuffle(spark):
    features = array((3 * col("id")).cast("int")).alias("features")
    df = spark.range(1_000, numPartitions=2).select(
        "id", col("id").alias("label"), features
    )
    small_batches = session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}
    )
    with override_core_count(3), small_batches, TrainingShards(
        df, "id", 2_000
    ) as shards:
        task_rdd = shards.by_task()
        partitions = [
            [deserialize_shard(*serialized) for _, serialized in partition]
            for partition in task_rdd.glom().collect()
        ]
    actual = [
        (row["label"], *shard.ids[row["features"]])
        for partition in partitions
        for shard in partition
        for row in shard.rows.to_pylist()
    ]
    assert sorted(actual) == [(i, 3 * i) for i in range(1_000)]
    assert list(map(len, partitions)) == [4, 4, 4]
    assert task_rdd.toDebugString().count(b"Shuffled") == 1

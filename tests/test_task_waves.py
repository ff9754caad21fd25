"""Tests for distributing shards of synthetic rows across cores."""

from __future__ import annotations

from pyspark.sql.functions import array, lit

from reviewmill.models.passes import TrainingShards
from tests.support import override_core_count


def test_last_task_wave_uses_all_cores(spark):
    df = spark.range(1_600).select("id", array(lit(1)).alias("features"))
    with override_core_count(4), TrainingShards(df, "id", 240) as shards:
        assert (shards.count, shards.tasks) == (160, 8)

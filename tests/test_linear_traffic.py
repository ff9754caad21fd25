"""Tests for driver-side collection when fitting a linear model on wide synthetic data."""

from __future__ import annotations

from unittest import mock

import numpy as np
from pyspark.sql.functions import array, col, greatest, lit, struct

from reviewmill.models import linear, passes
from reviewmill.models.base import TrainingSet
from reviewmill.workspace import materialize
from tests.support import collect_matrix, override_core_count


def test_large_gradients_are_not_collected_even_if_solver_fits_in_memory(
    spark, monkeypatch
):
    row_id = col("id").cast("int")
    num_features = 40_000
    indices = array(row_id % 8, greatest(row_id, lit(8))).alias("indices")
    features = struct(indices, lit([0.6, 0.8]).alias("values")).alias("features")
    df = materialize(
        spark.range(num_features).select("id", (row_id % 4).alias("label"), features)
    )
    training_set = TrainingSet.of(df, "id", num_features, classes=4)
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 2)
    monkeypatch.setattr(
        passes, "_collected", collect_spy := mock.Mock(wraps=passes._collected)
    )
    with override_core_count(2):
        distributed_model = linear.LogisticRegression.fit(training_set)
        assert not collect_spy.called
        monkeypatch.setattr(linear, "_COLLECTED_BYTES_PER_STEP", np.inf)
        in_memory_model = linear.LogisticRegression.fit(training_set)
        assert collect_spy.called
    assert np.allclose(
        collect_matrix(distributed_model.weights),
        collect_matrix(in_memory_model.weights),
        rtol=0,
        atol=1e-9,
    )
    assert np.allclose(
        distributed_model.intercepts, in_memory_model.intercepts, rtol=0, atol=1e-9
    )

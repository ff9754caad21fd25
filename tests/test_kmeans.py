"""Tests for k-means on a synthetic dataset larger than its initialisation sample."""

from __future__ import annotations

import numpy as np
import pytest
from reviewmill.models import kmeans
from reviewmill.models.matrices import InMemoryMatrix
from reviewmill.workspace import materialize, create_local_dataframe


def test_vector_missing_from_initial_sample_gets_a_cluster(spark, monkeypatch):
    rows = [(key, [key if key < 3 else 0]) for key in range(400)]
    texts_df = materialize(
        create_local_dataframe(spark, rows, "key int, features array<int>")
    )
    monkeypatch.setattr(kmeans, "STARTING_TEXTS", 20)
    centres = kmeans.fit_centres(
        texts_df, "key", InMemoryMatrix(spark, np.eye(3)), clusters=4, seed=0
    )
    assert sorted(centres.tolist()) == sorted(np.eye(3).tolist())

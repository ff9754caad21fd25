"""Tests for fitting linear models with distributed optimiser state on a synthetic corpus."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest

from reviewmill.models import linear, matrices
from reviewmill.plans.sentiment import build_word_experiment
from tests.support import session_settings, collect_matrix, override_core_count
from tests.test_classifiers import create_corpus_df

# Enough memory for the model weights on this corpus, but not for the optimiser's update history.
WEIGHTS_ONLY_MEMORY_CONFIG = {matrices.HELD_BYTES_SETTING: 2_000}


@pytest.mark.parametrize(("kind", "classes"), [("logistic", 3), ("linear_svm", 2)])
def test_distributed_fit_avoids_per_iteration_table_writes(
    spark, monkeypatch, kind, classes
):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 4)
    monkeypatch.setattr(linear, "_MIN_SHARD_ROWS", 250)
    monkeypatch.setattr("reviewmill.models.states._PASSES_PER_CHECKPOINT", 2)
    experiment = build_word_experiment(
        create_corpus_df(spark, classes), classes=classes
    )
    in_memory = experiment.fit(kind).classifier
    monkeypatch.setattr(
        matrices, "Scratch", scratch_spy := mock.Mock(wraps=matrices.Scratch)
    )
    with session_settings(spark, WEIGHTS_ONLY_MEMORY_CONFIG), override_core_count(3):
        distributed = experiment.fit(kind).classifier
    assert scratch_spy.call_count == 1
    assert np.allclose(
        collect_matrix(distributed.weights),
        collect_matrix(in_memory.weights),
        rtol=0,
        atol=1e-10,
    )
    assert np.allclose(distributed.intercepts, in_memory.intercepts, rtol=0, atol=1e-10)


def test_distributed_fit_on_empty_input_returns_zero_coefficients(spark):
    experiment = build_word_experiment(create_corpus_df(spark, 2).limit(0))
    with session_settings(spark, {matrices.HELD_BYTES_SETTING: 0}):
        model = experiment.fit("linear_svm").classifier
    assert not collect_matrix(model.weights).any() and not model.intercepts.any()

"""Tests for the Adam optimizer step on synthetic weights."""

from __future__ import annotations

import tracemalloc

import numpy as np

from reviewmill.models import networks


def test_adam_step_matches_formula_using_one_temporary_array():
    gradient, weights, m, v = np.random.default_rng(0).random((4, 600, 128), np.float32)
    expected_m = 0.9 * m + 0.1 * gradient
    expected_v = 0.999 * v + 0.001 * gradient**2
    expected = (
        weights - 0.01 * expected_m / (np.sqrt(expected_v) + 1e-7),
        expected_m,
        expected_v,
    )
    tracemalloc.start()
    try:
        networks._adam_step(0.01, gradient, weights, m, v)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        np.array_equal((weights, m, v), expected) and peak_bytes < 1.5 * weights.nbytes
    )

"""Tests for LSTM layer memory usage on synthetic token vectors."""

from __future__ import annotations

import numpy as np

from reviewmill.models import layers
from tests.test_convolutions import measure_peak_bytes


def test_backward_pass_reuses_gate_input_buffer():
    rng, units = np.random.default_rng(0), 64
    shapes = {"lstm_input": (3, 4 * units), "lstm_recurrent": (units, 4 * units)}
    weights = {name: rng.normal(0, 0.1, shape) for name, shape in shapes.items()}
    vectors = rng.normal(size=(4_000, 2))
    lengths = np.full(20, 200)
    assert measure_peak_bytes(lambda: layers.lstm(vectors, lengths, weights)) < 13 * (
        4_000 * units * 8
    )

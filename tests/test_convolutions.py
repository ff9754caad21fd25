"""Tests for pooled convolutions on synthetic token vectors."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable

import numpy as np

from reviewmill.models import layers


def measure_peak_bytes(layer: Callable[[], tuple[np.ndarray, layers.Backward]]) -> int:
    """Return the peak memory usage, in bytes, of a layer's forward and backward passes."""
    tracemalloc.start()
    try:
        output, backward = layer()
        backward(np.ones_like(output), {})
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_filter_activations_are_not_copied():
    rng = np.random.default_rng(0)
    widths = (2, 3, 4, 5, 6)
    weights = {
        f"filters_{width}": rng.normal(size=(2 * width + 1, 128)) for width in widths
    }
    vectors = rng.normal(size=(2_000, 2))
    lengths = np.full(20, 100)
    peak_bytes = measure_peak_bytes(
        lambda: layers.pooled_convolutions(vectors, lengths, weights, widths, 2)
    )
    assert peak_bytes < 2 * (1_000 * 5 * 128 * 8)


def test_max_pooling_routes_gradient_to_first_tied_activation():
    vectors = np.array([[1.0], [3.0], [3.0], [-2.0], [5.0], [5.0]])
    lengths = np.array([3, 1, 2])
    weights = {"filters_1": np.array([[1.0], [0.0]])}
    pooled, backward = layers.pooled_convolutions(vectors, lengths, weights, (1,), 1)
    assert pooled.ravel().tolist() == [3, -2, 5]
    assert backward(np.ones((3, 1)), {}).ravel().tolist() == [0, 1, 0, 1, 1, 0]


def test_convolutions_on_token_ids_match_convolutions_on_vectors():
    rng, widths = np.random.default_rng(0), (2, 5)
    weights = {
        f"filters_{width}": rng.normal(size=(3 * width + 1, 7)) for width in widths
    }
    vectors = rng.normal(size=(6, 3))
    lengths = np.array([1, 2, 9, 28])
    tokens, weights["embedding"] = rng.integers(6, size=40), vectors
    expected, _ = layers.pooled_convolutions(
        vectors[tokens], lengths, weights, widths, 2
    )
    actual = layers.pooled_token_convolutions(tokens, lengths, weights, widths, 2)
    assert np.allclose(actual, expected, rtol=0, atol=1e-12)

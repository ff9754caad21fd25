"""Tests for random forest memory usage when aggregating a shard of synthetic rows."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from reviewmill.models import trees
from reviewmill.models.shards import Shard, pack, unpack
from reviewmill.operators.arrow import matrix_to_list_column


def test_chunked_aggregation_gives_same_counts_with_less_memory(monkeypatch):
    rng, num_rows = np.random.default_rng(0), 10_000
    indices = (np.arange(40) * 5_000 + rng.integers(5_000, size=(num_rows, 40))).astype(
        np.int32
    )
    feature_arrays = [
        matrix_to_list_column(indices),
        matrix_to_list_column(rng.random(indices.shape)),
    ]
    columns = {
        "draw": np.arange(num_rows),
        "label": rng.integers(2, size=num_rows),
        "features": pa.StructArray.from_arrays(feature_arrays, ["indices", "values"]),
    }
    (shard,) = unpack([pack(0, pa.record_batch(columns))])
    config = trees._ForestConfig(100, 2, 20)
    roots = trees.TreeNodes.leaves(np.full((100, 2), num_rows))

    def profile_tally() -> tuple[pa.RecordBatch, int]:
        tracemalloc.start()
        try:
            counts = config.tally(roots, 0, shard)
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        return (
            counts.sort_by([("node", "ascending"), ("feature", "ascending")]),
            peak_bytes,
        )

    chunked_counts, chunked_peak = profile_tally()
    monkeypatch.setattr(trees, "_TALLIED_VISITS", 10**9, raising=False)
    unchunked_counts, unchunked_peak = profile_tally()
    assert (
        chunked_counts.equals(unchunked_counts) and chunked_peak < 0.7 * unchunked_peak
    )


def test_bootstrap_sampling_uses_under_two_bytes_per_row_per_tree():
    row_seeds = np.arange(20_000) * 7_919
    config = trees._ForestConfig(100, 2, 20)
    shard = Shard(0, np.int32([]), pa.record_batch({"draw": row_seeds}))
    tracemalloc.start()
    try:
        sample = config._sample(shard)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = np.searchsorted(trees._POISSON_STEPS, config._uniform(row_seeds, 100))
    assert np.array_equal(sample, expected) and peak_bytes < 2 * sample.size

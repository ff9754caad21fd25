"""Tests for inverted file (IVF) dense search on synthetic vectors against brute force."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest

from reviewmill.operators import cells, dense_search
from tests.test_search import (
    generate_clustered_vectors,
    compute_pairwise_cosine_similarities,
    create_vector_df,
)


@pytest.mark.parametrize(
    "probes", [cells.PROBES, (range(1),)], ids=["cells", "then descent"]
)
def test_falls_back_to_nn_descent_only_when_ivf_recall_is_low(
    spark, monkeypatch, probes
):
    comparison_groups_spy = mock.Mock(wraps=dense_search.comparison_groups)
    monkeypatch.setattr(dense_search, "comparison_groups", comparison_groups_spy)
    monkeypatch.setattr(dense_search, "PROBES", probes)
    monkeypatch.setattr(cells, "CELL_ROWS", 250)
    vectors = generate_clustered_vectors(1_000, 12, 50.0)
    actual = dense_search.find_nearest_neighbours(
        create_vector_df(spark, vectors), 5, recall=0.95
    ).collect()

    exact_similarities = compute_pairwise_cosine_similarities(vectors)
    kth_similarity = np.sort(exact_similarities, axis=1)[:, -5]
    assert len({(row.query, row.neighbour) for row in actual}) == 5_000
    assert np.allclose(
        [
            row.similarity - exact_similarities[row.query, row.neighbour]
            for row in actual
        ],
        0,
    )
    assert (
        np.mean([row.similarity >= kth_similarity[row.query] - 1e-12 for row in actual])
        >= 0.93
    )
    assert (comparison_groups_spy.call_count == 1) == (probes is cells.PROBES)


def test_probes_cells_in_two_rounds_for_unclustered_vectors(spark, monkeypatch):
    cell_search_spy = mock.Mock(wraps=dense_search._hits_in_cells)
    monkeypatch.setattr(dense_search, "_hits_in_cells", cell_search_spy)
    monkeypatch.setattr(cells, "CELL_ROWS", 100)
    vectors = np.random.default_rng(0).normal(size=(800, 64))
    actual = dense_search.find_nearest_neighbours(
        create_vector_df(spark, vectors), 5, recall=0.95
    ).collect()

    exact_top_k = np.argsort(compute_pairwise_cosine_similarities(vectors), axis=1)[
        :, -5:
    ].tolist()
    expected = [
        (query, neighbour)
        for query, neighbours in enumerate(exact_top_k)
        for neighbour in neighbours
    ]
    assert sorted((row.query, row.neighbour) for row in actual) == sorted(expected)
    assert [call.args[1:] for call in cell_search_spy.call_args_list] == [
        (range(2), 5),
        (range(2, 8), 5),
    ]


@pytest.mark.parametrize("spread", [1.0, 1e-3, 1e-4])
def test_float32_prefilter_keeps_all_top_k_vectors(spread):
    vectors = 1 + spread * np.random.default_rng(0).normal(size=(1_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    candidates = dense_search._prefilter_candidates(
        vectors[:8], vectors.astype(np.float32), 5, np.full(8, -2.0)
    )
    assert set(np.argsort(vectors[:8] @ vectors.T, axis=1)[:, -5:].ravel()) <= set(
        candidates
    )
    assert spread < 1 or len(candidates) < 60

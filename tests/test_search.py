"""Tests for both nearest neighbour searches against brute-force results."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from reviewmill.operators import blocks, dense_search
from reviewmill.operators.dense_search import find_nearest_neighbours
from tests.support import NO_BROADCAST_CONF, query, session_settings


def create_vector_df(spark, matrix: np.ndarray):
    return spark.createDataFrame(
        list(enumerate(matrix.tolist())), "id long, vector array<float>"
    )


def compute_pairwise_cosine_similarities(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))


def generate_clustered_vectors(
    num_rows: int, dimensions: int, noise: float
) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, dimensions))[rng.integers(12, size=num_rows)]
    return (centres + noise * rng.normal(size=(num_rows, dimensions))).astype(
        np.float32
    )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "blocks"]
)
@pytest.mark.parametrize("noise", [0.2, 5.0])
def test_exact_search_handles_duplicate_vectors_and_multiple_blocks(
    spark, monkeypatch, noise, settings
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 15_000)
    matrix = generate_clustered_vectors(900, 8, noise)
    matrix[::3] = matrix[0]
    matrix[1] = 4 * matrix[0]
    with session_settings(spark, settings):
        actual = find_nearest_neighbours(
            create_vector_df(spark, matrix), 5, decimals=9
        ).collect()
    similarities = compute_pairwise_cosine_similarities(matrix)
    expected = np.argsort(-similarities.round(9), axis=1, kind="stable")[:, :5]
    assert {(r.query, r.rank - 1): r.neighbour for r in actual} == dict(
        np.ndenumerate(expected)
    )
    assert all(
        r.similarity == pytest.approx(similarities[r.query, r.neighbour], abs=1e-12)
        for r in actual
    )


@pytest.mark.parametrize("noise", [0.7, 50.0])
def test_approximate_search_meets_target_recall_with_or_without_clusters(spark, noise):
    matrix = generate_clustered_vectors(3_000, 32, noise)
    actual = find_nearest_neighbours(
        create_vector_df(spark, matrix), 10, recall=0.95
    ).collect()
    top_k_thresholds = np.sort(compute_pairwise_cosine_similarities(matrix), axis=1)[
        :, -10
    ]
    assert len({(row.query, row.neighbour) for row in actual}) == 30_000
    assert (
        np.mean(
            [row.similarity >= top_k_thresholds[row.query] - 1e-12 for row in actual]
        )
        >= 0.93
    )


def test_comparisons_per_vector_grow_sublinearly(spark, monkeypatch):
    make_groups = dense_search.comparison_groups
    comparisons_per_vector = Counter()

    def comparison_groups_spy(vectors, lists, total, *args):
        groups_df = make_groups(vectors, lists, total, *args)
        sizes_df = groups_df.distinct().groupBy("group").count()
        comparisons_per_vector[total] += (
            sizes_df.selectExpr("sum(count * count)").first()[0] / total
        )
        return groups_df

    monkeypatch.setattr(dense_search, "comparison_groups", comparison_groups_spy)
    for num_rows in (500, 8_000):
        find_nearest_neighbours(
            create_vector_df(spark, generate_clustered_vectors(num_rows, 8, 0.7)),
            3,
            recall=0.9,
        )
    assert comparisons_per_vector[8_000] < 3 * comparisons_per_vector[500]


@pytest.mark.parametrize("rows", [0, 1, 4])
@pytest.mark.parametrize("recall", [None, 0.9])
def test_returns_all_other_vectors_when_fewer_than_k(spark, rows, recall):
    neighbours_df = find_nearest_neighbours(
        create_vector_df(spark, generate_clustered_vectors(rows, 3, 1.0)), 10, recall
    )
    assert neighbours_df.count() == rows * (rows - 1)


def generate_sparse_text_vectors(num_rows: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    matrix = (rng.random((num_rows, 150)) < 0.8 / np.arange(1, 151)) * rng.random(
        (num_rows, 150)
    )
    matrix[0] = rng.random(150)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def create_sparse_vector_df(spark, matrix: np.ndarray, key_col: str):
    rows = [
        (index, (row.nonzero()[0].tolist(), row[row > 0].tolist()))
        for index, row in enumerate(matrix)
    ]
    return spark.createDataFrame(
        rows,
        f"{key_col} long, features struct<indices array<int>, values array<double>>",
    )

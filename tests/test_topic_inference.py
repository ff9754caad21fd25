"""Tests for topic inference on synthetic data against a per-document reference implementation."""

from __future__ import annotations

import math
from unittest import mock

import numpy as np
import pytest

from reviewmill.models import lda, mixtures
from reviewmill.models.features import TermCounts
from reviewmill.models.matrices import StoredMatrix
from reviewmill.operators.arrow import SparseRows
from reviewmill.workspace import materialize
from tests.support import NO_BROADCAST_CONF, session_settings, collect_matrix

log_gamma = np.vectorize(math.lgamma)


def digamma(values: np.ndarray) -> np.ndarray:
    step = values * 1e-5
    return (log_gamma(values + step) - log_gamma(values - step)) / (2 * step)


def run_reference_inference(
    counts: np.ndarray, log_topics: np.ndarray, prior: np.ndarray
):
    """Return one document's topic mixture parameters and evidence lower bound (ELBO)."""
    mixture = prior + counts.sum() / len(prior)
    for _ in range(mixtures.MAX_STEPS):
        joint = np.exp(log_topics + digamma(mixture)[:, None])
        previous = mixture
        mixture = prior + joint / joint.sum(axis=0) @ counts
        if np.abs(mixture - previous).mean() <= mixtures.SETTLED_CHANGE:
            break
    log_theta = digamma(mixture) - digamma(mixture.sum())
    elbo = counts @ np.log(np.exp(log_topics + log_theta[:, None]).sum(axis=0))
    elbo += (prior - mixture) @ log_theta + (
        log_gamma(mixture) - log_gamma(prior)
    ).sum()
    return mixture, elbo + log_gamma(prior.sum()) - log_gamma(mixture.sum())


@pytest.mark.parametrize("kind", ["symmetric", "sparse", "asymmetric"])
def test_block_inference_matches_per_document_reference(kind):
    rng = np.random.default_rng(0)
    prior = np.array(lda.Priors.named(kind, 3).topics)
    weights = 0.01 + 50 * rng.gamma(0.2, size=(3, 300))
    log_topics = digamma(weights) - digamma(weights.sum(axis=1, keepdims=True))
    assert np.allclose(
        mixtures.dirichlet_expectation(weights, axis=1), log_topics, atol=1e-6
    )

    counts = np.array(
        [rng.multinomial(n, [1 / 300] * 300) for n in [0, 1, 3, 9, 30, 900] * 8]
    )
    documents = SparseRows(*counts.nonzero(), counts[counts > 0] * 1.0, len(counts))
    blocks = list(mixtures.blocks(documents))
    rel_weights = mixtures.relative_weights(log_topics)
    assert sorted(np.concatenate([block.rows for block in blocks])) == list(
        range(len(counts))
    )
    for block in blocks:
        expected_mixtures, expected_elbos = zip(
            *(
                run_reference_inference(row, log_topics, prior)
                for row in counts[block.rows]
            )
        )
        assert np.allclose(
            mixtures.infer_block(block, rel_weights, prior[:, None]).T,
            expected_mixtures,
            atol=0.02,
        )
        elbo = mixtures.document_elbo(block, log_topics, rel_weights, prior[:, None])
        assert elbo == pytest.approx(sum(expected_elbos), rel=1e-5)


def test_recovers_synthetic_topics_regardless_of_sharding(spark, monkeypatch):
    rng = np.random.default_rng(0)
    true_topics = [[f"{prefix}{n}" for n in range(12)] for prefix in "abc"]
    rows = [(n, rng.choice(true_topics[n % 3], n % 11).tolist()) for n in range(600)]
    documents_df = materialize(
        spark.createDataFrame(rows, "key int, terms array<string>")
    )
    dictionary = TermCounts.fit(documents_df)
    bow_df = materialize(dictionary.encode(documents_df, "key"))
    priors = [lda.Priors.sparse(3), lda.Priors.symmetric(2)]

    model_k3, model_k2 = lda.fit_topic_models(
        bow_df, "key", dictionary, priors, passes=9, starts=3
    )
    assert sorted(map(sorted, model_k3.top_terms(12))) == list(map(sorted, true_topics))
    weights = collect_matrix(model_k3.weights)
    assert weights.sum() == pytest.approx(sum(len(terms) for _, terms in rows) + 1.08)
    assert model_k2.word_bound < model_k3.word_bound < -math.log(12)

    monkeypatch.setattr(lda, "_MIN_SHARD_ROWS", 50)
    sharded, _ = lda.fit_topic_models(
        bow_df, "key", dictionary, priors, passes=9, starts=3
    )
    assert np.allclose(collect_matrix(sharded.weights), weights, atol=0.01)

    (in_memory,) = lda.fit_topic_models(
        bow_df, "key", dictionary, priors[:1], passes=2, starts=2
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        (distributed,) = lda.fit_topic_models(
            bow_df, "key", dictionary, priors[:1], passes=2, starts=2
        )
        probability_sums = (
            distributed.term_weights().groupBy("topic").sum("probability").collect()
        )
        actual = (
            distributed.assign(documents_df, "key")
            .orderBy("key")
            .select("topic_shares")
            .collect()
        )
    assert isinstance(distributed.weights, StoredMatrix)
    assert np.allclose(
        collect_matrix(distributed.weights), collect_matrix(in_memory.weights)
    )
    assert distributed.word_bound == pytest.approx(in_memory.word_bound)
    assert [total for _, total in probability_sums] == pytest.approx([1, 1, 1])
    expected = (
        in_memory.assign(documents_df, "key")
        .orderBy("key")
        .select("topic_shares")
        .collect()
    )
    assert np.allclose(actual, expected, atol=1e-4)


def test_batching_slow_converging_documents_saves_steps_and_preserves_mixtures(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    prior = np.full((4, 1), 0.25)
    counts = rng.multinomial(rng.integers(1, 16, 30_000), [1 / 200] * 200)
    documents = SparseRows(*counts.nonzero(), counts[counts > 0] * 1.0, len(counts))
    rel_weights = mixtures.relative_weights(
        mixtures.dirichlet_expectation(1 + 50 * rng.gamma(0.5, size=(4, 200)), axis=1)
    )
    blocks = list(mixtures.blocks(documents))
    monkeypatch.setattr(mixtures, "_pull", step_spy := mock.Mock(wraps=mixtures._pull))
    per_block = [mixtures.infer_block(block, rel_weights, prior) for block in blocks]
    per_block_steps = step_spy.call_count
    batched = mixtures.infer_blocks(blocks, rel_weights, prior)
    assert np.allclose(np.hstack(batched), np.hstack(per_block), rtol=0, atol=1e-4)
    assert step_spy.call_count - per_block_steps < 0.6 * per_block_steps

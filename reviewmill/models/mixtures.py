"""Variational inference of LDA topic mixtures for a batch of documents (Blei et al., 2003).

Matrices have a row per topic. ``log_topics`` is the expected log probability of each term.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from reviewmill.operators.arrow import SparseRows, get_start_offsets

MAX_STEPS = 100
SETTLED_CHANGE = 1e-3

_BLOCK_CELLS = 1 << 15
# Padding this many cells costs about as much as the call overhead of one extra block.
_PADDED_CELLS = 1 << 12
_REGROUPED_AFTER = (8, 12, 16, 21, 27, 35, 46, 60, 78)
# The product of two factors at this floor is still a normal float32, which avoids underflow.
_LOG_FLOOR = -35.0


class DocumentBlock(NamedTuple):
    """Documents of similar length as columns of ``terms`` and ``counts``, padded with zeros."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def blocks(documents: SparseRows) -> Iterator[DocumentBlock]:
    lengths = np.bincount(documents.rows, minlength=documents.count)
    starts = get_start_offsets(lengths)
    bucket_lengths = 4 ** np.ceil(np.log2(np.maximum(lengths, 4)) / 2)
    for bucket_length in np.unique(bucket_lengths):
        bucket_rows = np.flatnonzero(bucket_lengths == bucket_length)
        num_blocks = min(
            len(bucket_rows), math.ceil(len(bucket_rows) * bucket_length / _BLOCK_CELLS)
        )
        for rows in np.array_split(
            bucket_rows[np.argsort(lengths[bucket_rows])], num_blocks
        ):
            positions = np.arange(lengths[rows].max())[:, None]
            is_valid = positions < lengths[rows]
            offsets = np.where(is_valid, starts[rows] + positions, 0)
            yield DocumentBlock(
                rows,
                documents.indices[offsets],
                (documents.values[offsets] * is_valid).astype("f4"),
            )


def digamma(values: np.ndarray) -> np.ndarray:
    """Compute digamma to seven decimals with four recurrence steps and the asymptotic series."""
    shifted = values + 4
    inv_square = 1 / (shifted * shifted)
    series = inv_square * (1 / 12 - inv_square * (1 / 120 - inv_square / 252))
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - sum(1 / (values + n) for n in range(4))
    )


def log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma to eight decimals with six recurrence steps and Stirling's series."""
    shifted = values + 6
    inv_square = 1 / (shifted * shifted)
    series = (1 / 12 - inv_square * (1 / 360 - inv_square / 1260)) / shifted
    stirling = (
        (shifted - 0.5) * np.log(shifted) - shifted + math.log(math.tau) / 2 + series
    )
    return stirling - np.log(math.prod(values + n for n in range(6)))


def dirichlet_expectation(concentration: np.ndarray, axis: int) -> np.ndarray:
    return digamma(concentration) - digamma(concentration.sum(axis=axis, keepdims=True))


def kl_divergence(
    concentration: np.ndarray, prior: np.ndarray | float, axis: int
) -> float:
    """Return the summed Kullback-Leibler divergence of Dirichlet distributions from their prior."""

    def log_normalizer(values: np.ndarray) -> float:
        return log_gamma(values.sum(axis=axis)).sum() - log_gamma(values).sum()

    prior = np.broadcast_to(prior, concentration.shape)
    expectation_term = (
        (concentration - prior) * dirichlet_expectation(concentration, axis)
    ).sum()
    return expectation_term + log_normalizer(concentration) - log_normalizer(prior)


def relative_weights(log_weights: np.ndarray) -> np.ndarray:
    """Exponentiate log weights, scaling each column so that its maximum is 1."""
    return np.exp(
        np.maximum(log_weights - log_weights.max(axis=0), _LOG_FLOOR), dtype=np.float32
    )


def _pull(mixtures: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(mixtures))`` to four digits at half the cost."""
    recurrence = -1 / mixtures
    buffer = np.empty_like(mixtures)
    for shift in (1, 2):
        recurrence -= np.divide(1, np.add(mixtures, shift, out=buffer), out=buffer)
    np.exp(recurrence.clip(_LOG_FLOOR, 0, out=buffer), out=recurrence)
    shifted = mixtures + 2.5
    shifted += np.divide(1 / 24, shifted, out=buffer)
    shifted *= recurrence
    return shifted


def infer_block(
    block: DocumentBlock, term_weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Infer each document's topic pseudo-counts, independently of the rest of its block."""
    return infer_blocks([block], term_weights, prior)[0]


def infer_blocks(
    doc_blocks: Sequence[DocumentBlock], term_weights: np.ndarray, prior: np.ndarray
) -> list[np.ndarray]:
    """Return the ``infer_block`` result for each block. Blocks must be in ascending padded length.

    Nearly every block has a few documents that need all iterations, so unconverged documents are
    periodically coalesced into fewer blocks.
    """
    prior, offsets = prior.astype("f4"), np.cumsum(
        [0, *(len(block.rows) for block in doc_blocks)]
    )
    result, active_blocks = np.empty((len(prior), offsets[-1]), np.float32), []
    for block, bounds in zip(doc_blocks, pairwise(offsets)):
        result[:, slice(*bounds)] = prior + block.counts.sum(axis=0) / len(prior)
        active_blocks.append(block._replace(rows=np.arange(*bounds)))
    for start_step, end_step in pairwise((0, *_REGROUPED_AFTER, MAX_STEPS)):
        unconverged = (
            _run_inference_steps(
                block, result, term_weights, prior, end_step - start_step
            )
            for block in active_blocks
        )
        active_blocks = list(
            _coalesce_blocks(block for block in unconverged if len(block.rows))
        )
    return [result[:, slice(*bounds)] for bounds in pairwise(offsets)]


def _run_inference_steps(
    block: DocumentBlock,
    result: np.ndarray,
    term_weights: np.ndarray,
    prior: np.ndarray,
    num_steps: int,
) -> DocumentBlock:
    """Update the block's columns of ``result`` in place and return the unconverged documents."""
    block_weights = term_weights.take(block.terms, axis=1)
    mixtures = result.take(block.rows, axis=1)
    is_active = np.ones(len(block.rows), bool)
    for _ in range(num_steps):
        topic_weights = _pull(mixtures)
        normalizer = np.einsum("kld,kd->ld", block_weights, topic_weights)
        delta = np.einsum(
            "kld,ld->kd",
            block_weights,
            np.divide(block.counts, normalizer, out=normalizer),
        )
        delta *= topic_weights
        delta += prior
        delta -= mixtures
        delta *= is_active.astype(np.float32)
        mixtures += delta
        is_active = (
            np.add.reduce(np.abs(delta, out=delta)) / len(prior) > SETTLED_CHANGE
        )
        if not np.count_nonzero(is_active):
            break
    result[:, block.rows] = mixtures
    return DocumentBlock(*(array.compress(is_active, axis=-1) for array in block))


def _coalesce_blocks(sorted_blocks: Iterable[DocumentBlock]) -> Iterator[DocumentBlock]:
    """Merge adjacent blocks while the result stays within the size and padding limits."""
    pending, num_docs, num_cells = [], 0, 0
    for block in sorted_blocks:
        padded_size = num_docs * len(block.terms)
        if pending and (
            padded_size - num_cells > _PADDED_CELLS
            or padded_size + block.terms.size > _BLOCK_CELLS
        ):
            yield _concat_blocks(pending)
            pending, num_docs, num_cells = [], 0, 0
        pending.append(block)
        num_docs = num_docs + len(block.rows)
        num_cells = num_cells + block.terms.size
    if pending:
        yield _concat_blocks(pending)


def _concat_blocks(doc_blocks: Sequence[DocumentBlock]) -> DocumentBlock:
    rows = np.concatenate([block.rows for block in doc_blocks])
    start = 0
    shape = len(doc_blocks[-1].terms), len(rows)
    merged = DocumentBlock(rows, np.zeros(shape, np.intp), np.zeros(shape, np.float32))
    for block in doc_blocks:
        region = slice(len(block.terms)), slice(start, start := start + len(block.rows))
        merged.terms[region], merged.counts[region] = block.terms, block.counts
    return merged


def expected_counts(
    doc_blocks: Sequence[DocumentBlock], term_weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return the expected topic-term counts, summed over all blocks."""
    topic_term_counts = np.zeros(term_weights.shape)
    for block, mixtures in zip(
        doc_blocks, infer_blocks(doc_blocks, term_weights, prior)
    ):
        term_ids = block.terms.astype(np.intp)
        joint = term_weights.take(term_ids, axis=1)
        joint *= _pull(mixtures)[:, None]
        joint *= block.counts / joint.sum(axis=0)
        for topic_row, counts in zip(topic_term_counts, joint):
            topic_row += np.bincount(term_ids.ravel(), counts.ravel(), len(topic_row))
    return topic_term_counts


def document_elbo(
    block: DocumentBlock,
    log_topics: np.ndarray,
    term_weights: np.ndarray,
    prior: np.ndarray,
) -> float:
    """Return the documents' contribution to the evidence lower bound (ELBO)."""
    return total_document_elbo([block], log_topics, term_weights, prior)


def total_document_elbo(
    doc_blocks: Sequence[DocumentBlock],
    log_topics: np.ndarray,
    term_weights: np.ndarray,
    prior: np.ndarray,
) -> float:
    """Sum ``document_elbo`` over the blocks, which must be sorted by ascending padded length."""
    elbo = 0.0
    for block, inferred in zip(
        doc_blocks, infer_blocks(doc_blocks, term_weights, prior)
    ):
        mixtures = inferred.astype(np.float64)
        log_joint = (
            log_topics[:, block.terms]
            + dirichlet_expectation(mixtures, axis=0)[:, None]
        )
        log_likelihood = (block.counts * np.logaddexp.reduce(log_joint, axis=0)).sum()
        elbo += log_likelihood - kl_divergence(mixtures, prior, axis=0)
    return elbo

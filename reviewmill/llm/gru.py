"""A bidirectional GRU that classifies every byte of a sequence.

In each direction, with ``x`` the input byte and ``h`` the previous hidden state::

    update    = clip(inputs[0][x] + h @ recurrent[0], 0, 1)
    reset     = clip(inputs[1][x] + h @ recurrent[1], 0, 1)
    candidate = softsign(inputs[2][x] + (reset * h) @ recurrent[2])
    h         = h + update * (candidate - h)

A softmax over both directions' hidden states classifies the byte. Hard gates and softsign are much
cheaper than sigmoid and tanh, which matters when every byte of a corpus takes two steps.
Sequences are the columns of a byte matrix, padded with ``PADDING``.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Never occurs in UTF-8. Its update gate is zero, so padding leaves the hidden state unchanged.
PADDING = 0xFF

_NUM_BYTE_VALUES = 256
_CLOSED_GATE_LOGIT = -1e4


class Weights(NamedTuple):
    inputs: np.ndarray  # Axes: (gate, direction * 256 + byte, unit)
    recurrent: np.ndarray  # Axes: (gate, direction, unit, unit)
    output: np.ndarray  # Axes: (direction, label, unit)
    bias: np.ndarray  # Axes: (label,)


def initial_weights(units: int, num_labels: int, rng: np.random.Generator) -> Weights:
    inputs = rng.normal(0, 0.1, (3, 2 * _NUM_BYTE_VALUES, units))
    inputs[0] += np.linspace(
        0.1, 0.8, units
    )  # Vary the update bias for long and short memory
    inputs[1] += 0.7
    inputs[0, PADDING::_NUM_BYTE_VALUES] = _CLOSED_GATE_LOGIT
    recurrent = rng.normal(0, 0.3 / np.sqrt(units), (3, 2, units, units))
    output = rng.normal(0, 1 / np.sqrt(units), (2, num_labels, units))
    params = (inputs, recurrent, output, np.zeros(num_labels))
    return Weights(*(param.astype(np.float32) for param in params))


def _bidirectional_inputs(sequences: np.ndarray) -> np.ndarray:
    """Return row indices into ``Weights.inputs``, with axes (step, direction, sequence)."""
    forward = sequences.astype(np.intp)
    return np.stack([forward, forward[::-1] + _NUM_BYTE_VALUES], axis=1)


def _compute_hidden_states(
    weights: Weights, input_ids: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the hidden states, with axes (direction, step, sequence, unit).

    If ``cache`` is given, each step's activations are appended to it for backpropagation.
    """
    steps, _, batch_size = input_ids.shape
    inputs = weights.inputs
    recurrent = weights.recurrent
    states = np.empty((2, steps, batch_size, inputs.shape[-1]), inputs.dtype)
    state = np.zeros_like(states[:, 0])

    def compute_gate_logits(
        gate: int, step_ids: np.ndarray, hidden: np.ndarray
    ) -> np.ndarray:
        logits = hidden @ recurrent[gate]
        logits += inputs[gate].take(step_ids, axis=0, mode="clip")
        return logits

    for step, step_ids in enumerate(input_ids):
        update = compute_gate_logits(0, step_ids, state).clip(0, 1)
        reset = compute_gate_logits(1, step_ids, state).clip(0, 1)
        candidate = compute_gate_logits(2, step_ids, reset * state)
        candidate /= 1 + np.abs(candidate)
        if cache is not None:
            cache.append((state, update, reset, candidate))
        state = states[:, step] = state + update * (candidate - state)
    return states


def _predict_from_states(weights: Weights, states: np.ndarray) -> np.ndarray:
    _, steps, batch_size, units = states.shape
    scores = weights.output @ states.reshape(2, -1, units).swapaxes(1, 2)
    forward, backward = scores.reshape(2, -1, steps, batch_size)
    scores = forward + backward[:, ::-1] + weights.bias[:, None, None]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def position_probabilities(weights: Weights, sequences: np.ndarray) -> np.ndarray:
    """Return probabilities with axes (label, position, sequence), zeroed at padded positions."""
    return _predict_from_states(
        weights, _compute_hidden_states(weights, _bidirectional_inputs(sequences))
    ) * (sequences != PADDING)


def gradients(weights: Weights, sequences: np.ndarray, labels: np.ndarray) -> Weights:
    """Backpropagate the mean per-byte log loss through time, given one label per sequence."""
    input_ids = _bidirectional_inputs(sequences)
    cache = []
    valid_mask = sequences != PADDING
    states = _compute_hidden_states(weights, input_ids, cache)
    units = states.shape[-1]
    grad_logits = _predict_from_states(weights, states)
    grad_logits[labels, :, np.arange(len(labels))] -= 1
    grad_logits *= valid_mask / valid_mask.sum()
    grad_by_direction = np.stack([grad_logits, grad_logits[:, ::-1]]).reshape(
        2, len(grad_logits), -1
    )
    grad_from_output = (grad_by_direction.swapaxes(1, 2) @ weights.output).reshape(
        states.shape
    )

    recurrent_t = weights.recurrent.swapaxes(2, 3)
    grad_gates = np.empty((3, *states.shape), states.dtype)
    recurrent_inputs = np.empty_like(grad_gates)
    grad_state = np.zeros_like(states[:, 0])
    for step, (state, update, reset, candidate) in reversed(list(enumerate(cache))):
        grad_state += grad_from_output[:, step]
        grad_candidate = grad_state * update * (1 - np.abs(candidate)) ** 2
        grad_gated_state = grad_candidate @ recurrent_t[2]
        grad_update = grad_state * (candidate - state) * ((update > 0) & (update < 1))
        grad_reset = grad_gated_state * state * ((reset > 0) & (reset < 1))
        grad_gates[:, :, step] = grad_update, grad_reset, grad_candidate
        recurrent_inputs[:, :, step] = state, state, reset * state
        grad_state = grad_state * (1 - update) + grad_gated_state * reset
        grad_state += grad_update @ recurrent_t[0] + grad_reset @ recurrent_t[1]

    flat_indices = (
        input_ids.swapaxes(0, 1)[..., None] * units + np.arange(units)
    ).ravel()
    grad_inputs = [
        np.bincount(flat_indices, grad.ravel(), 2 * _NUM_BYTE_VALUES * units)
        for grad in grad_gates
    ]
    flat_shape = (3, 2, -1, units)
    return Weights(
        inputs=np.reshape(grad_inputs, weights.inputs.shape),
        recurrent=recurrent_inputs.reshape(flat_shape).swapaxes(2, 3)
        @ grad_gates.reshape(flat_shape),
        output=grad_by_direction @ states.reshape(2, -1, units),
        bias=grad_logits.sum(axis=(1, 2)),
    )


def train(
    weights: Weights, batches: Iterable[tuple[np.ndarray, np.ndarray, float]]
) -> None:
    """Update weights in place with one Adam step per (sequences, labels, learning rate) batch."""
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step, (sequences, labels, learning_rate) in enumerate(batches, 1):
        grads = gradients(weights, sequences, labels)
        norm = max(1.0, np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        step_size = learning_rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / norm - first_moment)
            second_moment += 0.01 * (np.square(grad / norm) - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)

"""Neural network layers that operate on the concatenated token sequences of a mini-batch.

Each layer returns its output and a backward function, which takes the output gradient, records the
weight gradients and returns the input gradient. The backward function may overwrite the layer's
buffers, so it must be called only once. Sequences are never padded or truncated.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from reviewmill.operators.arrow import spans, get_start_offsets

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray, Weights], np.ndarray]


def dense(
    inputs: np.ndarray, weights: Weights, name: str
) -> tuple[np.ndarray, Backward]:
    """Apply a fully connected layer. The last row of the weight matrix is the bias."""
    matrix = weights[name]

    def backward(gradient: np.ndarray, gradients: Weights) -> np.ndarray:
        gradients[name] = d_matrix = np.empty(matrix.shape, gradient.dtype)
        np.matmul(inputs.T, gradient, out=d_matrix[:-1])
        gradient.sum(axis=0, out=d_matrix[-1])
        return gradient @ matrix[:-1].T

    output = inputs @ matrix[:-1]
    output += matrix[-1]
    return output, backward


def relu(inputs: np.ndarray) -> tuple[np.ndarray, Backward]:
    return np.maximum(inputs, 0), lambda gradient, _: gradient * (inputs > 0)


def dropout(
    inputs: np.ndarray, rate: float, rng: np.random.Generator | None
) -> tuple[np.ndarray, Backward]:
    """Apply inverted dropout during training. This is a no-op when ``rng`` is None (inference)."""
    if rng is None or not rate:
        return inputs, lambda gradient, _: gradient
    mask = (rng.random(inputs.shape, np.float32) >= rate) / inputs.dtype.type(1 - rate)
    return inputs * mask, lambda gradient, _: gradient * mask


def lstm(
    inputs: np.ndarray, lengths: np.ndarray, weights: Weights
) -> tuple[np.ndarray, Backward]:
    """Compute the final LSTM hidden state of each sequence (Hochreiter and Schmidhuber, 1997)."""
    recurrent = weights["lstm_recurrent"]
    units = len(recurrent)
    # Pack tokens in time-major order, longest sequence first, so each time step is a single slice.
    seq_order = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    token_order = (
        get_start_offsets(lengths)[seq_order][
            spans(np.zeros_like(batch_sizes), batch_sizes)
        ]
        + steps
    )
    input_proj, input_backward = dense(inputs[token_order], weights, "lstm_input")

    hidden, cell = np.zeros((2, len(lengths), units), inputs.dtype)
    prev_hidden = np.empty((len(inputs), units), inputs.dtype)
    cache = []
    for start, count in zip(
        get_start_offsets(batch_sizes).tolist(), batch_sizes.tolist()
    ):
        step_slice = slice(start, start + count)
        prev_hidden[step_slice], prev_cell = hidden[:count], cell[:count]
        preactivation = hidden[:count] @ recurrent
        preactivation += input_proj[step_slice]
        # NumPy is several times faster when each gate is contiguous in memory.
        gates = np.ascontiguousarray(preactivation.reshape(-1, 4, units).swapaxes(0, 1))
        (forget_gate, input_gate, output_gate, candidate), sigmoid_gates = (
            gates,
            gates[:3],
        )
        sigmoid_gates *= 0.5
        np.tanh(gates, out=gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        cell = forget_gate * prev_cell
        cell += input_gate * candidate
        tanh_cell = np.tanh(cell)
        np.multiply(output_gate, tanh_cell, out=hidden[:count])
        cache.append((count, step_slice, prev_cell, gates, tanh_cell))

    def backward(gradient: np.ndarray, gradients: Weights) -> np.ndarray:
        d_hidden = gradient[seq_order]
        d_cell = np.zeros_like(hidden)
        d_preactivation = input_proj
        for count, step_slice, prev_cell, gates, tanh_cell in reversed(cache):
            (forget_gate, input_gate, output_gate, candidate), d_output = (
                gates,
                d_hidden[:count],
            )
            d_state = d_cell[:count]
            d_gates = np.empty_like(gates)
            d_state += d_output * output_gate * (1 - tanh_cell * tanh_cell)
            np.multiply(d_state, prev_cell, out=d_gates[0])
            np.multiply(d_state, candidate, out=d_gates[1])
            np.multiply(d_output, tanh_cell, out=d_gates[2])
            np.multiply(d_state * input_gate, 1 - candidate * candidate, out=d_gates[3])
            d_gates[:3] *= gates[:3]
            d_gates[:3] *= 1 - gates[:3]
            d_preactivation[step_slice].reshape(-1, 4, units)[:] = d_gates.swapaxes(
                0, 1
            )
            np.matmul(d_preactivation[step_slice], recurrent.T, out=d_output)
            d_state *= forget_gate
        gradients["lstm_recurrent"] = prev_hidden.T @ d_preactivation
        return input_backward(d_preactivation, gradients)[np.argsort(token_order)]

    return hidden[np.argsort(seq_order)], backward


def pooled_convolutions(
    inputs: np.ndarray,
    lengths: np.ndarray,
    weights: Weights,
    widths: tuple[int, ...],
    stride: int,
) -> tuple[np.ndarray, Backward]:
    """Apply 1D convolutions of several widths, followed by max-over-time pooling (Kim, 2014)."""
    embedding_dim = inputs.shape[1]
    max_width = max(widths)
    window_idx, window_counts = _window_indices(lengths, max_width, stride)
    padded = np.vstack([inputs, np.zeros_like(inputs[:1])])
    windows = padded[window_idx].reshape(len(window_idx), -1)

    convs = [
        dense(windows[:, : w * embedding_dim], weights, f"filters_{w}") for w in widths
    ]
    pooled, argmax_fns = zip(
        *(_max_pool(activations, window_counts) for activations, _ in convs)
    )

    def backward(gradient: np.ndarray, gradients: Weights) -> np.ndarray:
        d_windows = np.zeros_like(windows)
        d_padded = np.zeros_like(padded)
        d_pooled = np.split(gradient, len(convs), axis=1)
        for (d_activations, conv_backward), argmax_fn, d_chunk in zip(
            convs, argmax_fns, d_pooled
        ):
            argmax_idx = argmax_fn()
            d_activations.fill(0)
            d_activations.ravel()[argmax_idx] = d_chunk
            d_conv_input = conv_backward(d_activations, gradients)
            d_windows[:, : d_conv_input.shape[1]] += d_conv_input
        for offset, d_chunk in enumerate(np.split(d_windows, max_width, axis=1)):
            d_padded[window_idx[:, offset]] += d_chunk
        return d_padded[:-1]

    return np.hstack(pooled), backward


def pooled_token_convolutions(
    ids: np.ndarray,
    lengths: np.ndarray,
    weights: Weights,
    widths: tuple[int, ...],
    stride: int,
) -> np.ndarray:
    """Compute ``pooled_convolutions`` over the embeddings of ``ids``, without a backward pass.

    Each distinct token is multiplied once per window offset, however often it occurs there.
    """
    window_idx, window_counts = _window_indices(lengths, max(widths), stride)
    ids_by_offset = np.append(ids, -1)[window_idx.T]
    unique_ids, inverse = zip(
        *(np.unique(tokens, return_inverse=True) for tokens in ids_by_offset)
    )
    embeddings = [
        np.where(tokens[:, None] < 0, 0, weights["embedding"][tokens])
        for tokens in unique_ids
    ]

    def convolve_and_pool(width: int) -> np.ndarray:
        matrix = weights[f"filters_{width}"]
        first_filters, *other_filters = np.split(matrix[:-1], width)
        activations = (embeddings[0] @ first_filters + matrix[-1]).take(
            inverse[0], axis=0
        )
        for offset, filters in enumerate(other_filters, 1):
            activations += (embeddings[offset] @ filters).take(inverse[offset], axis=0)
        return _max_pool(activations, window_counts)[0]

    return np.hstack([convolve_and_pool(width) for width in widths])


def _window_indices(
    lengths: np.ndarray, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token indices of each sliding window and the number of windows per sequence.

    Positions past the end of a sequence get index -1, which is treated as zero padding.
    """
    counts = -(-lengths // stride)
    seq_idx = np.repeat(np.arange(len(lengths)), counts)
    offsets = spans(np.zeros_like(lengths), counts)[:, None] * stride + np.arange(width)
    in_bounds = offsets < lengths[seq_idx, None]
    return (
        np.where(in_bounds, get_start_offsets(lengths)[seq_idx, None] + offsets, -1),
        counts,
    )


def _max_pool(
    activations: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Max-pool each column over consecutive segments of ``counts`` rows.

    Return the maxima and a function that finds the flat index of each one's first occurrence.
    """
    starts = get_start_offsets(counts)
    width = activations.shape[1]
    pooled = np.empty((len(counts), width), activations.dtype)
    # Reduce segments of similar length together, padding shorter ones with their last row.
    padded_lengths = 1 << np.ceil(np.log2(counts)).astype(np.int64)
    for length in set(padded_lengths.tolist()):
        segments = np.flatnonzero(padded_lengths == length)
        rows = starts[segments] + np.minimum(
            np.arange(length)[:, None], counts[segments] - 1
        )
        pooled[segments] = activations.take(rows, axis=0).max(axis=0)

    def find_argmax() -> np.ndarray:
        flat_idx = np.flatnonzero(~(activations < pooled.repeat(counts, axis=0)))
        shifts = (
            np.arange(len(activations)) - np.arange(len(counts)).repeat(counts)
        ) * width
        argmax_idx = np.full(pooled.size, activations.size)
        np.minimum.at(argmax_idx, flat_idx - shifts[flat_idx // width], flat_idx)
        return argmax_idx.reshape(pooled.shape)

    return pooled, find_argmax

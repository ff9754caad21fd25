"""Byte buffer utilities for processing text batches in bounded chunks within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewmill.operators.arrow import spans


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each smaller than ``budget`` plus its last row's size."""
    chunk_ids = (np.cumsum(sizes) - sizes) // budget
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(sizes)]))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the byte length of each."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract byte ranges from ``data`` into an Arrow binary array."""
    buffer = data.tobytes()
    ends = (starts + lengths).tolist()
    return pa.array(
        [buffer[start:end] for start, end in zip(starts.tolist(), ends)], pa.binary()
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def byte_masks(counts: np.ndarray) -> np.ndarray:
    """Build masks that keep the first ``counts`` bytes (at most eight) of ``uint64_windows``."""
    return np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)[
        np.minimum(counts, 8)
    ]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Distribute 64-bit values evenly with a bijective mixer using the SplitMix64 multipliers."""
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(32)
    return values


def cut(
    lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs into chunks of at most ``max_length``; return run indices, offsets and lengths."""
    chunk_counts = -(-lengths // max_length)
    run_indices = np.repeat(np.arange(len(lengths)), chunk_counts)
    offsets = max_length * spans(np.zeros_like(chunk_counts), chunk_counts)
    return run_indices, offsets, np.minimum(lengths[run_indices] - offsets, max_length)

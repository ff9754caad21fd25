"""Task-level suffix sort operations: computing anchors (minimizers) and radix sorting buckets.

A *chunk* is a contiguous slice of a document: its ``KEY``, its start offset (``origin``), the number
of ``copies`` it represents, and its ``data``. It owns the suffixes whose first ``depth`` bytes it
contains. Suffix ranges [``start``, ``end``) are relative to the start of the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from reviewmill.llm.buffers import (
    to_byte_buffer,
    byte_lengths,
    byte_masks,
    cut,
    uint64_windows,
    extract_byte_ranges,
    slice_by_budget,
    mix_hash64,
)
from reviewmill.llm.documents import KEY
from reviewmill.operators.arrow import as_numbers, spans, get_start_offsets

SUFFIXES_PER_CHUNK = 1 << 16

_SUFFIXES_PER_RUN = 256
_SUFFIXES_PER_BATCH = 1 << 17
_DIGIT_BYTES = 5


def _sliding_window_reduce(
    values: np.ndarray, current_width: int, width: int, combine: Callable
) -> np.ndarray:
    """Reduce over sliding windows, doubling ``current_width`` until it reaches ``width``."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_minimizers(
    data: np.ndarray, depth: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of the minimizer in each suffix's first ``depth`` bytes."""
    hashes = mix_hash64(uint64_windows(data) & byte_masks(width))
    hashes = _sliding_window_reduce(
        hashes, min(width, 8), width, lambda left, right: mix_hash64(left) + right
    )
    position_mask = np.uint64((1 << len(data).bit_length()) - 1)
    packed = (hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)).view(
        np.int64
    )
    positions = _sliding_window_reduce(packed, 1, depth - width + 1, np.minimum) & int(
        position_mask
    )
    return hashes[positions].view(np.int64), positions


def anchored_runs(
    batches: Iterable[pa.RecordBatch], depth: int, width: int, with_data: bool
) -> Iterator[pa.RecordBatch]:
    """Split chunks into runs of consecutive suffixes that share an ``anchor``.

    An anchor depends only on a suffix's first ``depth`` bytes, so equal suffixes have equal anchors
    at equal offsets. Two suffixes in a run can thus be equal only if the anchor ``recurs`` in it.
    """
    for batch in batches:
        for row_slice in slice_by_budget(
            byte_lengths(batch["data"]), SUFFIXES_PER_CHUNK
        ):
            chunks = batch[row_slice]
            data, lengths = to_byte_buffer(chunks["data"])
            anchors, positions = _find_minimizers(data, depth, width)
            chunk_starts = get_start_offsets(lengths)
            suffix_limits = chunk_starts + lengths - depth + 1
            anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            boundaries = np.sort(
                np.concatenate([anchor_changes, chunk_starts, suffix_limits])
            )
            chunk_ids = np.searchsorted(chunk_starts, boundaries[:-1], "right") - 1
            suffix_counts = np.where(
                boundaries[:-1] < suffix_limits[chunk_ids], np.diff(boundaries), 0
            )
            run_ids, offsets, sizes = cut(suffix_counts, _SUFFIXES_PER_RUN)
            chunk_ids = chunk_ids[run_ids]
            starts = boundaries[run_ids] + offsets

            metadata = chunks.select([*KEY, "origin", "copies"]).take(chunk_ids)
            start = as_numbers(metadata["origin"]) + starts - chunk_starts[chunk_ids]
            columns = {"anchor": anchors[starts], "start": start, "end": start + sizes}
            if with_data:
                columns["data"] = extract_byte_ranges(data, starts, sizes + depth - 1)
            else:
                columns["recurs"] = positions[starts] != positions[starts + sizes - 1]
            yield pa.record_batch(
                dict(zip(metadata.column_names, metadata.columns)) | columns
            )


def radix_singletons(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first ``depth`` bytes are unique within their bucket.

    Each pass sorts the active groups by their next digit, most significant first, and splits them
    where it changes. Singleton groups drop out. Groups still active at full depth are duplicates.
    """
    windows = uint64_windows(data).byteswap()
    is_unique = np.zeros(len(data), bool)
    active = suffixes
    groups = buckets.astype(np.uint64)
    for offset in range(0, depth, _DIGIT_BYTES):
        if not len(active):
            break
        bits = np.uint64(8 * min(_DIGIT_BYTES, depth - offset))
        keys = groups << bits | windows[offset:][active] >> (np.uint64(64) - bits)
        if (keys[1:] < keys[:-1]).any():
            order = np.argsort(keys, kind="stable")
            keys, active = keys[order], active[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        is_singleton = is_boundary[:-1] & is_boundary[1:]
        is_unique[active[is_singleton]] = True
        active = active[~is_singleton]
        groups = np.cumsum(is_boundary[:-1][~is_singleton], dtype=np.uint64)
    return is_unique[suffixes]


def sort_buckets(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield ranges of unique suffixes, given one row per bucket with its chunks in ``pieces``."""
    for batch in batches:
        for row_slice in slice_by_budget(
            as_numbers(batch["suffixes"]), _SUFFIXES_PER_BATCH
        ):
            buckets = batch["pieces"][row_slice]
            chunks = pa.RecordBatch.from_struct_array(buckets.flatten())
            data, lengths = to_byte_buffer(chunks["data"])
            chunk_starts = get_start_offsets(lengths)
            suffix_counts = lengths - depth + 1
            suffixes = spans(chunk_starts, suffix_counts)
            bucket_ids = np.repeat(
                as_numbers(buckets.value_parent_indices()), suffix_counts
            )
            is_single_copy = np.repeat(as_numbers(chunks["copies"]) == 1, suffix_counts)
            unique = suffixes[
                radix_singletons(data, suffixes, bucket_ids, depth) & is_single_copy
            ]

            range_starts = np.flatnonzero(np.diff(unique, prepend=-2) > 1)
            chunk_ids = np.searchsorted(chunk_starts, unique[range_starts], "right") - 1
            start = (
                as_numbers(chunks["origin"])[chunk_ids]
                + unique[range_starts]
                - chunk_starts[chunk_ids]
            )
            end = start + np.diff(range_starts, append=len(unique))
            keys = chunks.select(KEY).take(chunk_ids)
            yield keys.append_column("start", pa.array(start)).append_column(
                "end", pa.array(end)
            )

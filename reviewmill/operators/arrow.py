"""Moving list columns between Arrow and NumPy inside tasks, without a Python loop over rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


def _to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def as_numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _to_contiguous_array(column).to_numpy(zero_copy_only=False)


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists end to end, and the length of each list."""
    lists = _to_contiguous_array(column)
    return as_numbers(lists.flatten()), as_numbers(lists.value_lengths()).astype(
        np.int64
    )


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    values, lengths = flatten_list_column(column)
    return values.reshape(len(lengths), lengths.max(initial=0))


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list column."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def build_list_column(
    values: np.ndarray | pa.Array, owners: np.ndarray, count: int
) -> pa.Array:
    """A column of ``count`` lists, from values and the ascending numbers of their lists."""
    offsets = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def get_start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several spans, end to end."""
    return np.repeat(starts - get_start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def sum_segments(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run of rows. Adding all runs of one length at once beats ``reduceat``."""
    starts = get_start_offsets(lengths)
    sums = np.empty((len(lengths), rows.shape[1]), rows.dtype)
    for length in np.unique(lengths):
        runs = np.flatnonzero(lengths == length)
        sums[runs] = rows[np.arange(length)[:, None] + starts[runs]].sum(axis=0)
    return sums


def sum_by_id(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and, for each, the sum of its rows."""
    distinct, lengths = np.unique(ids, return_counts=True)
    return distinct, sum_segments(rows[np.argsort(ids, kind="stable")], lengths)


class SparseRows(NamedTuple):
    """Sparse vectors end to end: entry ``i`` is ``values[i]`` at ``indices[i]`` of ``rows[i]``."""

    rows: np.ndarray
    indices: np.ndarray
    values: np.ndarray
    count: int


def to_sparse_rows(column: pa.Array | pa.ChunkedArray) -> SparseRows:
    """Read a column of ``indices`` and ``values`` structs."""
    vectors = _to_contiguous_array(column)
    indices, lengths = flatten_list_column(vectors.field("indices"))
    values, _ = flatten_list_column(vectors.field("values"))
    return SparseRows(
        np.repeat(np.arange(len(lengths)), lengths), indices, values, len(lengths)
    )

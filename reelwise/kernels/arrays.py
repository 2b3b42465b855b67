"""Conversions between Arrow list columns and NumPy arrays, and indexing within sorted runs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix (``dtype=None``: no cast)."""
    return np.asarray(pc.list_flatten(vectors), dtype=dtype).reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return np.asarray(pc.list_value_length(lists).fill_null(0), dtype=np.int64)


def position_in_run(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values in a sorted array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)

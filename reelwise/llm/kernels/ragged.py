"""Helpers for ragged arrays, stored as a flat values array plus row offsets (``bounds``)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    bounds = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first position and each one that differs from its predecessor in any column."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs that begin where ``is_start`` is true."""
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into a list column of ``n_rows`` rows. ``row_indices`` must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)), values
    )


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return a list column's values and their row indices, treating nulls as empty lists."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    return pc.list_flatten(lists), np.repeat(np.arange(len(lists)), lengths)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column without nulls."""
    large_binary = strings.cast(pa.large_binary())
    if not len(large_binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = large_binary.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_string_array(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Wrap ``data`` as a string or binary column without copying it."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(bounds) - 1, buffers)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows, each with about ``limit`` bytes or list items in ``column``."""
    for batch in batches:
        is_list = pa.types.is_list(batch[column].type)
        length_fn = pc.list_value_length if is_list else pc.binary_length
        row_offsets = lengths_to_bounds(
            np.asarray(length_fn(batch[column]).fill_null(0))
        )[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(row_offsets // limit)), len(batch)]
        ):
            yield batch.slice(start, end - start)

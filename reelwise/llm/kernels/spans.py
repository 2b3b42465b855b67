"""Conversions between word spans and boolean coverage masks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reelwise.llm.kernels.ragged import (
    to_list_array,
    lengths_to_bounds,
    is_run_start,
    bounds_to_row_indices,
    find_runs,
)

SPANS_DDL = "array<struct<start: long, end: long>>"


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of which of ``size`` positions are covered by a span. Spans may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mask_to_spans(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each row's maximal spans of true values, and the number of positions they cover."""
    row_indices = bounds_to_row_indices(bounds)
    run_starts, lengths = find_runs(is_run_start(mask, row_indices))
    run_starts, lengths = run_starts[mask[run_starts]], lengths[mask[run_starts]]
    starts = run_starts - bounds[row_indices[run_starts]]
    spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])
    return to_list_array(spans, row_indices[run_starts], len(bounds) - 1), np.diff(
        lengths_to_bounds(mask)[bounds]
    )

"""Segment-wise text conversion, deduplicated so that each distinct segment is converted once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from reelwise.llm.kernels.ragged import to_string_array, to_byte_buffer

# Larger chunks deduplicate better, as a smaller fraction of their segments is distinct.
SEGMENT_CHUNK_BYTES = 8 << 20


def convert_segments(
    data: np.ndarray,
    bounds: np.ndarray,
    can_split: np.ndarray,
    convert: Callable[[pa.Array], pa.Array],
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts before the bytes flagged in ``can_split`` and apply ``convert`` to the segments.

    Returns the bytes of the converted texts and their row offsets.
    """
    if not len(data):
        return data, bounds
    is_boundary = np.append(can_split, True)
    is_boundary[bounds] = True
    segment_bounds = np.flatnonzero(is_boundary)
    encoded = to_string_array(data, segment_bounds).dictionary_encode()
    converted, converted_bounds = to_byte_buffer(
        convert(encoded.dictionary).take(encoded.indices)
    )
    return converted, converted_bounds[np.searchsorted(segment_bounds, bounds)]

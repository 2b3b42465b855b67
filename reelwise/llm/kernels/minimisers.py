"""Minimisers: content-defined anchor positions, so identical word windows select the same anchor."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reelwise.kernels.arrays import position_in_run
from reelwise.llm.kernels.ragged import is_run_start, find_runs
from reelwise.llm.kernels.words import PhraseHasher, Words, combine_hashes

_POSITION_MASK = (1 << 32) - 1


class Anchors(NamedTuple):
    """One entry for each run of consecutive windows that have the same minimiser."""

    row: np.ndarray
    first_window: np.ndarray
    n_windows: np.ndarray
    position: np.ndarray
    seed: np.ndarray
    # Occurrence index: the number of earlier runs in the same row that span identical words.
    echo: np.ndarray

    def where(self, mask: np.ndarray) -> Anchors:
        """Return the entries selected by ``mask``."""
        return Anchors(*(column[mask] for column in self))


def get_seed_length(window_size: int) -> int:
    """Return a seed length long enough to be rare but short enough to be shared by many windows."""
    return max(1, window_size // 3)


def find_anchors(words: Words, window_size: int) -> Anchors:
    """Anchor each window at its seed with the smallest fingerprint, taking the leftmost on ties."""
    seed_length = get_seed_length(window_size)
    hasher = PhraseHasher(words)
    seed_positions = np.arange(max(len(words.starts) - seed_length + 1, 0))
    seed_hashes = hasher.at(seed_positions, seed_length)
    minimisers = _sliding_minimum(
        seed_hashes & ~_POSITION_MASK | seed_positions, window_size - seed_length + 1
    )

    window_starts, rows = words.windows(window_size)
    positions = minimisers[window_starts] & _POSITION_MASK
    run_starts, n_windows = find_runs(is_run_start(positions))
    span_hashes = combine_hashes(
        rows[run_starts],
        hasher.at(window_starts[run_starts], n_windows + window_size - 1),
    )
    order = np.argsort(span_hashes, kind="stable")
    occurrence_idx = np.empty(len(run_starts), dtype=np.int64)
    occurrence_idx[order] = position_in_run(span_hashes[order])
    anchor_positions = positions[run_starts]
    return Anchors(
        rows[run_starts],
        window_starts[run_starts],
        n_windows,
        anchor_positions,
        seed_hashes[anchor_positions],
        occurrence_idx,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values

"""Suffix sorting and match extension within one bucket of a sparse suffix array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelwise.llm.kernels.ragged import to_string_array
from reelwise.llm.kernels.words import Words


class WindowMatches(NamedTuple):
    """The location and duplicate flags of each window in a bucket, in context order."""

    context: np.ndarray
    first_word: np.ndarray
    is_repeated: np.ndarray
    is_later: np.ndarray


def find_duplicate_windows(
    words: Words, suffix_offsets: np.ndarray, window_size: int
) -> WindowMatches:
    """Find duplicate windows among contexts whose suffixes start ``suffix_offsets`` words in.

    Sorting makes suffixes with a common prefix adjacent, and the longest common prefix (LCP) of
    adjacent suffixes gives how far each match extends to the right. The reversed words before the
    suffixes give the same for the left. Two windows that start ``shift`` words before their
    suffixes are equal if the match extends that far left and covers the rest of the window.

    Among equal windows, all except the one in the first context are flagged ``is_later``.
    """
    word_ids = _word_ids(words)
    anchors = words.bounds[:-1] + suffix_offsets
    suffix_lengths = words.counts - suffix_offsets
    right_rank, right_lcp = _compute_ranks_and_lcp(
        word_ids, anchors, suffix_lengths, 1, window_size
    )
    left_rank, left_lcp = _compute_ranks_and_lcp(
        word_ids, anchors - 1, suffix_offsets, -1, suffix_offsets.max()
    )

    window_starts, contexts = words.windows(window_size)
    is_repeated, is_later = np.zeros((2, len(word_ids)), dtype=bool)
    for shift in range(suffix_offsets.max() + 1):
        eligible = np.flatnonzero(
            (suffix_offsets >= shift) & (suffix_lengths >= window_size - shift)
        )
        right_groups = np.cumsum(right_lcp < window_size - shift)[right_rank[eligible]]
        left_groups = np.cumsum(left_lcp < shift)[left_rank[eligible]]
        _, first_indices, group_ids, group_sizes = np.unique(
            right_groups * (len(suffix_offsets) + 1) + left_groups, True, True, True
        )
        is_repeated[anchors[eligible] - shift] = group_sizes[group_ids] > 1
        is_later[anchors[eligible] - shift] = first_indices[group_ids] != np.arange(
            len(eligible)
        )
    return WindowMatches(
        contexts, window_starts, is_repeated[window_starts], is_later[window_starts]
    )


def _word_ids(words: Words) -> np.ndarray:
    """Dictionary-encode words as positive integers that are equal only for identical words."""
    boundaries = np.column_stack([words.starts, words.ends]).ravel()
    words_and_gaps = to_string_array(words.data, boundaries, pa.binary())
    return np.asarray(words_and_gaps.dictionary_encode().indices)[::2] + 1


def _compute_ranks_and_lcp(
    word_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    step: int,
    max_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's rank, and each rank's LCP length in words with the previous rank."""
    offsets = np.arange(max_depth + 1)
    in_bounds = offsets < lengths[:, None]
    padded = np.where(
        in_bounds, word_ids.take(starts[:, None] + step * offsets, mode="clip"), 0
    )
    order = np.argsort(padded.astype(">u4").view(f"S{4 * len(offsets)}").ravel())
    padded = padded[order]
    lcp = np.argmin((padded[1:] == padded[:-1]) & (padded[1:] != 0), axis=1)
    return np.argsort(order), np.concatenate([[0], lcp])

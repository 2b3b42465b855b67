"""Word shingle sets, and Jaccard similarity links between the sets in one tile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.llm.kernels.ragged import (
    lengths_to_bounds,
    is_run_start,
    flatten,
    bounds_to_row_indices,
    concat_ranges,
    find_runs,
)
from reelwise.llm.kernels.words import PhraseHasher, Words

_MAX_SCAN_CELLS = 1 << 21


def build_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct ``n``-word shingles, and their row indices.

    ASCII letters are lowercased, and a text with fewer than ``n`` words is a single shingle. The
    top byte of a hash is the negated byte length of its words, so each text's longest, and thus
    likely rarest, shingles sort first.
    """
    words = Words.of(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - n + 1, words.counts > 0)
    bounds = lengths_to_bounds(counts)
    rows = bounds_to_row_indices(bounds)
    lengths = np.minimum(words.counts, n)[rows]
    starts = concat_ranges(words.bounds[:-1], counts)
    cumulative_bytes = lengths_to_bounds(words.ends - words.starts)
    length_prefixes = -np.minimum(
        cumulative_bytes[starts + lengths] - cumulative_bytes[starts], 128
    )
    shingles = (
        length_prefixes << 56 | PhraseHasher(words).at(starts, lengths) & (1 << 56) - 1
    )
    for row_shingles in np.split(shingles, bounds[1:-1]):
        row_shingles.sort()
    is_first_occurrence = is_run_start(shingles, rows)
    return shingles[is_first_occurrence], rows[is_first_occurrence]


def find_links_in_tile(tile: pa.Table, threshold_percent: int) -> pa.Table:
    """Link sets that meet the Jaccard threshold; return a spanning forest as ``node`` and ``root``."""
    tile = tile.sort_by("set_key")
    keys = np.asarray(tile["set_key"])
    sizes = np.asarray(tile["size"])
    shingles, set_indices = flatten(tile["shingles"])
    overlaps = _count_shared_shingles(np.asarray(shingles), set_indices, len(tile))
    is_linked = 100 * overlaps >= threshold_percent * (
        sizes[:, None] + sizes - overlaps
    )
    roots = keys[_find_component_roots(is_linked)]
    return pa.table({"node": keys[roots != keys], "root": roots[roots != keys]})


def _count_shared_shingles(
    shingles: np.ndarray, set_indices: np.ndarray, n_sets: int
) -> np.ndarray:
    """Count the shingles shared by each pair of sets, scanning the posting lists in batches."""
    order = np.argsort(shingles)
    starts, lengths = find_runs(is_run_start(shingles[order]))
    starts = starts[lengths > 1]
    lengths = lengths[lengths > 1]
    overlaps = np.zeros((n_sets, n_sets), dtype=np.int64)
    batch_size = max(1, _MAX_SCAN_CELLS // n_sets)
    for batch_start in range(0, len(starts), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        members = set_indices[order[concat_ranges(starts[batch], lengths[batch])]]
        incidence = np.zeros((len(starts[batch]), n_sets), dtype=np.float32)
        incidence[bounds_to_row_indices(lengths_to_bounds(lengths[batch])), members] = 1
        overlaps += (incidence.T @ incidence).astype(np.int64)
    return overlaps


def _find_component_roots(is_linked: np.ndarray) -> np.ndarray:
    roots = np.arange(len(is_linked))
    while True:
        min_roots = np.minimum(
            roots, np.where(is_linked, roots, len(roots)).min(axis=1)
        )
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]

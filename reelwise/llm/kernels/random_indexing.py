"""Random-indexing word vectors and per-text pooling.

Every word has a sparse random *index vector*. Its word vector is the sum of the index vectors of
its neighbours across the corpus. Punctuation runs count as words, and words are hashed into a fixed
number of buckets, so the table size is independent of the corpus.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelwise.llm.kernels.words import ALNUM_PUNCTUATION_TABLE, Words

NUM_HASH_BUCKETS = 1 << 15
DIMENSIONS = 64
NUM_NONZEROS = 4
NEIGHBOUR_DISTANCES = (1, 2)
# Feature order: the mean vector, its norm, the word similarity at each distance, the distinct-word
# ratio, and the log-scaled word count.
NUM_FEATURES = DIMENSIONS + len(NEIGHBOUR_DISTANCES) + 3

_POOLED_WORDS = 4096


def accumulate_contexts(sums: np.ndarray, texts: pa.Array) -> None:
    """Add neighbours' index vectors to each bucket's row in place; the last column counts them."""
    words = Words.of(texts, ALNUM_PUNCTUATION_TABLE)
    hashes = words.hashes()
    text_indices = words.owners()
    flat_sums = sums.reshape(-1)
    row_offsets = _hash_to_bucket(hashes) * sums.shape[1]
    # The low bytes of a word's hash select the dimensions of its alternating 1 and -1 entries.
    nonzero_dims = (
        hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :NUM_NONZEROS].T
        % DIMENSIONS
    )
    for distance in NEIGHBOUR_DISTANCES:
        left = np.flatnonzero(text_indices[:-distance] == text_indices[distance:])
        for word, neighbour in ((left, left + distance), (left + distance, left)):
            offsets = row_offsets[word]
            np.add.at(flat_sums, offsets + DIMENSIONS, 1)
            for i, dims in enumerate(nonzero_dims):
                np.add.at(flat_sums, offsets + dims[neighbour], (-1) ** i)


def compute_word_vectors(sums: np.ndarray) -> np.ndarray:
    """Return each bucket's context vector, centred on the corpus mean and L2-normalised."""
    contexts = sums[:, :DIMENSIONS]
    counts = sums[:, DIMENSIONS:]
    vectors = (
        contexts - counts * (contexts.sum(axis=0) / max(1, counts.sum()))
    ).astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into ``NUM_FEATURES`` features."""
    words = Words.of(texts, ALNUM_PUNCTUATION_TABLE)
    hashes = words.hashes()
    duplicate_counts = np.zeros(len(texts))
    buckets = _hash_to_bucket(hashes)
    max_distance = max(NEIGHBOUR_DISTANCES)
    sums = np.zeros((len(texts), DIMENSIONS))
    similarities = np.zeros((len(texts), len(NEIGHBOUR_DISTANCES)))
    for row, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        sorted_hashes = np.sort(hashes[start:end])
        duplicate_counts[row] = np.count_nonzero(
            sorted_hashes[1:] == sorted_hashes[:-1]
        )
        for chunk_start in range(start, end, _POOLED_WORDS):
            chunk = vectors.take(
                buckets[
                    chunk_start : min(end, chunk_start + _POOLED_WORDS + max_distance)
                ],
                axis=0,
            )
            sums[row] += chunk[:_POOLED_WORDS].sum(axis=0)
            for column, distance in enumerate(NEIGHBOUR_DISTANCES):
                shifted = chunk[distance : distance + _POOLED_WORDS]
                similarities[row, column] += np.vdot(chunk[: len(shifted)], shifted)

    counts = np.maximum(words.counts, 1)
    means = sums / counts[:, None]
    norms = np.linalg.norm(means, axis=1)
    log_counts = np.log1p(words.counts) / 10
    return np.column_stack(
        [
            means,
            norms,
            similarities / counts[:, None],
            1 - duplicate_counts / counts,
            log_counts,
        ]
    )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64) & (NUM_HASH_BUCKETS - 1)

"""A sparse noisy-OR model: each feature occurrence, or a small leak, may make a text positive."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelwise.llm.kernels.ragged import is_run_start, flatten

# Minimum log-likelihood gain for a feature to be selected.
MIN_GAIN = 7.0
# A feature is redundant if a selected feature occurs in at least this fraction of its texts.
REDUNDANT_SHARE = 0.8

_PROBABILITY_GRID = np.array(
    [0.05, 0.1, 0.2, 0.3, 0.4, 0.47, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99]
)
_NUM_ROUNDS = 3


class _FeatureStats(NamedTuple):
    positives: np.ndarray
    counts: np.ndarray
    in_negatives: int


def fit_noisy_or(
    positives: pa.ChunkedArray, negative_counts: np.ndarray, n_negatives: int
) -> tuple[np.ndarray, float]:
    """Return each feature's activation probability (0 for most) and the leak probability.

    ``positives`` lists each positive text's feature ids (``cue``) with their ``count``, and
    ``negative_counts`` holds each feature's count across all negative texts.
    """
    entries, rows = flatten(positives.combine_chunks())
    feature_ids = np.asarray(entries.field("cue"))
    counts = np.asarray(entries.field("count"))
    order = np.argsort(feature_ids, kind="stable")
    run_starts = np.flatnonzero(is_run_start(feature_ids[order]))
    features = {
        feature_id: _FeatureStats(
            rows[indices], counts[indices], negative_counts[feature_id]
        )
        for feature_id, indices in zip(
            feature_ids[order][run_starts].tolist(), np.split(order, run_starts[1:])
        )
    }
    leak = prevalence = (len(positives) + 0.5) / (len(positives) + n_negatives + 2)
    # Better features lower the leak, which in turn lets rarer features reach MIN_GAIN.
    for _ in range(_NUM_ROUNDS):
        selected, n_unexplained = _select_features_greedily(
            features, len(positives), leak
        )
        leak = (n_unexplained + 0.5) / (n_unexplained + n_negatives + 2)
    _add_cooccurring_features(selected, features, prevalence)
    probabilities = np.zeros(len(negative_counts))
    probabilities[list(selected)] = list(selected.values())
    return probabilities, round(leak, 9)


def _select_features_greedily(
    features: dict[int, _FeatureStats], n_positives: int, leak: float
) -> tuple[dict[int, float], float]:
    """Greedily select features by gain; also return the expected number of unexplained positives."""
    selected, p_unexplained = {}, np.ones(n_positives)

    def compute_best_gain(feature: _FeatureStats) -> tuple[float, float]:
        p_negative_before = (1 - leak) * p_unexplained[feature.positives, None]
        p_negative_after = (
            p_negative_before * (1 - _PROBABILITY_GRID) ** feature.counts[:, None]
        )
        gains = np.log((1 - p_negative_after) / (1 - p_negative_before)).sum(axis=0)
        gains += (feature.in_negatives + 0.5) * np.log1p(-_PROBABILITY_GRID)
        return round(gains.max(), 6), _PROBABILITY_GRID[gains.argmax()]

    # Lazy greedy: gains only fall as features are added, so a stale gain is an upper bound and
    # few need recomputing.
    heap = sorted(
        (-compute_best_gain(feature)[0], feature_id)
        for feature_id, feature in features.items()
    )
    while heap and -heap[0][0] >= MIN_GAIN:
        _, feature_id = heapq.heappop(heap)
        gain, probability = compute_best_gain(features[feature_id])
        if heap and gain < -heap[0][0]:
            heapq.heappush(heap, (-gain, feature_id))
        elif gain >= MIN_GAIN:
            selected[feature_id] = probability
            p_unexplained[features[feature_id].positives] *= (
                1 - probability
            ) ** features[feature_id].counts
    return selected, float(p_unexplained.sum())


def _add_cooccurring_features(
    selected: dict[int, float], features: dict[int, _FeatureStats], prevalence: float
) -> None:
    """Add features that had no gain only because they always co-occur with some selected feature."""
    for feature_id, feature in sorted(
        features.items(), key=lambda item: (-len(item[1].positives), item[0])
    ):
        support = len(feature.positives)
        if not feature.in_negatives and -support * np.log(prevalence) >= 2 * MIN_GAIN:
            overlaps = (
                np.isin(feature.positives, features[other_id].positives).mean()
                for other_id in selected
            )
            if all(overlap < REDUNDANT_SHARE for overlap in overlaps):
                selected[feature_id] = support / (support + 1)

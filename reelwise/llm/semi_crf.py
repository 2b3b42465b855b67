"""Semi-Markov conditional random field, which labels token segments rather than single tokens.

A *lattice* lists the candidate segments in ascending order of end position, each with hashed
features of the whole span and its context. Label 0 is the outside label: it marks a single token
that is not part of an entity, and is always allowed.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.llm.kernels.candidates import Segments
from reelwise.llm.kernels.ragged import is_run_start, find_runs

Entity = tuple[int, int, int]

EPOCHS = 2
LEARNING_RATE = 0.35
# Pruning threshold. Most features occur only in unlikely segments and never reach this weight.
MIN_WEIGHT = 0.01


@dataclass(frozen=True)
class SemiCrf:
    """A trained model with per-label feature weights and label-to-label transition weights."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, lattice: Iterable[Segments]) -> list[Entity]:
        """Return the start token, end and label of each entity in the most likely segmentation.

        Scores are relative to a text with no entities. A segment that scores worse than outside
        tokens for every choice of neighbouring labels cannot be on the best path, so it is pruned
        before the Viterbi search.
        """
        feature_hashes = pa.array(self.features)
        outside_score = self.transitions[0, 0]
        weights = np.vstack([self.weights, np.zeros(len(self.transitions))])
        transitions = self.transitions - outside_score
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[0]
        ).max(axis=1)
        candidates = []
        for starts, ends, features in lattice:
            indices = np.asarray(
                pc.index_in(features.ravel(), feature_hashes).fill_null(
                    len(feature_hashes)
                )
            )
            scores = sum(
                weights.take(row, axis=0) for row in indices.reshape(features.shape)
            )
            scores -= outside_score * (ends - starts - 1)[:, None]
            scores[:, 0] = -np.inf
            if (is_viable := (scores + max_gain).max(axis=1) > 0).any():
                candidates.append(
                    (starts[is_viable], ends[is_viable], scores[is_viable])
                )
        return (
            _viterbi(*map(np.concatenate, zip(*candidates)), transitions)
            if candidates
            else []
        )


def fit_semi_crf(
    examples: Iterable[tuple[Segments, Sequence[int]]], n_labels: int, seed: int
) -> SemiCrf:
    """Fit by maximum likelihood with AdaGrad. Segments that are not entities have label 0."""
    train_set = [_Example(segments, np.array(labels)) for segments, labels in examples]
    features = np.unique(np.concatenate([example.features for example in train_set]))
    weights = np.zeros((len(features), n_labels))
    transitions = np.zeros((n_labels, n_labels))
    weight_sq_grads = weights + 0.01
    transition_sq_grads = transitions + 0.01
    rng = random.Random(seed)
    for _ in range(EPOCHS):
        rng.shuffle(train_set)
        for example in train_set:
            indices = np.searchsorted(features, example.features)
            weight_grad, transition_grad = example.gradients(
                weights[indices], transitions
            )
            weight_sq_grads[indices] += weight_grad**2
            weights[indices] += (
                LEARNING_RATE * weight_grad / np.sqrt(weight_sq_grads[indices])
            )
            transition_sq_grads += transition_grad**2
            transitions += (
                LEARNING_RATE * transition_grad / np.sqrt(transition_sq_grads)
            )
    keep_mask = np.abs(weights).max(axis=1) >= MIN_WEIGHT
    return SemiCrf(features[keep_mask], weights[keep_mask], transitions)


def _viterbi(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> list[Entity]:
    """Decode boundaries and labels jointly, tracking the best score per boundary and label.

    The 0-to-0 transition has zero cost, so all tokens between two consecutive segment boundaries
    collapse into a single step.
    """
    boundaries = np.union1d(starts, ends)
    starts = np.searchsorted(boundaries, starts)
    ends = np.searchsorted(boundaries, ends)
    entry_scores = np.tile(transitions[0], (len(boundaries), 1))
    prev_label, best_start = np.zeros((2, *entry_scores.shape), dtype=np.int64)
    last_end = 0
    for run_start, n_segments in zip(*find_runs(is_run_start(ends))):
        group = slice(run_start, run_start + n_segments)
        end = ends[run_start]
        entry_scores[last_end + 1 : end] += entry_scores[last_end, 0]
        path_scores = entry_scores[starts[group]] + scores[group]
        path_scores[0, 0] = entry_scores[last_end, 0]
        next_scores = path_scores.max(axis=0)[:, None] + transitions
        best_start[end] = starts[group][path_scores.argmax(axis=0)]
        entry_scores[end], prev_label[end], last_end = (
            next_scores.max(axis=0),
            next_scores.argmax(axis=0),
            end,
        )

    entities, end, label = [], last_end, 0
    while end:
        label = int(prev_label[end, label])
        start = best_start[end, label] if label else end - 1
        if label:
            entities.append((int(boundaries[start]), int(boundaries[end]), label))
        end = start
    return entities[::-1]


class _Example:
    """A training lattice where the first segment ending at each token is that token with label 0."""

    def __init__(self, segments: Segments, labels: np.ndarray):
        starts, ends = (
            np.array([segments.starts, segments.ends]) - segments.starts.min()
        )
        tokens = np.arange(ends[-1])
        insert_positions = np.searchsorted(ends, tokens + 1)
        self.starts = np.insert(starts, insert_positions, tokens)
        self.ends = np.insert(ends, insert_positions, tokens + 1)
        self.bounds = np.append(insert_positions + tokens, len(self.starts))
        segment_ids = np.arange(len(ends)) + ends
        nonzero = np.nonzero(segments.features)
        self.features, feature_ids = np.unique(
            segments.features[nonzero], return_inverse=True
        )
        self.cells = segment_ids[nonzero[1]].astype(np.int32), feature_ids.astype(
            np.int32
        )

        entities = {
            starts[i]: (segment_ids[i], labels[i]) for i in np.flatnonzero(labels)
        }
        path, token = [], 0
        while token < len(tokens):
            path.append(entities.get(token, (self.bounds[token], 0)))
            token = self.ends[path[-1][0]]
        self.true_segments, self.true_labels = np.array(path).T

    def gradients(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return observed minus expected feature and transition counts, using forward-backward."""
        segment_ids, feature_ids = self.cells
        scores = _sum_rows_by_group(weights[feature_ids], segment_ids, len(self.starts))
        scores[:, 0] = scores[self.bounds[:-1]] = -np.inf
        scores[self.bounds[:-1], 0] = 0

        logsumexp = np.logaddexp.reduce
        groups_by_end = list(
            enumerate((slice(*pair) for pair in pairwise(self.bounds)), start=1)
        )
        trellis_shape = (len(self.bounds), len(transitions))
        alpha_end, alpha_start, beta_end, beta_start = np.full(
            (4, *trellis_shape), -np.inf
        )
        alpha_end[0, 0], alpha_start[0], beta_start[-1, 0] = 0, transitions[0], 0
        for end, group in groups_by_end:
            alpha_end[end] = logsumexp(alpha_start[self.starts[group]] + scores[group])
            alpha_start[end] = logsumexp(alpha_end[end][:, None] + transitions)
        for end, group in reversed(groups_by_end):
            beta_end[end] = logsumexp(transitions + beta_start[end], axis=1)
            np.logaddexp.at(
                beta_start, self.starts[group], scores[group] + beta_end[end]
            )

        log_z = alpha_start[-1, 0]
        segment_grad = -np.exp(
            alpha_start[self.starts] + scores + beta_end[self.ends] - log_z
        )
        segment_grad[self.true_segments, self.true_labels] += 1
        transition_scores = alpha_end[:, :, None] + transitions + beta_start[:, None, :]
        transition_grad = -np.exp(transition_scores - log_z).sum(axis=0)
        np.add.at(transition_grad, ([0, *self.true_labels], [*self.true_labels, 0]), 1)
        return (
            _sum_rows_by_group(segment_grad[segment_ids], feature_ids, len(weights)),
            transition_grad,
        )


def _sum_rows_by_group(
    rows: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack([np.bincount(groups, column, n_groups) for column in rows.T])

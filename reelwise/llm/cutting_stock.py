"""Solve the cutting-stock problem for a histogram of lengths by column generation.

The linear program has one row per length class and one column per pattern, which is a multiset
of classes that fits in a sequence. Its size is independent of the corpus size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into this many classes, which wastes about 1/512 of a sequence per piece.
LENGTH_CLASSES = 256
# Relative optimality gap at which the solver stops.
TOLERANCE = 5e-4

_MAX_PIVOTS = 50_000
_EPSILON = 1e-9


class CuttingPattern(NamedTuple):
    """The piece count per length in one sequence, and the number of sequences packed that way."""

    pieces: dict[int, int]
    sequences: int


def plan_patterns(histogram: dict[int, int], capacity: int) -> list[CuttingPattern]:
    """Return patterns that cover nearly all pieces in the histogram without exceeding any count."""
    class_width = math.ceil(capacity / LENGTH_CLASSES)
    length_counts: dict[int, Counter] = {}
    for length, count in sorted(histogram.items()):
        size = min(math.ceil(length / class_width), capacity // class_width)
        length_counts.setdefault(size, Counter())[length] = count
    if not length_counts:
        return []
    demand = np.array([lengths.total() for lengths in length_counts.values()])
    columns, amounts = solve_relaxation(
        np.array(list(length_counts)), demand, capacity // class_width
    )
    return [
        pattern
        for column, count in zip(columns, _round_solution(columns, amounts, demand))
        for pattern in _assign_exact_lengths(
            column, int(count), list(length_counts.values())
        )
    ]


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns (rows of counts) and their fractional amounts.

    Uses the revised simplex method, starting from one size per pattern. Each iteration solves a
    knapsack problem over the dual prices of the sizes, and patterns whose value exceeds the cost of
    one sequence enter the basis.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    amounts = inverse @ demand
    prices = inverse.sum(axis=0)
    lower_bound, pivots = sizes @ demand / capacity, 0
    while pivots < _MAX_PIVOTS and amounts.sum() > lower_bound * (1 + TOLERANCE):
        columns = _price_columns(sizes, prices, capacity)
        values = columns @ prices
        if values.max() <= 1 + TOLERANCE:
            break
        while pivots < _MAX_PIVOTS and values.max() > 1 + TOLERANCE:
            entering = columns[values.argmax()]
            direction = inverse @ entering
            blocking = np.flatnonzero(direction > 1e-6)
            leaving = blocking[
                np.argmin((amounts[blocking] + _EPSILON) / direction[blocking])
            ]
            step = amounts[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            amounts = np.maximum(amounts - step * direction, 0)
            basis[leaving], inverse[leaving], amounts[leaving] = (
                entering,
                pivot_row,
                step,
            )
            prices += (1 - values.max()) * pivot_row
            values, pivots = columns @ prices, pivots + 1
    return basis, amounts


def _price_columns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Find the highest-value pattern containing each size by solving an unbounded knapsack."""
    best_value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    n_fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for remaining in range(sizes[0], capacity + 1):
        values = (
            prices[: n_fitting[remaining]]
            + best_value[remaining - sizes[: n_fitting[remaining]]]
        )
        if values[best_idx := values.argmax()] > 0:
            best_value[remaining], choice[remaining] = values[best_idx], best_idx

    columns = np.zeros((len(sizes), len(sizes)))
    patterns = np.arange(len(sizes))
    pieces = np.arange(len(sizes))
    remaining = capacity - sizes
    while len(patterns):
        columns[patterns, pieces] += 1
        has_next = choice[remaining] >= 0
        patterns = patterns[has_next]
        pieces = choice[remaining[has_next]]
        remaining = remaining[has_next] - sizes[pieces]
    return columns


def _round_solution(
    columns: np.ndarray, amounts: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Round amounts down, then up where enough pieces remain, largest fractional part first."""
    counts = np.zeros(len(columns), dtype=np.int64)
    remaining = demand.copy()
    for targets in (np.floor(amounts + _EPSILON), np.ceil(amounts - _EPSILON)):
        for index in np.argsort(counts - amounts, kind="stable"):
            used = np.flatnonzero(columns[index])
            increment = min(
                int(targets[index]) - counts[index],
                *(remaining[used] // columns[index, used]),
            )
            counts[index] += increment
            remaining -= increment * columns[index]
    return counts


def _assign_exact_lengths(
    column: np.ndarray, count: int, length_counts: list[Counter]
) -> Iterator[CuttingPattern]:
    """Assign exact lengths to ``count`` sequences of a class pattern, consuming ``length_counts``."""
    while count:
        allocations = []
        for class_idx in np.flatnonzero(column)[::-1]:
            needed = int(column[class_idx])
            for length, available in length_counts[class_idx].items():
                if pieces := min(needed, available):
                    allocations.append((length_counts[class_idx], length, pieces))
                    needed -= pieces
        sequences = min(
            count,
            *(lengths[length] // pieces for lengths, length, pieces in allocations),
        )
        for lengths, length, pieces in allocations:
            lengths[length] -= sequences * pieces
        count -= sequences
        yield CuttingPattern(
            {length: pieces for _, length, pieces in allocations}, sequences
        )

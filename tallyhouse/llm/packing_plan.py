"""Build a packing plan from a length histogram: which lengths share a sequence, and in how many sequences.

This follows Krell et al., "Efficient sequence packing without cross-contamination" (2021):
enumerate patterns of up to three lengths, fit their repeat counts to the histogram by non-negative
least squares, round, and pack the residual. The cost does not depend on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

#: Number of lengths used in patterns, chosen by total token count. Any others are packed with the residual.
_PATTERN_LENGTHS = 1024
#: Maximum padding as a fraction of a sequence, unless the pattern's first piece needs a sequence anyway.
_MAX_PADDING = 1 / 64
#: The fit converges when no pattern's gain exceeds this fraction of the median piece count per length.
_TOLERANCE = 0.001


class PackingPattern(NamedTuple):
    """A layout of (length, count) ``runs`` with ``room`` tokens unused, repeated ``sequences`` times."""

    room: int
    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that cover the histogram exactly. Lengths must be between 1 and ``capacity``."""
    remaining = Counter(histogram)
    top_lengths = sorted(
        remaining, key=lambda length: (length * remaining[length], length)
    )[-_PATTERN_LENGTHS:]
    lengths = np.array([0, *sorted(top_lengths)])
    triples = _enumerate_triples(lengths, capacity)
    selected, fitted = fit_pattern_counts(
        triples, np.array([remaining[length] for length in lengths], float)
    )

    patterns = []
    for triple, repeats in sorted(
        zip(lengths[triples[selected]].tolist(), fitted, strict=True), reverse=True
    ):
        runs = Counter(filter(None, triple))
        if sequences := min(
            int(repeats + _TOLERANCE),
            *(remaining[length] // count for length, count in runs.items()),
        ):
            remaining.subtract(
                {length: count * sequences for length, count in runs.items()}
            )
            patterns.append(
                PackingPattern(capacity - sum(triple), tuple(runs.items()), sequences)
            )
    return pack_residual(patterns, remaining, capacity)


def fit_pattern_counts(
    triples: np.ndarray, target_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected triples' indexes and repeat counts, using the Lawson-Hanson active-set method.

    Minimizes the squared difference between the packed piece counts and ``target_counts``, where
    index 0 means no piece. The solution has at most one triple per length, so rounding it down
    leaves few pieces unpacked.
    """
    selected = np.empty(0, np.int64)
    repeats = np.empty(0)
    gram = _InverseGram(len(target_counts))
    length_indexes = triples.T.copy()
    min_gain = _TOLERANCE * max(np.median(target_counts), 50)
    for _ in range(4 * len(target_counts)):
        residual = target_counts - np.bincount(
            triples[selected].ravel(), np.repeat(repeats, 3), len(target_counts)
        )
        residual[0] = 0
        gains = residual[length_indexes].sum(axis=0)
        gains[selected] = 0
        if gains.max(initial=0) <= min_gain or len(selected) == len(target_counts):
            break
        entering = gains.argmax()
        column = np.bincount(triples[entering], minlength=len(target_counts))
        column[0] = 0
        step = gram.append(column[triples[selected]].sum(axis=1), column @ column)
        selected = np.append(selected, entering)
        repeats = np.append(repeats, 0)
        solution = repeats + gains[entering] * step
        while len(infeasible := np.flatnonzero(solution < 0)):
            ratios = repeats[infeasible] / (repeats[infeasible] - solution[infeasible])
            leaving = infeasible[ratios.argmin()]
            repeats = repeats + ratios.min() * (solution - repeats)
            solution = solution - solution[leaving] * gram.remove(leaving)
            for values in (selected, repeats, solution):
                values[leaving] = values[-1]
            selected = selected[:-1]
            repeats = repeats[:-1]
            solution = solution[:-1]
        repeats = solution
    return selected, repeats


def pack_residual(
    patterns: list[PackingPattern], remaining: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack the ``remaining`` pieces using best-fit decreasing, filling identical sequences in bulk."""
    patterns = sorted(patterns)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            best_fit = bisect_left(patterns, length, key=lambda pattern: pattern.room)
            is_new = best_fit == len(patterns)
            free_space, runs, sequences = (
                PackingPattern(capacity, (), count)
                if is_new
                else patterns.pop(best_fit)
            )
            per_sequence = min(free_space // length, count)
            filled = min(sequences, count // per_sequence)
            count -= filled * per_sequence
            insort(
                patterns,
                PackingPattern(
                    free_space - per_sequence * length,
                    (*runs, (length, per_sequence)),
                    filled,
                ),
            )
            if filled < sequences and not is_new:
                insort(patterns, PackingPattern(free_space, runs, sequences - filled))
    return patterns


def _enumerate_triples(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return non-increasing triples of indexes into ``lengths``, keeping those with minimal padding per first index."""
    first, second = np.nonzero(np.tril(np.add.outer(lengths, lengths) <= capacity))
    padding = capacity - lengths[first] - lengths[second]
    third = np.minimum(np.searchsorted(lengths, padding, side="right") - 1, second)
    padding -= lengths[third]
    max_padding = np.where(
        2 * lengths > capacity, capacity, int(_MAX_PADDING * capacity)
    )
    np.minimum.at(max_padding, first, padding)
    return np.column_stack([first, second, third])[padding <= max_padding[first]]


class _InverseGram:
    """Inverse Gram matrix, updated incrementally as columns are added and removed."""

    def __init__(self, max_columns: int):
        self._matrix = np.zeros((max_columns, max_columns))
        self._size = 0

    def append(self, dot_products: np.ndarray, squared_norm: float) -> np.ndarray:
        """Add a column given its dot products with the others, and return its row of the inverse."""
        size = self._size
        nonzero = np.flatnonzero(dot_products)
        direction = np.append(-dot_products[nonzero] @ self._matrix[nonzero, :size], 1)
        pivot = max(squared_norm + dot_products @ direction[:-1], 1e-12)
        self._matrix[size], self._matrix[:, size] = 0, 0
        self._size += 1
        self._add_outer(direction, 1 / pivot)
        return direction / pivot

    def remove(self, index: int) -> np.ndarray:
        """Replace a column with the last one and return its row of the inverse, scaled to 1 at ``index``."""
        row = self._matrix[index, : self._size].copy()
        self._add_outer(row, -1 / row[index])
        self._size -= 1
        self._matrix[index] = self._matrix[self._size]
        self._matrix[:, index] = self._matrix[:, self._size]
        return row / row[index]

    def _add_outer(self, vector: np.ndarray, scale: float) -> None:
        rows = np.flatnonzero(np.abs(vector) > 1e-13)
        self._matrix[rows, : len(vector)] += np.outer(scale * vector[rows], vector)

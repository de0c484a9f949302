"""Plan sequence packing from a length histogram using non-negative least squares.

A *pattern* is a small combination of lengths that fills a sequence exactly. If column ``j`` of
``A`` counts the lengths in pattern ``j``, then repeat counts ``x >= 0`` with ``A @ x`` close to the
histogram leave almost no padding (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). The repeat counts are rounded and capped at the items available, and
the remaining items are packed with best-fit decreasing.

Time and memory scale with the number of distinct lengths, not the number of documents.
"""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

_MAX_PATTERN_LENGTHS = 4
_DRAWS_PER_LENGTH = 16
_FITTING_STEPS = 150


class PackingPlan(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``contents`` as ``(length, copies)`` pairs."""

    repeats: int
    contents: tuple[tuple[int, int], ...]


def plan_sequences(histogram: np.ndarray, seed: int = 42) -> list[PackingPlan]:
    """Plan sequences that together hold exactly ``histogram[n]`` items of each length ``n >= 1``.

    The last index of the histogram is the sequence capacity.
    """
    patterns = enumerate_patterns(histogram, np.random.default_rng(seed))
    plans, residual = _round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    return plans + best_fit_decreasing(residual)


def enumerate_patterns(histogram: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return exact-fit patterns of observed lengths, one per row, descending and zero-padded.

    All patterns of one or two lengths are included. There would be billions with three or four, so
    a few are sampled per length: additional lengths are drawn in proportion to their frequency, and
    the last one fills the remaining space.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    cum_counts = histogram.cumsum()
    exact_fits = []
    for n_sampled in range(_MAX_PATTERN_LENGTHS - 1):
        patterns = np.zeros((len(lengths), _MAX_PATTERN_LENGTHS), np.int64)
        patterns[:, 0] = lengths
        patterns = patterns.repeat(_DRAWS_PER_LENGTH if n_sampled else 1, axis=0)
        for column in range(1, n_sampled + 1):
            n_eligible = cum_counts[capacity - patterns.sum(axis=1)]
            patterns[:, column] = np.searchsorted(
                cum_counts, rng.random(len(patterns)) * n_eligible
            )
        patterns[:, -1] = remainder = capacity - patterns.sum(axis=1)
        exact_fits.append(patterns[(remainder == 0) | (histogram[remainder] > 0)])
    return np.unique(np.sort(np.concatenate(exact_fits), axis=1)[:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the ``x >= 0`` that minimises the weighted squared error of ``A @ x - histogram``.

    Uses accelerated projected gradient descent (Beck and Teboulle, 2009), with the row sums of the
    normal matrix as a curvature bound.
    """
    weights = error_weights(histogram)
    lengths = patterns.T.copy()

    def gradient(repeats: np.ndarray, target: np.ndarray | int) -> np.ndarray:
        predicted = sum(
            np.bincount(column, repeats, len(histogram)) for column in lengths
        )
        return (weights * (predicted - target)).take(lengths).sum(axis=0)

    curvature = gradient(np.ones(len(patterns)), 0)
    repeats = lookahead = np.zeros(len(patterns))
    for step in range(_FITTING_STEPS):
        previous, repeats = repeats, np.maximum(
            lookahead - gradient(lookahead, histogram) / curvature, 0
        )
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def error_weights(histogram: np.ndarray) -> np.ndarray:
    """Weight errors by length, since long leftover items are harder to pack than short ones."""
    return np.arange(len(histogram), dtype=float)


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingPlan], np.ndarray]:
    """Round repeat counts and cap them at the items available, allocating long lengths first.

    Returns the plans and a histogram of the remaining items.
    """
    remaining = histogram.tolist()
    plans = []
    rounded = np.rint(repeats).astype(np.int64)
    for index in np.flatnonzero(rounded)[::-1]:
        contents = Counter(filter(None, patterns[index].tolist())).items()
        if n := min(
            int(rounded[index]),
            *(remaining[length] // copies for length, copies in contents),
        ):
            plans.append(PackingPlan(n, tuple(contents)))
            for length, copies in contents:
                remaining[length] -= n * copies
    return plans, np.array(remaining)


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingPlan]:
    """Pack with best-fit decreasing, assigning equal-length items to identical sequences in bulk."""
    capacity = len(histogram) - 1
    plans_by_space = defaultdict(list)
    free_spaces = [capacity]
    plans_by_space[capacity].append(PackingPlan(int(histogram.sum()) + 1, ()))

    def add_plan(free_space: int, plan: PackingPlan) -> None:
        if not plans_by_space[free_space]:
            bisect.insort(free_spaces, free_space)
        plans_by_space[free_space].append(plan)

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect.bisect_left(free_spaces, length)
            free_space = free_spaces[index]
            repeats, contents = plans_by_space[free_space].pop()
            if not plans_by_space[free_space]:
                del free_spaces[index]
            copies = min(free_space // length, remaining)
            n_filled = min(repeats, remaining // copies)
            add_plan(
                free_space - copies * length,
                PackingPlan(n_filled, (*contents, (length, copies))),
            )
            if n_filled < repeats:
                add_plan(free_space, PackingPlan(repeats - n_filled, contents))
            remaining -= n_filled * copies
    return [
        plan for free_space in free_spaces[:-1] for plan in plans_by_space[free_space]
    ]

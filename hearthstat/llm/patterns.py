"""Plan sequence packing from a histogram of chunk lengths.

Based on Krell et al., "Efficient sequence packing without cross-contamination" (2021). Runtime
and plan size are bounded by the sequence length, regardless of the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import count
from typing import NamedTuple

import numpy as np

MAX_PIECES_PER_PATTERN = 8
# Stop when the relative drop in squared error is below the tolerance, or the error is negligible after rounding.
TOLERANCE, NEGLIGIBLE_ERROR = 0.005, 0.01
STEPS_PER_CONVERGENCE_CHECK = 50


class PackingLayout(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``slots`` as ordered (length, count) pairs."""

    slots: tuple[tuple[int, int], ...]
    repeats: int


def plan_layouts(histogram: np.ndarray) -> list[PackingLayout]:
    """Return layouts with exactly ``histogram[n]`` slots of each length n. The histogram's last index is the capacity.

    Patterns with many chunks can exhaust the short chunks needed to pair with long residual ones. Lower
    pattern size limits are therefore also tried, down to zero, so the plan is never worse than best fit alone.
    """
    patterns, repeats = fit_patterns(histogram)
    pattern_sizes = np.array([len(pattern) for pattern in patterns])
    plans = []
    for max_size in (MAX_PIECES_PER_PATTERN, 3, 2, 0):
        layouts, residual = round_to_feasible_layouts(
            patterns, repeats * (pattern_sizes <= max_size), histogram
        )
        plans.append(layouts + best_fit_decreasing(residual))
    return min(plans, key=lambda plan: sum(layout.repeats for layout in plan))


def fit_patterns(histogram: np.ndarray) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """Return patterns that fill a sequence exactly, and the non-negative repeat counts that best fit the histogram.

    There are too many triples to fit at once, so column generation adds those that reduce the error most
    until none improves it. The result matches a fit over all patterns, within `TOLERANCE`.
    """
    solution, error = dict.fromkeys(generate_paired_patterns(histogram), 0.0), np.inf
    while True:
        patterns = sorted(solution, reverse=True)
        repeats, residual = fit_repeats(
            patterns, histogram, np.array([solution[pattern] for pattern in patterns])
        )
        new_patterns = (
            _find_improving_triples(histogram > 0, residual) - solution.keys()
        )
        if not new_patterns or _has_converged(error, error := residual @ residual):
            return patterns, repeats
        solution = dict(zip(patterns, repeats)) | dict.fromkeys(new_patterns, 0.0)


def generate_paired_patterns(histogram: np.ndarray) -> set[tuple[int, ...]]:
    """Return patterns that fill a sequence exactly with one chunk, alone or with a few others of equal length."""
    capacity = len(histogram) - 1
    is_present = histogram > 0
    patterns = {(capacity,)} if is_present[capacity] else set()
    for first in np.flatnonzero(is_present[:capacity]).tolist():
        remaining = capacity - first
        for copies in range(1, MAX_PIECES_PER_PATTERN):
            if remaining % copies == 0 and is_present[remaining // copies]:
                patterns.add(
                    tuple(
                        sorted([first, *[remaining // copies] * copies], reverse=True)
                    )
                )
    return patterns


def _find_improving_triples(
    is_present: np.ndarray, residual: np.ndarray
) -> set[tuple[int, ...]]:
    """For each length, find the triple containing it that reduces the error fastest, if any reduces it."""
    capacity = len(is_present) - 1
    gain = np.where(is_present, residual, -np.inf)
    triples = set()
    for first in np.flatnonzero(is_present).tolist():
        remaining = capacity - first
        pair_gains = gain[: remaining + 1] + gain[remaining::-1]
        if gain[first] + pair_gains[second := int(pair_gains.argmax())] > 0:
            triples.add(
                tuple(sorted([first, second, remaining - second], reverse=True))
            )
    return triples


def fit_repeats(
    patterns: list[tuple[int, ...]], histogram: np.ndarray, initial_repeats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit repeat counts by non-negative least squares, and return them with the residual chunk count per length.

    Uses accelerated projected gradient descent. The curvature along a pattern is bounded by
    the total slot count of its lengths across all patterns, which gives a safe step size.
    """
    lengths = np.array([length for pattern in patterns for length in pattern], np.intp)
    pattern_ids = np.repeat(
        np.arange(len(patterns)),
        np.array([len(pattern) for pattern in patterns], np.intp),
    )
    curvature = np.bincount(pattern_ids, np.bincount(lengths)[lengths], len(patterns))

    def get_residual(repeats: np.ndarray) -> np.ndarray:
        return histogram - np.bincount(
            lengths, repeats[pattern_ids], len(histogram)
        ).astype(float)

    repeats, lookahead, error = initial_repeats, initial_repeats, np.inf
    for step in count(1):
        updated = (
            lookahead
            + np.bincount(pattern_ids, get_residual(lookahead)[lengths], len(patterns))
            / curvature
        ).clip(min=0)
        repeats, lookahead = updated, updated + (step - 1) / (step + 2) * (
            updated - repeats
        )
        if step % STEPS_PER_CONVERGENCE_CHECK == 0:
            residual = get_residual(repeats)
            if _has_converged(error, error := residual @ residual):
                return repeats, residual


def _has_converged(previous_error: float, error: float) -> bool:
    return error < NEGLIGIBLE_ERROR or error > (1 - TOLERANCE) * previous_error


def round_to_feasible_layouts(
    patterns: list[tuple[int, ...]], repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingLayout], np.ndarray]:
    """Round repeat counts, capped by the available chunks, and return the layouts and the residual histogram."""
    available, layouts = histogram.tolist(), []
    rounded = np.rint(repeats).astype(np.int64)
    for index in np.flatnonzero(rounded).tolist():
        slots = tuple(Counter(patterns[index]).items())
        if feasible_repeats := min(
            int(rounded[index]),
            *(available[length] // copies for length, copies in slots),
        ):
            layouts.append(PackingLayout(slots, feasible_repeats))
            for length, copies in slots:
                available[length] -= copies * feasible_repeats
    return layouts, np.array(available)


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingLayout]:
    """Pack chunks, longest first, into the smallest gap that fits. Identical sequences are filled as a batch."""
    capacity = len(histogram) - 1
    layouts_by_gap = defaultdict(
        list, {capacity: [PackingLayout((), int(histogram.sum()))]}
    )
    gaps = [capacity]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        num_unplaced = int(histogram[length])
        while num_unplaced:
            gap = gaps.pop(bisect_left(gaps, length))
            slots, num_available = layouts_by_gap[gap].pop()
            copies = min(gap // length, num_unplaced)
            num_filled = min(num_available, num_unplaced // copies)
            num_unplaced -= copies * num_filled
            updated_layouts = {
                gap: PackingLayout(slots, num_available - num_filled),
                gap
                - copies
                * length: PackingLayout((*slots, (length, copies)), num_filled),
            }
            for remaining, layout in updated_layouts.items():
                if layout.repeats:
                    layouts_by_gap[remaining].append(layout)
                    insort(gaps, remaining)
    return [
        layout
        for gap in sorted(layouts_by_gap)
        for layout in layouts_by_gap[gap]
        if layout.slots
    ]

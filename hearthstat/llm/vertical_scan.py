"""Top-k inner product search within score windows, using branch and bound on vertically decomposed data.

Based on de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN search on vertically decomposed data" (SIGMOD 2002).
"""

from collections.abc import Sequence

import numpy as np

PRUNING_STEPS = 8
# Approximate cost of one random access into a column, relative to one sequential read.
GATHER_COST = 4
# Floats represent integers exactly up to four times these limits, leaving headroom for sums of scores and bounds.
_EXACT_IN_SINGLES = 2**22
_EXACT_IN_DOUBLES = 2**51

ScoreWindow = tuple[int, int]


class VerticalBlock:
    """Integer vectors in columnar layout, with the minimum and maximum of each dimension.

    ``rows`` and ``anchors`` are integer-valued matrices. All arithmetic on them is exact.
    """

    def __init__(self, rows: np.ndarray, anchors: np.ndarray):
        row_max_abs, anchor_max_abs = (
            int(np.abs(matrix).max(initial=0)) for matrix in (rows, anchors)
        )
        self._reach = rows.shape[1] * row_max_abs * anchor_max_abs + 1
        if self._reach > _EXACT_IN_DOUBLES:
            rows, anchors = map(np.frompyfunc(int, 1, 1), (rows, anchors))
        elif self._reach <= _EXACT_IN_SINGLES:
            rows, anchors = rows.astype(np.float32), anchors.astype(np.float32)
        self._anchors = anchors
        self._columns = np.ascontiguousarray(rows.T)
        self._extremes = np.stack([rows.min(axis=0), rows.max(axis=0)])
        self.values_read = 0

    def best(
        self,
        anchor_index: int,
        eligible: np.ndarray,
        windows: Sequence[ScoreWindow],
        k: int,
    ) -> list[list[tuple[int, int]]]:
        """Return the top ``k`` (row, score) pairs in each (lower, upper) window, among rows in the ``eligible`` mask.

        Results are sorted by descending score, with ties broken by ascending row index.
        """
        clamped_windows = [
            [min(max(limit, -self._reach), self._reach) for limit in window]
            for window in windows
        ]
        lower, upper = np.array(clamped_windows, self._columns.dtype).T
        rows, scores = self._scan(
            self._anchors[anchor_index], np.flatnonzero(eligible), lower, upper, k
        )
        order = np.argsort(-scores, kind="stable")
        rows, scores = rows[order], scores[order]
        top_indices = [
            np.flatnonzero(in_window)[:k]
            for in_window in _between(scores, lower, upper)
        ]
        return [[(rows[i], int(scores[i])) for i in indices] for indices in top_indices]

    def _scan(
        self,
        anchor: np.ndarray,
        rows: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unpruned rows and their scores, reading the anchor's largest-magnitude dimensions first."""
        order = np.argsort(-np.abs(anchor))[: np.count_nonzero(anchor)]
        contributions = np.sort(self._extremes * anchor, axis=0).T[order]
        remaining_bounds = contributions.sum(axis=0) - contributions.cumsum(axis=0)
        partial_scores = np.zeros(len(rows), self._columns.dtype)
        stride = len(order) // PRUNING_STEPS or 1
        for start in range(0, len(order), stride):
            if not len(rows):
                break
            dimensions = order[start : start + stride]
            partial_scores += self._products(anchor, dimensions, rows)
            bounds = remaining_bounds[start + len(dimensions) - 1]
            if not _should_skip_pruning(partial_scores, *bounds, lower, upper):
                candidates = np.flatnonzero(
                    _compute_candidate_mask(partial_scores, *bounds, lower, upper, k)
                )
                rows = rows[candidates]
                partial_scores = partial_scores[candidates]
        return rows, partial_scores

    def _products(
        self, anchor: np.ndarray, dimensions: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute each row's inner product over ``dimensions``, scanning full columns if that beats a gather."""
        num_rows = self._columns.shape[1]
        if len(rows) * GATHER_COST > num_rows:
            self.values_read += len(dimensions) * num_rows
            return (anchor[dimensions] @ self._columns[dimensions]).take(rows)
        self.values_read += len(dimensions) * len(rows)
        return anchor[dimensions] @ self._columns.take(
            dimensions[:, None] * num_rows + rows
        )


def _should_skip_pruning(
    partial_scores: np.ndarray,
    min_remaining: int,
    max_remaining: int,
    lower: np.ndarray,
    upper: np.ndarray,
) -> bool:
    """Check, without sorting, whether the bounds are still so loose that some window cannot prune any row."""
    min_score = partial_scores.min()
    max_score = partial_scores.max()
    min_upper_bound = min_score + max_remaining
    max_lower_bound = max_score + min_remaining
    return (
        min_upper_bound >= max_lower_bound
        and ((lower <= min_upper_bound) & (max_lower_bound <= upper)).any()
    )


def _compute_candidate_mask(
    partial_scores: np.ndarray,
    min_remaining: int,
    max_remaining: int,
    lower: np.ndarray,
    upper: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a mask of the rows that can still reach the top ``k`` of at least one window.

    Only rows guaranteed to score inside a window can raise its pruning threshold, because a row
    that exceeds the upper limit would not occupy a top-k slot.
    """
    sorted_scores = np.sort(partial_scores)
    kth_index = np.searchsorted(sorted_scores, upper - max_remaining, "right") - k
    threshold = np.where(
        kth_index >= 0, sorted_scores[kth_index.clip(0)] + min_remaining, lower
    )
    return _between(
        partial_scores,
        np.maximum(lower, threshold) - max_remaining,
        upper - min_remaining,
    ).any(axis=0)


def _between(values: np.ndarray, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    return (values >= lower[:, None]) & (values <= upper[:, None])

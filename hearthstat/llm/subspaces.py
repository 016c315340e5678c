"""Geometry for the subspace pigeonhole join: rotation, grid partitioning, and task-local range joins.

Unit vectors with cosine similarity of at least t have a squared distance of at most 2 - 2t. That distance
is a sum over coordinate blocks, so at least one block is within its proportional share of the bound.

Coordinates are quantized to integers, and the bound is widened by the worst-case rounding error. All
distances are then exact, so every task agrees on the first block in which a pair is within the bound.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

SEED = 42
# Norm of a rotated vector. Keeps squared distances below 2^24, where float32 represents every integer exactly.
QUANTIZATION_SCALE = 1 << 10
TILE_ROWS = 256
PARTNERS_AT_ONCE = 2048
MAX_VALUES_PER_BATCH = 1 << 17

Tile = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Subspaces:
    """Splits vectors of a fixed ``length``, padded to a power of two, into blocks of up to ``block_dims`` dimensions."""

    length: int
    threshold: float
    block_dims: int

    @property
    def padded(self) -> int:
        """The dimension of a rotated vector, after padding to a power of two."""
        return 1 << (self.length - 1).bit_length()

    @property
    def count(self) -> int:
        """The number of blocks."""
        return max(self.padded // self.block_dims, 1)

    @property
    def budget(self) -> int:
        """The per-block share of the maximum squared distance between two matching vectors."""
        radius = (
            QUANTIZATION_SCALE * math.sqrt(2 - 2 * self.threshold)
            + math.sqrt(self.padded)
            + 1
        )
        return int(radius**2 / self.count)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Balance blocks with a randomized Hadamard transform; return integer coordinates by (block, vector, axis)."""
        signs = (
            np.random.RandomState(SEED).choice([-1.0, 1.0], self.length)
            * QUANTIZATION_SCALE
            / math.sqrt(self.padded)
        )
        points = np.empty(
            (self.count, len(vectors), self.padded // self.count), np.float32
        )
        batch_size = MAX_VALUES_PER_BATCH // self.padded + 1
        for start in range(0, len(vectors), batch_size):
            batch = _rescale_by_power_of_two(vectors[start : start + batch_size])
            rotated = np.zeros((self.padded, len(batch)))
            rotated[: self.length] = (
                batch * signs / np.sqrt(np.square(batch).sum(axis=1, keepdims=True))
            ).T
            for _ in range(self.padded.bit_length() - 1):
                rotated = np.concatenate(
                    [rotated[::2] + rotated[1::2], rotated[::2] - rotated[1::2]]
                )
            points[:, start : start + batch_size] = (
                np.rint(rotated).reshape(self.count, -1, len(batch)).swapaxes(1, 2)
            )
        return points

    def cells_within_reach(
        self, points: np.ndarray, bits: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign one block's points to a grid of 2^bits cells, returning (point index, cell, is replica) arrays.

        Each point has one primary cell and is replicated to higher-numbered cells within `budget`
        of it. Two nearby points are therefore compared exactly once, in the higher of their primary cells.
        """
        num_axes = points.shape[1]
        primary_cells = np.zeros(len(points), np.int64)
        point_ids = np.arange(len(points))
        cells = np.zeros_like(primary_cells)
        sq_dists = np.zeros(len(points))
        distribution = NormalDist(sigma=QUANTIZATION_SCALE / math.sqrt(self.padded))
        for axis in range(min(bits, num_axes)):
            num_bins = 1 << len(range(axis, bits, num_axes))
            edges = np.rint(
                [distribution.inv_cdf(i / num_bins) for i in range(1, num_bins)]
            )
            primary_cells = primary_cells * num_bins + np.searchsorted(
                edges, points[:, axis]
            )
            coords = points[point_ids, axis, None]
            sq_dists = sq_dists[:, None] + np.square(
                coords - np.clip(coords, [-np.inf, *edges], [*edges, np.inf])
            )
            indices, bins = np.nonzero(sq_dists <= self.budget)
            point_ids = point_ids[indices]
            cells = cells[indices] * num_bins + bins
            sq_dists = sq_dists[indices, bins]
        is_assigned = cells >= primary_cells[point_ids]
        return (
            point_ids[is_assigned],
            cells[is_assigned],
            (cells > primary_cells[point_ids])[is_assigned],
        )

    def links(
        self, vectors: np.ndarray, block: int, is_primary: np.ndarray, self_join: bool
    ) -> Iterator[Tile]:
        """Yield (rows, candidates, mask) tiles of matching pairs whose first block within `budget` is ``block``.

        Primary vectors are paired with non-primary vectors, and also with each other if ``self_join`` is set.
        """
        points = self.rotate(vectors)
        max_sq_dist = self.budget
        primaries = np.flatnonzero(is_primary)
        others = np.flatnonzero(~is_primary)
        for rows, candidates, mask in _range_join(
            points[block], primaries, others, max_sq_dist, self_join
        ):
            for prior_block in points[:block]:
                mask &= (
                    _pairwise_squared_distances(
                        prior_block[rows], prior_block[candidates]
                    )
                    > max_sq_dist
                )
                rows, candidates, mask = _trim_tile(rows, candidates, mask)
            if mask.size:
                yield rows, candidates, mask & (
                    pairwise_cosine_similarity(vectors[rows], vectors[candidates])
                    >= self.threshold
                )


def pairwise_cosine_similarity(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the cosine similarity matrix between ``vectors`` and ``others``, in double precision."""
    vectors = _rescale_by_power_of_two(vectors)
    others = _rescale_by_power_of_two(others)
    return (
        vectors
        @ others.T
        / np.sqrt(
            np.outer(np.square(vectors).sum(axis=1), np.square(others).sum(axis=1))
        )
    )


def _rescale_by_power_of_two(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which keeps squares in range without losing precision."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(float), -exponents)


def _range_join(
    points: np.ndarray,
    rows: np.ndarray,
    candidates: np.ndarray,
    max_sq_dist: int,
    self_join: bool,
) -> Iterator[Tile]:
    """Yield pairs within ``max_sq_dist``, bisecting rows into tiles and pruning candidates by bounding box distance."""
    if not len(rows) or not (len(candidates) or self_join):
        return
    row_points = points[rows]
    deltas = points[candidates]
    deltas -= deltas.clip(row_points.min(axis=0), row_points.max(axis=0))
    candidates = candidates[np.einsum("ij,ij->i", deltas, deltas) <= max_sq_dist]
    if len(rows) > TILE_ROWS:
        lower, upper = np.array_split(
            rows[np.argsort(row_points[:, row_points.var(axis=0).argmax()])], 2
        )
        lower_candidates = np.append(candidates, upper) if self_join else candidates
        yield from _range_join(points, lower, lower_candidates, max_sq_dist, self_join)
        yield from _range_join(points, upper, candidates, max_sq_dist, self_join)
        return
    if self_join:
        yield _trim_tile(
            rows,
            rows,
            np.triu(
                _pairwise_squared_distances(row_points, row_points) <= max_sq_dist, 1
            ),
        )
    for start in range(0, len(candidates), PARTNERS_AT_ONCE):
        batch = candidates[start : start + PARTNERS_AT_ONCE]
        if (
            sq_dists := _pairwise_squared_distances(row_points, points[batch])
        ).min() <= max_sq_dist:
            yield _trim_tile(rows, batch, sq_dists <= max_sq_dist)


def _pairwise_squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute squared distances in a single matrix product, using two extra columns to add the squared norms."""
    sq_norms, other_sq_norms = (
        np.einsum("ij,ij->i", matrix, matrix) for matrix in (points, others)
    )
    left = np.column_stack([-2 * points, sq_norms, np.ones_like(sq_norms)])
    return (
        left @ np.column_stack([others, np.ones_like(other_sq_norms), other_sq_norms]).T
    )


def _trim_tile(rows: np.ndarray, candidates: np.ndarray, mask: np.ndarray) -> Tile:
    row_has_match = mask.any(axis=1)
    candidate_has_match = mask.any(axis=0)
    return (
        rows[row_has_match],
        candidates[candidate_has_match],
        mask[row_has_match][:, candidate_has_match],
    )

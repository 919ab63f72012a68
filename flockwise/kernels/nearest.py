"""Exact nearest-centre search for a batch of points."""

from __future__ import annotations

import numpy as np

# Up to this many point-centre pairs, brute force is faster than pruning.
_MAX_BRUTE_FORCE_PAIRS = 32_768
_MAX_BRUTE_FORCE_CENTRES = 8


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the ``points`` by ``others`` matrix of squared distances, with the same rounding as the SQL expression."""
    total = np.square(points[:, :1] - others[:, 0])
    for axis in range(1, points.shape[1]):
        offsets = points[:, axis : axis + 1] - others[:, axis]
        total += np.square(offsets, out=offsets)
    return total


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it. Ties go to the first centre."""
    if len(points) * len(centres) <= 8 * _MAX_BRUTE_FORCE_PAIRS:
        d2 = squared_distances(centres, points)
        return d2.argmin(axis=0), d2.min(axis=0)
    indices, d2 = k_nearest(points, centres, 1)
    return indices[0], d2[0]


def k_nearest(
    points: np.ndarray, centres: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the ``k`` nearest centres, like :func:`nearest` with one row per rank. Missing ranks have infinite distance.

    The points' bounding box is bisected recursively. Each node keeps only the centres that could be
    among the nearest somewhere inside it, so the cost per point grows slowly with the number of centres.
    """
    indices = np.zeros((k, len(points)), dtype=np.int32)
    d2 = np.full((k, len(points)), np.inf)
    coords_by_axis = np.ascontiguousarray(points.T)
    stack = [(np.arange(len(points)), np.arange(len(centres)))]
    while stack:
        rows, candidates = stack.pop()
        node_points = coords_by_axis.take(rows, axis=1).T
        if len(candidates) > _MAX_BRUTE_FORCE_CENTRES and len(rows) > 1:
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            candidates = candidates[
                _candidate_mask(_take(centres, candidates), low, high, k)
            ]
            split_axis = np.argmax(high - low)
            is_left = (
                node_points[:, split_axis] < low[split_axis] / 2 + high[split_axis] / 2
            )
            if len(rows) * len(candidates) > _MAX_BRUTE_FORCE_PAIRS and is_left.any():
                stack += [(rows[is_left], candidates), (rows[~is_left], candidates)]
                continue
        candidate_d2 = squared_distances(_take(centres, candidates), node_points)
        for rank in range(min(k, len(candidates))):
            best = (candidate_d2.argmin(axis=0), np.arange(len(rows)))
            indices[rank, rows] = candidates[best[0]]
            d2[rank, rows] = candidate_d2[best]
            candidate_d2[best] = np.inf
    return indices, d2


def _take(centres: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.asfortranarray(centres.take(rows, axis=0))


def _candidate_mask(
    centres: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> np.ndarray:
    below, above = low - centres, centres - high
    min_d2 = np.square(np.maximum(np.maximum(below, above), 0)).sum(axis=1)
    max_d2 = np.square(np.minimum(below, above)).sum(axis=1)
    return min_d2 <= np.partition(max_d2, k - 1)[k - 1] * (1 + 1e-12)

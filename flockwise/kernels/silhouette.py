"""Mean distances and silhouette scores for a batch of points against a bounded list of clusters."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from flockwise.kernels.cloud import WeightedPoints
from flockwise.kernels.distance_sums import (
    ClusterMembers,
    direct_sums,
    exact_sums,
    split_by_label,
)
from flockwise.kernels.many_fits import PointGroups

DistanceSumFn = Callable[[np.ndarray, Sequence[ClusterMembers]], np.ndarray]

# Approximate ratio of a ring cell's distance from its cluster mean to the cell's width.
RING_CELLS = 12
MIN_RADIUS = 1e-300

_CLUSTERS_PER_BATCH = 32
_MAX_BRUTE_FORCE_POINTS = 2_048


def sums_per_cluster(
    targets: np.ndarray, clusters: Sequence[ClusterMembers], sum_fn: DistanceSumFn
) -> Iterator[np.ndarray]:
    """Yield each cluster's distance sums, computed in batches so that memory does not grow with the cluster count."""
    for start in range(0, len(clusters), _CLUSTERS_PER_BATCH):
        yield from sum_fn(targets, clusters[start : start + _CLUSTERS_PER_BATCH])


def cohesion_and_separation(
    targets: np.ndarray,
    labels: np.ndarray,
    clusters: Sequence[ClusterMembers],
    sum_fn: DistanceSumFn = exact_sums,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's mean distance to its own cluster and to the nearest other cluster (infinite if none)."""
    cohesion = np.zeros(len(targets))
    separation = np.full(len(targets), np.inf)
    for label, sums in enumerate(sums_per_cluster(targets, clusters, sum_fn)):
        means = sums / clusters[label].weights.sum()
        is_member = labels == label
        np.copyto(cohesion, means, where=is_member)
        np.minimum(separation, means, out=separation, where=~is_member)
    return cohesion, separation


def mean_silhouettes(
    groups: PointGroups, labellings: np.ndarray, sum_fn: DistanceSumFn = exact_sums
) -> np.ndarray:
    """Return each group's mean silhouette score for each row of labels, or NaN where it has a single cluster.

    Within a group, labels must be numbered from 0 without gaps.
    """
    points = groups.x + 1j * groups.y
    a, b = np.zeros((2, *labellings.shape))
    for rows in map(groups.rows_of, range(len(groups))):
        a[:, rows], b[:, rows] = _group_cohesion_and_separation(
            points[rows], groups.n[rows], labellings[:, rows], sum_fn
        )
    b[np.isinf(b)] = np.nan
    scores = (b - a) / np.where(a == b, 1.0, np.maximum(a, b))
    return np.array([groups.total(groups.n * row) for row in scores]) / groups.total(
        groups.n
    )


def ring_silhouettes(groups: PointGroups, slots: np.ndarray) -> np.ndarray:
    """Estimate each group's mean silhouette score by binning points into rings of cells around their cluster means.

    A cell's width is a small fraction of its distance from the mean. That distance is a lower bound on a point's
    mean distance to its cluster, so the error is small at every scale and cells never need refining.
    """
    k = slots.max() + 1
    points = np.column_stack([groups.x, groups.y])
    weighted_points = WeightedPoints(points, groups.n, groups.n, np.zeros(len(points)))
    cluster_keys, cluster_ids = np.unique(
        groups.per_point(np.arange(len(groups))) * k + slots, return_inverse=True
    )
    offsets = (
        points
        - weighted_points.merge(cluster_ids, np.zeros((len(cluster_keys), 2))).coords[
            cluster_ids
        ]
    )
    rings = np.rint(np.log(np.maximum(np.abs(offsets).max(axis=1), MIN_RADIUS)))
    grid_coords = np.rint(offsets / np.exp(rings)[:, None] * RING_CELLS).astype(
        np.int64
    )
    cell_keys = (
        cluster_ids * 2_048 + rings.astype(np.int64)
    ) * 65_536 + grid_coords @ [256, 1]
    _, first_indices, cell_ids = np.unique(
        cell_keys, return_index=True, return_inverse=True
    )
    cells = weighted_points.merge(cell_ids, np.zeros((len(first_indices), 2)))
    group_ids, cell_labels = np.divmod(cluster_keys[cluster_ids[first_indices]], k)
    return mean_silhouettes(
        PointGroups(*cells.coords.T, cells.n, np.bincount(group_ids)), cell_labels[None]
    )[0]


def _group_cohesion_and_separation(
    points: np.ndarray,
    weights: np.ndarray,
    labellings: np.ndarray,
    sum_fn: DistanceSumFn,
) -> tuple[np.ndarray, np.ndarray]:
    if sum_fn is not exact_sums or len(points) > _MAX_BRUTE_FORCE_POINTS:
        results = [
            cohesion_and_separation(
                points, labels, split_by_label(points, weights, labels), sum_fn
            )
            for labels in labellings
        ]
        return tuple(np.swapaxes(results, 0, 1))
    # For small groups, brute force gives the same exact sums faster.
    is_member = labellings[:, None, :] == np.arange(labellings.max() + 1)[:, None]
    member_weights = is_member * weights
    sizes = member_weights.sum(axis=2, keepdims=True)
    sums = direct_sums(
        points, points, member_weights.reshape(-1, len(points)).T
    ).T.reshape(member_weights.shape)
    means = np.divide(sums, sizes, out=np.full(sums.shape, np.inf), where=sizes > 0)
    return np.where(is_member, means, 0).sum(axis=1), np.where(
        is_member, np.inf, means
    ).min(axis=1)

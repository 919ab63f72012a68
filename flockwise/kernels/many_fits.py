"""Vectorized 2D k-means that fits a batch of many small groups at once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from flockwise.kernels.batches import to_feature_matrix, counts
from flockwise.kernels.cloud import WeightedPoints
from flockwise.kernels.lloyd import EMPTY_CLUSTER, FitOptions, FitState
from flockwise.kernels.nearest import nearest

# With more centres than this, fitting one group at a time with a pruned search is faster.
_MAX_BATCHED_CENTRES = 16
# A group that reaches this many iterations, or needs an empty cluster refilled, is refitted individually.
_MAX_BATCHED_STEPS = 1_000
_SEEDING_TRIALS = 3


@dataclass
class PointGroups:
    """Weighted points stored contiguously by group. No group is empty."""

    x: np.ndarray
    y: np.ndarray
    n: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, sizes: np.ndarray) -> PointGroups:
        return cls(*to_feature_matrix(table).T, counts(table), sizes)

    def __len__(self) -> int:
        return len(self.sizes)

    @cached_property
    def starts(self) -> np.ndarray:
        return self.sizes.cumsum() - self.sizes

    def per_point(self, group_values: np.ndarray) -> np.ndarray:
        """Repeat each group's value for all of its points."""
        return group_values.repeat(self.sizes)

    def total(self, point_values: np.ndarray) -> np.ndarray:
        """Sum the points' values within each group."""
        return np.add.reduceat(point_values, self.starts)

    def where(self, group_mask: np.ndarray) -> PointGroups:
        """Return the groups selected by ``group_mask``."""
        point_mask = self.per_point(group_mask)
        return PointGroups(
            self.x[point_mask],
            self.y[point_mask],
            self.n[point_mask],
            self.sizes[group_mask],
        )

    def rows_of(self, group: int) -> slice:
        return slice(self.starts[group], self.starts[group] + self.sizes[group])

    def cloud_of(self, group: int) -> WeightedPoints:
        rows = self.rows_of(group)
        return WeightedPoints(
            np.array([self.x[rows], self.y[rows]]).T,
            self.n[rows],
            self.n[rows],
            np.zeros(self.sizes[group]),
        )

    def n_locations(self) -> np.ndarray:
        """Count the distinct points in each group. Points must be sorted within groups."""
        is_new = np.append(True, (np.diff(self.x) != 0) | (np.diff(self.y) != 0))
        is_new[self.starts] = True
        return self.total(is_new.astype(np.int64))

    def on_grid(self, grid_size: int) -> PointGroups:
        """Bin each group on a grid over its bounding box, keeping each cell's first point and total weight."""
        cells = self.per_point(np.arange(len(self)))
        for half_coords in (self.x / 2, self.y / 2):
            low, high = (
                self.per_point(ufunc.reduceat(half_coords, self.starts))
                for ufunc in (np.minimum, np.maximum)
            )
            scaled = (half_coords - low) / np.where(high > low, high - low, 1.0)
            cells = cells * grid_size + np.minimum(
                scaled * grid_size, grid_size - 1
            ).astype(np.int64)
        occupied, first_indices, inverse = np.unique(
            cells, return_index=True, return_inverse=True
        )
        order = np.argsort(first_indices)
        rows = first_indices[order]
        n = np.bincount(inverse, self.n)[order]
        return PointGroups(
            self.x[rows], self.y[rows], n, np.bincount(occupied // grid_size**2)
        )

    def squared_distances(self, centres: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to its group's row of ``centres``."""
        return np.square(self.x - self.per_point(centres[:, 0])) + np.square(
            self.y - self.per_point(centres[:, 1])
        )


@dataclass
class GroupFits:
    """K-means results for a batch of groups.

    ``centres``, ``n`` and ``sse`` are indexed by group and cluster, and ``n_steps`` and ``ended_empty`` by group.
    ``slots`` holds each point's cluster label.
    """

    centres: np.ndarray
    n: np.ndarray
    sse: np.ndarray
    n_steps: np.ndarray
    ended_empty: np.ndarray
    slots: np.ndarray

    @classmethod
    def blank(cls, n_groups: int, k: int, n_points: int) -> GroupFits:
        n_steps = np.zeros(n_groups, dtype=np.int32)
        ended_empty = np.zeros(n_groups, dtype=bool)
        return cls(
            np.zeros((n_groups, k, 2)),
            *np.zeros((2, n_groups, k)),
            n_steps,
            ended_empty,
            np.zeros(n_points, np.int32),
        )

    def enter(self, group: int, state: FitState) -> None:
        """Record the result of an individually fitted group."""
        outcome = state.outcome
        self.centres[group] = outcome.coords
        self.n[group] = outcome.n
        self.sse[group] = outcome.scatter
        self.n_steps[group] = state.n_steps
        self.ended_empty[group] = state.status == EMPTY_CLUSTER


def seed_groups(groups: PointGroups, k: int, seed: int) -> np.ndarray:
    """Choose initial centres for each group with greedy k-means++.

    Centres repeat in a group with fewer than ``k`` distinct points. A point's random draws depend only on its
    index within its group, so no group affects another.
    """
    local_indices = np.arange(len(groups.n)) - groups.per_point(groups.starts)

    def sample_points(weights: np.ndarray, *seed_keys: int) -> np.ndarray:
        # Taking the argmax of weights divided by exponential noise samples in proportion to the weights.
        scores = (
            weights
            / np.random.default_rng([seed, *seed_keys]).exponential(
                size=groups.sizes.max()
            )[local_indices]
        )
        max_indices = np.flatnonzero(
            scores == groups.per_point(np.maximum.reduceat(scores, groups.starts))
        )
        sampled_indices = max_indices[max_indices.searchsorted(groups.starts)]
        return np.column_stack([groups.x[sampled_indices], groups.y[sampled_indices]])

    centres = sample_points(groups.n)[:, None].repeat(k, axis=1)
    d2 = groups.squared_distances(centres[:, 0])
    for label in range(1, k):
        candidates = np.array(
            [
                sample_points(groups.n * d2, label, trial)
                for trial in range(_SEEDING_TRIALS)
            ]
        )
        costs = [
            groups.total(groups.n * np.minimum(d2, groups.squared_distances(trial)))
            for trial in candidates
        ]
        centres[:, label] = candidates[np.argmin(costs, axis=0), np.arange(len(groups))]
        d2 = np.minimum(d2, groups.squared_distances(centres[:, label]))
    return centres


def fit_groups(
    groups: PointGroups, centres: np.ndarray, options: FitOptions
) -> GroupFits:
    """Fit k-means to each group, starting from its row of ``centres``."""
    n_groups, k, _ = centres.shape
    if k > _MAX_BATCHED_CENTRES:
        fits = GroupFits.blank(n_groups, k, len(groups.n))
        fallback_groups = range(n_groups)
    else:
        fits = _run_batched_steps(groups, centres, options)
        needs_refill = fits.ended_empty & (options.on_empty == "refill")
        fallback_groups = np.flatnonzero(
            needs_refill | (fits.n_steps == _MAX_BATCHED_STEPS)
        )
    for group in fallback_groups:
        points = groups.cloud_of(group)
        state = FitState(centres[group], options).finish(points)
        fits.enter(group, state)
        fits.slots[groups.rows_of(group)] = nearest(points.coords, state.previous)[0]
    return fits


def _run_batched_steps(
    groups: PointGroups, centres: np.ndarray, options: FitOptions
) -> GroupFits:
    """Run Lloyd iterations on all groups at once.

    A group stops when it converges, or when it has an empty cluster and ``on_empty`` is not ``"keep"``.
    """
    n_groups, k, _ = centres.shape
    fits = GroupFits.blank(n_groups, k, len(groups.n))
    active_groups = np.arange(n_groups)
    rows = np.arange(len(groups.n))
    previous_labels = -1
    while len(active_groups) and fits.n_steps.max() < _MAX_BATCHED_STEPS:
        labels, d2 = _assign_nearest(groups, centres)
        points = WeightedPoints(
            np.array([groups.x, groups.y]).T, groups.n, groups.n, np.zeros(len(labels))
        )
        cluster_ids = groups.per_point(np.arange(len(active_groups)) * k) + labels
        clusters = points.merge(cluster_ids, centres.reshape(-1, 2))
        means = clusters.coords.reshape(centres.shape)
        n = clusters.n.reshape(-1, k)
        scatter = clusters.scatter.reshape(-1, k)
        ended_empty = ~n.all(axis=1) & (options.on_empty != "keep")
        is_active = ~ended_empty & np.logical_or.reduceat(
            labels != previous_labels, groups.starts
        )
        if options.tolerance:
            sse = np.bincount(cluster_ids, groups.n * d2, n.size).reshape(-1, k)
            is_active &= scatter.sum(axis=1) < (1 - options.tolerance) * sse.sum(axis=1)
            fits.centres[active_groups], fits.sse[active_groups] = centres, sse
        else:
            fits.centres[active_groups], fits.sse[active_groups] = means, scatter
        fits.n[active_groups] = n
        fits.ended_empty[active_groups] = ended_empty
        fits.slots[rows] = labels
        fits.n_steps[active_groups] += 1

        point_mask = groups.per_point(is_active)
        groups = groups.where(is_active)
        centres = means[is_active]
        active_groups = active_groups[is_active]
        rows = rows[point_mask]
        previous_labels = labels[point_mask]
    return fits


def _assign_nearest(
    groups: PointGroups, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.zeros(len(groups.n), dtype=np.int32)
    min_d2 = groups.squared_distances(centres[:, 0])
    for label in range(1, centres.shape[1]):
        d2 = groups.squared_distances(centres[:, label])
        np.putmask(labels, d2 < min_d2, label)
        np.minimum(min_d2, d2, out=min_d2)
    return labels, min_d2

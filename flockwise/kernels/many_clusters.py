"""Vectorized distances from points to selected clusters, for data with a very large number of small clusters."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from flockwise.kernels.distance_sums import ClusterMembers, exact_sums
from flockwise.kernels.patches import Patches
from flockwise.kernels.ragged import (
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    batch_slices,
)

_PAIRS_PER_BATCH = 65_536
# A cluster with at least this many members and a full batch of pairs justifies its own exact_sums call.
_MIN_UNBATCHED_MEMBERS = 32
# A patch with at most this many points or candidates is cheaper to evaluate directly than to split again.
_FEW_POINTS, _FEW_CANDIDATES = 16, 4
# Relative distance margin required to prune a cluster, set well above any rounding error.
_MARGIN = 1e-9


class Clusters:
    """The weighted members of many clusters, stored contiguously by cluster. Points are complex numbers."""

    def __init__(
        self, points: np.ndarray, weights: np.ndarray, sizes: np.ndarray
    ) -> None:
        self.points = points
        self.weights = weights
        self.sizes = sizes
        self.starts = sizes_to_offsets(sizes)
        self.totals = row_sums(weights, sizes, float)

    def distance_sums(self, targets: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return each target's weighted sum of distances to the members of the cluster indexed by its code."""
        sums = np.zeros(len(targets))
        n_targets = np.bincount(codes, minlength=len(self.sizes))
        is_unbatched = (self.sizes >= _MIN_UNBATCHED_MEMBERS) & (
            self.sizes * n_targets >= _PAIRS_PER_BATCH
        )
        for code in np.flatnonzero(is_unbatched):
            span = slice(*self.starts[code : code + 2])
            rows = np.flatnonzero(codes == code)
            sums[rows] = exact_sums(
                targets[rows], [ClusterMembers(self.points[span], self.weights[span])]
            )[0]
        batched_rows = np.flatnonzero(~is_unbatched[codes])
        for rows in (
            batched_rows[batch]
            for batch in batch_slices(self.sizes[codes[batched_rows]], _PAIRS_PER_BATCH)
        ):
            members = concat_ranges(
                self.starts[codes[rows]], sizes := self.sizes[codes[rows]]
            )
            distances = np.abs(targets[rows].repeat(sizes) - self.points[members])
            sums[rows] = row_sums(distances * self.weights[members], sizes, float)
        return sums

    def mean_distances(self, targets: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return self.distance_sums(targets, codes) / self.totals[codes]

    def tangents(
        self, targets: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each target's mean distance to the cluster indexed by its code, and the gradient at the target."""
        sums = np.zeros(len(targets))
        gradients = np.zeros(len(targets), complex)
        for batch in batch_slices(self.sizes[codes], _PAIRS_PER_BATCH):
            members = concat_ranges(
                self.starts[codes[batch]], sizes := self.sizes[codes[batch]]
            )
            offsets = targets[batch].repeat(sizes) - self.points[members]
            weights = self.weights[members]
            distances = np.abs(offsets)
            sums[batch] = row_sums(distances * weights, sizes, float)
            gradients[batch] = row_sums(
                offsets * (weights / (distances + (distances == 0))), sizes, complex
            )
        return sums / self.totals[codes], gradients / self.totals[codes]


class NeighborCandidates(NamedTuple):
    """Pairs of a point and a candidate for its nearest neighbouring cluster. Distances not yet computed are NaN."""

    rows: np.ndarray
    codes: np.ndarray
    mean_distances: np.ndarray

    def take(self, selection: np.ndarray) -> NeighborCandidates:
        return NeighborCandidates(*(values[selection] for values in self))


class NeighborClusterSearch:
    """Branch-and-bound search for the neighbouring cluster with the smallest mean distance to each point.

    Mean distance is convex, so its tangent plane at the centre of a box is a lower bound. If that bound exceeds the
    distances to two other clusters at all four corners, both are closer throughout the box. At most one of them is a
    point's own cluster, so the farther cluster can be pruned. The points are bisected repeatedly, and each half
    inherits only the remaining candidates (after Kanungo et al., 2002). This also works for overlapping clusters.

    Clusters are ordered by label. Those without members in ``clusters`` are too large to hold locally, and are
    returned without a distance if they cannot be pruned. Their mean distance is bounded below by the distance to
    their mean, and above by the root mean square distance, which is derived from ``means`` and ``spreads``.
    """

    def __init__(
        self, clusters: Clusters, means: np.ndarray, spreads: np.ndarray, tie_tol: float
    ) -> None:
        self._means = _to_complex(means)
        self._spreads = spreads
        self._tie = tie_tol
        self._is_here = clusters.sizes > 0
        offsets = clusters.starts[:-1][~self._is_here]
        padded = np.insert(
            clusters.points, offsets, self._means[~self._is_here]
        ), np.insert(clusters.weights, offsets, 1)
        self._clusters = Clusters(*padded, np.maximum(clusters.sizes, 1))
        self._unseen_spreads = np.where(self._is_here, 0, spreads)

    def find(
        self, points: np.ndarray, own_codes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, NeighborCandidates]:
        """Return tightened ``bounds`` and the remaining candidates.

        ``bounds`` holds an upper bound on each point's smallest mean distance to a cluster other than its own.
        """
        bounds = bounds.copy()
        empty = NeighborCandidates(*np.zeros((2, 0), np.intp), np.zeros(0))
        candidates = NeighborCandidates(
            *map(
                np.concatenate,
                zip(empty, *self._contenders(points, own_codes, bounds), strict=True),
            )
        )
        return bounds, candidates.take(np.argsort(candidates.rows, kind="stable"))

    def may_matter(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Return a mask of the clusters that may be the nearest neighbouring cluster of a point in the given boxes."""
        is_candidate = np.zeros(len(self._means), bool)
        for patches in self._final_patches(lows, highs, np.full(len(lows), np.inf), 1):
            is_candidate[patches.codes] = True
        return is_candidate

    def _contenders(
        self, points: np.ndarray, own_codes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[NeighborCandidates]:
        """Yield batches of candidates, tightening ``bounds`` in place as distances are computed."""
        targets = _to_complex(points)
        rms_bounds = bounds.copy()
        for patches in self._final_patches(points, points, bounds, _FEW_POINTS):
            for rows, codes in patches.pairs(_PAIRS_PER_BATCH):
                rows, codes = (
                    rows[codes != own_codes[rows]],
                    codes[codes != own_codes[rows]],
                )
                centroid_distances = np.abs(targets[rows] - self._means[codes])
                is_local = self._is_here[codes]
                np.fmin.at(
                    rms_bounds,
                    rows,
                    rms_distances := np.hypot(centroid_distances, self._spreads[codes]),
                )
                is_near = is_local & (
                    centroid_distances <= rms_bounds[rows] + self._tie
                )
                evaluated = self._measure(targets, rows[is_near], codes[is_near])
                np.fmin.at(bounds, rows[~is_local], rms_distances[~is_local])
                np.fmin.at(bounds, evaluated.rows, evaluated.mean_distances)
                yield _drop_dominated(
                    evaluated.take(
                        evaluated.mean_distances <= bounds[evaluated.rows] + self._tie
                    )
                )
                is_unresolved = ~is_local & (
                    centroid_distances <= bounds[rows] + self._tie
                )
                yield NeighborCandidates(rows, codes, np.full(len(rows), np.nan)).take(
                    is_unresolved
                )

    def _final_patches(
        self, lows: np.ndarray, highs: np.ndarray, bounds: np.ndarray, leaf_size: int
    ) -> Iterator[Patches]:
        """Yield leaf patches that partition the boxes, with their candidates. Depth-first order bounds memory use."""
        stack = (
            [Patches.whole(len(lows), len(self._means))]
            if len(lows) and len(self._means)
            else []
        )
        while stack:
            # An overflowing distance makes the comparison false, so nothing is pruned incorrectly.
            with np.errstate(over="ignore", invalid="ignore"):
                patches = self._thinned(stack.pop(), lows, highs, bounds)
            should_split = (
                (patches.sizes > leaf_size)
                & (patches.n_codes > _FEW_CANDIDATES)
                & patches.have_extent(lows)
            )
            yield patches.take(~should_split)
            children = patches.take(should_split).halved(lows)
            stack += map(
                children.take, batch_slices(children.n_codes, _PAIRS_PER_BATCH)
            )

    def _thinned(
        self, patches: Patches, lows: np.ndarray, highs: np.ndarray, bounds: np.ndarray
    ) -> Patches:
        """Prune clusters that are dominated by a patch's top two candidates or exceed ``bounds`` for all its rows."""
        limits = (patches.reduce(np.minimum, lows), patches.reduce(np.maximum, highs))
        codes = patches.codes
        corners = np.array(
            [
                x_limit[:, 0] + 1j * y_limit[:, 1]
                for x_limit in limits
                for y_limit in limits
            ]
        )
        centres = corners[0] / 2 + corners[3] / 2
        patch_ids = np.arange(len(patches.sizes)).repeat(patches.n_codes)
        distances, gradients = self._clusters.tangents(centres[patch_ids], codes)
        margin = self._tie + _MARGIN * (
            distances + np.abs(corners[3] - corners[0])[patch_ids]
        )
        min_dist = (
            distances
            - margin
            + ((corners - centres)[:, patch_ids] * gradients.conj()).real
        )

        ranked = codes[
            np.lexsort((np.hypot(distances, self._unseen_spreads[codes]), patch_ids))
        ]
        starts = sizes_to_offsets(patches.n_codes)[:-1]
        top_two = np.tile(
            [ranked[starts], ranked[starts + (patches.n_codes > 1)]], len(corners)
        )
        max_dist = np.maximum(
            *(self._at_most(corners.ravel(), best) for best in top_two)
        ).reshape(corners.shape)
        is_dominated = (min_dist > max_dist[:, patch_ids]).all(axis=0)
        return patches.keeping(
            ~(
                is_dominated
                | (min_dist.min(axis=0) > patches.reduce(np.maximum, bounds)[patch_ids])
            )
        )

    def _at_most(self, targets: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return np.hypot(
            self._clusters.mean_distances(targets, codes), self._unseen_spreads[codes]
        )

    def _measure(
        self, targets: np.ndarray, rows: np.ndarray, codes: np.ndarray
    ) -> NeighborCandidates:
        return NeighborCandidates(
            rows, codes, self._clusters.mean_distances(targets[rows], codes)
        )


def _to_complex(points: np.ndarray) -> np.ndarray:
    return points[:, 0] + 1j * points[:, 1]


def _drop_dominated(candidates: NeighborCandidates) -> NeighborCandidates:
    """Drop tied candidates that are dominated on both distance and label by another candidate for the same point."""
    candidates = candidates.take(
        np.lexsort((candidates.codes, candidates.mean_distances, candidates.rows))
    )
    offset_codes = candidates.codes - candidates.rows * (
        candidates.codes.max(initial=0) + 1
    )
    return candidates.take(offset_codes == np.minimum.accumulate(offset_codes))

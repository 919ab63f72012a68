"""K-d trees with vectorized, level-by-level traversal for batches of query points (Bentley, 1975).

Trees are complete and use heap indexing: the root is 1, and node ``n`` has the children ``2n`` and ``2n + 1``.
Box and point distances use the same floating-point operations, so rounding never prunes a true match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from flockwise.kernels.ragged import concat_ranges

_LEAF_SIZE = 16
# Target number of (point, node) pairs processed per batch.
_PAIRS_PER_BATCH = 32_768


@dataclass(frozen=True)
class NodeSplits:
    """The split axis and split value of each internal node. The right child starts at the split value."""

    axes: np.ndarray
    values: np.ndarray

    @classmethod
    def at_medians(
        cls, points: np.ndarray, depth: int
    ) -> tuple[NodeSplits, np.ndarray]:
        """Split ``depth`` times at the median of the widest axis. Return the splits and one row of *slots* per leaf.

        Leaves are padded to equal size, so slots may outnumber points. Slot ``s`` maps to point ``s % len(points)``.
        """
        axes = np.zeros(1 << depth, np.intp)
        values = np.zeros(1 << depth)
        slots = np.arange(-(-len(points) >> depth) << depth)[None]
        for level in range(depth):
            coords = points.T[:, slots % len(points)]
            nodes = np.arange(len(slots))
            mid = slots.shape[1] // 2
            axis = (coords.max(axis=2) / 2 - coords.min(axis=2) / 2).argmax(axis=0)
            order = coords[axis, nodes].argpartition(mid, axis=1)
            axes[1 << level : 2 << level], values[1 << level : 2 << level] = (
                axis,
                coords[axis, nodes, order[:, mid]],
            )
            slots = np.take_along_axis(slots, order, axis=1).reshape(-1, mid)
        return cls(axes, values), slots

    @property
    def n_leaves(self) -> int:
        return len(self.axes)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.intp)
        for _ in range(self.n_leaves.bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] >= self.values[nodes])
        return nodes - self.n_leaves


@dataclass(frozen=True)
class BoxTree:
    """The bounding box and total weight of each node's subtree. Box bounds have one row per axis."""

    cuts: NodeSplits
    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray

    @classmethod
    def above(
        cls, splits: NodeSplits, low: np.ndarray, high: np.ndarray, weights: np.ndarray
    ) -> BoxTree:
        """Build the tree bottom-up from the leaves' bounding boxes and weights."""

        def aggregate_levels(leaves: np.ndarray, combine: np.ufunc) -> np.ndarray:
            levels = [leaves]
            while levels[0].shape[-1] > 1:
                levels.insert(0, combine(levels[0][..., 0::2], levels[0][..., 1::2]))
            return np.concatenate([levels[0], *levels], axis=-1)

        return cls(
            splits,
            aggregate_levels(low, np.minimum),
            aggregate_levels(high, np.maximum),
            aggregate_levels(weights, np.add),
        )

    def home_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf whose box is nearest to each point. Outside all boxes, this may differ from ``leaf_of``."""
        coords = np.ascontiguousarray(points.T)
        nearest_leaves = self.cuts.leaf_of(points)
        bounds = self._distances(
            coords, np.arange(len(points)), nearest_leaves + self.cuts.n_leaves
        )[0]
        stack = _init_search_stack(np.flatnonzero(bounds > 0))
        while stack:
            rows, nodes = stack.pop()
            min_dist, max_dist = self._distances(coords, rows, nodes)
            np.minimum.at(
                bounds, rows, min_dist if nodes[0] >= self.cuts.n_leaves else max_dist
            )
            is_near = (min_dist <= bounds[rows]) & (self.weights[nodes] > 0)
            for matched_rows, leaves in self._descend(
                rows[is_near], nodes[is_near], stack
            ):
                nearest_leaves[matched_rows] = leaves
        return nearest_leaves

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (point, leaf) index pairs within each point's radius, in bounded batches ordered by point."""
        coords = np.ascontiguousarray(points.T)
        stack = _init_search_stack(np.arange(len(points)))
        while stack:
            rows, nodes = stack.pop()
            is_near = (self._distances(coords, rows, nodes)[0] <= radii[rows]) & (
                self.weights[nodes] > 0
            )
            yield from self._descend(rows[is_near], nodes[is_near], stack)

    def weigh(
        self,
        points: np.ndarray,
        radius: float,
        upper_cutoff: np.ndarray,
        lower_cutoff: np.ndarray,
        totals: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Add the weight of nodes fully within ``radius`` to ``totals`` in place, and yield partly covered leaves.

        A point's search stops early once its total reaches ``upper_cutoff`` or cannot exceed ``lower_cutoff``. Only
        points with totals near a cutoff need a deep traversal, so the cost does not grow with the neighbour count.
        """
        coords = np.ascontiguousarray(points.T)
        stack = _init_search_stack(np.arange(len(points)))
        while stack:
            rows, nodes = stack.pop()
            (min_dist, max_dist), weights = (
                self._distances(coords, rows, nodes),
                self.weights[nodes],
            )
            is_partial = (min_dist <= radius) & (max_dist > radius) & (weights > 0)
            span = slice(rows[0], rows[-1] + 1)
            totals[span] += np.bincount(rows - rows[0], weights * (max_dist <= radius))
            max_totals = totals[span] + np.bincount(
                rows - rows[0], weights * is_partial
            )
            is_partial &= (
                (totals[span] < upper_cutoff[span]) & (max_totals > lower_cutoff[span])
            )[rows - rows[0]]
            yield from self._descend(rows[is_partial], nodes[is_partial], stack)

    def _distances(
        self, coords: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum point-to-box distance for each (point, node) pair."""
        min_d2, max_d2 = np.zeros((2, len(rows)))
        with np.errstate(over="ignore"):
            for axis_coords, low, high in zip(coords, self.low, self.high, strict=True):
                values = axis_coords[rows]
                below, above = low[nodes] - values, values - high[nodes]
                min_d2 += np.square(np.maximum(np.maximum(below, above), 0))
                max_d2 += np.square(np.minimum(below, above))
        return np.sqrt(min_d2), np.sqrt(max_d2)

    def _descend(
        self, rows: np.ndarray, nodes: np.ndarray, stack: list
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield leaf-level pairs, or push their children onto the stack. A point's pairs stay in the same batch."""
        if not len(rows):
            return
        if nodes[0] >= self.cuts.n_leaves:
            yield rows, nodes - self.cuts.n_leaves
            return
        rows = rows.repeat(2)
        nodes = (2 * nodes[:, None] + [0, 1]).ravel()
        if len(rows) > _PAIRS_PER_BATCH and rows[0] < rows[-1]:
            mid = rows.searchsorted((rows[0] + rows[-1]) // 2, side="right")
            stack.append((rows[mid:], nodes[mid:]))
            rows, nodes = rows[:mid], nodes[:mid]
        stack.append((rows, nodes))


class PointTree:
    """Exact neighbour search over one block of *sources*, each weighted by a positive integer row count."""

    def __init__(self, sources: np.ndarray, weights: np.ndarray) -> None:
        splits, self._slots = NodeSplits.at_medians(
            sources, ((len(sources) - 1) // _LEAF_SIZE).bit_length()
        )
        self._weights, self._places = (
            weights,
            sources.T[:, self._slots % len(sources)].copy(),
        )
        self._loads = np.where(
            self._slots < len(sources), weights[self._slots % len(sources)], 0.0
        )
        self._boxes = BoxTree.above(
            splits,
            self._places.min(axis=2),
            self._places.max(axis=2),
            self._loads.sum(axis=1),
        )

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (point index, source index, distance) within each radius, in bounded batches ordered by point."""
        for rows, leaves in self._boxes.leaves_within(points, radii):
            distances = self._to_leaves(points[rows], leaves)
            pairs, positions = np.nonzero(
                (distances <= radii[rows, None]) & (self._loads[leaves] > 0)
            )
            yield rows[pairs], self._slots[leaves[pairs], positions], distances[
                pairs, positions
            ]

    def smallest_distances(
        self, points: np.ndarray, k: int, radii: np.ndarray
    ) -> np.ndarray:
        """Return ascending distances to the ``k`` nearest rows within each point's radius, padded with infinity."""
        knn_distances = np.full((len(points), k), np.inf)
        for rows, sources, distances in self.within(
            points, np.minimum(radii, self._sure_radii(points, k))
        ):
            repeats = np.minimum(self._weights[sources], k).astype(np.intp)
            order = np.lexsort((distances, rows))
            order = order.repeat(repeats[order])
            ranks = concat_ranges(0, np.unique(rows[order], return_counts=True)[1])
            top_k = order[ranks < k]
            knn_distances[rows[top_k], ranks[ranks < k]] = distances[top_k]
        return knn_distances

    def weigh(
        self,
        points: np.ndarray,
        radius: float,
        upper_cutoff: np.ndarray,
        lower_cutoff: np.ndarray,
    ) -> np.ndarray:
        """Return the total weight within ``radius`` of each point.

        Totals at or above ``upper_cutoff``, or at or below ``lower_cutoff``, may be underestimated.
        """
        totals = np.zeros(len(points))
        for rows, leaves in self._boxes.weigh(
            points, radius, upper_cutoff, lower_cutoff, totals
        ):
            np.add.at(
                totals,
                rows,
                (
                    self._loads[leaves]
                    * (self._to_leaves(points[rows], leaves) <= radius)
                ).sum(axis=1),
            )
        return totals

    def _sure_radii(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return an upper bound on each point's distance to its ``k``-th nearest source, using a few nearby leaves."""
        n_leaves, leaf_size = self._slots.shape
        n_probes = min(1 << (2 * k // leaf_size).bit_length(), n_leaves)
        radii = np.full(len(points), np.inf)
        if k > n_probes * leaf_size:
            return radii
        for rows in np.array_split(
            np.arange(len(points)), len(points) * n_probes // _PAIRS_PER_BATCH + 1
        ):
            leaves = (
                (self._boxes.home_of(points[rows]) & -n_probes)[:, None]
                + np.arange(n_probes)
            ).ravel()
            distances = self._to_leaves(points[rows.repeat(n_probes)], leaves)
            distances[self._loads[leaves] == 0] = np.inf
            radii[rows] = np.partition(
                distances.reshape(len(rows), n_probes * leaf_size), k - 1
            )[:, k - 1]
        return radii

    def _to_leaves(self, points: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            offsets = (
                query[:, None] - source[leaves]
                for query, source in zip(points.T, self._places, strict=True)
            )
            return np.sqrt(sum(map(np.square, offsets)))


def _init_search_stack(rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    batches = np.array_split(rows, len(rows) // _PAIRS_PER_BATCH + 1)
    return [
        (batch, np.ones(len(batch), np.intp))
        for batch in reversed(batches)
        if len(batch)
    ]

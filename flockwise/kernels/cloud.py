"""Weighted points that each summarize one or more rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flockwise.functions.geometry import XY
from flockwise.kernels.batches import to_feature_matrix, counts


@dataclass
class WeightedPoints:
    """Summary statistics for each point's rows: mean, count, total weight and squared error about the mean.

    Rows in the same cluster can be merged into one weighted point without changing the cluster's mean or
    its squared error about any centre.
    """

    coords: np.ndarray
    n: np.ndarray
    weight: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, features: Sequence[str] = XY) -> WeightedPoints:
        """Build weighted points from an Arrow table. Counts default to 1 if there is no ``n`` column."""
        n = counts(table)
        return cls(to_feature_matrix(table, features), n, n, np.zeros(table.num_rows))

    def __len__(self) -> int:
        return len(self.n)

    def take(self, rows: np.ndarray) -> WeightedPoints:
        return WeightedPoints(
            self.coords[rows], self.n[rows], self.weight[rows], self.scatter[rows]
        )

    def merge(self, labels: np.ndarray, default_coords: np.ndarray) -> WeightedPoints:
        """Aggregate into one point per label. A label with no members uses its row of ``default_coords``."""
        k = len(default_coords)
        weight = np.bincount(labels, self.weight, k)
        # Average the offsets from one member so that the mean of identical points is exact.
        means = default_coords.copy()
        means[labels] = self.coords
        divisor = np.where(weight > 0, weight, 1.0)
        squared_error = self.scatter
        for axis in range(means.shape[1]):
            offsets = self.coords[:, axis] - means[:, axis][labels]
            shift = np.bincount(labels, self.weight * offsets, k) / divisor
            means[:, axis] += shift
            squared_error = squared_error + self.weight * np.square(
                offsets - shift[labels]
            )
        n = weight if self.n is self.weight else np.bincount(labels, self.n, k)
        return WeightedPoints(means, n, weight, np.bincount(labels, squared_error, k))

    def coarsen(self, max_points: int) -> WeightedPoints:
        """Reduce to at most ``max_points`` points by repeatedly bisecting the groups with the largest squared error."""
        if len(self) <= max_points:
            return self
        labels = np.zeros(len(self), dtype=np.int64)
        n_groups = 1
        while True:
            groups = self.merge(labels, np.zeros((n_groups, self.coords.shape[1])))
            offsets = self.coords - groups.coords[labels]
            axis_sse = np.array(
                [
                    np.bincount(labels, self.weight * offset**2, n_groups)
                    for offset in offsets.T
                ]
            )
            above_mean = (
                offsets[np.arange(len(self)), axis_sse.argmax(axis=0)[labels]] > 0
            )
            is_splittable = (
                np.bincount(labels, above_mean, n_groups)
                * np.bincount(labels, ~above_mean, n_groups)
                > 0
            )
            gain = axis_sse.max(axis=0) * is_splittable
            to_split = np.argsort(-gain, kind="stable")[: max_points - n_groups]
            to_split = to_split[gain[to_split] > gain.max() / 4]
            if not len(to_split):
                return groups
            new_labels = np.arange(n_groups)
            new_labels[to_split] = n_groups + np.arange(len(to_split))
            labels = np.where(above_mean, new_labels[labels], labels)
            n_groups += len(to_split)

"""Sums of Euclidean distances between blocks of points.

2D points are represented as complex numbers. :func:`exact_sums` and :func:`rough_sums` take targets and a list of
weighted clusters, and return one row per cluster with every target's weighted sum of distances to it.
Both avoid computing all pairwise distances.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.polynomial.chebyshev import chebpts1, chebvander

# 16 Chebyshev nodes per axis give about 13 significant digits, matching brute-force summation in double precision.
_CHEBYSHEV_ORDER = 16
_NODES_1D = chebpts1(_CHEBYSHEV_ORDER)
_TO_LAGRANGE = np.linalg.inv(chebvander(_NODES_1D, _CHEBYSHEV_ORDER - 1))
NODES = (_NODES_1D[:, None] + 1j * _NODES_1D).ravel()

_N_PROJECTIONS = 24
_PAIRS_PER_BATCH = 32_768


class ClusterMembers(NamedTuple):
    """The points of one cluster and the number of rows each represents."""

    points: np.ndarray
    weights: np.ndarray


def split_by_label(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> list[ClusterMembers]:
    """Group points and weights by label. Labels must be consecutive integers starting at 0."""
    order = np.argsort(labels, kind="stable")
    ends = np.bincount(labels).cumsum()
    return [
        ClusterMembers(points[rows], weights[rows].astype(float))
        for rows in np.split(order, ends)[:-1]
    ]


def exact_sums(targets: np.ndarray, clusters: Sequence[ClusterMembers]) -> np.ndarray:
    """Compute distance sums that are exact up to floating-point rounding.

    Within a box, the distance to a far-field point is smooth enough to interpolate from a small grid of
    nodes (Fong and Darve, 2009), so far-field sources are evaluated at the nodes only. The box is then
    bisected, which moves more sources into the far field, until few targets remain.
    """
    sums = np.zeros((len(targets), len(clusters)))
    stack = [(np.arange(len(targets)), *_stack_clusters(clusters))]
    while stack:
        rows, sources, weights = stack.pop()
        block = targets[rows]
        low = complex(block.real.min(), block.imag.min())
        high = complex(block.real.max(), block.imag.max())
        centre = (low + high) / 2
        half_size = (high - low) / 2
        is_lower = (
            block.real < centre.real
            if half_size.real >= half_size.imag
            else block.imag < centre.imag
        )
        if min(len(rows), len(sources)) <= len(NODES) or not is_lower.any():
            # Only sources close to the targets need the slower formula that avoids catastrophic cancellation.
            inside, (outside, outside_weights) = _split_by_radius(
                sources, weights, centre, 1.125 * abs(half_size)
            )
            sums[rows] += direct_sums(block, *inside) + _far_field_sums(
                block - centre, outside - centre, outside_weights
            )
            continue
        radius = max(half_size.real, half_size.imag)
        near, (far, far_weights) = _split_by_radius(
            sources, weights, centre, 3 * radius
        )
        if len(far) > len(NODES):
            node_values = _far_field_sums(NODES * radius, far - centre, far_weights)
            sums[rows] += _interpolate(node_values, (block - centre) / radius)
            sources, weights = near
        stack += [
            (rows[is_lower], sources, weights),
            (rows[~is_lower], sources, weights),
        ]
    return sums.T


def rough_sums(targets: np.ndarray, clusters: Sequence[ClusterMembers]) -> np.ndarray:
    """Approximate distance sums with a relative error below 0.15% on any data, at the cost of a few sorts.

    A segment's length is pi / 2 times its mean projected length over all directions, and the distance
    sums along one direction can be computed from cumulative sums.
    """
    sums = np.zeros((len(clusters), len(targets)))
    for direction in np.exp(
        1j * np.pi * (np.arange(_N_PROJECTIONS) + 0.25) / _N_PROJECTIONS
    ):
        projected = _project_points(targets, direction)
        order = np.argsort(projected)
        projected = projected[order]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        for total, (points, weights) in zip(sums, clusters, strict=True):
            total += _distance_sums_1d(
                projected, _project_points(points, direction), weights
            )[inverse_order]
    return sums * (np.pi / 2 / _N_PROJECTIONS)


def direct_sums(
    targets: np.ndarray, sources: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute a brute-force distance sum per target and column of ``weights``. Use for few targets or few sources."""
    sums = np.zeros((len(targets), weights.shape[1]))
    for rows, columns in _iter_tiles(len(targets), len(sources)):
        sums[rows] += np.abs(targets[rows, None] - sources[columns]) @ weights[columns]
    return sums


def vector_sums(
    block_a: Sequence[ClusterMembers], block_b: Sequence[ClusterMembers]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute distance sums in both directions between two blocks of vector clusters, using one distance matrix.

    Each result has a row per vector in its block, ordered by cluster, and a column per cluster in the other block.
    """
    (targets, target_weights), (sources, source_weights) = _stack_clusters(
        block_a
    ), _stack_clusters(block_b)
    target_labels = target_weights.argmax(axis=1)
    source_labels = source_weights.argmax(axis=1)
    target_sums = np.zeros((len(targets), len(block_b)))
    source_sums = np.zeros((len(sources), len(block_a)))
    target_sq_norms = np.square(targets).sum(axis=1)
    source_sq_norms = np.square(sources).sum(axis=1)
    left = np.column_stack([-2 * targets, target_sq_norms, np.ones(len(targets))])
    right = np.vstack([sources.T, np.ones(len(sources)), source_sq_norms])
    for rows, columns in _iter_tiles(len(targets), len(sources), width=256):
        d2 = left[rows] @ right[:, columns]
        # The expanded square suffers catastrophic cancellation for near-identical vectors, so compute those directly.
        close_pairs = np.divmod(
            np.flatnonzero(d2 < 1e-4 * source_sq_norms[columns]), d2.shape[1]
        )
        d2[close_pairs] = np.square(
            targets[rows][close_pairs[0]] - sources[columns][close_pairs[1]]
        ).sum(axis=1)
        distances = np.sqrt(d2, out=d2)
        span_a, span_b = (
            slice(labels[0], labels[-1] + 1)
            for labels in (target_labels[rows], source_labels[columns])
        )
        target_sums[rows, span_b] += distances @ source_weights[columns, span_b]
        source_sums[columns, span_a] += distances.T @ target_weights[rows, span_a]
    return target_sums, source_sums


def node_weights(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weights on ``NODES`` that approximate the far field of the weighted ``points`` in [-1, 1] x [-1, 1]."""
    return (
        (_lagrange_basis(points.real).T * weights) @ _lagrange_basis(points.imag)
    ).ravel()


def _stack_clusters(
    clusters: Sequence[ClusterMembers],
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.repeat(
        np.arange(len(clusters)), [len(cluster.points) for cluster in clusters]
    )
    weights = np.zeros((len(labels), len(clusters)))
    weights[np.arange(len(labels)), labels] = np.concatenate(
        [cluster.weights for cluster in clusters]
    )
    return np.concatenate([cluster.points for cluster in clusters]), weights


def _split_by_radius(
    sources: np.ndarray, weights: np.ndarray, centre: complex, radius: float
) -> list[ClusterMembers]:
    """Split the sources into those inside a circle and those outside it."""
    is_outside = np.abs(sources - centre) > radius
    groups = np.flatnonzero(~is_outside), np.flatnonzero(is_outside)
    return [
        ClusterMembers(sources[rows], weights.take(rows, axis=0)) for rows in groups
    ]


def _far_field_sums(
    targets: np.ndarray, sources: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    # Expand the squared distance into a matrix product, which is accurate when targets and sources are well separated.
    left = np.column_stack(
        [
            -2 * targets.real,
            -2 * targets.imag,
            np.abs(targets) ** 2,
            np.ones(len(targets)),
        ]
    )
    right = np.array(
        [sources.real, sources.imag, np.ones(len(sources)), np.abs(sources) ** 2]
    )
    sums = np.zeros((len(targets), weights.shape[1]))
    for rows, columns in _iter_tiles(len(targets), len(sources)):
        d2 = left[rows] @ right[:, columns]
        sums[rows] += np.sqrt(d2, out=d2) @ weights[columns]
    return sums


def _iter_tiles(
    n_targets: int, n_sources: int, width: int = 4_096
) -> Iterator[tuple[slice, slice]]:
    """Yield row and column slices that split a distance matrix into tiles that fit in the CPU cache."""
    for col_start in range(0, n_sources, width):
        height = _PAIRS_PER_BATCH // min(n_sources - col_start, width)
        for row_start in range(0, n_targets, height):
            yield slice(row_start, row_start + height), slice(
                col_start, col_start + width
            )


def _lagrange_basis(values: np.ndarray) -> np.ndarray:
    return chebvander(values, _CHEBYSHEV_ORDER - 1) @ _TO_LAGRANGE


def _interpolate(node_values: np.ndarray, points: np.ndarray) -> np.ndarray:
    basis_x = _lagrange_basis(points.real)
    basis_y = _lagrange_basis(points.imag)
    grids = np.ascontiguousarray(node_values.T).reshape(
        -1, _CHEBYSHEV_ORDER, _CHEBYSHEV_ORDER
    )
    return np.column_stack(
        [np.einsum("pj,pj->p", basis_x @ grid, basis_y) for grid in grids]
    )


def _project_points(points: np.ndarray, direction: complex) -> np.ndarray:
    return points.real * direction.real + points.imag * direction.imag


def _distance_sums_1d(
    targets: np.ndarray, sources: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    order = np.argsort(sources)
    sources = sources[order]
    cum_weights = weights[order].cumsum()
    gaps, total = np.diff(sources), cum_weights[-1]
    source_sums = np.zeros(len(sources))
    source_sums[1:] += (gaps * cum_weights[:-1]).cumsum()
    source_sums[:-1] += (gaps * (total - cum_weights[:-1]))[::-1].cumsum()[::-1]
    return np.interp(targets, sources, source_sums) + total * np.abs(
        targets - targets.clip(sources[0], sources[-1])
    )

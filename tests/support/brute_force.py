"""Brute-force reference implementations of the library's algorithms, written directly from their definitions."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np


def squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, None, axis] - centres[None, :, axis]) ** 2
        for axis in range(points.shape[1])
    )


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sq_distances = squared(points, centres)
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def compute_cluster_means(
    points: np.ndarray,
    labels: np.ndarray,
    centres: np.ndarray,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Return the (optionally weighted) mean of each cluster. Empty clusters keep their current centre."""
    weights = np.ones(len(points)) if weights is None else weights
    new_centres = centres.astype(float)
    for label in np.unique(labels):
        members, member_weights = points[labels == label], weights[labels == label]
        mean = [
            math.fsum(coords * member_weights) / math.fsum(member_weights)
            for coords in members.T
        ]
        new_centres[label] = np.clip(mean, members.min(axis=0), members.max(axis=0))
    return new_centres


@dataclass
class LloydResult:
    centres: np.ndarray
    labels: np.ndarray
    status: str = "converged"
    trace: list[tuple[int, int, float]] = field(default_factory=list)


def run_lloyd(
    points, centres, labels=None, weights=None, stop_on_empty=False
) -> LloydResult:
    """Run k-means until no label changes, recording reassigned points, empty clusters and SSE per iteration."""
    result = LloydResult(
        centres, np.full(len(points), -1) if labels is None else labels
    )
    while True:
        labels, sq_distances = find_nearest_centres(points, result.centres)
        n_reassigned = int((labels != result.labels).sum())
        n_empty = len(centres) - len(np.unique(labels))
        result.trace.append((n_reassigned, n_empty, sq_distances.sum()))
        result.centres, result.labels = (
            compute_cluster_means(points, labels, result.centres, weights),
            labels,
        )
        if stop_on_empty and n_empty:
            result.status = "empty_cluster"
        if result.status != "converged" or not n_reassigned:
            return result


def run_trimmed_kmeans(
    points: np.ndarray, keys: np.ndarray, centres: np.ndarray, n_outliers: int
):
    """Run trimmed k-means and return the labels and outlier mask."""
    state = None
    while True:
        labels, sq_distances = find_nearest_centres(points, centres)
        is_outlier = np.zeros(len(points), dtype=bool)
        is_outlier[np.lexsort((keys, sq_distances))[len(points) - n_outliers :]] = True
        if state == (state := (labels.tolist(), is_outlier.tolist())):
            return labels, is_outlier
        centres = compute_cluster_means(
            points[~is_outlier], labels[~is_outlier], centres
        )


def mean_distances(
    targets: np.ndarray, points: np.ndarray, cluster_indices: np.ndarray
) -> np.ndarray:
    """Return the mean distance from each target to each cluster's points. Cluster indices are zero-based."""
    weights = (
        cluster_indices[:, None] == np.arange(cluster_indices.max() + 1)
    ) / np.bincount(cluster_indices)
    batches = np.array_split(targets, len(targets) * len(points) // 200_000 + 1)
    return np.concatenate(
        [np.sqrt(squared(batch, points)) @ weights for batch in batches]
    )


def silhouette(
    points: np.ndarray, labels, rows=slice(None)
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the silhouette terms ``a``, ``b`` and ``s`` for the selected rows. ``a`` includes the point itself."""
    cluster_indices = np.unique(labels, return_inverse=True)[1]
    distances = mean_distances(points[rows], points, cluster_indices)
    is_own_cluster = cluster_indices[rows, None] == np.arange(distances.shape[1])
    a = distances[is_own_cluster]
    b = np.where(is_own_cluster, np.inf, distances).min(axis=1)
    return a, b, (b - a) / np.where(a == b, 1, np.maximum(a, b))


def compute_mean_silhouette(points: np.ndarray, labels) -> float:
    """Return the mean silhouette score, or NaN if there are fewer than two clusters."""
    return silhouette(points, labels)[2].mean() if len(set(labels)) > 1 else math.nan


def density_clusters(
    points: np.ndarray, radius: float, min_points: int
) -> tuple[np.ndarray, list[str]]:
    """Run DBSCAN on points sorted by key. Return their labels (NaN for noise) and core/border/noise roles."""

    def distances_from(row: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.sqrt(squared(points[row : row + 1], points)[0])

    is_core = np.array(
        [
            (distances_from(row) <= radius).sum() >= min_points
            for row in range(len(points))
        ],
        dtype=bool,
    )
    labels = np.full(len(points), np.nan)
    n_clusters = 0
    for seed_row in np.flatnonzero(is_core):
        if np.isnan(labels[seed_row]):
            n_clusters += 1
            labels[seed_row], stack = n_clusters, [seed_row]
            while stack:
                neighbours = np.flatnonzero(
                    (distances_from(stack.pop()) <= radius) & is_core & np.isnan(labels)
                )
                labels[neighbours] = n_clusters
                stack.extend(neighbours)
    for row in np.flatnonzero(~is_core):
        distances = distances_from(row)[is_core]
        if distances.min(initial=np.inf) <= radius:
            labels[row] = labels[is_core][distances == distances.min()].min()
    return (
        labels,
        np.where(
            is_core, "core", np.where(np.isnan(labels), "noise", "border")
        ).tolist(),
    )


def principal_axes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute PCA variances and axes using SVD, which avoids forming the covariance matrix."""
    _, singular_values, axes = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    return singular_values**2 / len(vectors), np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    )

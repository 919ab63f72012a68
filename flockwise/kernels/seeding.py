"""K-means initialization on a bounded number of weighted points."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np

from flockwise.kernels.cloud import WeightedPoints
from flockwise.kernels.lloyd import FitOptions, FitState
from flockwise.kernels.nearest import nearest, squared_distances

_TRIAL_OPTIONS = FitOptions(on_empty="refill", tolerance=1e-4)
_TRIAL_POINTS_PER_CENTRE = 128


def kmeans_plus_plus(
    points: WeightedPoints,
    k: int,
    rng: np.random.Generator,
    initial_centres: np.ndarray | None = None,
) -> np.ndarray:
    """Extend ``initial_centres`` until there are ``k``, or until every point coincides with a centre.

    This is greedy k-means++ (Arthur and Vassilvitskii, 2007): each new centre is the best of a few
    points sampled in proportion to their weighted squared distance from the nearest existing centre.
    """
    if k >= len(points):
        return np.unique(points.coords, axis=0)
    centres = (
        points.coords[_draw(points.weight, 1, rng)]
        if initial_centres is None
        else initial_centres
    )
    d2 = nearest(points.coords, centres)[1]
    while len(centres) < k and d2.any():
        candidates = points.coords[_draw(points.weight * d2, 2 + int(math.log(k)), rng)]
        candidate_d2 = np.minimum(d2, squared_distances(candidates, points.coords))
        best = (candidate_d2 * points.weight).sum(axis=1).argmin()
        centres = np.concatenate([centres, candidates[best : best + 1]])
        d2 = candidate_d2[best]
    return centres


def lattice_centres(points: WeightedPoints, k: int) -> np.ndarray:
    """Split the bounding box into at most ``k`` equal grid cells and return the means of the occupied ones."""
    grid_size = int(k ** (1 / points.coords.shape[1]) + 1e-9)
    extent = np.ptp(points.coords, axis=0)
    scaled = (points.coords - points.coords.min(axis=0)) / np.where(
        extent > 0, extent, 1.0
    )
    cells = np.minimum(
        (scaled * grid_size).astype(np.int64), grid_size - 1
    ) @ grid_size ** np.arange(len(extent))
    occupied, labels = np.unique(cells, return_inverse=True)
    return points.merge(labels, np.zeros((len(occupied), len(extent)))).coords


def refine_centres(points: WeightedPoints, centres: np.ndarray) -> np.ndarray:
    """Run k-means from ``centres`` and return the fitted centres."""
    return FitState(centres, _TRIAL_OPTIONS).finish(points).centres


def best_centres(
    points: WeightedPoints,
    k: int,
    rng: np.random.Generator,
    tries: int,
    grown_from: np.ndarray | None = None,
) -> np.ndarray:
    """Return the best centres from ``tries`` random starts, a lattice start and a warm start from ``grown_from``.

    The lattice works best on uniformly distributed data. Warm-starting from the centres of a smaller k keeps
    the error from rising with k.
    """
    coarse_points = points.coarsen(k * _TRIAL_POINTS_PER_CENTRE)
    inits = (
        [None] * tries
        + [lattice_centres(points, k)]
        + ([] if grown_from is None else [grown_from])
    )
    trials = [
        FitState(kmeans_plus_plus(coarse_points, k, rng, init), _TRIAL_OPTIONS).finish(
            coarse_points
        )
        for init in inits
    ]
    return refine_centres(
        points, min(trials, key=lambda state: state.last.clusters.scatter.sum()).centres
    )


def centres_for_each_k(
    points: WeightedPoints, ks: Iterable[int], rng: np.random.Generator, tries: int = 3
) -> dict[int, np.ndarray]:
    """Return initial centres for each k, in ascending order of k. Centres repeat if there are too few points."""
    centres_by_k, centres = {}, None
    for k in sorted(set(ks)):
        centres = best_centres(points, k, rng, tries, grown_from=centres)
        centres_by_k[k] = padded(centres, k)
    return centres_by_k


def padded(centres: np.ndarray, k: int) -> np.ndarray:
    """Pad to ``k`` centres by repeating the last one. The duplicates form empty clusters and so are refilled."""
    return centres[np.minimum(np.arange(k), len(centres) - 1)]


def _draw(weights: np.ndarray, n_samples: int, rng: np.random.Generator) -> np.ndarray:
    cumulative = weights.cumsum()
    return cumulative.searchsorted((1 - rng.random(n_samples)) * cumulative[-1])

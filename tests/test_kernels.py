"""Property tests for the kernels that run inside tasks. None of these tests needs Spark."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flockwise.kernels.batches import rebatch_by_group
from flockwise.kernels.cloud import WeightedPoints
from flockwise.kernels.distance_sums import exact_sums, rough_sums, split_by_label
from flockwise.kernels.hull import convex_hull
from flockwise.kernels.lloyd import FitOptions, FitState
from flockwise.kernels.many_clusters import Clusters, NeighborClusterSearch
from flockwise.kernels.many_fits import PointGroups, fit_groups, seed_groups
from flockwise.kernels.nearest import k_nearest
from flockwise.kernels.seeding import padded
from flockwise.kernels.silhouette import mean_silhouettes, ring_silhouettes
from tests.support import brute_force
from tests.support.checks import assert_close, assert_converged, n_locations

deterministic_settings = settings(deadline=None, derandomize=True, database=None)

# A small grid makes duplicates, ties and collinear points common.
grid_points = st.lists(
    st.tuples(st.integers(-6, 6), st.integers(-6, 6)), min_size=1, max_size=40
).map(lambda rows: np.array(sorted(rows), dtype=float))

RNG = np.random.default_rng(0)
POINT_DISTRIBUTIONS = {
    "blob": RNG.normal(0, 5, (3_000, 2)),
    "line": np.column_stack([RNG.uniform(0, 1, 3_000), np.zeros(3_000)]),
    "many scales": RNG.normal(0, 1, (3_000, 2))
    * 10.0 ** RNG.integers(-6, 6, (3_000, 1)),
    "far from the origin": 1e9 + RNG.normal(0, 5, (3_000, 2)),
    "few places": RNG.integers(0, 2, (3_000, 2)).astype(float),
}


def cloud_of(points: np.ndarray) -> WeightedPoints:
    return WeightedPoints.of(pa.table({"x_val": points[:, 0], "y_val": points[:, 1]}))


def make_groups(point_sets: list[np.ndarray]) -> PointGroups:
    points = np.vstack(point_sets)
    return PointGroups(
        *points.T,
        np.ones(len(points)),
        np.array([len(point_set) for point_set in point_sets]),
    )


@pytest.mark.parametrize("shape", POINT_DISTRIBUTIONS)
@pytest.mark.parametrize(
    ("method", "error"), [(exact_sums, 1e-11), (rough_sums, 0.0015)]
)
def test_distance_sums_stay_within_error_bound(shape, method, error):
    points = POINT_DISTRIBUTIONS[shape]
    labels = np.append(2, np.arange(2_999) % 2)
    complex_coords = points @ [1, 1j]
    sums = method(
        complex_coords, split_by_label(complex_coords, np.ones(len(points)), labels)
    )
    assert_close(
        sums.T / np.bincount(labels),
        brute_force.mean_distances(points, points, labels),
        atol=0,
        rtol=error,
    )


@pytest.mark.parametrize("shape", POINT_DISTRIBUTIONS)
def test_ring_silhouettes_approximate_exact_score_at_any_scale(shape):
    points = POINT_DISTRIBUTIONS[shape]
    labels = (points[:, 0] > np.median(points[:, 0]) - 0.01) ^ (
        np.arange(3_000) % 10 == 0
    )
    estimate = ring_silhouettes(make_groups([points]), labels.astype(int))
    assert_close(
        estimate,
        brute_force.compute_mean_silhouette(points, labels.astype(int)),
        atol=0.002,
    )


@pytest.mark.parametrize("shape", POINT_DISTRIBUTIONS)
def test_pruned_search_for_two_nearest_centres_matches_brute_force(shape):
    points = POINT_DISTRIBUTIONS[shape]
    centres = np.vstack([points[:300], points[:50]])
    d2 = brute_force.squared(points, centres)
    nearest_indices, nearest_d2 = k_nearest(points, centres, 2)
    assert (nearest_indices.T == np.argsort(d2, axis=1, kind="stable")[:, :2]).all()
    assert (nearest_d2.T == np.sort(d2, axis=1)[:, :2]).all()


@deterministic_settings
@given(grid_points, st.integers(1, 8))
def test_fit_with_refill_converges_with_non_increasing_sse(points, k):
    state = FitState(padded(points[:1], k), FitOptions("refill")).finish(
        cloud_of(points)
    )
    assert (np.diff([step.sse.sum() for step in state.steps]) <= 1e-9).all()
    assignments = brute_force.find_nearest_centres(points, state.previous)[0]
    assert_converged(points, np.unique(assignments, return_inverse=True)[1] + 1, k)


def test_fit_detects_cycling_centres():
    state = FitState(np.array([[0.0, 0.0], [1.5, 0.0]]))
    points = cloud_of(np.array([[0.0, 0.0], [1.0, 0.0], [2.0, 0.0]]))
    for assignments in ([0, 0, 1], [0, 1, 1], [0, 0, 1]):
        state.record(points, np.array(assignments), np.zeros(3), n_moved=1)
    assert (state.status, state.is_settled) == ("circling", True)


@deterministic_settings
@given(st.lists(grid_points, min_size=1, max_size=5), st.integers(1, 20))
def test_fit_groups_converges_for_every_group(point_sets, k):
    groups = make_groups(point_sets)
    assert groups.n_locations().tolist() == [
        n_locations(point_set) for point_set in point_sets
    ]
    k = min(k, groups.n_locations().min())
    fits = fit_groups(groups, seed_groups(groups, k, seed=1), FitOptions("refill"))
    for i, point_set in enumerate(point_sets):
        assert_converged(point_set, fits.slots[groups.rows_of(i)] + 1, k)


@deterministic_settings
@given(grid_points, st.integers(1, 4))
def test_silhouette_is_invariant_to_translation_scaling_and_relabelling(points, k):
    labels = np.arange(len(points)) % k
    scores = mean_silhouettes(
        make_groups([points, 7 * points + 100]),
        np.tile([labels, labels.max() - labels], 2),
    )
    assert_close(scores, brute_force.compute_mean_silhouette(points, labels))
    assert not (np.abs(scores) > 1).any()


@deterministic_settings
@given(grid_points, st.integers(1, 10))
def test_coarsening_preserves_weight_mean_and_sse(points, limit):
    coarse = cloud_of(points).coarsen(limit)
    assert len(coarse) <= limit
    assert_close(coarse.n @ coarse.coords, points.sum(axis=0))
    assert_close(
        coarse.n @ (coarse.coords**2).sum(axis=1) + coarse.scatter.sum(),
        (points**2).sum(),
    )


@pytest.mark.parametrize(
    ("points", "corners"),
    [
        ([(1, 1), (1, 1)], [[1, 1]]),
        ([(2, 2), (0, 0), (1, 1)], [[0, 0], [2, 2]]),
        ([(0, 2), (0, 0), (0, 1)], [[0, 0], [0, 2]]),
        (
            [(2, 2), (1, 0), (0, 2), (1, 1), (0, 0), (2, 0), (0, 1), (2, 1)],
            [[0, 0], [2, 0], [2, 2], [0, 2]],
        ),
    ],
)
def test_convex_hull_vertices(points, corners):
    assert convex_hull(np.array(points, dtype=float)).tolist() == corners


@deterministic_settings
@given(grid_points, grid_points)
def test_merged_partial_hulls_match_full_hull(left, right):
    merged = convex_hull(np.vstack([convex_hull(left), convex_hull(right)]))
    assert merged.tolist() == convex_hull(np.vstack([left, right])).tolist()


@deterministic_settings
@given(st.lists(st.integers(1, 9), max_size=8), st.integers(1, 7))
def test_rebatching_never_splits_a_group(sizes, batch_rows):
    keys = [
        f"key {i}" if i else None for i, size in enumerate(sizes) for _ in range(size)
    ]
    batches = pa.table({"key": pa.array(keys, pa.string())}).to_batches(batch_rows)
    rebatched = list(rebatch_by_group(batches, ["key"], 4))
    assert [size for _, group_sizes in rebatched for size in group_sizes] == sizes
    assert [key for batch, _ in rebatched for key in batch["key"].to_pylist()] == keys


def make_rival_search(
    points: np.ndarray, labels: np.ndarray, max_in_memory_size: float = np.inf
) -> NeighborClusterSearch:
    """Build a neighbor cluster search. ``points`` must be sorted by ``labels``."""
    sizes = np.bincount(labels)
    means = (
        np.column_stack([np.bincount(labels, axis) for axis in points.T])
        / sizes[:, None]
    )
    rms_radii = np.sqrt(
        np.bincount(labels, np.square(points - means[labels]).sum(axis=1)) / sizes
    )
    in_memory = (points @ [1, 1j])[(sizes <= max_in_memory_size)[labels]]
    return NeighborClusterSearch(
        Clusters(
            in_memory, np.ones(len(in_memory)), sizes * (sizes <= max_in_memory_size)
        ),
        means,
        rms_radii,
        1e-9,
    )


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 10**6),
    st.integers(2, 120),
    st.sampled_from([0, 3, 100]),
    st.sampled_from([3, 12, np.inf]),
)
def test_nearest_neighbor_cluster_is_never_pruned(
    seed, k, separation, max_in_memory_size
):
    rng = np.random.default_rng(seed)
    labels = np.sort(np.append(np.arange(k), rng.integers(k, size=300)))
    points = separation * rng.random((k, 2))[labels] + rng.standard_t(
        rng.choice([1, 30]), (len(labels), 2)
    )
    points = points.round(rng.choice([0, 12]))
    distances = brute_force.mean_distances(points, points, labels)
    distances[np.arange(len(labels)), labels] = np.inf
    nearest = np.argmax(
        distances <= distances.min(axis=1, keepdims=True) + 1e-9, axis=1
    )

    search = make_rival_search(points, labels, max_in_memory_size)
    bounds, candidates = search.find(points, labels, np.full(len(labels), np.inf))
    assert set(enumerate(nearest)) <= set(
        zip(candidates.rows, candidates.codes, strict=True)
    )
    assert (bounds >= distances.min(axis=1) - 1e-9).all()
    evaluated = candidates.take(~np.isnan(candidates.mean_distances))
    assert_close(evaluated.mean_distances, distances[evaluated.rows, evaluated.codes])
    assert search.may_matter(np.floor(4 * points) / 4, np.ceil(4 * points) / 4)[
        nearest
    ].all()


def test_search_cost_scales_linearly_for_overlapping_clusters(monkeypatch):
    def with_counting(method):
        return lambda self, coords, labels: counts.append(
            self.sizes[labels].sum()
        ) or method(self, coords, labels)

    def count_distances(n: int) -> int:
        points = np.random.default_rng(n).normal(size=(n, 2))
        labels = np.arange(n) // 10
        counts.clear()
        make_rival_search(points, labels).find(points, labels, np.full(n, np.inf))
        return sum(counts)

    counts = []
    for name in ("distance_sums", "tangents"):
        monkeypatch.setattr(Clusters, name, with_counting(getattr(Clusters, name)))
    assert count_distances(32_000) < 10 * count_distances(4_000)

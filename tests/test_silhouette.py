from __future__ import annotations

import numpy as np
import pytest

import flockwise as fw
from flockwise.operators.scoring.distances import aggregate_locations, mean_distances
from flockwise.operators.scoring.pruning import (
    find_candidate_clusters,
    find_candidates_per_location,
)
from flockwise.operators.scoring.tiles import build_tile_inputs
from flockwise.operators.scoring.vectors import sum_block_distances
from tests.support import brute_force
from tests.support.checks import assert_close, assert_rows, to_sorted_pandas
from tests.support.frames import make_blobs, make_df, collect_labels, make_points

RECTANGLE = [(0, 0), (0, 3), (4, 0), (4, 3)]


@pytest.mark.parametrize(
    ("places", "labels", "k", "with_self", "without_self"),
    [
        pytest.param(RECTANGLE, [1, 1, 2, 2], 2, 2 / 3, 1 / 3, id="rectangle"),
        pytest.param(
            [0, 2, 10, 12, 30, 32],
            [1, 1, 2, 2, 3, 3],
            3,
            0.915951,
            0.831903,
            id="three pairs",
        ),
        pytest.param([0, 2, 10], [1, 1, 2], 2, 0.925, 0.516667, id="lone member"),
        pytest.param([0, 2], [1, 1], 1, None, None, id="one cluster"),
        pytest.param([(5, 5)] * 4, [1, 1, 2, 2], 2, 0, 0, id="identical points"),
        pytest.param(
            [*RECTANGLE, (9, 9), (None, 1)],
            [1, 1, 2, 2, None, 3],
            3,
            2 / 3,
            1 / 3,
            id="nulls",
        ),
    ],
)
def test_silhouette_score_on_small_inputs(
    spark, places, labels, k, with_self, without_self
):
    scores = [
        fw.silhouette_score(make_points(spark, places, labels), include_self).first()
        for include_self in (True, False)
    ]
    assert_close(scores, [(k, with_self), (k, without_self)], atol=1e-6)


def test_score_table_uses_specified_label_column(spark):
    points_df = make_points(spark, RECTANGLE, [9] * 4).selectExpr(
        "*", "x_val > 1 AS `is.right`"
    )
    assert_close(fw.score_table(points_df, cluster="is.right").first(), (2, 2 / 3))


def test_neighbor_cluster_breaks_ties_by_lowest_id(spark):
    neighbours_df = fw.neighbor_cluster(
        make_points(spark, [0.2, 0.1, 0.1 + 0.2], [5, 4, 3])
    )
    assert collect_labels(neighbours_df, "other_clust_id") == [3, 5, 5]


def make_skewed_points() -> tuple[np.ndarray, np.ndarray]:
    """Return coordinates and labels for wide blobs, a tiny dense blob, a line, many duplicates and a distant outlier."""
    rng = np.random.default_rng(5)
    parts = [
        make_blobs(2_500, [(0, 0), (30, 5), (10, 40)], spread=6)[0],
        rng.normal(16, 1e-3, (800, 2)),
        np.column_stack([np.full(400, -32.0), rng.uniform(-64, 64, 400)]),
        np.full((1_800, 2), 8.0),
        [(3e5, -2e5)],
    ]
    coords = np.vstack(parts)
    return coords, np.where(
        rng.random(len(coords)) < 0.1, 3, (coords[:, 0] > 15) + (coords[:, 1] > 20)
    )


@pytest.mark.parametrize("broadcast_rows", [100_000, 100], ids=["broadcast", "tiles"])
def test_broadcast_and_tiled_plans_match_brute_force(spark, limits, broadcast_rows):
    limits(broadcast_rows=broadcast_rows, tile_rows=150)
    coords, labels = make_skewed_points()
    result = to_sorted_pandas(
        fw.silhouette_samples(make_points(spark, coords, labels).checkpoint()), "pk_col"
    )
    assert_close(
        result[["a", "b", "s"]].T,
        brute_force.silhouette(coords, labels),
        atol=1e-11,
        rtol=1e-11,
    )


@pytest.mark.parametrize(
    ("offset", "outlier"),
    [(0, -3e11), (1e7, 1e7)],
    ids=["extreme outlier", "far from origin"],
)
def test_tiles_stay_exact_and_local_at_extreme_scales(spark, limits, offset, outlier):
    limits(broadcast_rows=10, tile_rows=16)
    coords = offset + np.random.default_rng(1).uniform(0, 100, (1_500, 2))
    coords[0] = outlier
    labels = np.append(2, coords[1:, 0] > offset + 50)
    labelled_df = make_points(spark, coords, labels).checkpoint()

    result = to_sorted_pandas(fw.silhouette_samples(labelled_df), "pk_col")
    assert_close(result[["a", "b", "s"]].T, brute_force.silhouette(coords, labels))
    targets_df, sources_df = build_tile_inputs(aggregate_locations(labelled_df))
    assert sources_df.where("size(members) <= 16").count() < targets_df.count() ** 2 / 5


@pytest.mark.parametrize(
    ("outlier", "broadcast_rows"),
    [(5e4, 100_000), (0, 9_000)],
    ids=["stretched", "tiles"],
)
def test_estimates_are_accurate_when_grid_needs_refinement(
    spark, limits, outlier, broadcast_rows
):
    limits(broadcast_rows=broadcast_rows)
    coords, labels = make_blobs(12_000, [(0, 0), (9, 0)])
    coords[0] = outlier
    labelled_df = make_points(spark, coords, labels).checkpoint()
    a, b, s = brute_force.silhouette(coords, labels)
    assert_close(
        to_sorted_pandas(fw.silhouette_samples_estimate(labelled_df), "pk_col")[
            ["a", "b"]
        ].T,
        [a, b],
        rtol=0.01,
    )
    assert_close(
        fw.silhouette_estimate(labelled_df).first(), (12_000, 2, s.mean()), atol=0.002
    )


@pytest.mark.parametrize("broadcast_rows", [100_000, 100], ids=["broadcast", "tiles"])
def test_intra_cluster_distances_are_computed_once_per_location(
    spark, limits, broadcast_rows
):
    limits(broadcast_rows=broadcast_rows, tile_rows=64)
    coords, labels = make_blobs(600, [(0, 0), (9, 0), (300, 0)])
    result = to_sorted_pandas(
        mean_distances(
            aggregate_locations(make_points(spark, coords, labels)), own_only=True
        ),
        "x_val",
    )
    assert_close(
        result["mean_dist"],
        brute_force.silhouette(coords, labels)[0][np.argsort(coords[:, 0])],
    )


def make_many_skewed_clusters() -> tuple[np.ndarray, np.ndarray]:
    """Generate compact clusters, scattered clusters, singletons (many coincident) and two large, wide clusters."""
    rng = np.random.default_rng(3)
    compact_coords, compact_labels = make_blobs(
        600, rng.uniform(0, 100, (60, 2)), spread=1.5
    )
    singletons = np.vstack([rng.uniform(0, 100, (20, 2)), np.zeros((40, 2))])
    coords = np.vstack(
        [
            compact_coords,
            rng.integers(0, 100, (200, 2)),
            singletons,
            make_blobs(700, [(150, 50)], spread=15)[0],
        ]
    )
    labels = [
        compact_labels,
        rng.integers(100, 140, 200),
        np.arange(260, 200, -1),
        rng.integers(300, 302, 700),
    ]
    return coords, np.concatenate(labels)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"tile_rows": 32, "group_rows": 200, "broadcast_rows": 32}],
    ids=["one cell", "cells and visits"],
)
def test_scores_and_neighbours_match_brute_force_with_many_labels(spark, limits, sizes):
    limits(**sizes)
    coords, labels = make_many_skewed_clusters()
    labelled_df = make_points(spark, coords, labels).checkpoint()
    result = to_sorted_pandas(fw.silhouette_samples(labelled_df), "pk_col")
    assert_close(
        result[["a", "b", "s"]].T,
        brute_force.silhouette(coords, labels),
        atol=1e-11,
        rtol=1e-11,
    )

    cluster_ids, codes = np.unique(labels, return_inverse=True)
    distances = brute_force.mean_distances(coords, coords, codes)
    distances[np.arange(len(codes)), codes] = np.inf
    expected_ids = cluster_ids[
        np.argmax(distances <= distances.min(axis=1, keepdims=True) + 1e-9, axis=1)
    ]
    assert (
        collect_labels(fw.neighbor_cluster(labelled_df), "other_clust_id")
        == expected_ids.tolist()
    )


@pytest.mark.parametrize("k", [40, 400, 2_000])
def test_candidates_per_point_do_not_grow_with_label_count(spark, limits, k):
    limits(tile_rows=1_024)
    coords, labels = make_blobs(
        8_000, np.random.default_rng(k).uniform(0, 100, (k, 2)), spread=30 / k**0.5
    )
    assert find_candidates_per_location(
        aggregate_locations(make_points(spark, coords, labels)).checkpoint(), 1e-9
    ).count() < 1.3 * len(coords)


def test_overlapping_clusters_are_mostly_pruned_and_match_brute_force(spark, limits):
    limits(tile_rows=512)
    coords = np.vstack([make_blobs(5_999, [(40, 170)], spread=10)[0], (9e3, 0)])
    labels = np.arange(6_000) % 750
    labelled_df = make_points(spark, coords, labels).checkpoint()
    assert (
        find_candidate_clusters(aggregate_locations(labelled_df), 1e-9).count()
        < 750 / 3
    )
    result = to_sorted_pandas(fw.silhouette_samples(labelled_df), "pk_col")
    assert_close(
        result[["a", "b", "s"]].T,
        brute_force.silhouette(coords, labels),
        atol=1e-11,
        rtol=1e-11,
    )


def test_standard_silhouette_with_string_labels_matches_across_plans(spark, limits):
    coords, labels = make_blobs(90, np.random.default_rng(0).uniform(0, 30, (30, 2)))
    labelled_df = make_points(spark, coords, labels).selectExpr(
        "x_val", "y_val", "concat('é', clust_id) AS clust_id"
    )
    unpruned_score = fw.silhouette_score(labelled_df, include_self=False).first()
    limits(few_labels=1)
    assert_close(
        fw.silhouette_score(labelled_df, include_self=False).first(), unpruned_score
    )


def test_block_distances_count_each_vector_pair_exactly_once(spark, limits):
    limits(tile_rows=8)
    vectors = np.random.default_rng(0).normal(size=(70, 5))
    vectors_df = make_df(
        spark,
        zip(vectors.tolist(), np.arange(70) % 3),
        "vector array<double>, clust_id int",
    )
    sums = (
        to_sorted_pandas(sum_block_distances(vectors_df), "id")
        .groupby("id")[["other_n", "total"]]
        .sum()
    )
    assert sums["other_n"].tolist() == [70] * 70
    assert_close(
        np.sort(sums["total"]),
        np.sort(np.sqrt(brute_force.squared(vectors, vectors)).sum(axis=1)),
    )


def test_metrics_handle_coincident_clusters(spark):
    labelled_df = make_points(spark, [(0.1, 0.7)] * 4, [1, 1, 1, 2]).selectExpr(
        "*", "1 AS site"
    )
    assert fw.silhouette_squared(labelled_df, "site").collect() == [(1, 4, 2, 0.0)]
    assert fw.validity_indices(labelled_df, "site").collect() == [(1, 4, 2, None, None)]


@pytest.mark.parametrize(
    "group_rows", [100, 3, 1], ids=["small groups", "both", "large groups"]
)
def test_squared_silhouette_handles_edge_cases_for_any_group_size(
    spark, limits, group_rows
):
    limits(group_rows=group_rows)
    points_by_site = {
        None: [(1, 0), (2, 1)],
        "one cluster": [(1, 0), (1, 2)],
        "repeats": [(1, 0), (1, 0), (1, 3), (2, 5)],
        "unlabelled": [(1, 0), (1, 2), (None, 4)],
        "unplaced": [(1, 0), (1, 2), (1, None), (2, 4)],
    }
    rows = [
        (site, label, x, 0)
        for site, points in points_by_site.items()
        for label, x in points
    ]
    labelled_df = make_df(
        spark, rows, "site string, clust_id int, x_val double, y_val double"
    )
    pair_and_singleton_scores = [14 / 16, 2 / 4, 1]
    expected = [
        ("one cluster", 2, 1, None),
        ("repeats", 4, 2, np.mean([22 / 25, 22 / 25, -2 / 6, 1])),
        ("unlabelled", 3, 2, np.mean(pair_and_singleton_scores[:2])),
        ("unplaced", 4, 2, np.mean(pair_and_singleton_scores)),
    ]
    assert_rows(
        to_sorted_pandas(fw.silhouette_squared(labelled_df, "site"), "site"), expected
    )
    assert fw.silhouette_squared(labelled_df.where("false"), "site").collect() == []


def test_label_agreement_is_invariant_to_relabelling(spark):
    labels_df = make_df(
        spark, [(1, "b"), (1, "b"), (2, "a"), (3, "c")], "one int, other string"
    )
    assert fw.label_agreement(labels_df, "one", "other").collect() == [
        (4, 1.0, 1.0, 1.0)
    ]
    assert fw.label_agreement(labels_df.where("one = 1"), "one", "other").collect() == [
        (2, 1.0, None, 1.0)
    ]

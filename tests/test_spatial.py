"""Test that distance joins match brute force with a single cell, multiple cells and sharded cells."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import flockwise as fw
from flockwise.kernels.box_tree import BoxTree, NodeSplits, PointTree
from flockwise.operators.components import components
from flockwise.operators.spatial.cells import CellIndex
from tests.support import brute_force
from tests.support.checks import assert_close, assert_same_table, to_sorted_pandas
from tests.support.frames import (
    make_blobs,
    make_centres,
    make_df,
    collect_labels,
    make_points,
)
from tests.support.settings import counting_jobs

LIMITS_BY_PLAN = {
    "one cell": {},
    "many cells": {"tile_rows": 32},
    "shares": {"tile_rows": 16, "broadcast_rows": 24},
}

grid_points = st.lists(
    st.tuples(st.integers(-9, 9), st.integers(-9, 9)), min_size=1, max_size=150
).map(np.array)


def make_edge_case_coordinates(n: int, seed: int) -> np.ndarray:
    """Return coordinates for blobs, a grid with many ties and duplicates, and a few extreme outliers."""
    rng = np.random.default_rng(seed)
    line = np.column_stack([np.full(n // 4, 40.0), rng.uniform(-50, 50, n // 4)])
    blobs = make_blobs(n // 2, [(0, 0), (25, 3), (-8, 30)], seed=seed)[0]
    return np.vstack(
        [blobs, rng.integers(-20, 0, (n // 4, 2)) / 2 - 20, rng.normal(0, 1e7, (3, 2))]
    )


@settings(deadline=None, max_examples=60)
@given(grid_points, grid_points, st.integers(1, 20), st.integers(0, 8))
def test_point_tree_queries_match_brute_force(sources, points, count, radius):
    weights = 1.0 + np.arange(len(sources)) % 3
    distances = np.sqrt(brute_force.squared(points, sources))
    tree, points, unbounded = (
        PointTree(sources * 1.0, weights),
        points * 1.0,
        np.full(len(points), np.inf),
    )
    batches = tree.within(points, np.full(len(points), radius))
    pairs = sorted(
        pair
        for query_idx, source_idx, _ in batches
        for pair in zip(query_idx, source_idx)
    )
    assert pairs == list(zip(*np.where(distances <= radius)))

    repeated_distances = np.pad(
        distances.repeat(weights.astype(int), axis=1),
        ((0, 0), (0, count)),
        constant_values=np.inf,
    )
    assert np.array_equal(
        tree.smallest_distances(points, count, unbounded),
        np.sort(repeated_distances)[:, :count],
    )

    expected_weights = (distances <= radius) @ weights
    thresholds = np.full(len(points), count)
    assert np.array_equal(
        tree.weigh(points, radius, unbounded, -unbounded), expected_weights
    )
    assert np.array_equal(
        tree.weigh(points, radius, thresholds, thresholds - 1) >= count,
        expected_weights >= count,
    )


def test_point_in_empty_region_maps_to_leaf_with_nearest_bounding_box():
    sources = make_blobs(512, [(0, 0), (90, 10), (30, 80)])[0]
    points = np.random.default_rng(0).uniform(-20, 110, (300, 2))
    splits, leaf_members = NodeSplits.at_medians(sources, 5)
    low = sources[leaf_members].min(axis=1)
    high = sources[leaf_members].max(axis=1)
    box_distances = np.linalg.norm(
        points[:, None] - points[:, None].clip(low, high), axis=2
    )
    leaf_ids = BoxTree.above(splits, low.T, high.T, np.ones(32)).home_of(points)
    assert_close(box_distances[np.arange(300), leaf_ids], box_distances.min(axis=1))


def test_large_radius_search_yields_bounded_batches():
    points = np.random.default_rng(0).uniform(size=(2_000, 2))
    batches = [
        query_idx
        for query_idx, _, _ in PointTree(points, np.ones(2_000)).within(
            points, np.full(2_000, 2.0)
        )
    ]
    assert max(map(len, batches)) < 600_000
    assert np.array_equal(np.concatenate(batches), np.arange(2_000).repeat(2_000))


@pytest.mark.parametrize(
    "sizes",
    [{"broadcast_rows": 500, "tile_rows": 32}, LIMITS_BY_PLAN["shares"]],
    ids=["cells", "shares"],
)
def test_centres_above_broadcast_limit_are_joined_by_cell(spark, limits, sizes):
    coords = make_edge_case_coordinates(1_200, 1)
    centres = make_edge_case_coordinates(600, 2)
    limits(**sizes)
    points_df = make_points(spark, [*coords, (None, 1), (np.nan, 0)]).selectExpr(
        "*", "'mine' AS `a.b`"
    )
    result_df, (nearest_idx, sq_distances) = fw.label_usable(
        points_df, make_centres(spark, centres)
    ), brute_force.find_nearest_centres(coords, centres)
    assert result_df.columns == [*points_df.columns, "clust_id", "dist"]
    expected = [
        *np.column_stack([nearest_idx + 1, np.sqrt(sq_distances)]),
        *[[None, None]] * 2,
    ]
    assert_close(
        to_sorted_pandas(result_df, "pk_col")[["clust_id", "dist"]],
        expected,
        atol=0,
        rtol=0,
    )


def test_cell_join_job_count_does_not_grow_with_centre_count(spark, limits):
    limits(broadcast_rows=300, tile_rows=128)
    rng = np.random.default_rng(0)
    features = ["a", "b", "c"]
    coords = rng.normal(size=(500, 3))
    points_df = make_df(
        spark,
        [(i, *coord) for i, coord in enumerate(coords)],
        "pk_col int, a double, b double, c double",
    )

    def count_jobs(k: int) -> int:
        centres = rng.normal(size=(k, 3))
        schema = "clust_id int, clust_a double, clust_b double, clust_c double"
        centres_df = make_df(
            spark, [(i, *coord) for i, coord in enumerate(centres)], schema
        ).checkpoint()
        with counting_jobs(spark) as get_job_count:
            labels = collect_labels(fw.assign_nearest(points_df, centres_df, features))
        assert labels == brute_force.find_nearest_centres(coords, centres)[0].tolist()
        return get_job_count()

    assert count_jobs(6_000) <= count_jobs(400) + 2


def test_cells_are_balanced_and_most_queries_probe_one_cell(spark, limits):
    limits(tile_rows=2_048)
    sources_df = spark.range(32_000).selectExpr(
        "pow(randn(1), 3) AS x_val", "randn(2) AS y_val", "0.001D AS reach"
    )
    index = CellIndex(sources_df)
    assert index.boxes.weights[index.boxes.cuts.n_leaves :].max() < 3 * 2_048
    avg_cells = (
        sources_df.select(index.cells_within("reach").alias("cells"))
        .selectExpr("avg(size(cells))")
        .first()[0]
    )
    assert 1 <= avg_cells < 1.2


@pytest.mark.parametrize("plan", LIMITS_BY_PLAN)
def test_density_clusters_match_brute_force(spark, limits, plan):
    limits(**LIMITS_BY_PLAN[plan])
    rng = np.random.default_rng(4)
    coords = rng.permutation(
        np.vstack(
            [
                make_edge_case_coordinates(600, 3),
                rng.uniform(50, 85, (900, 2)),
                [(1e300, -1e300)] * 4,
            ]
        )
    )
    result = to_sorted_pandas(
        fw.density_clusters(make_points(spark, coords), radius=1.5, min_points=4),
        "pk_col",
    )
    labels, roles = brute_force.density_clusters(coords, 1.5, 4)
    assert np.nanmax(labels) > 10
    assert result["role"].tolist() == roles
    assert_close(result["clust_id"], labels)


@pytest.mark.parametrize(("gap", "n_clusters"), [(0, 1), (0.02, 2)])
def test_grid_cells_connect_through_non_extreme_core_points(spark, gap, n_clusters):
    corner_coords = np.array([(-0.4, 0.49), (0.49, -0.4), (0.48 - gap, 0.48 - gap)])
    clustered_df = fw.density_clusters(
        make_points(spark, [*corner_coords, *(2 - corner_coords)]),
        radius=1.5,
        min_points=1,
    )
    assert collect_labels(clustered_df) == [1, 1, 1, *[n_clusters] * 3]


def test_border_point_takes_lowest_id_without_merging_clusters(spark):
    clustered_df = fw.density_clusters(
        make_points(spark, [0, 1, 2, 2, 2, -1, -2, -2, -2, 50]), 1, 1, min_share=0.4
    )
    assert collect_labels(clustered_df) == [1, 1, 1, 1, 1, 2, 2, 2, 2, None]
    assert collect_labels(clustered_df, "role") == ["border", *["core"] * 8, "noise"]
    with pytest.raises(ValueError, match="radius"):
        fw.density_clusters(clustered_df, 0, 1)


def test_review_labels_excludes_self_from_neighbour_vote(spark):
    columns = "pk_col", "reach", "n_neighbors", "voted_clust_id", "n_votes", "status"
    reviewed_df = fw.review_labels(
        make_points(spark, [0, 0, 0, 0, 9], [1, 2, 2, None, 1]), count=1
    ).select(*columns)
    coincident_rows = [
        (1, 0, 2, 2, 2, "doubtful"),
        (2, 0, 2, 1, 1, "kept"),
        (3, 0, 2, 1, 1, "kept"),
    ]
    assert sorted(reviewed_df.collect()) == [
        *coincident_rows,
        (4, 0, 3, 2, 2, "unlabelled"),
        (5, 9, 3, 2, 2, "doubtful"),
    ]
    single_label_df = fw.review_labels(make_points(spark, [0, 3], [1, None])).select(
        *columns
    )
    assert sorted(single_label_df.collect()) == [
        (1, None, 0, None, 0, "kept"),
        (2, 3, 1, 1, 1, "unlabelled"),
    ]


@pytest.mark.parametrize(
    "sizes", [{}, {"group_rows": 10, "broadcast_rows": 10}], ids=["one task", "passes"]
)
def test_components_of_shuffled_path_and_star_graph_with_string_ids(
    spark, limits, sizes
):
    limits(**sizes)
    path = [f"p{i:02}" for i in np.random.default_rng(0).permutation(12)]
    leaves = [f"s{i}" for i in range(50)]
    edges_df = make_df(
        spark,
        [*zip(path, path[1:]), *(("z", leaf) for leaf in leaves), ("x", "x")],
        "a string, b string",
    )
    expected = dict.fromkeys(sorted(path)[1:], "p00") | dict.fromkeys(
        [*leaves[1:], "z"], "s0"
    )
    assert dict(components(edges_df).collect()) == expected


@pytest.mark.parametrize(
    "sizes",
    [{"broadcast_rows": 500, "tile_rows": 32}, LIMITS_BY_PLAN["shares"]],
    ids=["cells", "shares"],
)
def test_borderline_points_match_between_broadcast_and_cell_join(spark, limits, sizes):
    points_df = make_points(spark, make_edge_case_coordinates(800, 3))
    centres_df = make_centres(
        spark, [*make_edge_case_coordinates(600, 4), *[(1.0, 1.0)] * 300, (None, 0)]
    )
    broadcast_result = fw.borderline_points(points_df, centres_df, 0.5).toArrow()
    assert 0 < broadcast_result.num_rows < points_df.count()
    limits(**sizes)
    assert_same_table(
        fw.borderline_points(points_df, centres_df, 0.5).toArrow(), broadcast_result
    )

from __future__ import annotations

import hashlib
import logging

import numpy as np
import pytest
from pyspark import TaskContext

import flockwise as fw
from flockwise.kernels.lloyd import FitState
from flockwise.operators.fitting.iterate import run_to_completion
from flockwise.operators.nearest import replicate_per_run
from flockwise.operators.summary import cloud_of, summarize
from flockwise.sources.generator import DEMO_BOXES
from tests.support import brute_force
from tests.support.checks import (
    assert_centres_fit,
    assert_close,
    assert_rows,
    assert_converged,
    to_sorted_pandas,
)
from tests.support.frames import make_blobs, make_centres, collect_labels, make_points

RECTANGLE = [(0, 0), (0, 3), (4, 0), (4, 3)]
THREE_PAIRS = [0, 2, 10, 12, 30, 32]


@pytest.mark.parametrize(
    ("places", "start", "labels", "centres", "steps"),
    [
        pytest.param(
            THREE_PAIRS,
            [1, 1, 1, 2, 3, 3],
            [1, 1, 2, 2, 3, 3],
            [(1, 0), (11, 0), (31, 0)],
            2,
            id="pairs",
        ),
        pytest.param(
            RECTANGLE,
            [1, 1, 2, 2],
            [1, 1, 2, 2],
            [(0, 1.5), (4, 1.5)],
            1,
            id="already best",
        ),
        pytest.param(
            RECTANGLE,
            [1, 2, 1, 2],
            [1, 2, 1, 2],
            [(2, 0), (2, 3)],
            1,
            id="local optimum",
        ),
        pytest.param(
            [-2, 0, 0, 2],
            [1, 1, 2, 2],
            [1, 1, 1, 2],
            [(-2 / 3, 0), (2, 0)],
            2,
            id="tie to lowest id",
        ),
        pytest.param(
            [0, 1, 10, 11],
            [1, 3, 3, 2],
            [1, 1, 2, 2],
            [(0.5, 0), (10.5, 0), (5.5, 0)],
            2,
            id="emptied",
        ),
        pytest.param(
            [0, 1, 10],
            [-5, None, 9],
            [-5, -5, 9],
            [(0.5, 0), (10, 0)],
            2,
            id="unlabelled joins",
        ),
    ],
)
def test_kmeans_on_small_inputs(spark, places, start, labels, centres, steps):
    fit = fw.kmeans(make_points(spark, places, start), init="clust_id")
    assert (collect_labels(fit.labelled), fit.steps, fit.status) == (
        labels,
        steps,
        "converged",
    )
    assert_close(fit.model.coords, centres)


def test_fit_stops_at_max_iter(spark):
    fit = fw.kmeans(
        make_points(spark, THREE_PAIRS, [1, 1, 1, 2, 3, 3]), init="clust_id", max_iter=1
    )
    assert (fit.steps, fit.status) == (1, "max_iter")


def test_fit_stops_on_empty_cluster(spark):
    becomes_empty = fw.kmeans(
        make_points(spark, [0, 1, 10, 11], [1, 3, 3, 2]),
        init="clust_id",
        on_empty="stop",
    )
    assert (becomes_empty.steps, becomes_empty.status) == (1, "empty_cluster")
    assert fw.empty_clusters(becomes_empty.labelled, 3).collect() == [(3,)]

    starts_empty = fw.kmeans(
        make_points(spark, [0, 10], [1, 3]), 3, init="clust_id", on_empty="stop"
    )
    assert (
        collect_labels(starts_empty.labelled),
        starts_empty.steps,
        starts_empty.status,
    ) == ([1, 3], 0, "empty_cluster")


@pytest.mark.parametrize("k", [1, 3, 9])
def test_refill_yields_as_many_clusters_as_possible(spark, k):
    coords = np.array(
        [(0.1, 0.7)] * 30 + [(0.3, 0.7)] * 3 + [(50, 50)] * 5 + [(1e6, -1e6)]
    )
    assert_converged(
        coords,
        collect_labels(
            fw.kmeans(make_points(spark, coords), k, on_empty="refill").labelled
        ),
        k,
    )


@pytest.mark.parametrize(
    "arguments",
    [{"k": 0}, {"k": -1}, {}, {"k": 2, "on_empty": "drop"}, {"k": 2, "max_iter": 0}],
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError, match="must be"):
        fw.kmeans(make_points(spark, [1, 2]), **arguments)


def test_demo_table_has_expected_clusters_and_score(spark):
    def hash_to_uniform(salt: str, key: int) -> float:
        return int(hashlib.md5(f"42:{salt}:{key}".encode()).hexdigest()[:8], 16) / 2**32

    boxes = dict(
        enumerate((box for box in DEMO_BOXES for _ in range(box["n_rows"])), 1)
    )
    coords = [
        [box[f"{v}_min"] + box[f"{v}_width"] * hash_to_uniform(v, key) for v in "xy"]
        for key, box in boxes.items()
    ]
    fit = fw.kmeans(
        make_points(
            spark, coords, [int(3 * hash_to_uniform("init", key)) + 1 for key in boxes]
        ),
        init="clust_id",
    )
    assert (fit.steps, to_sorted_pandas(fit.centres, "clust_id")["n"].tolist()) == (
        6,
        [77, 26, 77],
    )
    assert_close(
        fit.model.coords,
        [(88.681416, 14.420233), (49.435306, 83.046456), (16.17623, 16.651894)],
        atol=1e-6,
    )
    scores = [
        fw.silhouette_score(fit.labelled, include_self).first().silhouette
        for include_self in (True, False)
    ]
    assert_close(scores, [0.774983, 0.770882], atol=1e-6)


@pytest.mark.parametrize("count_moves", [True, False])
def test_iterating_on_cached_and_collected_boundary_points_matches_lloyd(
    spark, limits, caplog, count_moves
):
    limits(contested_rows=150)
    caplog.set_level(logging.DEBUG, "flockwise")
    coords = make_blobs(20_000, [(0, 0), (7, 0), (3, 7)])[0]
    fit = fw.kmeans(
        make_points(spark, coords).checkpoint(),
        init=make_centres(spark, coords[:3]),
        count_moves=count_moves,
    )
    expected = brute_force.run_lloyd(coords, coords[:3])

    assert "caching the contested points" in caplog.text
    assert caplog.text.count("pass done") < fit.steps == len(expected.trace)
    assert collect_labels(fit.labelled) == (expected.labels + 1).tolist()
    if count_moves:
        assert_rows(
            to_sorted_pandas(fit.trace, "step_no"),
            [(i, *step) for i, step in enumerate(expected.trace, 1)],
        )


def test_size_limits_do_not_change_labels(spark, limits):
    coords = np.random.default_rng(2).uniform(0, (110, 40), (20_000, 2))
    points = make_points(spark, coords).checkpoint()
    labels = collect_labels(fw.cluster_points(points, 7).labelled)
    assert_converged(coords, labels, 7)
    limits(large_table_rows=1_000, contested_rows=2_000, broadcast_rows=10)
    assert collect_labels(fw.cluster_points(points, 7).labelled) == labels


def test_labels_are_unchanged_when_centres_exceed_broadcast_limit(spark, limits):
    points = make_points(spark, make_blobs(14, [(0, 0), (90, 0)])[0])
    labels = collect_labels(fw.cluster_labels(points, 6))
    limits(broadcast_rows=5)
    with pytest.raises(ValueError, match="too many"):
        fw.cluster_points(points, 6)
    assert collect_labels(fw.cluster_labels(points, 6)) == labels


def test_elbow_curve_fits_every_k_despite_multiscale_outliers(spark):
    coords = np.vstack(
        [
            make_blobs(6_000, [(0, 0), (40, 0)])[0],
            [(10.0**power, 0) for power in range(6, 43, 4)],
        ]
    )
    curve = to_sorted_pandas(
        fw.elbow_curve(make_points(spark, coords).checkpoint()), "k", "clust_id"
    )
    for k in range(1, 11):
        assert_centres_fit(coords, curve[curve["k"] == k], k)


@pytest.mark.parametrize(
    "strays", [[], [(1e6, 0), (0, -1e12)]], ids=["even", "stretched twice"]
)
def test_summary_uses_cell_budget_without_exceeding_it(spark, strays):
    coords = np.vstack([np.random.default_rng(0).uniform(0, 40, (900, 2)), *strays])
    summary = cloud_of(summarize(make_points(spark, coords), most_cells=50))
    # A refinement pass has fewer than 49 cells to allocate, so it uses a 6x6 grid.
    assert (36 if strays else 40) < len(summary) <= 50
    assert summary.n.sum() == len(coords)
    assert_close(summary.n @ summary.coords, coords.sum(axis=0))


@pytest.mark.parametrize("squared", [True, False])
def test_grid_refinement_terminates_on_extreme_doubles(spark, squared):
    cells = summarize(
        make_points(spark, [-1.7e308, 1.7e308, 1e160, 0, 1, 5e-324]), squared=squared
    )
    assert cells.selectExpr("sum(n)", "count(*) > 2").first() == (6, True)


def test_small_distant_cluster_gets_its_own_centre(spark):
    features = (
        "if(id < 5, 1e4, id % 5 * 10) + sin(id) AS a",
        "cos(id) AS b",
        "sin(2 * id) AS c",
    )
    fit = fw.fit_features(
        spark.range(200_005).selectExpr("id AS pk_col", *features), ["a", "b", "c"], 6
    )
    assert sorted(centre["n"] for centre in fit.centre_rows()) == [5, *[40_000] * 5]


def test_coordinate_that_overflows_when_squared_gets_its_own_cluster(spark):
    points = make_points(spark, [*THREE_PAIRS, 1e200])
    candidates, best = fw.choose_k_by_silhouette(points, [2, 4])
    assert sorted(candidates.where("k = 4").select("clust_x_val", "n").collect()) == [
        (1, 2),
        (11, 2),
        (31, 2),
        (1e200, 1),
    ]
    assert collect_labels(best.labelled).count(collect_labels(best.labelled)[-1]) == 1
    trimmed = to_sorted_pandas(
        fw.kmeans_trimmed(points, make_centres(spark, [0, 10, 30]), share=0.15),
        "pk_col",
    )
    expected = zip(
        [*THREE_PAIRS, 1e200], [1, 1, 2, 2, 3, 3, 1], [False] * 6 + [True], strict=True
    )
    assert_rows(trimmed[["x_val", "clust_id", "is_outlier"]], list(expected))


def test_fit_is_independent_of_row_order_and_partitioning(spark):
    points = make_points(
        spark, make_blobs(3_000, [(0, 0), (20, 0), (10, 15)])[0]
    ).checkpoint()
    coalesced, repartitioned = (
        fw.kmeans(df, 3) for df in (points.coalesce(1), points.repartition(7, "y_val"))
    )
    assert coalesced.centre_rows() == repartitioned.centre_rows()
    coalesced, repartitioned = (
        fw.quick_fit(df, 4)
        for df in (points.coalesce(1), points.repartition(7, "y_val"))
    )
    assert coalesced.centre_rows() == repartitioned.centre_rows()


def test_fit_recovers_from_task_failures_and_cache_eviction(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")

    coords = make_blobs(600, [(0, 0), (9, 0), (4, 8)])[0]
    points = make_points(spark, coords).coalesce(2)
    state = FitState(coords[:3])
    flaky_df = points.mapInArrow(fail_first_attempt, points.schema).cache()
    run_to_completion(
        replicate_per_run(flaky_df, 1), {0: state}, after_pass=spark.catalog.clearCache
    )
    expected = brute_force.run_lloyd(coords, coords[:3])
    assert state.n_steps == len(expected.trace)
    assert_close(state.centres, expected.centres)


def test_different_seeds_give_independent_labels(spark):
    points = make_points(spark, range(3_000))
    labels_a, labels_b = (
        np.array(collect_labels(fw.random_partition(points, 3, seed)))
        for seed in (1, 2)
    )
    assert (labels_a == labels_b).mean() == pytest.approx(1 / 3, abs=0.04)


def test_kmeans_does_not_unpersist_cached_input(spark):
    points = make_points(spark, THREE_PAIRS).cache()
    fw.kmeans(points, 2)
    assert points.storageLevel.useMemory
    points.unpersist()


def test_results_are_empty_without_valid_centres(spark):
    points = make_points(spark, THREE_PAIRS)
    centres = make_centres(spark, [(None, 1), (float("nan"), 2)])
    fit = fw.kmeans(points, init=centres)
    results = [
        fit.labelled,
        fit.centres,
        fit.trace,
        fw.cluster_stability(points, centres, "pk_col"),
    ]
    results += [
        operator(points, centres)
        for operator in (fw.assign_nearest, fw.borderline_points, fw.kmeans_trimmed)
    ]
    assert [df.count() for df in results] == [0] * 7


def test_quick_fit_finds_clusters_despite_extreme_outlier(spark):
    coords = np.vstack(
        [make_blobs(6_000, [(0, 0), (40, 0), (20, 40)])[0], [(1e12, -1e12)]]
    )
    centres = to_sorted_pandas(
        fw.quick_fit(make_points(spark, coords).checkpoint(), 4).centres, "clust_id"
    )
    assert_centres_fit(coords, centres, 4)
    assert centres["sse"].sum() < 20 * len(coords)


def test_trimmed_kmeans_matches_brute_force_when_stable_points_are_pruned(
    spark, limits, caplog
):
    limits(large_table_rows=10)
    caplog.set_level(logging.DEBUG, "flockwise")
    coords = make_blobs(3_000, [(0, 0), (9, 0), (4, 8)])[0]
    result = to_sorted_pandas(
        fw.kmeans_trimmed(
            make_points(spark, coords).checkpoint(), make_centres(spark, coords[:3])
        ),
        "pk_col",
    )
    labels, is_outlier = brute_force.run_trimmed_kmeans(
        coords, np.arange(3_000), coords[:3], 150
    )
    assert "setting the settled points aside" in caplog.text
    assert_rows(
        result[["clust_id", "is_outlier"]],
        list(zip(labels + 1, is_outlier, strict=True)),
    )


def test_trimming_breaks_ties_by_highest_key(spark):
    coords = [0] * 6 + [9] * 4
    trimmed = fw.kmeans_trimmed(
        make_points(spark, coords), make_centres(spark, [1]), share=0.2
    )
    assert collect_labels(trimmed, "is_outlier") == [False] * 8 + [True] * 2


@pytest.mark.parametrize(
    ("places", "best_k"),
    [
        pytest.param(
            make_blobs(900, [(0, 0), (50, 0), (25, 10)], spread=1.5)[0],
            3,
            id="three groups",
        ),
        pytest.param(
            np.random.default_rng(3).uniform(0, 100, (900, 2)), 1, id="no groups"
        ),
        pytest.param([0, 0, 5, 5], 2, id="two places"),
    ],
)
def test_gap_statistic_recovers_true_cluster_count(spark, places, best_k):
    assert (
        fw.gap_statistic(make_points(spark, places), max_k=5).where("is_best").first().k
        == best_k
    )


def test_gap_statistic_finds_no_clusters_in_large_uniform_table(spark):
    uniform_df = fw.generate_points(
        fw.demo_boxes(spark, scale=20_000).where("box_id = 4")
    )
    points = fw.prepare_points(uniform_df, "id", "x_val", "y_val", check_key=False)
    best = fw.gap_statistic(points, max_k=3).where("is_best").first()
    assert best.k == 1
    assert 0 < best.std_error < 0.003


def test_consensus_agreement_is_full_on_separated_blobs_and_partial_on_ring(spark):
    coords, true_labels = make_blobs(600, [(0, 0), (60, 0)])
    separated = to_sorted_pandas(
        fw.consensus_clusters(make_points(spark, coords), 2, n_runs=5), "pk_col"
    )
    assert (
        len(set(zip(true_labels, separated["clust_id"], strict=True)))
        == separated["clust_id"].nunique()
        == 2
    )
    assert (separated["agreement"] == 1).all()

    angles = np.linspace(0, 2 * np.pi, 600, endpoint=False)
    ring = fw.consensus_clusters(
        make_points(spark, np.column_stack([np.cos(angles), np.sin(angles)])),
        2,
        n_runs=5,
    )
    assert min(collect_labels(ring, "agreement")) == 0.6


def test_per_group_fit_is_independent_of_other_groups(spark):
    coords = make_blobs(1_500, [(0, 0), (9, 0), (4, 8)])[0]
    points = make_points(spark, coords).selectExpr(
        "*", "concat('site ', pk_col % 5) AS site"
    )
    k_by_site = points.selectExpr("site", "if(site = 'site 0', 20, 4) AS k").distinct()
    site_filter = "site IN ('site 0', 'site 3')"
    baseline = fw.kmeans_per_group(points, k_by_site, "site").where(site_filter)
    assert collect_labels(baseline) == collect_labels(
        fw.kmeans_per_group(points.where(site_filter).repartition(3), k_by_site, "site")
    )


def test_per_group_labels_match_across_execution_strategies(spark, limits):
    coords = make_blobs(900, [(0, 0), (30, 0), (15, 25)])[0]
    points = make_points(spark, coords).selectExpr("*", "pk_col % 3 AS site")
    k_by_site = points.selectExpr("site", "3 AS k").distinct()
    single_task_labels = collect_labels(fw.kmeans_per_group(points, k_by_site, "site"))
    limits(group_rows=100)
    in_memory_labels = collect_labels(fw.kmeans_per_group(points, k_by_site, "site"))
    assert in_memory_labels == single_task_labels
    limits(held_centres=6)
    assert (
        collect_labels(fw.kmeans_per_group(points, k_by_site, "site"))
        == in_memory_labels
    )
    assert_converged(coords[::3], in_memory_labels[::3], 3)

from __future__ import annotations

import numpy as np
import pandas as pd

from flockwise.jobs import choosing
from tests.support import brute_force
from tests.support.checks import (
    assert_centres_fit,
    assert_close,
    assert_rows,
    assert_same_points,
    n_locations,
    xy,
)


def assert_best_k_by_silhouette(points: np.ndarray, result: pd.DataFrame) -> None:
    assert sorted(set(result["k"])) == list(range(2, min(6, n_locations(points)) + 1))
    for k, centres in result.groupby("k"):
        labels = assert_centres_fit(points, centres, k)
        assert_close(
            centres["silhouette"],
            brute_force.compute_mean_silhouette(points, labels),
            atol=0.005,
        )
    if len(result):
        assert (
            result["is_best"].tolist()
            == (result["k"] == result["k"][result["silhouette"].idxmax()]).tolist()
        )


def test_choose_k_by_silhouette(tables):
    assert_best_k_by_silhouette(
        xy(tables.points()),
        tables.run(choosing.choose_k_by_silhouette, "k", "clust_id"),
    )


def test_choose_k_per_site(tables):
    result = tables.run(choosing.choose_k_per_site, "site_id", "k", "clust_id")
    sightings = tables.sightings()
    assert set(result["site_id"]) <= set(sightings["site_id"])
    for site, points in sightings.groupby("site_id"):
        assert_best_k_by_silhouette(xy(points), result[result["site_id"] == site])


def test_elbow_curve(tables):
    result = tables.run(choosing.elbow_curve, "k", "clust_id")
    points = xy(tables.points())
    assert sorted(set(result["k"])) == list(range(1, min(10, n_locations(points)) + 1))
    assert result["total_sse"].is_monotonic_decreasing
    for k, centres in result.groupby("k"):
        assert_centres_fit(points, centres, k)


def test_gap_statistic(tables):
    result = tables.run(choosing.gap_statistic, "k")
    points = xy(tables.points())
    assert result["k"].tolist() == list(range(1, min(8, n_locations(points)) + 1))
    assert result["is_best"].sum() == min(len(points), 1)
    assert_close(result["gap"], result["uniform_log_sse"] - result["log_sse"])
    if n_locations(points) > 100:
        assert_close(
            result["log_sse"][0], np.log(len(points) * points.var(axis=0).sum())
        )
        uniform_sse = len(points) * (np.ptp(points, axis=0) ** 2).sum() / 12
        assert_close(result["uniform_log_sse"][0], np.log(uniform_sse), atol=0.05)


def test_kmeans_best_of_restarts(tables):
    result = tables.run(choosing.kmeans_best_of_restarts, "run_no", "clust_id")
    points = xy(tables.sightings())
    assert set(result["run_no"]) <= {1, 2, 3, 4, 5}
    for run_no in range(1, 6):
        assert_centres_fit(points, result[result["run_no"] == run_no], 6)
    if len(result):
        best_run_no = result["run_no"][result["total_sse"].idxmin()]
        assert result["is_best"].tolist() == (result["run_no"] == best_run_no).tolist()


def test_consensus_clusters(tables):
    result = tables.run(choosing.consensus_clusters, "pk_col")
    assert_same_points(result, tables.points())
    assert result["clust_id"].between(1, 3).all()
    assert result["agreement"].between(0.3, 1).all()
    assert (
        result.groupby(["x_val", "y_val"])[["clust_id", "agreement"]].nunique() == 1
    ).all(axis=None)


def test_cluster_stability(tables):
    sightings, (ids, centres), expected = (
        tables.sightings(),
        tables.centres("proposed"),
        [],
    )
    overall = brute_force.run_lloyd(xy(sightings), centres).labels
    week_starts = sightings["seen_at"] - pd.to_timedelta(
        sightings["seen_at"].dt.weekday, unit="D"
    )
    for week_start, week_df in sightings.groupby(week_starts.dt.date):
        weekly = brute_force.find_nearest_centres(
            xy(sightings), brute_force.run_lloyd(xy(week_df), centres).centres
        )[0]
        for idx, label in enumerate(ids):
            intersection = ((weekly == idx) & (overall == idx)).sum()
            union = ((weekly == idx) | (overall == idx)).sum()
            expected.append(
                (
                    week_start,
                    label,
                    intersection,
                    union,
                    intersection / union if union else None,
                )
            )
    assert_rows(
        tables.run(choosing.cluster_stability, "week_start", "clust_id"), expected
    )


def test_holdout_error(tables):
    sightings, (ids, centres), expected = (
        tables.sightings(),
        tables.centres("proposed"),
        [],
    )
    is_test = (
        sightings["seen_at"].max() - sightings["seen_at"] < pd.Timedelta(hours=168)
    ).to_numpy()
    centres = brute_force.run_lloyd(xy(sightings)[~is_test], centres).centres
    labels, sq_dists = brute_force.find_nearest_centres(xy(sightings), centres)
    for idx, label in enumerate(ids):
        train, test = (
            pd.Series(sq_dists[(labels == idx) & (is_test == split)])
            for split in (False, True)
        )
        expected.append(
            (label, *centres[idx], len(train), train.mean(), len(test), test.mean())
        )
    assert_rows(tables.run(choosing.holdout_error, "clust_id"), expected)

from __future__ import annotations

import numpy as np
import pandas as pd

from flockwise.jobs import fitting, maintaining, streaming
from tests.support import brute_force
from tests.support.checks import (
    CENTRE_XY,
    assert_centres_fit,
    assert_close,
    assert_rows,
    xy,
)


def compute_label_means(
    points: pd.DataFrame, label_col: str
) -> tuple[np.ndarray, np.ndarray]:
    labelled = points.dropna(subset=label_col)
    ids, indices = np.unique(labelled[label_col].astype(int), return_inverse=True)
    return ids, brute_force.compute_cluster_means(
        xy(labelled), indices, np.zeros((len(ids), 2))
    )


def compute_converged_sse(points: np.ndarray, centres: np.ndarray) -> float:
    return brute_force.run_lloyd(points, centres).trace[-1][2] if len(points) else 0.0


def test_kmeans_from_labels(tables):
    points = tables.usable("labelled_points")
    expected = []
    ids, centres = compute_label_means(points, "clust_id")
    if len(ids):
        fit = brute_force.run_lloyd(
            xy(points), centres, pd.Index(ids).get_indexer(points["clust_id"])
        )
        assignments = zip(points["pk_col"], fit.labels, strict=True)
        expected = [
            (key, ids[idx], *fit.centres[idx], len(fit.trace))
            for key, idx in assignments
        ]
    assert_rows(tables.run(fitting.kmeans_from_labels, "pk_col"), expected)


def test_kmeans_trace(tables):
    fit = brute_force.run_lloyd(xy(tables.sightings()), tables.centres("current")[1])
    assert_rows(
        tables.run(fitting.kmeans_trace, "step_no"),
        [(i, *step) for i, step in enumerate(fit.trace, 1)],
    )


def test_kmeans_weighted(tables):
    points, (ids, centres) = tables.sightings().query("dwell_s > 0"), tables.centres(
        "current"
    )
    weights = points["dwell_s"].to_numpy(dtype=float)
    fit = brute_force.run_lloyd(xy(points), centres, weights=weights)
    errors = weights * ((xy(points) - fit.centres[fit.labels]) ** 2).sum(axis=1)
    totals = (
        np.bincount(fit.labels, values, len(ids)) for values in (None, weights, errors)
    )
    assert_rows(
        tables.run(fitting.kmeans_weighted, "clust_id"),
        list(zip(ids, *fit.centres.T, *totals, strict=True)),
    )


def test_kmeans_trimmed(tables):
    points, (ids, centres) = tables.points(), tables.centres("rough")
    labels, is_outlier = brute_force.run_trimmed_kmeans(
        xy(points), points["pk_col"].to_numpy(), centres, len(points) // 20
    )
    expected = list(zip(points["pk_col"], ids[labels], is_outlier, strict=True))
    assert_rows(tables.run(fitting.kmeans_trimmed, "pk_col"), expected)


def test_kmeans_stop_on_empty(tables):
    versions = tables.read("site_centres").sort_values("clust_id")
    expected = []
    latest = versions[
        versions["valid_from"]
        == versions.groupby("site_id")["valid_from"].transform("max")
    ]
    initial_centres = {
        site: xy(centres, CENTRE_XY) for site, centres in latest.groupby("site_id")
    }
    for site, points in tables.sightings().groupby("site_id"):
        if site in initial_centres and np.isfinite(initial_centres[site]).all():
            fit = brute_force.run_lloyd(
                xy(points), initial_centres[site], stop_on_empty=True
            )
            sse = ((xy(points) - fit.centres[fit.labels]) ** 2).sum()
            expected.append((site, fit.status, len(fit.trace), len(points), sse))
        elif site in initial_centres:
            expected.append((site, "empty_cluster", 0, len(points), None))
    assert_rows(tables.run(fitting.kmeans_stop_on_empty, "site_id"), expected)


def test_kmeans_quick_fit(tables):
    result = tables.run(fitting.kmeans_quick_fit, "clust_id")
    sightings = tables.sightings()
    assert_centres_fit(xy(sightings), result, 6)
    zone_means = compute_label_means(sightings.query("1 <= zone_no <= 6"), "zone_no")[1]
    assert result["sse"].sum() <= 1.03 * compute_converged_sse(
        xy(sightings), zone_means
    )


def test_kmeans_large_k(tables):
    result = tables.run(fitting.kmeans_large_k, "clust_id")
    points = tables.points()[["x_val", "y_val"]]
    assert_centres_fit(xy(points), result, 256)
    cells = (
        np.floor(16 * (points - points.min()) / (points.max() - points.min()))
        .clip(upper=15)
        .fillna(0)
    )
    cell_means = points.groupby([cells["x_val"], cells["y_val"]]).transform("mean")
    assert result["sse"].sum() <= ((xy(points) - xy(cell_means)) ** 2).sum() + 1e-9


def test_spread_start_centres(tables):
    result = tables.run(fitting.spread_start_centres, "clust_id")
    points = tables.points()
    assert_centres_fit(xy(points), result, 32, tolerance=0.5)
    assert (
        xy(points.set_index("pk_col").loc[result["pk_col"]]) == xy(result, CENTRE_XY)
    ).all()
    assert result["sse"].sum() <= 2 * compute_converged_sse(
        xy(points), xy(result, CENTRE_XY)
    )


def test_point_summary(tables):
    result = tables.run(fitting.point_summary, "x_val")
    points = xy(tables.sightings())
    assert len(result) <= 5_000
    assert (result["weight"] > 0).all()
    assert result["weight"].sum() == len(points)
    rng = np.random.default_rng(0)
    for k in range(1, 9) if len(points) else ():
        seeds = points[rng.integers(len(points), size=k)]
        for centres in (
            seeds,
            brute_force.run_lloyd(
                xy(result), seeds, weights=result["weight"].to_numpy()
            ).centres,
        ):
            cost = (
                result["weight"]
                @ brute_force.find_nearest_centres(xy(result), centres)[1]
            )
            assert_close(
                cost,
                brute_force.find_nearest_centres(points, centres)[1].sum(),
                rtol=0.02,
            )


def test_refit_after_changes(tables):
    ids, centres = compute_label_means(tables.usable("labelled_points"), "clust_id")
    snapshot = tables.read("labelled_points").set_index("pk_col")
    expected = []
    coords_by_key = dict(zip(snapshot.index, xy(snapshot), strict=True))
    for change in (
        tables.read("point_changes")
        .sort_values(["changed_at", "change_id"])
        .itertuples()
    ):
        coords_by_key[change.pk_col] = (
            (np.nan, np.nan) if change.is_delete else (change.x_val, change.y_val)
        )
    coords_by_key = {
        key: coords
        for key, coords in coords_by_key.items()
        if np.isfinite(coords).all()
    }
    if len(ids):
        fit = brute_force.run_lloyd(
            np.array(list(coords_by_key.values())).reshape(-1, 2), centres
        )
        label_unchanged = (
            snapshot["clust_id"].reindex(list(coords_by_key)) == ids[fit.labels]
        )
        counts = (
            np.bincount(fit.labels, values, len(ids))
            for values in (None, label_unchanged)
        )
        expected = list(zip(ids, *fit.centres.T, *counts, strict=True))
    assert_rows(tables.run(maintaining.refit_after_changes, "clust_id"), expected)


def test_stream_kmeans(tables):
    sightings, (ids, centres) = tables.sightings(), tables.centres("current")
    weights, expected = np.zeros(len(ids)), []
    for day, points in sightings.groupby(sightings["loaded_at"].dt.date):
        labels = brute_force.find_nearest_centres(xy(points), centres)[0]
        for idx, cluster_id in enumerate(ids):
            members = xy(points)[labels == idx]
            decayed_weight = weights[idx] / 2
            weights[idx] = decayed_weight + len(members)
            if len(members):
                centres[idx] = (
                    decayed_weight * centres[idx] + members.sum(axis=0)
                ) / weights[idx]
            expected.append(
                (day, cluster_id, len(members), *centres[idx], weights[idx])
            )
    assert_rows(tables.run(streaming.stream_kmeans, "load_day", "clust_id"), expected)

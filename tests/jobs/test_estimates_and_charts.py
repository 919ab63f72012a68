from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from flockwise.jobs import maintaining, reporting, scoring
from tests.support import brute_force
from tests.support.checks import CENTRE_XY, assert_close, assert_rows, xy


def test_silhouette_estimate(tables):
    (result,), points = (
        tables.run(scoring.silhouette_estimate, "n").itertuples(),
        tables.zoned(),
    )
    assert (result.n, result.k) == (len(points), points["zone_no"].nunique())
    assert_close(
        result.silhouette,
        brute_force.compute_mean_silhouette(xy(points), points["zone_no"]),
        atol=0.002,
    )


def test_silhouette_samples_estimate(tables):
    result = tables.run(scoring.silhouette_samples_estimate, "position_id")
    points = tables.zoned()
    if points["zone_no"].nunique() < 2:
        assert result.empty
        return
    assert_rows(
        result[["position_id", "zone_no"]],
        list(zip(points["position_id"], points["zone_no"], strict=True)),
    )
    sample_slice = slice(None, None, len(points) // 3_000 + 1)
    a, b, s = brute_force.silhouette(xy(points), points["zone_no"], sample_slice)
    assert_close(result[["a", "b"]][sample_slice], np.column_stack([a, b]), rtol=0.01)
    assert_close(result["s"][sample_slice], s, atol=0.02)


def test_silhouette_per_site(tables):
    result = tables.run(scoring.silhouette_per_site, "site_id")
    sites = tables.zoned().groupby("site_id")
    assert_rows(
        result[["site_id", "n", "k"]],
        [(site, len(df), df["zone_no"].nunique()) for site, df in sites],
    )
    exact_scores = [
        brute_force.compute_mean_silhouette(xy(df), df["zone_no"]) for _, df in sites
    ]
    assert_close(result["silhouette"], exact_scores, atol=0.005)


def test_cluster_radius_quantiles(tables):
    result, (ids, centres) = tables.run(
        reporting.cluster_radius_quantiles, "clust_id"
    ), tables.centres("current")
    centre_idx, sq_dists = brute_force.find_nearest_centres(
        xy(tables.sightings()), centres
    )
    assert result["clust_id"].tolist() == sorted(set(ids[centre_idx]))
    for row in result.itertuples():
        distances = np.sqrt(np.sort(sq_dists[ids[centre_idx] == row.clust_id]))
        assert row.n == len(distances)
        for quantile, radius in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.clip(
                [
                    math.floor((quantile - 0.002) * row.n),
                    math.ceil((quantile + 0.002) * row.n + 1),
                ],
                1,
                row.n,
            )
            assert distances[ranks[0] - 1] <= radius <= distances[ranks[1] - 1]


def test_chart_sample(tables):
    result = tables.run(reporting.chart_sample, "zone_no", "sample_no")
    points = tables.zoned()
    assert set(result["zone_no"]) == set(points["zone_no"])
    assert result["position_id"].is_unique
    for zone, members in points.assign(time=points["seen_at"].astype("int64")).groupby(
        "zone_no"
    ):
        sample_df = result[result["zone_no"] == zone]
        sample_size = min(len(members), 200)
        assert sample_df["sample_no"].tolist() == list(range(1, sample_size + 1))
        assert_close(sample_df["weight"], len(members) / sample_size)
        source_df = members.set_index("position_id").loc[sample_df["position_id"]]
        assert (xy(source_df) == xy(sample_df)).all()
        sample, population = (
            xy(df, ["x_val", "y_val", "time"])
            for df in (source_df.sort_index(), members)
        )
        assert (
            np.abs(sample.mean(axis=0) - population.mean(axis=0))
            <= 0.4 * population.std(axis=0) + 1e-9
        ).all()


def turn(a, b, c) -> Fraction:
    ax, ay, bx, by, cx, cy = map(Fraction, (*a, *b, *c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def test_cluster_outlines(tables):
    result = tables.run(reporting.cluster_outlines, "clust_id", "corner_no")
    points = xy(tables.points())
    ids, centres = tables.centres("rough")
    labels = ids[brute_force.find_nearest_centres(points, centres)[0]]
    assert set(result["clust_id"]) == set(labels)
    for label, hull in result.groupby("clust_id"):
        members = points[labels == label]
        vertices = xy(hull)
        assert hull["corner_no"].tolist() == list(range(1, len(vertices) + 1))
        assert set(map(tuple, vertices)) <= set(map(tuple, members))
        assert tuple(vertices[0]) == min(map(tuple, members))
        assert max(map(tuple, vertices)) == max(map(tuple, members))
        for a, b, c in zip(
            vertices,
            np.roll(vertices, -1, axis=0),
            np.roll(vertices, -2, axis=0),
            strict=True,
        ):
            assert len(vertices) < 3 or turn(a, b, c) > 0
            assert ((members - a) @ [a[1] - b[1], b[0] - a[0]] >= -1e-9).all()


def test_align_cluster_ids(tables):
    expected = []
    for site, centres in (
        tables.read("site_centres").sort_values("clust_id").groupby("site_id")
    ):
        versions = [
            df[np.isfinite(xy(df, CENTRE_XY)).all(axis=1)]
            for _, df in centres.groupby("valid_from")
        ]
        if len(versions) < 2:
            continue
        (old, new), new_to_old = versions[-2:], {}
        sq_dists = brute_force.squared(xy(old, CENTRE_XY), xy(new, CENTRE_XY))
        for old_i, new_i in sorted(
            np.ndindex(sq_dists.shape), key=sq_dists.__getitem__
        ):
            if new_i not in new_to_old and old_i not in new_to_old.values():
                new_to_old[new_i] = old_i
        for new_i, label in enumerate(new["clust_id"]):
            old_i = new_to_old.get(new_i)
            match = (
                (None, None)
                if old_i is None
                else (old["clust_id"].iloc[old_i], math.sqrt(sq_dists[old_i, new_i]))
            )
            expected.append((site, label, *match))
    assert_rows(
        tables.run(maintaining.align_cluster_ids, "site_id", "clust_id"), expected
    )

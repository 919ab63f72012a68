from __future__ import annotations

import numpy as np
import pandas as pd

from flockwise.jobs import maintaining
from tests.support import brute_force
from tests.support.checks import CENTRE_XY, assert_close, assert_rows, xy


def test_refit_drifted_sites(tables):
    sightings_by_site = dict(list(tables.sightings().groupby("site_id")))
    expected = []
    for site, versions in tables.read("site_centres").groupby("site_id"):
        valid_from = versions["valid_from"].max()
        latest = versions[
            (versions["valid_from"] == valid_from)
            & np.isfinite(xy(versions, CENTRE_XY)).all(axis=1)
        ]
        if latest.empty:
            continue
        latest = latest.sort_values("clust_id")
        sightings = sightings_by_site.get(site)
        centres = xy(latest, CENTRE_XY)
        points = (
            np.zeros((0, 2))
            if sightings is None
            else xy(sightings[sightings["seen_at"] >= valid_from])
        )
        mean_dist_before = pd.Series(
            np.sqrt(brute_force.find_nearest_centres(points, centres)[1])
        ).mean()
        if refitted := bool(len(points) >= 5 and mean_dist_before > 12):
            centres = brute_force.run_lloyd(points, centres).centres
            valid_from = sightings["seen_at"].max() + pd.Timedelta("1s")
        labels, d2 = brute_force.find_nearest_centres(points, centres)
        for cluster_id, centre, n in zip(
            latest["clust_id"], centres, np.bincount(labels, minlength=len(centres))
        ):
            expected.append(
                (
                    site,
                    cluster_id,
                    valid_from,
                    *centre,
                    n,
                    refitted,
                    mean_dist_before,
                    pd.Series(np.sqrt(d2)).mean(),
                )
            )
    assert_rows(
        tables.run(maintaining.refit_drifted_sites, "site_id", "clust_id"), expected
    )


def test_cluster_weekly_catch_up(tables):
    result = tables.run(maintaining.cluster_weekly_catch_up, "pk_col")
    sightings = tables.sightings()
    assert result["pk_col"].tolist() == sightings["position_id"].tolist()
    assert_close(xy(result), xy(sightings))
    weeks = (
        sightings["seen_at"] - pd.to_timedelta(sightings["seen_at"].dt.weekday, "D")
    ).dt.date
    assert result["week_start"].tolist() == weeks.tolist()
    centres = tables.centres("proposed")[1]
    for week in sorted(set(weeks)):
        fit = brute_force.run_lloyd(xy(sightings[weeks == week]), centres)
        rows = result[weeks == week]
        assert (
            rows["clust_id"].tolist()
            == tables.centres("proposed")[0][fit.labels].tolist()
        )
        assert set(rows["run_no"]) == {2 if week == weeks.max() else 1}
        centres = fit.centres

"""Test that table-backed fits, used when the centres exceed the in-memory limit, match in-memory fits."""

from __future__ import annotations

import logging

import numpy as np
import pytest

import flockwise as fw
from flockwise.jobs import fitting, maintaining
from flockwise.kernels.cloud import WeightedPoints
from flockwise.kernels.lloyd import FitOptions, FitState
from flockwise.operators.fitting.large_groups import fit_large_groups
from tests.support.checks import (
    CENTRE_XY,
    assert_close,
    assert_same_table,
    to_sorted_pandas,
    xy,
)
from tests.support.frames import make_blobs, make_df, make_points
from tests.support.odd_tables import START, write_tables
from tests.support.settings import counting_jobs

INITIAL_CENTRES_SCHEMA = (
    "site int, k int, clust_id int, clust_x_val double, clust_y_val double"
)


@pytest.mark.parametrize(
    "job",
    [
        fitting.kmeans_from_labels,
        maintaining.refit_after_changes,
        maintaining.merge_point_changes,
    ],
)
def test_result_is_unchanged_when_labels_exceed_broadcast_limit(
    spark, limits, tmp_path, job
):
    coords = [0, 1, 2, 9, 10, 11, 30, 30, -50, 50]
    labels = [7, 7, -3, -3, None, 40, 40, 90, 12, 12]
    tables = {
        "labelled_points": [
            (i, x, i % 2, label, None)
            for i, (x, label) in enumerate(zip(coords, labels))
        ],
        "point_changes": [
            (1, 0, True, None, None, START, START),
            (2, 77, False, 8.0, 3.0, START, START),
        ],
    }
    in_memory_result = job(spark, write_tables(tmp_path, tables)).toArrow()
    limits(broadcast_rows=4)
    assert_same_table(job(spark, str(tmp_path)).toArrow(), in_memory_result)


def test_table_fit_converges_in_one_iteration_when_labels_are_stable(spark, limits):
    points_df = make_points(spark, [0, 2, 50, 50, 90], [5, 5, 8, 8, 2])
    in_memory_fit = fw.kmeans_from(points_df, "clust_id")
    limits(broadcast_rows=2)
    table_fit = fw.kmeans_from(points_df, "clust_id")
    assert (type(table_fit), table_fit.steps, table_fit.status) == (
        fw.TableFit,
        1,
        "converged",
    )
    assert_same_table(table_fit.centres.toArrow(), in_memory_fit.centres.toArrow())


@pytest.mark.parametrize(("max_iter", "status"), [(1, "max_iter"), (None, "converged")])
def test_table_fit_matches_in_memory_fit_with_weights_and_max_iter(
    spark, limits, max_iter, status
):
    points_df = make_points(
        spark, [0, 4, 4, 7, 9, 20, 50], [5, 8, 5, 8, 8, 8, 2]
    ).selectExpr("*", "1 / pk_col AS `my w`")
    in_memory_fit = fw.kmeans_from(
        points_df, "clust_id", weight="my w", max_iter=max_iter
    )
    limits(broadcast_rows=2)
    table_fit = fw.kmeans_from(points_df, "clust_id", weight="my w", max_iter=max_iter)
    assert (type(table_fit), table_fit.steps, table_fit.status) == (
        fw.TableFit,
        in_memory_fit.steps,
        status,
    )
    assert_same_table(table_fit.centres.toArrow(), in_memory_fit.centres.toArrow())
    assert_same_table(table_fit.labelled.toArrow(), in_memory_fit.labelled.toArrow())


@pytest.mark.parametrize(
    "rules",
    [
        FitOptions(),
        FitOptions("stop"),
        FitOptions("refill"),
        FitOptions("refill", tolerance=1e-2),
    ],
    ids=repr,
)
def test_grouped_table_fits_match_in_memory_fits(spark, limits, caplog, rules):
    limits(held_centres=0, group_rows=300)
    site_coords = [
        np.round(make_blobs(1_000, [(0, 0), (12, 0), (6, 9)], seed=site)[0], 1)
        for site in range(3)
    ]
    initial_centres = np.array(
        [
            [(0, 0), (1, 0), (2, 1)],
            [(0, 0), (500, 0), (9, 9)],
            [(3, 3), (3, 3), (3, 3)],
        ],
        dtype=float,
    )
    points_df = make_points(spark, np.vstack(site_coords)).selectExpr(
        "*", "int((pk_col - 1) DIV 1000) AS site"
    )
    rows = [
        (site, 3, cluster_id, *centre)
        for site, centres in enumerate(initial_centres)
        for cluster_id, centre in enumerate(centres, 1)
    ]
    with caplog.at_level(logging.DEBUG, "flockwise.operators.fitting.fit_table"):
        fits = to_sorted_pandas(
            fit_large_groups(
                points_df, make_df(spark, rows, INITIAL_CENTRES_SCHEMA), "site", rules
            ),
            "site",
            "clust_id",
        )
    assert 0 < caplog.text.count("a pass for") <= fits["n_steps"].max()
    for site, fit in fits.groupby("site"):
        expected = FitState(initial_centres[site], rules).finish(
            WeightedPoints(site_coords[site], *np.ones((2, 1_000)), np.zeros(1_000))
        )
        assert_close(xy(fit, CENTRE_XY), expected.outcome.coords)
        assert_close(
            fit[["n", "sse"]].T, [expected.outcome.n, expected.outcome.scatter]
        )
        assert set(zip(fit["n_steps"], fit["ended_empty"])) == {
            (expected.n_steps, expected.status == "empty_cluster")
        }


def test_job_count_does_not_grow_with_number_of_large_groups(spark, limits):
    limits(held_centres=4, group_rows=20)

    def count_jobs(n_sites: int) -> int:
        sites_df = spark.range(n_sites).selectExpr("id AS site")
        points_df = sites_df.selectExpr("*", "explode(sequence(0, 39)) AS no")
        points_df = points_df.selectExpr(
            "site", "double(no + 100 * (no % 2) + site) AS x_val", "0D AS y_val"
        )
        centres_df = sites_df.selectExpr("*", "explode(array(3, 8)) AS clust_id")
        centres_df = centres_df.selectExpr(
            "*", "double(site + 10 * clust_id) AS clust_x_val", "0D AS clust_y_val"
        )
        with counting_jobs(spark) as get_job_count:
            fits_df = fw.refit_per_group(points_df, centres_df, "site").selectExpr(
                "clust_id", "clust_x_val - site", "n"
            )
            assert_close(
                sorted(fits_df.collect()),
                [(3, 19, 20)] * n_sites + [(8, 120, 20)] * n_sites,
            )
        return get_job_count()

    assert count_jobs(100) <= count_jobs(5) + 2

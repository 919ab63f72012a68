"""Test edge cases against hand-calculated results."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter

import pytest

import flockwise as fw
from flockwise.operators.versions import CentreHistory
from tests.support.checks import assert_rows, to_sorted_pandas
from tests.support.frames import make_df, make_points


def make_centre_versions(spark, rows):
    """Build a DataFrame of versioned centres from ``(site, second, clust_id, x)`` tuples."""
    centres_df = make_df(
        spark, rows, "site_id bigint, second bigint, clust_id int, clust_x_val double"
    )
    return centres_df.selectExpr(
        "* EXCEPT (second)",
        "timestamp_seconds(second) AS valid_from",
        "0D AS clust_y_val",
    )


def make_sightings(spark, rows):
    """Build a DataFrame of timestamped points from ``(site, second, x)`` tuples."""
    points_df = make_df(spark, rows, "site_id bigint, second bigint, x_val double")
    return points_df.selectExpr(
        "*", "timestamp_seconds(second) AS seen_at", "0D AS y_val"
    )


def test_assign_as_of_includes_valid_from_and_never_falls_back_to_older_versions(spark):
    centres_df = make_centre_versions(
        spark, [(1, 10, 1, 0), (1, 10, 2, 4), (1, 20, 1, None), (1, 30, 7, 9)]
    )
    points_df = make_sightings(
        spark, [(1, 9, 0), (1, 10, 2), (1, 19, 3), (1, 20, 0), (1, 99, 0), (2, 100, 0)]
    )
    labelled_df = fw.assign_as_of(points_df, centres_df, "site_id", "seen_at")
    assert sorted(
        labelled_df.selectExpr(
            "second", "unix_seconds(valid_from)", "clust_id", "dist"
        ).collect()
    ) == [
        (9, None, None, None),
        (10, 10, 1, 2),
        (19, 10, 2, 1),
        (20, 20, None, None),
        (99, 30, 7, 9),
        (100, None, None, None),
    ]


def test_skewed_versions_are_split_into_small_time_buckets(spark):
    start_times = [5, *range(10**9, 10**9 + 10_000, 2)]
    rows = [
        (1, start, cluster_id, 0) for cluster_id, start in enumerate(start_times, 1)
    ]
    history = CentreHistory(
        make_centre_versions(spark, [*rows, (2, 5, 1, 0)]), "site_id"
    )
    assert history.eras.selectExpr("max(size(_entries))").first() == (16,)
    event_times = [0, 5, 10**8, *range(10**9, 10**9 + 10_005)]
    labelled_df = history.assign(
        make_sightings(spark, [*((1, time, 0) for time in event_times), (2, 10**9, 0)]),
        "seen_at",
    )
    expected = [
        (1, time, bisect_right(start_times, time) or None) for time in event_times
    ]
    assert sorted(labelled_df.select("site_id", "second", "clust_id").collect()) == [
        *expected,
        (2, 10**9, 1),
    ]


def test_short_histories_are_aggregated_in_one_shuffle(spark):
    rows = [
        (site, start, cluster_id, cluster_id)
        for site in range(3)
        for start in range(16)
        for cluster_id in (1, 2)
    ]
    buckets_df = CentreHistory(
        make_centre_versions(spark, rows).localCheckpoint(), "site_id"
    ).eras
    assert buckets_df.rdd.toDebugString().count(b"ShuffledRowRDD") == 1
    assert buckets_df.selectExpr("size(_entries)").collect() == [(16,)] * 3


@pytest.mark.parametrize(
    ("n_versions", "broadcast_rows"), [(16, 1_000), (16, 1), (17, 1)]
)
def test_assign_as_of_handles_edge_cases_for_short_and_long_histories(
    spark, limits, n_versions, broadcast_rows
):
    limits(broadcast_rows=broadcast_rows, group_rows=2)
    edge_case_rows = [
        (None, 0, 1, 0),
        (2, None, 1, 0),
        (3, 0, 2, 1),
        (3, 0, 2, 1),
        (3, 0, 1, float("nan")),
        (4, 0, None, 3),
    ]
    centres_df = make_centre_versions(
        spark,
        [*((1, version, version, 0) for version in range(n_versions)), *edge_case_rows],
    )
    points_df = make_sightings(
        spark,
        [
            (1, None, 0),
            (None, 1, 0),
            (2, 2, 0),
            (3, 3, 0),
            (3, 3, 0),
            (4, 4, 0),
            (1, 99, 2),
        ],
    )

    def count_assignments(points_df, centres_df):
        labelled_df = fw.assign_as_of(points_df, centres_df, "site_id", "seen_at")
        return Counter(
            labelled_df.selectExpr(
                "site_id", "unix_seconds(valid_from)", "clust_id", "dist"
            ).collect()
        )

    unlabelled_counts = {(site, None, None, None): 1 for site in (None, 1, 2)}
    latest_version = n_versions - 1
    assert count_assignments(points_df, centres_df) == {
        **unlabelled_counts,
        (3, 0, 2, 1): 2,
        (4, 0, None, 3): 1,
        (1, latest_version, latest_version, 2): 1,
    }
    assert count_assignments(
        points_df.where("site_id = 3"), centres_df.where("false")
    ) == {(3, None, None, None): 2}
    assert count_assignments(points_df.where("false"), centres_df) == {}


def test_drift_is_measured_from_previous_non_empty_period(spark):
    rows = [(1, 1, 0, 0), (1, 1, 2, 0), (1, 4, 4, 4), (2, 2, 9, 9)]
    labelled_df = make_df(
        spark, rows, "clust_id int, week int, x_val double, y_val double"
    )
    drift_df = fw.centre_drift(labelled_df, ["clust_id"], "week")
    assert sorted(
        drift_df.select("clust_id", "week", "n", "prev_week", "moved").collect()
    ) == [
        (1, 1, 2, None, None),
        (1, 4, 1, 1, 5),
        (2, 2, 1, None, None),
    ]


def test_point_at_exactly_three_radii_is_not_an_outlier(spark):
    labelled_df = make_points(
        spark, [*[0] * 9, 10, *[0] * 16, 17, 5, 5], [1] * 10 + [2] * 17 + [3] * 2
    )
    assert_rows(
        to_sorted_pandas(
            fw.cluster_outliers(labelled_df).select("pk_col", "dist", "radius"),
            "pk_col",
        ),
        [(27, 16, 4)],
    )


def test_medoids_count_duplicates_and_break_ties_by_lowest_key(spark):
    labelled_df = make_points(
        spark, [0, 3, 1, 8, 0, 5, 9, 9, 9, 7, (None, 1)], [1] * 4 + [2] * 5 + [3, 4]
    )
    medoids = to_sorted_pandas(
        fw.cluster_medoids(labelled_df).select("clust_id", "pk_col", "mean_dist", "n"),
        "clust_id",
    )
    assert_rows(medoids, [(1, 2, 2.5, 4), (2, 7, 2.6, 5), (3, 10, 0, 1)])


def test_key_violations_distinguish_duplicates_from_conflicting_rows(spark):
    rows = [
        (1, "a", 1, 1),
        (2, "a", 1, 1),
        (3, "A", 1, 1),
        (4, None, 1, None),
        (5, "", 1, 1),
        (6, "", 2, 1),
    ]
    violations_df = fw.key_violations(
        make_df(spark, rows, "id int, code string, x int, y int"),
        "code",
        "id",
        "x",
        "y",
    )
    expected = [
        (1, "a", "repeated", 2, 1),
        (4, None, "missing", 1, 0),
        (5, "", "repeated", 2, 2),
    ]
    assert sorted(violations_df.collect()) == expected

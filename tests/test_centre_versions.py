"""Tests for comparing consecutive centre versions, rolling back regressions and compacting the centre store."""

from __future__ import annotations

from datetime import timedelta

import pytest

import flockwise as fw
from flockwise.sources.dataset import SCHEMAS
from tests.support.frames import make_df
from tests.support.odd_tables import START


def at(seconds: int):
    return START + timedelta(seconds=seconds)


def make_centre_versions(spark, *rows: tuple):
    """Build versioned centres from (site ID, start offset in seconds, label, x coordinate) tuples."""
    return make_df(
        spark,
        [(site, at(start), label, x, 0) for site, start, label, x in rows],
        SCHEMAS["site_centres"],
    )


def make_sightings(spark, *rows: tuple):
    schema = "site_id bigint, seen_at timestamp, x_val double, y_val double"
    return make_df(
        spark, [(site, at(seconds), x, 0) for site, seconds, x in rows], schema
    )


def seconds_expr(column: str) -> str:
    return f"unix_seconds({column}) % 60"


def test_compares_version_with_previous_on_points_in_its_validity_interval(spark):
    centres = make_centre_versions(
        spark,
        (1, 10, 1, 0),
        (1, 20, 1, 6),
        (1, 20, 2, 50),
        (1, 30, 1, None),
        (1, 40, 1, 9),
    )
    points = make_sightings(
        spark, (1, 5, 99), (1, 10, 1), (1, 19, 3), (1, 20, 8), (1, 30, 8), (2, 20, 0)
    )
    comparison_df = fw.compare_versions(points, centres, "site_id", "seen_at")
    actual_df = comparison_df.selectExpr(
        seconds_expr("valid_from"), "n", "mean_dist", "prev_mean_dist"
    )
    assert sorted(actual_df.collect()) == [
        (10, 2, 2, None),
        (20, 1, 2, 8),
        (30, 1, None, 2),
        (40, 0, None, None),
    ]


def test_rollback_reverts_only_regressions_and_is_idempotent(spark, tmp_path):
    latest_x_by_site = {1: 30, 2: 1, 3: 10.5, 4: 30, 5: None}
    previous_rows = [
        (site, 0, label, x)
        for site in latest_x_by_site
        for label, x in ((4, 10), (7, None))
    ]
    history = make_centre_versions(
        spark,
        *previous_rows,
        *((site, 10, 1, x) for site, x in latest_x_by_site.items()),
        (6, 10, 1, 99),
    )
    points = make_sightings(
        spark,
        *[(site, 20, 0) for site in (1, 2, 3, 5, 6)] * 5,
        *[(4, 20, 0)] * 4,
        (4, 5, 0),
    )
    store = fw.CentreStore(spark, str(tmp_path), "site_id")
    store.add(history)

    report = fw.revert_worse(store, points, "seen_at").selectExpr(
        "site_id", seconds_expr("reverted_from")
    )
    assert dict(report.collect()) == {1: 21, 2: None, 3: None, 4: None, 5: 21, 6: None}
    restored_df = make_centre_versions(
        spark,
        *((site, 21, label, x) for site in (1, 5) for label, x in ((4, 10), (7, None))),
    )
    assert sorted(store.read().collect()) == sorted(
        history.union(restored_df).collect()
    )

    reopened_store = fw.CentreStore(spark, str(tmp_path), "site_id")
    assert (
        fw.revert_worse(reopened_store, points, "seen_at")
        .where("reverted_from IS NOT NULL")
        .isEmpty()
    )
    assert reopened_store.n_additions == 2


def test_store_rejects_duplicate_versions(spark, tmp_path):
    store = fw.CentreStore(spark, str(tmp_path), "site_id")
    store.add(make_centre_versions(spark, (1, 0, 1, 5)))
    with pytest.raises(ValueError, match="already holds"):
        store.add(make_centre_versions(spark, (2, 0, 1, 5), (1, 0, 2, 6)))
    store.add(make_centre_versions(spark, (2, 0, 1, 5)))
    assert fw.CentreStore(spark, str(tmp_path), "site_id").read().count() == 2


def test_compaction_preserves_all_versions_and_does_not_affect_concurrent_jobs(
    spark, tmp_path
):
    store = fw.CentreStore(spark, str(tmp_path), "site_id")
    store.compact()
    for start in range(4):
        store.add(make_centre_versions(spark, (1, start, 1, start)))
    concurrent_store = fw.CentreStore(spark, str(tmp_path), "site_id")
    concurrent_store.add(make_centre_versions(spark, (1, 4, 1, 4)))
    store.compact()
    assert (store.read().count(), len(store.read().inputFiles())) == (4, 1)
    reloaded_df = fw.CentreStore(spark, str(tmp_path), "site_id").read()
    assert len(reloaded_df.inputFiles()) == 2
    assert sorted(reloaded_df.collect()) == sorted(concurrent_store.read().collect())

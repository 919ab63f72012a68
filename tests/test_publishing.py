"""Tests that results are published atomically and failed jobs are safe to retry."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import flockwise as fw
from flockwise.sources.catalog import create_unique_namespace, result_exists, save_table
from flockwise.sources.dataset import SCHEMAS
from flockwise.sources.publishing import publish, published
from tests.support import brute_force
from tests.support.frames import (
    make_blobs,
    make_centres,
    make_df,
    collect_labels,
    make_points,
)
from tests.support.odd_tables import START

MONDAYS = [date(2025, 3, 3) + timedelta(weeks=i) for i in range(3)]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


def inject_write_failure(df):
    """The same rows, but for an error that is made up for the test and met only when ``pk_col`` is written."""
    return df.withColumn(
        "pk_col", F.expr("if(pk_col = 150, raise_error('the disk is full'), pk_col)")
    )


@pytest.fixture(params=["by name", "by path"])
def place(request, spark, tmp_path) -> tuple[str, Path]:
    """Return the namespace or path prefix for a result name, and the matching output directory."""
    if request.param == "by path":
        return f"{tmp_path}/a b%/", tmp_path / "a b%"
    namespace = create_unique_namespace(spark, "saves")
    return f"{namespace}.", Path(
        urlparse(spark.catalog.getDatabase(namespace).locationUri).path
    )


def test_failed_save_can_be_retried_and_preserves_existing_results(spark, place):
    (prefix, output_dir), df = (
        place,
        make_points(spark, range(200), [1] * 200).checkpoint(),
    )
    assert fw.save_clusters(df, f"{prefix}earlier")
    before = get_file_mtimes(output_dir)
    with pytest.raises(Exception, match="the disk is full"):
        fw.save_clusters(inject_write_failure(df), f"{prefix}result")
    assert not result_exists(spark, f"{prefix}result")
    assert [entry.name for entry in output_dir.iterdir()] == ["earlier"]

    assert fw.save_clusters(df, f"{prefix}result")
    assert sorted(fw.read_result(spark, f"{prefix}result").collect()) == df.collect()
    assert before.items() <= get_file_mtimes(output_dir).items()
    with pytest.raises(FileExistsError):
        save_table(df, f"{prefix}result")


def test_exactly_one_concurrent_save_succeeds(spark, place):
    prefix, output_dir = place

    def save(label: int) -> bool:
        return fw.save_clusters(
            make_points(spark, range(50), [label] * 50), f"{prefix}result"
        )

    with ThreadPoolExecutor(4) as pool:
        outcomes = list(pool.map(save, range(4)))
    assert sorted(outcomes) == [False, False, False, True]
    assert (
        collect_labels(fw.read_result(spark, f"{prefix}result"))
        == [outcomes.index(True)] * 50
    )
    assert [entry.name for entry in output_dir.iterdir()] == ["result"]


def test_orphaned_staging_dir_is_neither_listed_nor_deleted(spark, tmp_path):
    (orphaned_dir := tmp_path / "_staged-earlier").mkdir()
    assert publish(spark, str(tmp_path / "result"), lambda _: None)
    assert published(spark, str(tmp_path)) == ["result"]
    assert orphaned_dir.exists()


def test_resuming_after_failed_final_write_repeats_no_iterations(
    spark, place, tmp_path
):
    coords = make_blobs(400, [(0, 0), (9, 0), (4, 8)])[0]
    points = make_points(spark, coords).checkpoint()
    centres = make_centres(spark, [0, 1, 2])
    table = f"{place[0]}result"
    progress_dir = str(tmp_path / "progress")
    with pytest.raises(Exception, match="the disk is full"):
        fw.cluster_table_resumably(
            inject_write_failure(points), centres, table, progress_dir
        )
    assert fw.cluster_table_resumably(
        points, centres, table, progress_dir
    ).trace.isEmpty()
    expected = brute_force.run_lloyd(coords, fw.Centres.of(centres).coords)
    assert (
        collect_labels(fw.read_result(spark, table)) == (expected.labels + 1).tolist()
    )


def test_report_builds_from_path_alone_and_cleans_up_intermediate_data(spark, tmp_path):
    table = str(tmp_path / "clusters")
    report_dir = str(tmp_path / "report")
    fw.save_clusters(make_points(spark, [(0, 1), (0, 2), (9, 1)], [1, 1, 2]), table)
    before = get_file_mtimes(
        checkpoint_dir := Path(spark.conf.get("spark.checkpoint.dir"))
    )
    fw.publish_report(spark.newSession(), table, report_dir, {1: "Near"}, "Rest")
    assert get_file_mtimes(checkpoint_dir).keys() <= before.keys()

    score, charts, points = fw.read_report(spark, report_dir)
    assert score.collect() == fw.score_table(fw.read_result(spark, table)).collect()
    expected = [
        ("Clustered", "Near", 2),
        ("Clustered", "Rest", 1),
        ("Unclustered", "People", 2),
    ]
    assert [(row.chart, row.legend, row.n) for row in sorted(charts.collect())] == [
        *expected,
        (*expected[2][:2], 1),
    ]
    assert collect_labels(points, "is_drawn") == [True, False, True]
    with pytest.raises(FileExistsError):
        fw.publish_report(spark, table, report_dir, {})


def make_weekly_points(spark, *weeks: int):
    rows = [
        (10 * week + key, x + 4 * week, 0, MONDAYS[week])
        for week in weeks
        for key, x in enumerate([0, 2, 10])
    ]
    return make_df(
        spark,
        [*rows, (99, 0, 0, None)],
        "pk_col bigint, x_val double, y_val double, week date",
    )


def test_series_catch_up_skips_completed_periods(spark, tmp_path):
    series = fw.ClusterSeries(spark, str(tmp_path), "week")
    centres = make_centres(spark, [0, 5, 500])

    def fail_on_last_week(week: date, written_df) -> None:
        assert (written_df.count(), series.periods()) == (
            3,
            [day for day in MONDAYS if day < week],
        )
        if week == MONDAYS[-1]:
            raise OSError("made up for the test")

    with pytest.raises(OSError, match="made up"):
        series.catch_up(make_weekly_points(spark, 0, 1, 2), centres, fail_on_last_week)
    assert series.read().count() == 6
    before = get_file_mtimes(tmp_path / "periods")

    is_finished = F.col("week") < MONDAYS[-1]
    points = make_weekly_points(spark, 0, 1, 2).checkpoint()
    points = points.withColumn(
        "x_val",
        F.when(is_finished, F.raise_error("was refitted")).otherwise(F.col("x_val")),
    )
    assert series.catch_up(points, centres) == MONDAYS[-1:]
    assert series.catch_up(points, centres) == []
    assert before.items() < get_file_mtimes(tmp_path / "periods").items()
    assert collect_labels(series.read()) == [1, 1, 2] * 3
    assert collect_labels(series.read(), "run_no") == [1] * 6 + [2] * 3
    latest_centres = (
        series.centres().where(~is_finished).select("clust_id", "clust_x_val", "n")
    )
    assert sorted(latest_centres.collect()) == [(1, 9, 2), (2, 18, 1), (3, 500, 0)]


def test_series_requires_valid_centre_and_backfills_late_period_from_previous(
    spark, tmp_path
):
    series = fw.ClusterSeries(spark, str(tmp_path), "week")
    assert (
        series.catch_up(make_weekly_points(spark, 0), make_centres(spark, [(None, 0)]))
        == []
    )
    assert series.read().isEmpty()
    series.catch_up(make_weekly_points(spark, 0, 2), make_centres(spark, [0, 5]))
    assert (
        series.catch_up(make_weekly_points(spark, 0, 1, 2), make_centres(spark, [900]))
        == MONDAYS[1:2]
    )
    assert collect_labels(series.read().where("run_no = 3")) == [1, 1, 2]


def test_refit_versions_only_drifted_groups_and_is_idempotent(spark, tmp_path):
    earlier = START - timedelta(days=1)
    later = START + timedelta(hours=1)
    versions = [
        (1, earlier, 1, 50, 0),
        (1, START, 4, 0, 0),
        (1, START, 7, None, 0),
        (1, START, 9, -900, 0),
    ]
    versions += [(site, START, 1, 0, 0) for site in (2, 3, 4)]
    observations = [(1, earlier, 999, 0), *((1, later, x, 0) for x in range(48, 53))]
    observations += (
        [(2, START, 12, 0)] * 5 + [(3, later, 99, 0)] * 4 + [(5, later, 0, 0)]
    )
    points = make_df(
        spark,
        observations,
        "site_id bigint, seen_at timestamp, x_val double, y_val double",
    )
    store = fw.CentreStore(spark, str(tmp_path), "site_id")
    store.add(original := make_df(spark, versions, SCHEMAS["site_centres"]))
    stale = fw.CentreStore(spark, str(tmp_path), "site_id")

    report = fw.refit_drifted(store, points, "seen_at").drop(
        "valid_from", "clust_y_val"
    )
    refitted = [(1, 4, 50, 5, True, 50, 1.2), (1, 9, -900, 0, True, 50, 1.2)]
    unchanged = [
        (2, 1, 0, 5, False, 12, 12),
        (3, 1, 0, 4, False, 99, 99),
        (4, 1, 0, 0, False, None, None),
    ]
    assert sorted(report.collect()) == refitted + unchanged
    added = [
        (1, later + timedelta(seconds=1), label, x, 0)
        for label, x in ((4, 50), (9, -900))
    ]
    assert sorted(store.read().collect()) == sorted(
        original.union(make_df(spark, added, original.schema)).collect()
    )

    before = get_file_mtimes(tmp_path)
    reopened = fw.CentreStore(spark, str(tmp_path), "site_id")
    assert fw.refit_drifted(reopened, points, "seen_at").where("refitted").isEmpty()
    with pytest.raises(fw.ConcurrentUpdateError):
        stale.add(original)
    assert get_file_mtimes(tmp_path) == before

"""Jobs that keep a clustering up to date or track how it changes."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

import flockwise as fw
from flockwise.functions.geometry import CENTRE_XY, XY
from flockwise.functions.utc import utc_week
from flockwise.jobs import inputs
from flockwise.plans.reuse import reuse_shuffle_output
from flockwise.plans.storage import release, new_result_path
from flockwise.sources.dataset import read_table


def relabel_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one k-means reassignment on a stored copy of ``labelled_points`` and return the old and new labels."""
    table = fw.KeyedTable(spark, new_result_path(spark, "relabelled"), ["pk_col"])
    table.replace(read_table(spark, data_dir, "labelled_points"))
    old_labels = table.read().selectExpr("pk_col", "clust_id AS old_clust_id")
    fw.relabel_table(table)
    return old_labels.join(table.read().select("pk_col", "clust_id"), "pk_col")


def merge_point_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ``labelled_points`` and merge ``point_changes`` into it twice to simulate a retried load."""
    clustering = fw.StoredClustering.create(
        inputs.labelled_points(spark, data_dir), new_result_path(spark, "merged")
    )
    changes = read_table(spark, data_dir, "point_changes")
    clustering.merge(changes)
    clustering.merge(changes)
    return clustering.read()


def refit_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``point_changes`` and refit the hand-labelled clusters from their previous centroids, preserving ids."""
    return fw.refit_after_changes(
        inputs.labelled_points(spark, data_dir),
        read_table(spark, data_dir, "point_changes"),
    )


def refit_drifted_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit sites whose sightings have drifted from their centres, adding new versions to a copy of ``site_centres``.

    The refit runs twice to simulate a retry; the second run is a no-op.
    """
    store = fw.CentreStore(spark, new_result_path(spark, "site_centres"), "site_id")
    store.add(read_table(spark, data_dir, "site_centres"))
    sightings = reuse_shuffle_output(
        inputs.sightings(spark, data_dir, "site_id", "seen_at")
    )
    report = fw.refit_drifted(store, sightings, "seen_at")
    release(fw.refit_drifted(store, sightings, "seen_at"))
    return report


def compare_site_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ``site_centres`` version's fit with its predecessor's on the sightings in its validity period."""
    sightings = inputs.sightings(spark, data_dir, "site_id", "seen_at")
    return fw.compare_versions(
        sightings, read_table(spark, data_dir, "site_centres"), "site_id", "seen_at"
    )


def revert_worse_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back each site's latest version in a copy of ``site_centres`` if it worsened the fit by more than 10%.

    Returns the resulting centres of every site with a ``reverted`` flag.
    """
    store = fw.CentreStore(spark, new_result_path(spark, "site_centres"), "site_id")
    store.add(read_table(spark, data_dir, "site_centres"))
    report = fw.revert_worse(
        store, inputs.sightings(spark, data_dir, "site_id", "seen_at"), "seen_at"
    )
    revert_flags = report.selectExpr("site_id", "reverted_from IS NOT NULL AS reverted")
    return (
        fw.latest_versions(store.read(), "site_id")
        .drop("age")
        .join(revert_flags, "site_id")
    )


def cluster_weekly_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one clustering of the sightings per week and simulate recovery from a failed write.

    The first run fails partway through writing the last week. The retry resumes from the stored state and processes
    only that week. Returns every point with its week, its label and the run that published it.
    """
    sightings = inputs.sightings(
        spark, data_dir, f"{utc_week('seen_at')} AS week_start"
    )
    points = reuse_shuffle_output(sightings.withColumnRenamed("position_id", "pk_col"))
    path = new_result_path(spark, "weekly_clusters")
    weeks_to_fail = set(points.selectExpr("max(week_start)").first())

    def fail_once(week: date, _: DataFrame) -> None:
        if week in weeks_to_fail:
            weeks_to_fail.remove(week)
            raise InterruptedError(f"a rehearsed failure while saving {week}")

    def run_catch_up() -> fw.ClusterSeries:
        series = fw.ClusterSeries(spark, path, "week_start")
        series.catch_up(
            points, inputs.read_centre_set(spark, data_dir, "proposed"), audit=fail_once
        )
        return series

    with suppress(InterruptedError):
        run_catch_up()
    return (
        run_catch_up().read().select("pk_col", "week_start", *XY, "clust_id", "run_no")
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centres that differ between each site's last two versions."""
    before, after = fw.last_change(
        read_table(spark, data_dir, "site_centres"), "site_id"
    )
    changed_centres = fw.snapshot_diff(
        before, after, ["site_id", "clust_id", *CENTRE_XY]
    )
    return changed_centres.select("site_id", "clust_id", "side", *CENTRE_XY)


def align_cluster_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each site's latest centres to those of the previous version so that legends stay consistent."""
    return fw.align_cluster_ids(
        *fw.last_change(read_table(spark, data_dir, "site_centres"), "site_id"),
        "site_id",
    )


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sightings for each cluster transition from the current centres to the proposed ones."""
    current, proposed = (
        inputs.read_centre_set(spark, data_dir, name)
        for name in ("current", "proposed")
    )
    return fw.cluster_migration(inputs.sightings(spark, data_dir), current, proposed)


def centre_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week centroid drift for each site and zone."""
    sightings = inputs.read_zoned_sightings(
        spark, data_dir, "site_id", f"{utc_week('seen_at')} AS week_start"
    )
    return fw.centre_drift(
        sightings, ["site_id", "clust_id"], "week_start"
    ).withColumnRenamed("clust_id", "zone_no")

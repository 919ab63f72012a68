"""Jobs that backfill a streaming table by replaying its source history, with a stop and restart halfway through."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

import flockwise as fw
from flockwise.functions.geometry import XY
from flockwise.jobs import inputs
from flockwise.sources.dataset import read_table


def stream_assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign incoming sightings to the nearest current centre, appending each to the output exactly once."""
    job_factory = partial(
        fw.LabelledSightings, inputs.read_centre_set(spark, data_dir, "current")
    )
    return fw.backfill(
        job_factory, _read_positions(spark, data_dir, "site_id", "seen_at"), "loaded_at"
    )


def stream_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts and mean distances per current cluster, counting rows over an hour late separately."""
    job_factory = partial(
        fw.HourlyCounts, inputs.read_centre_set(spark, data_dir, "current")
    )
    return fw.backfill(
        job_factory, _read_positions(spark, data_dir, "seen_at"), "loaded_at"
    )


def stream_running_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the count and centroid of the points assigned to each ``rough`` centre from the change feed."""
    job_factory = partial(
        fw.RunningCentroids, inputs.read_centre_set(spark, data_dir, "rough")
    )
    return fw.backfill(
        job_factory, read_table(spark, data_dir, "point_changes"), "loaded_at"
    )


def stream_latest_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each person's latest and previous cluster assignment under the current centres."""
    job_factory = partial(
        fw.LatestClusters, inputs.read_centre_set(spark, data_dir, "current")
    )
    return fw.backfill(
        job_factory,
        _read_positions(spark, data_dir, "person_id", "seen_at"),
        "loaded_at",
    )


def stream_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the current centres from each day's sightings, with a decay factor of 0.5 for older days."""
    job_factory = partial(
        fw.DailyCentres, inputs.read_centre_set(spark, data_dir, "current")
    )
    return fw.backfill(job_factory, _read_positions(spark, data_dir), "loaded_at")


def stream_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the sites and days on which incoming sightings have drifted from the site's centres."""
    job_factory = partial(fw.DriftAlerts, read_table(spark, data_dir, "site_centres"))
    return fw.backfill(
        job_factory, _read_positions(spark, data_dir, "site_id", "seen_at"), "loaded_at"
    )


def _read_positions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the raw ``positions`` feed, including duplicates and invalid rows."""
    return read_table(spark, data_dir, "positions").select(
        "position_id", *XY, "loaded_at", *columns
    )

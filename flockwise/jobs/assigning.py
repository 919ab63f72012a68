"""Jobs for the individual k-means steps: random initialization, centroid update and cluster assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import flockwise as fw
from flockwise.functions.geometry import XY
from flockwise.jobs import inputs
from flockwise.sources.dataset import read_table


def random_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row of ``points`` a reproducible random label from 1 to 3."""
    return fw.random_partition(inputs.points(spark, data_dir), 3)


def centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid and size of zones 1 to 8 across all sites, including zones with no sightings."""
    return fw.centroids(inputs.read_zoned_sightings(spark, data_dir), k=8)


def empty_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zones from 1 to 6 that have no sightings, per site."""
    sightings_df = fw.usable(read_table(spark, data_dir, "positions")).selectExpr(
        "site_id", "zone_no AS clust_id"
    )
    return fw.empty_clusters(
        sightings_df, 6, groups=read_table(spark, data_dir, "sites").select("site_id")
    )


def assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sighting to its nearest ``current`` centre (small k) and include the distance."""
    return fw.assign_nearest(
        inputs.sightings(spark, data_dir),
        inputs.read_centre_set(spark, data_dir, "current"),
    ).drop(*XY)


def assign_nearest_large_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sighting to its nearest ``fine`` centre (k in the thousands) and include the distance."""
    return fw.assign_nearest(
        inputs.sightings(spark, data_dir),
        inputs.read_centre_set(spark, data_dir, "fine"),
    ).drop(*XY)


def assign_site_centres_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sighting to the nearest of its site's centres as of the event time."""
    sightings_df = inputs.sightings(spark, data_dir, "site_id", "seen_at")
    labelled_df = fw.assign_as_of(
        sightings_df, read_table(spark, data_dir, "site_centres"), "site_id", "seen_at"
    )
    return labelled_df.drop("seen_at", *XY)


def borderline_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sightings that are nearly equidistant from their two nearest ``proposed`` centres."""
    centres_df = inputs.read_centre_set(spark, data_dir, "proposed")
    return fw.borderline_points(
        inputs.sightings(spark, data_dir), centres_df, ratio=0.9
    ).drop(*XY)

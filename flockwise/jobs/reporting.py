"""Jobs that produce chart data and cluster summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import flockwise as fw
from flockwise.functions.geometry import XY
from flockwise.jobs import inputs
from flockwise.sources.dataset import read_table


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data for the clustered and unclustered scatter plots of ``labelled_points``."""
    return fw.cluster_report(
        fw.as_labelled(read_table(spark, data_dir, "labelled_points"))
    )


def name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the cluster's short display name to each labelled point, defaulting to ``Other``."""
    display_names = inputs.read_legend_set(spark, data_dir, "short")
    return fw.name_clusters(
        inputs.labelled_points(spark, data_dir).drop(*XY),
        display_names,
        default="Other",
    )


def chart_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin sightings within the chart bounds into a 100 by 100 grid, with each cell's count and most frequent zone."""
    grid = fw.density_grid(inputs.sightings(spark, data_dir, "zone_no AS clust_id"))
    return grid.withColumnRenamed("top_clust_id", "top_zone_no")


def chart_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic, unbiased sample of up to 200 sightings per zone so that small zones stay visible."""
    sample = fw.chart_sample(
        inputs.read_zoned_sightings(spark, data_dir).withColumnRenamed(
            "position_id", "pk_col"
        ),
        200,
    )
    return sample.selectExpr(
        "clust_id AS zone_no", "sample_no", "pk_col AS position_id", *XY, "weight"
    )


def cluster_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the convex hull of the ``points`` assigned to each centre in the ``rough`` set."""
    centres = inputs.read_centre_set(spark, data_dir, "rough")
    return fw.cluster_outlines(
        fw.assign_nearest(inputs.points(spark, data_dir), centres)
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each current cluster: size, centroid, radius, and the count and mean age of its distinct people."""
    centres = inputs.read_centre_set(spark, data_dir, "current")
    people = read_table(spark, data_dir, "people")
    labelled = fw.assign_nearest(
        inputs.sightings(spark, data_dir, "person_id"), centres
    )
    return fw.cluster_profiles(labelled, people, "person_id", "age").withColumnRenamed(
        "n_members", "n_people"
    )


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sightings more than three RMS radii from the centroid of their site and zone."""
    outliers = fw.cluster_outliers(
        inputs.read_zoned_sightings(spark, data_dir, "site_id"),
        ["site_id", "clust_id"],
        radii=3,
    )
    return outliers.selectExpr(
        "position_id", "site_id", "clust_id AS zone_no", "dist", "radius"
    )


def cluster_medoids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the medoid of each hand-labelled cluster."""
    return fw.cluster_medoids(inputs.labelled_points(spark, data_dir))


def cluster_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean distance between each pair of hand-labelled clusters to find merge candidates."""
    return fw.cluster_distances(inputs.labelled_points(spark, data_dir))


def cluster_radius_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the radii around each current centre that contain 50%, 90% and 99% of its sightings."""
    centres = inputs.read_centre_set(spark, data_dir, "current")
    return fw.radius_quantiles(
        fw.assign_nearest(inputs.sightings(spark, data_dir), centres), (50, 90, 99)
    )

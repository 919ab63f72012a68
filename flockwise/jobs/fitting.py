"""Jobs for k-means variants and convergence diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import flockwise as fw
from flockwise.functions.geometry import CENTRE_XY, XY
from flockwise.jobs import inputs
from flockwise.sources.catalog import new_table_name, save_table
from flockwise.sources.dataset import read_table


def kmeans_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means initialized from the manual labels and return each point with its final centre."""
    fit = fw.kmeans_from(fw.usable(inputs.labelled_points(spark, data_dir)), "clust_id")
    return fit.with_centres().select(
        "pk_col", "clust_id", *CENTRE_XY, F.lit(fit.steps).alias("n_steps")
    )


def kmeans_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace k-means on all sightings, initialized from the ``current`` centres.

    Return the reassignments, empty clusters and error for each iteration.
    """
    centres_df = inputs.read_centre_set(spark, data_dir, "current")
    return fw.kmeans(
        inputs.sightings(spark, data_dir), init=centres_df, count_moves=True
    ).trace


def kmeans_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means from the ``current`` centres, weighting each sighting by its dwell time in seconds."""
    sightings_df = inputs.sightings(spark, data_dir, "dwell_s").where("dwell_s > 0")
    fit = fw.kmeans(
        sightings_df,
        init=inputs.read_centre_set(spark, data_dir, "current"),
        weight="dwell_s",
    )
    return fit.centres.withColumn("weight", F.col("weight").cast("bigint"))


def kmeans_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run trimmed k-means on ``points``, initialized from the ``rough`` centres.

    The farthest 5% of points are flagged and excluded from centroid updates.
    """
    centres_df = inputs.read_centre_set(spark, data_dir, "rough")
    return fw.kmeans_trimmed(
        inputs.points(spark, data_dir), centres_df, share=0.05
    ).drop(*XY)


def kmeans_stop_on_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means per site from its latest manually placed centres, flagging sites with an empty cluster."""
    centres_df = fw.latest_versions(
        read_table(spark, data_dir, "site_centres"), "site_id"
    )
    return fw.kmeans_until_empty(
        inputs.sightings(spark, data_dir, "site_id"), centres_df, "site_id"
    )


def kmeans_quick_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit six near-optimal centres to all sightings in about three scans, with exact cluster sizes and errors."""
    return fw.quick_fit(inputs.sightings(spark, data_dir), 6).centres.drop("weight")


def kmeans_large_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 256 centres to ``points`` with no empty clusters."""
    return fw.quick_fit(inputs.points(spark, data_dir), 256).centres.drop("weight")


def spread_start_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 32 well-separated rows of ``points`` as initial k-means centres."""
    return fw.spread_start_centres(inputs.points(spark, data_dir), 32)


def point_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all sightings as at most 5,000 weighted points and save them for later fits."""
    return save_table(
        fw.point_summary(inputs.sightings(spark, data_dir), 5_000),
        new_table_name(spark, "point_summary"),
    )

"""Jobs for model selection and cluster validation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

import flockwise as fw
from flockwise.functions.utc import utc_week
from flockwise.jobs import inputs
from flockwise.plans.reuse import reuse_shuffle_output
from flockwise.plans.storage import cached, new_result_path
from flockwise.sources.catalog import new_table_name


def choose_k_by_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ``points`` with k from 2 to 6, score each fit, and save the best fit's labelled points."""
    scores_df, best_fit = fw.choose_k_by_silhouette(
        inputs.points(spark, data_dir), range(2, 7)
    )
    if best_fit is not None:
        fw.save_clusters(best_fit.labelled, new_table_name(spark, "best_k_clusters"))
    return scores_df


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared error on ``points`` for k from 1 to 10."""
    return fw.elbow_curve(inputs.points(spark, data_dir), max_k=10)


def gap_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap statistic of ``points`` against a uniform reference for k from 1 to 8, and select k."""
    return fw.gap_statistic(inputs.points(spark, data_dir), max_k=8)


def choose_k_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each site's sightings with k from 2 to 6, and flag the k with the best silhouette score."""
    return fw.choose_k_per_group(
        inputs.sightings(spark, data_dir, "site_id"), "site_id", range(2, 7)
    )


def kmeans_best_of_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all sightings (k=6) from five random initializations, and save the best fit's labelled points."""
    with cached(
        inputs.sightings(spark, data_dir).withColumnRenamed("position_id", "pk_col")
    ) as points_df:
        runs_df, best_fit = fw.best_of_restarts(points_df, k=6, n_runs=5)
        if best_fit is not None:
            fw.save_clusters(
                best_fit.labelled, new_table_name(spark, "best_run_clusters")
            )
    return runs_df


def consensus_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label ``points`` by consensus of 15 randomly initialized fits (k=3), with each point's agreement rate."""
    return fw.consensus_clusters(inputs.points(spark, data_dir), k=3, n_runs=15)


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each cluster's overlap between weekly fits and the full fit, starting from the ``proposed`` centres."""
    sightings_df = inputs.sightings(
        spark, data_dir, f"{utc_week('seen_at')} AS week_start"
    )
    return fw.cluster_stability(
        sightings_df, inputs.read_centre_set(spark, data_dir, "proposed"), "week_start"
    )


def holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train and test error of k-means, holding out the latest week.

    The model is initialized from the ``proposed`` centres, saved after training, and reloaded for evaluation.
    """
    sightings_df = reuse_shuffle_output(
        inputs.sightings(spark, data_dir, "seen_at").drop("position_id")
    )
    points_df = fw.hold_out_latest(sightings_df, "seen_at", timedelta(hours=168))
    model_path = new_result_path(spark, "model")
    fit = fw.kmeans(
        points_df.where("NOT is_test"),
        init=inputs.read_centre_set(spark, data_dir, "proposed"),
    )
    fw.save_model(fit.centres, model_path)
    return fw.holdout_error(points_df, fw.load_model(spark, model_path))

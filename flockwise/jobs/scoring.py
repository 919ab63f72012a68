"""Jobs that evaluate clustering quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import flockwise as fw
from flockwise.functions.geometry import XY
from flockwise.jobs import inputs
from flockwise.sources.dataset import read_table


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cluster count and exact mean silhouette of the hand-labelled points."""
    return fw.score_table(
        read_table(spark, data_dir, "labelled_points"),
        "pk_col",
        "clust_id",
        "x_val",
        "y_val",
    )


def run_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring requests in ``job_requests`` and report the result of each."""
    return fw.run_score_requests(*inputs.requests(spark, data_dir, "score"))


def cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled point's mean intra-cluster distance, including the point itself."""
    return fw.cohesion(inputs.labelled_points(spark, data_dir))


def separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled point's mean distance to every other cluster."""
    return fw.separation(inputs.labelled_points(spark, data_dir))


def neighbor_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each labelled point's nearest other cluster by mean distance to its members."""
    return fw.neighbor_cluster(inputs.labelled_points(spark, data_dir))


def silhouette_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette of each labelled point to identify poor assignments."""
    return fw.silhouette_samples(inputs.labelled_points(spark, data_dir)).select(
        "pk_col", "clust_id", "a", "b", "s"
    )


def silhouette_textbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of the string labels in ``segment``, excluding self-distances as most tools do."""
    labelled = fw.as_labelled(
        read_table(spark, data_dir, "labelled_points"), cluster="segment"
    )
    return fw.silhouette_score(labelled, include_self=False)


def silhouette_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette statistics per hand-labelled cluster to identify weak clusters."""
    return fw.silhouette_by_cluster(inputs.labelled_points(spark, data_dir))


def silhouette_many_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's exact silhouette on age and height, using home site as a high-cardinality label."""
    people = fw.as_labelled(
        read_table(spark, data_dir, "people"),
        "person_id",
        "age",
        "height_cm",
        "site_id",
    )
    return fw.silhouette_samples(people).selectExpr(
        "pk_col AS person_id", "clust_id AS site_id", "a", "b", "s"
    )


def review_labels_by_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the manual labels against each point's ten nearest labelled neighbours and suggest missing labels."""
    return fw.review_labels(inputs.labelled_points(spark, data_dir), 10).drop(*XY)


def silhouette_many_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette per label in ``embeddings``, using all 64 features."""
    vectors = fw.complete_vectors(
        read_table(spark, data_dir, "embeddings"), "embedding", inputs.EMBEDDING_SIZE
    )
    return fw.vector_silhouette(
        vectors.withColumnRenamed("label", "clust_id")
    ).withColumnRenamed("clust_id", "label")


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean silhouette of the zones over all sightings."""
    return fw.silhouette_estimate(inputs.read_zoned_sightings(spark, data_dir))


def silhouette_samples_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sighting's silhouette, using its zone as the cluster label."""
    scores = fw.silhouette_samples_estimate(
        inputs.read_zoned_sightings(spark, data_dir)
    )
    return scores.selectExpr("position_id", "clust_id AS zone_no", "a", "b", "s")


def silhouette_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean silhouette of each site's zones, for sites of any size."""
    return fw.silhouette_per_group(
        inputs.read_zoned_sightings(spark, data_dir, "site_id"), "site_id"
    )


def silhouette_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette of each site's zones using squared Euclidean distance."""
    return fw.silhouette_squared(
        inputs.read_zoned_sightings(spark, data_dir, "site_id"), "site_id"
    )


def validity_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Calinski-Harabasz and Davies-Bouldin indices of each site's zones."""
    return fw.validity_indices(
        inputs.read_zoned_sightings(spark, data_dir, "site_id"), "site_id"
    )


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between current clusters and device-tagged zones. Returns no rows if there are no centres."""
    centres = fw.Centres.of(inputs.read_centre_set(spark, data_dir, "current"))
    zoned_sightings = inputs.sightings(spark, data_dir, "zone_no").where(
        "zone_no IS NOT NULL"
    )
    agreement = fw.label_agreement(
        fw.assign_nearest(zoned_sightings, centres), "clust_id", "zone_no"
    )
    return agreement if len(centres) else agreement.where("false")

"""End-to-end clustering jobs that read a source table and produce labelled rows."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import flockwise as fw
from flockwise.functions.geometry import XY
from flockwise.functions.numeric import all_finite, deterministic_mean
from flockwise.jobs import inputs
from flockwise.plans.joins import join_small_lookup, with_constants
from flockwise.plans.storage import materialize, new_result_path
from flockwise.sources.catalog import (
    create_unique_namespace,
    new_table_name,
    save_table,
    qualify_table_name,
)
from flockwise.sources.dataset import read_table
from flockwise.sources.generator import DEMO_ROWS

log = logging.getLogger(__name__)


def cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ``points`` (k=3), save the labelled rows to a new table and read it back."""
    table = new_table_name(spark, "point_clusters")
    fw.cluster_table(
        read_table(spark, data_dir, "points"), "id", "x_val", "y_val", 3, table
    )
    return spark.table(table)


def cluster_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people by age and height into a new table, and return its rows with the overall score."""
    people_df = read_table(spark, data_dir, "people")
    table = new_table_name(spark, "people_clusters")
    return with_constants(
        *fw.cluster_and_score(people_df, "person_id", "age", "height_cm", 3, table)
    )


def demo_install_and_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a demo table scaled to the size of ``labelled_points`` in a new namespace, then cluster and score it."""
    namespace = create_unique_namespace(spark, "demo")
    scale = math.ceil(
        read_table(spark, data_dir, "labelled_points").count() / DEMO_ROWS
    )
    demo_df = fw.install_demo(spark, namespace, scale)
    labelled_df, score_df = fw.cluster_and_score(
        demo_df,
        "id",
        "x_val",
        "y_val",
        3,
        qualify_table_name(namespace, "demo_clusters"),
    )
    return with_constants(labelled_df, score_df.select("silhouette"))


def save_clusters_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save two clusterings of ``points`` to the same table, keeping the first, and report whether each was written."""
    points_df = inputs.points(spark, data_dir)
    table = new_table_name(spark, "saved_clusters")
    first_saved, second_saved = (
        fw.save_clusters(
            fw.assign_nearest(
                points_df, inputs.read_centre_set(spark, data_dir, name)
            ).drop("dist"),
            table,
        )
        for name in ("rough", "current")
    )
    return spark.table(table).withColumns(
        {"first_saved": F.lit(first_saved), "second_saved": F.lit(second_saved)}
    )


def cluster_table_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ``points`` from the ``rough`` centres, stop after two iterations, then resume from the checkpoint."""
    points_df = inputs.points(spark, data_dir)
    centres_df = inputs.read_centre_set(spark, data_dir, "rough")
    table = new_table_name(spark, "resumed_clusters")
    checkpoint_path = new_result_path(spark, "progress")
    fw.cluster_table_resumably(
        points_df, centres_df, table, checkpoint_path, stop_after=2
    )
    fit = fw.cluster_table_resumably(points_df, centres_df, table, checkpoint_path)
    return spark.table(table).withColumn("n_steps", F.lit(fit.steps))


def run_cluster_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering requests from ``job_requests`` in a new namespace, and report the outcome of each."""
    requests_df, source_tables = inputs.requests(spark, data_dir, "cluster")
    return fw.run_cluster_requests(
        requests_df, source_tables, create_unique_namespace(spark, "requests")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers (k=3) by balance and average order value, and include the silhouette score.

    The divisors scale both features to a range of about 100 so that neither dominates the distance.
    """
    orders_df = read_table(spark, data_dir, "orders").where(all_finite("o_totalprice"))
    avg_order_df = orders_df.groupBy("o_custkey").agg(
        F.expr(f"{deterministic_mean('o_totalprice')} AS order_value")
    )
    customers_df = read_table(spark, data_dir, "customer").join(
        avg_order_df, F.expr("c_custkey = o_custkey")
    )
    balance = F.col("c_acctbal") / 100
    order_value = F.col("order_value") / 5000
    points_df = materialize(
        fw.prepare_points(
            customers_df, "c_custkey", balance, order_value, check_key=False
        )
    )
    labelled_df = fw.cluster_points(points_df, 3).labelled
    score_df = fw.silhouette_score(labelled_df).select("silhouette")
    return with_constants(labelled_df, score_df).withColumnRenamed(
        "pk_col", "c_custkey"
    )


def cluster_keep_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ``events``, which has no primary key, by hour and value.

    All rows are preserved. Rows missing either feature get a null label.
    """
    coordinates = [
        "double(hour(ts)) AS x_val",
        f"if({all_finite('value')}, value, NULL) AS y_val",
    ]
    events_df = read_table(spark, data_dir, "events")
    return fw.cluster_rows(
        events_df.selectExpr(
            "event_id", "user_id", "event_type", "props", *coordinates
        ),
        3,
    )


def cluster_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people by standardized height and daily steps, and include the centroids in the original units."""
    people_df = read_table(spark, data_dir, "people")
    unscaled_df = fw.prepare_points(
        people_df, "person_id", "height_cm", "daily_steps", check_key=False
    )
    scaled_df = fw.standardize(
        unscaled_df.selectExpr("*", "x_val AS height_cm", "y_val AS daily_steps")
    )
    labelled_df = fw.cluster_points(scaled_df, 3).labelled
    mean_exprs = (
        F.avg(name).alias(f"centre_{name}") for name in ("height_cm", "daily_steps")
    )
    joined_df = join_small_lookup(
        labelled_df,
        labelled_df.groupBy("clust_id").agg(*mean_exprs),
        ["clust_id"],
        "left",
    )
    return joined_df.selectExpr(
        "pk_col AS person_id", *XY, "clust_id", "centre_height_cm", "centre_daily_steps"
    )


def kmeans_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each site's sightings with its own k and save them to one table.

    Sites with an invalid k are recorded in a separate table.
    """
    namespace = create_unique_namespace(spark, "sites")
    sites_df = read_table(spark, data_dir, "sites")
    invalid_sites_table = qualify_table_name(namespace, "sites_with_invalid_k")
    if n_skipped := save_table(
        sites_df.where("k IS NULL OR k < 1"), invalid_sites_table
    ).count():
        log.warning(
            "%d site(s) have no valid k and stay unlabelled; see %s",
            n_skipped,
            invalid_sites_table,
        )
    labelled_df = fw.kmeans_per_group(
        inputs.sightings(spark, data_dir, "site_id"), sites_df, "site_id"
    )
    return save_table(
        labelled_df.select("position_id", "site_id", "clust_id"),
        qualify_table_name(namespace, "site_clusters"),
    )


def cluster_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively bisect ``points`` to depth 3 and return each point's leaf node number."""
    return fw.cluster_hierarchy(inputs.points(spark, data_dir), depth=3).select(
        "pk_col", "node_no"
    )


def kmeans_many_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people by ``traits`` (k=6) and include each person's distance to their centroid."""
    return (
        _fit_traits(spark, data_dir, 6)
        .with_centres()
        .select("person_id", "clust_id", "dist")
    )


def learn_cluster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people by ``traits`` (k=8) and name each cluster from its members' ``known_group`` values."""
    named_df = fw.learn_cluster_names(
        _fit_traits(spark, data_dir, 8).labelled, "known_group"
    )
    return named_df.select(
        "person_id", "clust_id", "given_name", "learned_name", "confidence"
    )


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people by ``traits`` (k=6) and compute the variance explained for each personal measurement."""
    return fw.explained_variance(
        _fit_traits(spark, data_dir, 6).labelled, inputs.PERSONAL_MEASURES
    )


def reduce_and_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people by the first two principal components of ``traits`` and save the result to a new table.

    Return the saved rows with ``kept_share``, the explained variance ratio of the two components combined.
    """
    people_df = read_table(spark, data_dir, "people")
    table = new_table_name(spark, "trait_clusters")
    pca = fw.cluster_vector_table(
        people_df, "person_id", "traits", inputs.N_TRAITS, 3, table
    )
    return spark.table(table).withColumn(
        "kept_share", F.lit(pca.kept_share()).cast("double")
    )


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run density-based clustering on ``points``, label outliers as noise, and save the result to a new table.

    A core point needs 0.1% of all points, and at least five, within a radius of 2.5. The relative threshold keeps
    the clusters independent of table size.
    """
    points_df = read_table(spark, data_dir, "points")
    table = new_table_name(spark, "density_clusters")
    fw.cluster_table_by_density(
        points_df, "id", *XY, table, radius=2.5, min_points=5, min_share=0.001
    )
    return spark.table(table)


def fill_gaps_from_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people with complete measurements, impute missing values by cluster, and save all rows."""
    imputed_df = fw.fill_gaps(
        read_table(spark, data_dir, "people"), "person_id", inputs.PERSONAL_MEASURES, 3
    )
    result_df = imputed_df.select(
        "person_id", "clust_id", *inputs.PERSONAL_MEASURES, "n_filled"
    )
    return save_table(result_df, new_table_name(spark, "completed_people"))


def cluster_publish_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster ``labelled_points``, write the result to a path, and publish its score and chart data.

    Clustering is called twice to simulate a scheduler retry; the second call finds the output and skips fitting.
    Return each point with its short legend, a flag for inclusion in the cluster chart, and the overall silhouette.
    """
    output_dir = new_result_path(spark, "published")
    for _ in range(2):
        fw.cluster_table(
            inputs.labelled_points(spark, data_dir),
            "pk_col",
            *XY,
            3,
            f"{output_dir}/clusters",
        )
    legends_df = inputs.read_legend_set(spark, data_dir, "short")
    report = fw.publish_report(
        spark, f"{output_dir}/clusters", f"{output_dir}/report", legends_df, "Other"
    )
    return with_constants(report.points, report.score.select("silhouette"))


def _fit_traits(spark: SparkSession, data_dir: str, k: int) -> fw.Fit:
    people_df = read_table(spark, data_dir, "people").selectExpr(
        "*", "person_id AS pk_col"
    )
    vectors_df = fw.complete_vectors(people_df, "traits", inputs.N_TRAITS)
    return fw.fit_features(*fw.unpack_vectors(vectors_df, inputs.N_TRAITS), k)

"""Cluster analysis on Spark tables: k-means, silhouette scoring and chart data."""

import sys

from pyspark import cloudpickle

from flockwise.operators.assign import assign_nearest, borderline_points, label_usable
from flockwise.operators.centres import Centres, centroids, empty_clusters
from flockwise.operators.charts import (
    chart_sample,
    cluster_outlines,
    cluster_report,
    clustered_series,
    density_grid,
    mark_drawn,
    unclustered_series,
)
from flockwise.operators.comparing import (
    align_cluster_ids,
    centre_drift,
    cluster_migration,
    snapshot_diff,
)
from flockwise.operators.describing import (
    cluster_outliers,
    cluster_profiles,
    explained_variance,
    learn_cluster_names,
    name_clusters,
    radius_quantiles,
)
from flockwise.operators.filling import fill_gaps
from flockwise.operators.fitting.centre_table import TableFit
from flockwise.operators.fitting.choosing_k import (
    choose_k_by_silhouette,
    elbow_curve,
    gap_statistic,
)
from flockwise.operators.fitting.hierarchy import cluster_hierarchy
from flockwise.operators.fitting.kmeans import (
    Fit,
    cluster_labels,
    cluster_points,
    cluster_rows,
    kmeans,
    kmeans_from,
    random_partition,
)
from flockwise.operators.fitting.per_group import (
    choose_k_per_group,
    kmeans_per_group,
    kmeans_until_empty,
    refit_per_group,
)
from flockwise.operators.fitting.quick_fit import (
    fit_features,
    quick_fit,
    spread_start_centres,
)
from flockwise.operators.fitting.restarts import best_of_restarts, consensus_clusters
from flockwise.operators.fitting.trimmed import kmeans_trimmed
from flockwise.operators.fitting.validation import (
    cluster_stability,
    hold_out_latest,
    holdout_error,
)
from flockwise.operators.points import (
    BadKeyError,
    as_labelled,
    complete_vectors,
    key_violations,
    prepare_points,
    profile_columns,
    standardize,
    unpack_vectors,
    usable,
)
from flockwise.operators.reduction import PrincipalAxes, leading_axes, principal_axes
from flockwise.operators.scoring.estimates import (
    silhouette_estimate,
    silhouette_per_group,
    silhouette_samples_estimate,
)
from flockwise.operators.scoring.indices import (
    label_agreement,
    silhouette_squared,
    validity_indices,
)
from flockwise.operators.scoring.silhouette import (
    cluster_distances,
    cluster_medoids,
    cohesion,
    neighbor_cluster,
    separation,
    silhouette_by_cluster,
    silhouette_samples,
    silhouette_score,
)
from flockwise.operators.scoring.vectors import vector_silhouette
from flockwise.operators.spatial.density import density_clusters
from flockwise.operators.spatial.neighbors import neighbor_distance, review_labels
from flockwise.operators.summary import point_summary
from flockwise.operators.versions import (
    assign_as_of,
    compare_versions,
    last_change,
    latest_versions,
)
from flockwise.sources.catalog import read_result, save_clusters
from flockwise.sources.centre_store import CentreStore, ConcurrentUpdateError
from flockwise.sources.generator import demo_boxes, generate_points
from flockwise.sources.keyed_table import KeyedTable
from flockwise.sources.models import load_model, save_model
from flockwise.sources.sheets import parse_sheets, read_exports
from flockwise.streaming.feeds import backfill, read_feed
from flockwise.streaming.kmeans import DailyCentres
from flockwise.streaming.labelling import LabelledSightings, LatestClusters
from flockwise.streaming.monitoring import DriftAlerts, HourlyCounts, RunningCentroids
from flockwise.workflows.clustering import (
    cluster_and_score,
    cluster_exports,
    cluster_table,
    cluster_table_by_density,
    cluster_table_resumably,
    cluster_vector_table,
    import_sheets,
    install_demo,
    score_table,
)
from flockwise.workflows.drift import refit_drifted, revert_worse
from flockwise.workflows.maintenance import (
    StoredClustering,
    refit_after_changes,
    relabel_table,
)
from flockwise.workflows.reports import Report, publish_report, read_report
from flockwise.workflows.requests import run_cluster_requests, run_score_requests
from flockwise.workflows.series import ClusterSeries

# Pickle the few executor-side functions by value, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "BadKeyError",
    "CentreStore",
    "Centres",
    "ClusterSeries",
    "ConcurrentUpdateError",
    "DailyCentres",
    "DriftAlerts",
    "Fit",
    "HourlyCounts",
    "KeyedTable",
    "LabelledSightings",
    "LatestClusters",
    "PrincipalAxes",
    "Report",
    "RunningCentroids",
    "StoredClustering",
    "TableFit",
    "align_cluster_ids",
    "as_labelled",
    "assign_as_of",
    "assign_nearest",
    "backfill",
    "best_of_restarts",
    "borderline_points",
    "centre_drift",
    "centroids",
    "chart_sample",
    "choose_k_by_silhouette",
    "choose_k_per_group",
    "cluster_and_score",
    "cluster_distances",
    "cluster_exports",
    "cluster_hierarchy",
    "cluster_labels",
    "cluster_medoids",
    "cluster_migration",
    "cluster_outliers",
    "cluster_outlines",
    "cluster_points",
    "cluster_profiles",
    "cluster_report",
    "cluster_rows",
    "cluster_stability",
    "cluster_table",
    "cluster_table_by_density",
    "cluster_table_resumably",
    "cluster_vector_table",
    "clustered_series",
    "cohesion",
    "compare_versions",
    "complete_vectors",
    "consensus_clusters",
    "demo_boxes",
    "density_clusters",
    "density_grid",
    "elbow_curve",
    "empty_clusters",
    "explained_variance",
    "fill_gaps",
    "fit_features",
    "gap_statistic",
    "generate_points",
    "hold_out_latest",
    "holdout_error",
    "import_sheets",
    "install_demo",
    "key_violations",
    "kmeans",
    "kmeans_from",
    "kmeans_per_group",
    "kmeans_trimmed",
    "kmeans_until_empty",
    "label_agreement",
    "label_usable",
    "last_change",
    "latest_versions",
    "leading_axes",
    "learn_cluster_names",
    "load_model",
    "mark_drawn",
    "name_clusters",
    "neighbor_cluster",
    "neighbor_distance",
    "parse_sheets",
    "point_summary",
    "prepare_points",
    "principal_axes",
    "profile_columns",
    "publish_report",
    "quick_fit",
    "radius_quantiles",
    "random_partition",
    "read_exports",
    "read_feed",
    "read_report",
    "read_result",
    "refit_after_changes",
    "refit_drifted",
    "refit_per_group",
    "relabel_table",
    "revert_worse",
    "review_labels",
    "run_cluster_requests",
    "run_score_requests",
    "save_clusters",
    "save_model",
    "score_table",
    "separation",
    "silhouette_by_cluster",
    "silhouette_estimate",
    "silhouette_per_group",
    "silhouette_samples",
    "silhouette_samples_estimate",
    "silhouette_score",
    "silhouette_squared",
    "snapshot_diff",
    "spread_start_centres",
    "standardize",
    "unclustered_series",
    "unpack_vectors",
    "usable",
    "validity_indices",
    "vector_silhouette",
]

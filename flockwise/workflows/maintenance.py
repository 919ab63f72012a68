"""Incremental maintenance of a stored clustering as its points change.

A *change* has ``change_id``, ``pk_col``, ``is_delete``, new coordinates and ``changed_at``. For each key, only
the change with the latest ``changed_at``, then the highest ``change_id``, applies, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockwise.functions.geometry import CENTRE_XY, XY
from flockwise.functions.numeric import exprs, all_finite
from flockwise.operators.assign import assign_nearest, label_usable
from flockwise.operators.centres import centroids
from flockwise.operators.fitting.kmeans import kmeans_from
from flockwise.operators.points import usable
from flockwise.plans.storage import materialize, working_data
from flockwise.sources.keyed_table import KeyedTable
from flockwise.sources.models import load_model, save_model


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per key, with its ``stamp`` and ``is_live`` (not deleted, with finite coordinates)."""
    latest_change = F.expr(
        "max(struct(struct(changed_at, change_id) AS stamp, is_delete, x_val, y_val)) AS newest"
    )
    return (
        changes.groupBy("pk_col")
        .agg(latest_change)
        .selectExpr("pk_col", "newest.*")
        .selectExpr(
            "pk_col",
            *XY,
            "stamp",
            f"NOT is_delete AND {all_finite(*XY)} IS TRUE AS is_live",
        )
    )


def relabel_table(table: KeyedTable) -> None:
    """Reassign each valid row of a labelled table to the nearest centroid. Only changed rows are upserted."""
    rows = table.read()
    points = usable(rows).selectExpr(*XY, "struct(*) AS stored")
    changed = assign_nearest(points, centroids(usable(rows))).where(
        "NOT clust_id <=> stored.clust_id"
    )
    table.upsert(
        changed.select(
            F.col("stored").withField("clust_id", F.col("clust_id")).alias("row")
        ).select("row.*")
    )


def refit_after_changes(labelled: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes to a labelled table and warm-start k-means from its previous centroids to keep cluster ids stable.

    Returns one row per previous centroid: its new coordinates, the cluster size ``n``, and ``n_stayed``, the number
    of points that remained in the cluster.
    """
    previous = labelled.selectExpr(
        "pk_col", "struct(x_val, y_val) AS old", "clust_id AS old_clust_id"
    )
    coords_expr = "CASE WHEN is_live THEN struct(x_val, y_val) WHEN is_live IS NULL THEN old END AS place"
    merged = previous.join(get_latest_changes(changes), "pk_col", "full").selectExpr(
        "old_clust_id", coords_expr
    )
    points = materialize(usable(merged.select("old_clust_id", "place.*")))
    fit = kmeans_from(points, centroids(usable(labelled)))
    retained = fit.labelled.groupBy("clust_id").agg(
        F.expr("count_if(clust_id = old_clust_id) AS n_stayed")
    )
    return (
        fit.centres.select("clust_id", *CENTRE_XY, "n")
        .join(retained, "clust_id", "left")
        .fillna(0, ["n_stayed"])
    )


class StoredClustering:
    """Labelled points stored with their centroids, so that changed points can be labelled without a refit.

    Each row records the version (``stamp``) of its latest change, and deleted keys are kept as tombstones. Merges
    are therefore idempotent and independent of batch order. Rows are only deduplicated by key on read or during
    compaction, so the cost of a merge depends on the number of changes, not on the table size.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._model_folder = f"{folder}/centres"
        self._rows = KeyedTable(
            spark, f"{folder}/points", ["pk_col"], combine=_get_latest_rows
        )

    @classmethod
    def create(cls, labelled: DataFrame, folder: str) -> StoredClustering:
        """Store the valid rows of ``labelled`` and their cluster centroids."""
        clustering = cls(labelled.sparkSession, folder)
        null_stamp_expr = (
            "CAST(NULL AS struct<changed_at: timestamp, change_id: bigint>) AS stamp"
        )
        flags = ["true AS is_live", "true AS is_original"]
        rows = usable(labelled).selectExpr(
            "pk_col", *XY, "clust_id", null_stamp_expr, *flags
        )
        save_model(centroids(rows), clustering._model_folder)
        clustering._rows.replace(rows)
        return clustering

    def merge(self, changes: DataFrame) -> None:
        """Upsert changes. A change takes effect only if it is newer than the stored row for its key."""
        with working_data():
            labelled = label_usable(
                get_latest_changes(changes), load_model(self._spark, self._model_folder)
            )
            rows = labelled.selectExpr(
                "pk_col", *XY, "clust_id", "stamp", "is_live", "false AS is_original"
            )
            self._rows.upsert(rows)

    def read(self) -> DataFrame:
        """Return the live labelled points with their ``origin``: ``kept``, ``updated`` or ``inserted``."""
        origin = "CASE WHEN stamp IS NULL THEN 'kept' WHEN is_original THEN 'updated' ELSE 'inserted' END AS origin"
        return (
            self._rows.read()
            .where("is_live")
            .selectExpr("pk_col", *XY, "clust_id", origin)
        )


def _get_latest_rows(rows: DataFrame) -> DataFrame:
    """Return the latest row per key by ``stamp`` (null is oldest), flagging keys present in the initial table."""
    aggs = exprs(
        "max(struct(stamp, x_val, y_val, clust_id, is_live)) AS row",
        "bool_or(is_original) AS is_original",
    )
    return rows.groupBy("pk_col").agg(*aggs).select("pk_col", "row.*", "is_original")

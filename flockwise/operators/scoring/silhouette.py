"""Exact silhouette coefficient (Rousseeuw, 1987) and related metrics for labelled 2D points.

For a point, ``a`` is its mean Euclidean distance to its own cluster, ``b`` is its minimum mean distance to
another cluster, and ``s`` is ``(b - a) / max(a, b)``, or 0 if both are 0.

By default ``a`` includes the point itself, so a singleton cluster scores 1. With ``include_self=False``
the point is excluded and a singleton cluster scores 0, as in most other tools.

Labels may have any atomic type. Rows with a null label or without finite coordinates are dropped. Use
:func:`flockwise.as_labelled` for a table with different column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.geometry import silhouette_coefficient
from flockwise.functions.numeric import exprs, deterministic_mean
from flockwise.operators.scoring.distances import (
    LOCATION,
    aggregate_locations,
    mean_distances,
)
from flockwise.operators.scoring.pruning import pruned_mean_distances
from flockwise.plans.joins import join_lookup
from flockwise.plans.ordering import exact_median
from flockwise.plans.storage import materialize

# Values within this tolerance are treated as equal, so floating-point error never breaks a tie.
_TIE_TOLERANCE = 1e-9
_IS_OWN_CLUSTER = "other_clust_id = clust_id"


def cohesion(labelled: DataFrame, include_self: bool = True) -> DataFrame:
    """Return each point's mean intra-cluster distance as ``(pk_col, clust_id, a)``."""
    intra_dists = mean_distances(aggregate_locations(labelled), own_only=True)
    per_location = intra_dists.selectExpr(
        *LOCATION, f"coalesce({_intra_cluster_distance_sql(include_self)}, 0D) AS a"
    )
    return join_lookup(labelled, per_location, LOCATION).select(
        "pk_col", "clust_id", "a"
    )


def separation(labelled: DataFrame) -> DataFrame:
    """Return each point's mean distance to every other cluster as ``(pk_col, other_clust_id, mean_dist)``."""
    inter_dists = (
        mean_distances(aggregate_locations(labelled))
        .where(f"NOT {_IS_OWN_CLUSTER}")
        .drop("n", "other_n")
    )
    return join_lookup(labelled, inter_dists, LOCATION).select(
        "pk_col", "other_clust_id", "mean_dist"
    )


def neighbor_cluster(labelled: DataFrame) -> DataFrame:
    """Return each point's nearest other cluster by mean distance as ``(pk_col, other_clust_id, b)``.

    Ties are broken by the lowest label.
    """
    per_location = (
        pruned_mean_distances(aggregate_locations(labelled), _TIE_TOLERANCE)
        .where(f"NOT {_IS_OWN_CLUSTER}")
        .selectExpr(
            "*", f"min(mean_dist) OVER (PARTITION BY {', '.join(LOCATION)}) AS b"
        )
        .where(f"mean_dist <= b + {_TIE_TOLERANCE}")
        .groupBy(*LOCATION, "b")
        .agg(F.expr("min(other_clust_id) AS other_clust_id"))
    )
    return join_lookup(labelled, per_location, LOCATION).select(
        "pk_col", "other_clust_id", "b"
    )


def silhouette_samples(labelled: DataFrame, include_self: bool = True) -> DataFrame:
    """Add ``a``, ``b`` and ``s`` to every point. The result is empty if there are fewer than two clusters."""
    scores = score_locations(aggregate_locations(labelled), include_self).drop("n")
    return join_lookup(labelled, scores, LOCATION).select(
        *labelled.columns, "a", "b", "s"
    )


def silhouette_score(labelled: DataFrame, include_self: bool = True) -> DataFrame:
    """Return one row with ``k``, the distinct label count over all input rows, and ``silhouette``, the mean ``s``.

    The mean is null if fewer than two clusters have valid points.
    """
    mean_score = score_locations(aggregate_locations(labelled), include_self).agg(
        F.expr(deterministic_mean("s", "n"))
    )
    return labelled.agg(F.expr("count(DISTINCT clust_id) AS k")).withColumn(
        "silhouette", mean_score.scalar()
    )


def silhouette_by_cluster(labelled: DataFrame, include_self: bool = True) -> DataFrame:
    """Return each cluster's size, number of members with a negative silhouette, and summary statistics of ``s``."""
    scores = materialize(score_locations(aggregate_locations(labelled), include_self))
    cluster_stats = scores.groupBy("clust_id").agg(
        *exprs(
            "sum(n) AS n",
            f"sum(if(s < -{_TIE_TOLERANCE}, n, 0)) AS n_negative",
            f"{deterministic_mean('s', 'n')} AS mean_s",
            "min(s) AS min_s",
            "max(s) AS max_s",
        )
    )
    with_median = cluster_stats.join(
        exact_median(scores, "clust_id", "s", "n"), "clust_id"
    )
    return with_median.selectExpr(
        "clust_id", "n", "n_negative", "mean_s", "min_s", "median AS median_s", "max_s"
    )


def cluster_medoids(labelled: DataFrame) -> DataFrame:
    """Return each cluster's medoid, the member with the smallest ``mean_dist`` to all ``n`` members.

    Ties are broken by the lowest primary key.
    """
    intra_dists = materialize(
        mean_distances(aggregate_locations(labelled), own_only=True)
    )
    min_dists = intra_dists.groupBy("clust_id").agg(F.expr("min(mean_dist) AS least"))
    candidates = join_lookup(intra_dists, min_dists, ["clust_id"]).where(
        f"mean_dist <= least + {_TIE_TOLERANCE}"
    )
    return (
        join_lookup(
            labelled,
            candidates.selectExpr(*LOCATION, "mean_dist", "other_n AS n"),
            LOCATION,
        )
        .groupBy("clust_id")
        .agg(F.expr("min(struct(pk_col, x_val, y_val, mean_dist, n)) AS medoid"))
        .select("clust_id", "medoid.*")
    )


def cluster_distances(labelled: DataFrame) -> DataFrame:
    """Return the ``mean_dist`` between members and the ``overlap`` for every pair of clusters.

    Overlap is the pair's average intra-cluster distance divided by its inter-cluster distance. It is near 0 for
    well-separated clusters, and 1 for clusters that overlap completely and could be merged.
    """
    pair_dists = materialize(
        mean_distances(aggregate_locations(labelled))
        .where("clust_id <= other_clust_id")
        .groupBy("clust_id", "other_clust_id")
        .agg(F.expr(f"{deterministic_mean('mean_dist', 'n')} AS mean_dist"))
    )
    intra_dists = pair_dists.where(_IS_OWN_CLUSTER)
    overlap_sql = "coalesce(try_divide((own + other) / 2, mean_dist), 1D) AS overlap"
    return (
        pair_dists.where(f"NOT {_IS_OWN_CLUSTER}")
        .join(intra_dists.selectExpr("clust_id", "mean_dist AS own"), "clust_id")
        .join(
            intra_dists.selectExpr("other_clust_id", "mean_dist AS other"),
            "other_clust_id",
        )
        .selectExpr("clust_id", "other_clust_id", "mean_dist", overlap_sql)
    )


def score_locations(locations: DataFrame, include_self: bool = True) -> DataFrame:
    """Compute ``a``, ``b`` and ``s`` for each location that has a neighbouring cluster."""
    a_sql = (
        f"max(if({_IS_OWN_CLUSTER}, {_intra_cluster_distance_sql(include_self)}, NULL))"
    )
    b_sql = f"min(if({_IS_OWN_CLUSTER}, NULL, mean_dist))"
    return (
        pruned_mean_distances(locations, _TIE_TOLERANCE)
        .groupBy(*LOCATION, "n")
        .agg(*exprs(f"{a_sql} AS a", f"{b_sql} AS b"))
        .where("b IS NOT NULL")
        .selectExpr(
            *LOCATION,
            "n",
            "coalesce(a, 0D) AS a",
            "b",
            f"coalesce({silhouette_coefficient('a', 'b')}, 0D) AS s",
        )
    )


def _intra_cluster_distance_sql(include_self: bool) -> str:
    """Return the SQL expression for ``a``, which is null for a singleton cluster if ``include_self`` is false."""
    return (
        "mean_dist" if include_self else "try_divide(mean_dist * other_n, other_n - 1)"
    )

"""Clustering metrics computed from per-cluster aggregates, so they are exact and scale linearly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.geometry import (
    CENTRE_XY,
    XY,
    distance,
    fields,
    silhouette_coefficient,
    squared_distance,
)
from flockwise.functions.numeric import exprs
from flockwise.operators.centres import cluster_moments
from flockwise.plans.joins import Lookup, join_lookup
from flockwise.plans.limits import BROADCAST_ROWS, GROUP_ROWS, task_count
from flockwise.plans.reuse import reuse_shuffle_output
from flockwise.plans.storage import materialize_parquet

# Squared errors and centroid distances below this threshold are treated as zero.
_EPSILON = 1e-9
# Each task shuffles one row of partial moments per cluster it sees, about the size of five points. A group with a few
# clusters needs this many points per task before map-side aggregation is cheaper than shuffling the points.
_MIN_POINTS_TO_AGGREGATE = 16


def silhouette_squared(labelled: DataFrame, group_col: str) -> DataFrame:
    """Return ``n``, ``k`` and the mean squared-Euclidean silhouette (null for a single cluster) for each group.

    A point's mean squared distance to a cluster is its squared distance to the centroid plus the cluster's variance.
    """
    mean_sq_dist = f"{squared_distance(XY, fields('c', CENTRE_XY))} + c.variance"
    return (
        _with_cluster_moments(labelled.select(group_col, "clust_id", *XY), group_col)
        .selectExpr(
            group_col,
            "bigint(size(clusters)) AS k",
            f"array_min(transform(clusters, c -> if(c.clust_id = clust_id, {mean_sq_dist}, NULL))) AS a",
            f"array_min(transform(clusters, c -> if(c.clust_id = clust_id, NULL, {mean_sq_dist}))) AS b",
        )
        .groupBy(group_col)
        .agg(
            *exprs(
                "count(*) AS n",
                "max(k) AS k",
                f"avg({silhouette_coefficient('a', 'b')}) AS silhouette",
            )
        )
    )


def validity_indices(labelled: DataFrame, group_col: str) -> DataFrame:
    """Return ``n``, ``k``, ``calinski_harabasz`` (higher is better) and ``davies_bouldin`` (lower is better) per group.

    An index is null where it is undefined: for a single cluster, zero within-cluster variance, or coincident centroids.
    """
    keys = [group_col, "clust_id"]
    labelled = reuse_shuffle_output(labelled.select(*keys, *XY))
    cluster_stats = (
        join_lookup(labelled, cluster_moments(labelled, keys), keys)
        .groupBy(*keys, "n", *CENTRE_XY, "variance")
        .agg(F.expr(f"avg({distance(XY, CENTRE_XY)}) AS spread"))
    )
    centroid = fields("c", CENTRE_XY)
    other_centroid = fields("o", CENTRE_XY)
    centroid_dist = distance(centroid, other_centroid)
    ratio = f"if({centroid_dist} <= {_EPSILON}, double('inf'), (c.spread + o.spread) / {centroid_dist})"
    max_ratio = f"array_max(transform(filter(clusters, o -> o.clust_id != c.clust_id), o -> {ratio}))"
    return (
        _collect_clusters_per_group(cluster_stats, group_col)
        .selectExpr(
            "*",
            f"bigint({_sum_over_clusters_sql('c.n')}) AS n",
            "bigint(size(clusters)) AS k",
        )
        .selectExpr(
            "*",
            *(
                f"{_sum_over_clusters_sql(f'c.n * {mean}')} / n AS {name}"
                for mean, name in zip(centroid, XY, strict=True)
            ),
        )
        .selectExpr(
            "*",
            f"{_sum_over_clusters_sql('c.n * c.variance')} AS inside",
            f"{_sum_over_clusters_sql(f'c.n * {squared_distance(centroid, XY)}')} AS across",
            f"{_sum_over_clusters_sql(max_ratio)} / k AS likeness",
        )
        .selectExpr(
            group_col,
            "n",
            "k",
            f"if(k > 1 AND inside >= {_EPSILON}, across / (k - 1) / (inside / (n - k)), NULL) AS calinski_harabasz",
            "nullif(likeness, double('inf')) AS davies_bouldin",
        )
    )


def label_agreement(df: DataFrame, label_col: str, other_label_col: str) -> DataFrame:
    """Compare two labellings and return one row with ``n``, ``rand_index``, ``adjusted_rand`` and ``purity``.

    Pair counts come from the contingency table. Purity matches each value of ``label_col`` to its
    most frequent value of ``other_label_col``. A metric is null if its denominator is zero.
    """
    contingency = df.groupBy(
        F.col(label_col).alias("one"), F.col(other_label_col).alias("other")
    ).count()
    marginals = contingency.cube("one", "other").agg(
        *exprs(
            "grouping_id() AS level",
            "CAST(sum(count) AS decimal(16)) AS n",
            "max(count) AS top",
        )
    )
    # Grouping IDs for counting ordered row pairs: those sharing both labels, the first, the second, and all pairs.
    grouping_ids = {"in_both": 0, "in_one": 1, "in_other": 2, "pairs": 3}
    pair_counts = (
        f"sum(n * (n - 1)) FILTER (WHERE level = {level}) AS {name}"
        for name, level in grouping_ids.items()
    )
    totals = marginals.agg(
        *exprs(
            *pair_counts,
            "coalesce(bigint(max(n)), 0) AS n",
            "sum(top) FILTER (WHERE level = 1) AS matched",
        )
    )
    expected = "double(in_one) * try_divide(double(in_other), double(pairs))"
    return totals.selectExpr(
        "n",
        "try_divide(double(pairs - in_one - in_other + 2 * in_both), double(pairs)) AS rand_index",
        f"try_divide(double(in_both) - {expected}, double(in_one + in_other) / 2 - {expected}) AS adjusted_rand",
        "try_divide(matched, n) AS purity",
    )


def _with_cluster_moments(labelled: DataFrame, group_col: str) -> DataFrame:
    """Add a ``clusters`` array with the moments of every cluster in the point's group, dropping null groups.

    Each small group is shuffled to a single task for both the aggregation and the join. Large groups use map-side
    aggregation followed by a lookup join, so no single task has to hold a whole large group.
    """

    def collect_moments(points: DataFrame) -> DataFrame:
        return _collect_clusters_per_group(
            cluster_moments(points, [group_col, "clust_id"]), group_col
        )

    spark = labelled.sparkSession
    labelled = materialize_parquet(labelled.where(f"{group_col} IS NOT NULL"))
    group_sizes = reuse_shuffle_output(
        labelled.groupBy(group_col).agg(F.count("*").alias("_n"))
    )
    is_small = F.col("_n") <= min(
        _MIN_POINTS_TO_AGGREGATE * task_count(spark), GROUP_ROWS.of(spark)
    )
    large_groups = Lookup(group_sizes.where(~is_small).select(group_col), [group_col])

    # Each task builds a hash table of its clusters, so use enough partitions to keep it within the broadcast limit.
    n_small_rows = (
        group_sizes.where(is_small).selectExpr("coalesce(sum(_n), 0)").first()[0]
    )
    n_partitions = max(task_count(spark), n_small_rows // BROADCAST_ROWS.of(spark) + 1)
    small_df = large_groups.attach_to(labelled, "left_anti").repartition(
        n_partitions, group_col
    )
    large_df = large_groups.attach_to(labelled, "left_semi")
    joined = small_df.join(collect_moments(small_df).hint("shuffle_hash"), group_col)
    return joined.unionByName(
        join_lookup(
            large_df, collect_moments(large_df), [group_col], size="size(clusters)"
        )
    )


def _collect_clusters_per_group(clusters: DataFrame, group_col: str) -> DataFrame:
    struct_fields = ", ".join(name for name in clusters.columns if name != group_col)
    return clusters.groupBy(group_col).agg(
        F.expr(f"sort_array(collect_list(struct({struct_fields}))) AS clusters")
    )


def _sum_over_clusters_sql(term: str) -> str:
    return f"aggregate(clusters, 0D, (total, c) -> total + {term})"

"""Descriptive statistics, outlier detection and naming for clusters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.geometry import CENTRE_XY, XY, distance
from flockwise.functions.numeric import (
    exprs,
    all_finite,
    literal,
    deterministic_mean,
    variance,
)
from flockwise.operators.centres import cluster_moments
from flockwise.operators.points import column_of
from flockwise.plans.joins import join_lookup
from flockwise.plans.reuse import reuse_shuffle_output

# Accuracy for percentile_approx. The relative rank error is about 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def cluster_profiles(
    labelled: DataFrame, members: DataFrame, member_key: str, value_col: str
) -> DataFrame:
    """Return each cluster's size, ``share`` of all points, mean, ``radius`` and member statistics.

    ``n_members`` counts the distinct values of ``member_key``. ``mean_<value_col>`` averages that column of
    ``members``, counting each member once per cluster.
    """
    labelled = reuse_shuffle_output(labelled.select("clust_id", member_key, *XY))
    moments = reuse_shuffle_output(cluster_moments(labelled, ["clust_id"]))
    member_stats = (
        labelled.select("clust_id", member_key)
        .dropna()
        .distinct()
        .join(members.select(member_key, value_col), member_key, "left")
        .groupBy("clust_id")
        .agg(
            F.count("*").alias("n_members"), F.avg(value_col).alias(f"mean_{value_col}")
        )
    )
    profiles = moments.select(
        "clust_id",
        "n",
        (F.col("n") / moments.agg(F.sum("n")).scalar()).alias("share"),
        *exprs(
            "clust_x_val AS mean_x", "clust_y_val AS mean_y", "sqrt(variance) AS radius"
        ),
    )
    return profiles.join(member_stats, "clust_id", "left").fillna(0, ["n_members"])


def cluster_outliers(
    labelled: DataFrame, cluster_keys: Sequence[str] = ("clust_id",), radii: float = 3.0
) -> DataFrame:
    """Return the points farther from their cluster's mean than ``radii`` times its root mean square ``radius``."""
    labelled = reuse_shuffle_output(labelled)
    # By Markov's inequality, a cluster with at most radii**2 points cannot contain an outlier.
    clusters = (
        cluster_moments(labelled, cluster_keys)
        .where(f"n > {literal(radii**2)}")
        .drop("n")
    )
    return (
        join_lookup(labelled, clusters, cluster_keys)
        .selectExpr(
            *labelled.columns,
            f"{distance(XY, CENTRE_XY)} AS dist",
            "sqrt(variance) AS radius",
        )
        .where(f"dist - {literal(radii)} * radius > 1e-9")
    )


def radius_quantiles(
    assigned: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each cluster's size ``n`` and approximate percentiles of ``dist``, named ``p50``, ``p90`` and so on."""
    quantiles = [percentile / 100 for percentile in percentiles]
    radii = F.percentile_approx("dist", quantiles, _QUANTILE_ACCURACY).alias("radii")
    radius_exprs = (
        f"radii[{i}] AS p{int(percentile)}" for i, percentile in enumerate(percentiles)
    )
    return (
        assigned.groupBy("clust_id")
        .agg(F.expr("count(*) AS n"), radii)
        .selectExpr("clust_id", "n", *radius_exprs)
    )


def explained_variance(labelled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count of finite values ``n`` and the between-cluster ``share`` of their variance.

    Columns with the highest share separate the clusters best. A constant column has a null share, and a column
    with no finite values is omitted.
    """
    values = labelled.select(
        "clust_id", *(column_of(name).cast("double").alias(name) for name in columns)
    )
    cluster_stats = (
        values.unpivot("clust_id", None, "column_name", "value")
        .where(f"clust_id IS NOT NULL AND {all_finite('value')}")
        .groupBy("column_name", "clust_id")
        .agg(
            *exprs(
                "count(*) AS n",
                f"{deterministic_mean('value')} AS mean",
                f"{variance('value')} AS variance",
            )
        )
    )
    between_ss = "(sum(n * shift * shift) - pow(sum(n * shift), 2) / sum(n))"
    return (
        cluster_stats.selectExpr(
            "*", "mean - max_by(mean, n) OVER (PARTITION BY column_name) AS shift"
        )
        .groupBy("column_name")
        .agg(
            *exprs(
                "sum(n) AS n",
                f"try_divide({between_ss}, {between_ss} + sum(n * variance)) AS share",
            )
        )
    )


def name_clusters(
    labelled: DataFrame, names: Mapping[int, str] | DataFrame, default: str
) -> DataFrame:
    """Add a ``legend`` column with the cluster's name, or ``default`` if it has none.

    ``names`` is a mapping, or a DataFrame with one ``legend`` per ``clust_id``.
    """
    if isinstance(names, DataFrame):
        joined = join_lookup(
            labelled.drop("legend"),
            names.select("clust_id", "legend"),
            ["clust_id"],
            "left",
        )
        return joined.select(
            *labelled.drop("legend").columns,
            F.coalesce("legend", F.lit(default)).alias("legend"),
        )
    name_exprs = (
        F.when(F.col("clust_id") == label, F.lit(name)) for label, name in names.items()
    )
    return labelled.withColumn("legend", F.coalesce(*name_exprs, F.lit(default)))


def learn_cluster_names(labelled: DataFrame, name_col: str) -> DataFrame:
    """Name each cluster after the most frequent non-blank value of ``name_col`` among its members.

    Adds ``given_name`` (``name_col``, trimmed and lowercased), ``learned_name`` (ties are broken by code point
    order) and ``confidence`` (the learned name's share of the cluster's given names).
    """
    normalized = labelled.withColumn(
        "given_name", F.nullif(F.lower(F.trim(name_col)), F.lit(""))
    )
    top_names = (
        normalized.where("given_name IS NOT NULL")
        .groupBy("clust_id", "given_name")
        .count()
        .groupBy("clust_id")
        .agg(
            F.expr("min_by(given_name, struct(-count, given_name)) AS learned_name"),
            F.expr("max(count) / sum(count) AS confidence"),
        )
    )
    return join_lookup(normalized, top_names, ["clust_id"], "left")

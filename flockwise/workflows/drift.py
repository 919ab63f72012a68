"""Detect groups whose centres no longer fit their points, and refit or revert only those groups."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.geometry import CENTRE_XY, XY
from flockwise.functions.numeric import exprs, all_finite, literal, deterministic_sum
from flockwise.operators.assign import assign_from_array
from flockwise.operators.centres import pack_centres
from flockwise.operators.fitting.per_group import refit_per_group
from flockwise.operators.versions import (
    compare_versions,
    latest_versions,
    get_previous_centres,
)
from flockwise.plans.joins import join_lookup
from flockwise.plans.reuse import reuse_shuffle_output
from flockwise.plans.storage import materialize, working_data
from flockwise.sources.centre_store import CentreStore

log = logging.getLogger(__name__)

_NEXT_START_SQL = "last_seen + INTERVAL 1 SECOND"


def refit_drifted(
    store: CentreStore,
    points: DataFrame,
    time_col: str,
    min_points: int = 5,
    max_mean_dist: float = 12.0,
) -> DataFrame:
    """Refit the groups that have drifted, add their new centres to ``store``, and report on every group.

    Each group is evaluated on the points with ``time_col`` at or after its latest version's ``valid_from``. It has
    drifted if there are at least ``min_points`` and their mean distance to the nearest centre exceeds
    ``max_mean_dist``. K-means is then warm-started from that version, preserving cluster ids. The new version takes
    effect one second after the last of those points, so a rerun has no points to evaluate it on and adds nothing.

    Returns the valid centres of each group's latest version, read back from the store, with the cluster size ``n`` and
    the group's ``refitted``, ``old_mean_dist`` and ``new_mean_dist``. The distances are null if it has no points.
    """
    group_col = store.group
    with working_data() as retain:
        current_centres = materialize(_read_latest_centres(store))
        recent_points = _assign_labels(
            reuse_shuffle_output(points.select(group_col, time_col, *XY)),
            current_centres,
            group_col,
        ).where(f"{time_col} >= valid_from")
        sizes, old_stats = _compute_fit_stats(recent_points, group_col, time_col)
        new_stats = old_stats
        drifted_groups = materialize(
            old_stats.where(
                f"n >= {int(min_points)} AND mean_dist > {literal(max_mean_dist)}"
            )
        )
        if num_drifted := drifted_groups.count():
            log.info("refitting %d group(s)", num_drifted)
            drifted_points = materialize(
                join_lookup(
                    recent_points.select(group_col, time_col, *XY),
                    drifted_groups,
                    [group_col],
                    "left_semi",
                )
            )
            new_centres = refit_per_group(
                drifted_points,
                current_centres.join(drifted_groups, group_col, "left_semi"),
                group_col,
            )
            start_times = drifted_groups.selectExpr(
                group_col, f"{_NEXT_START_SQL} AS valid_from"
            )
            new_versions = materialize(new_centres.join(start_times, group_col))
            new_sizes, new_stats = _compute_fit_stats(
                _assign_labels(drifted_points, new_versions, group_col),
                group_col,
                time_col,
            )
            sizes = sizes.join(drifted_groups, group_col, "left_anti").unionByName(
                new_sizes
            )
            store.add(new_versions)

        refit_metrics = new_stats.join(
            drifted_groups, group_col, "left_semi"
        ).selectExpr(group_col, "mean_dist AS new_mean_dist")
        metrics = old_stats.selectExpr(group_col, "mean_dist AS old_mean_dist").join(
            refit_metrics, group_col, "left"
        )
        report = (
            _read_latest_centres(store)
            .join(sizes, [group_col, "clust_id"], "left")
            .join(metrics, group_col, "left")
        )
        report_exprs = (
            "coalesce(n, 0) AS n",
            "new_mean_dist IS NOT NULL AS refitted",
            "old_mean_dist",
        )
        new_dist_expr = "coalesce(new_mean_dist, old_mean_dist) AS new_mean_dist"
        return retain(
            materialize(
                report.selectExpr(
                    group_col,
                    "clust_id",
                    "valid_from",
                    *CENTRE_XY,
                    *report_exprs,
                    new_dist_expr,
                )
            )
        )


def revert_worse(
    store: CentreStore,
    points: DataFrame,
    time_col: str,
    min_points: int = 5,
    max_ratio: float = 1.1,
) -> DataFrame:
    """Roll back each group's latest version if its fit regressed, and report on every group.

    The latest version has regressed if it covers at least ``min_points`` and either their mean distance exceeds
    ``max_ratio`` times that of the previous version, or only the previous version has valid centres. The previous
    version is then re-added in full, effective one second after the last point. History is preserved, and reruns
    are idempotent.

    Returns the :func:`flockwise.compare_versions` result for each latest version, plus ``reverted_from``: the start
    time of the rollback version, or null if the group was not reverted.
    """
    group_col = store.group
    with working_data() as retain:
        recent_versions = materialize(
            latest_versions(store.read(), group_col, 2).drop("age")
        )
        latest_keys = recent_versions.groupBy(group_col).agg(
            F.max("valid_from").alias("valid_from")
        )
        comparison_df = compare_versions(
            points, recent_versions, group_col, time_col
        ).join(latest_keys, [group_col, "valid_from"], "left_semi")
        has_regressed = f"nvl(mean_dist, {literal(math.inf)}) > {literal(max_ratio)} * prev_mean_dist"
        revert_expr = f"if(n >= {int(min_points)} AND {has_regressed}, {_NEXT_START_SQL}, NULL) AS reverted_from"
        report = materialize(comparison_df.selectExpr("*", revert_expr))
        regressed_groups = report.where("reverted_from IS NOT NULL")
        if num_regressed := regressed_groups.count():
            log.info("reverting %d group(s)", num_regressed)
            restored_df = get_previous_centres(recent_versions, group_col).join(
                regressed_groups, [group_col, "valid_from"]
            )
            store.add(restored_df.withColumn("valid_from", F.col("reverted_from")))
        return retain(report)


def _read_latest_centres(store: CentreStore) -> DataFrame:
    return (
        latest_versions(store.read(), store.group)
        .where(all_finite(*CENTRE_XY))
        .drop("age")
    )


def _assign_labels(points: DataFrame, centres: DataFrame, group_col: str) -> DataFrame:
    joined_df = join_lookup(
        points,
        pack_centres(centres, [group_col, "valid_from"]),
        [group_col],
        size="size(centres)",
    )
    return assign_from_array(joined_df, "centres").drop("centres")


def _compute_fit_stats(
    labelled_df: DataFrame, group_col: str, time_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the cluster sizes, and each group's point count ``n``, ``mean_dist`` and ``last_seen`` timestamp."""
    agg_exprs = exprs(
        "count(*) AS n",
        f"{deterministic_sum('dist')} AS total",
        f"max({time_col}) AS last_seen",
    )
    cluster_stats = materialize(
        labelled_df.groupBy(group_col, "clust_id").agg(*agg_exprs)
    )
    mean_dist = F.expr(f"{deterministic_sum('total')} / sum(n) AS mean_dist")
    group_stats = cluster_stats.groupBy(group_col).agg(
        mean_dist, *exprs("sum(n) AS n", "max(last_seen) AS last_seen")
    )
    return cluster_stats.select(group_col, "clust_id", "n"), group_stats

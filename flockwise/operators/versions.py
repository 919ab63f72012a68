"""Time-versioned centres. Each *version* is a group's complete set of centres, effective from ``valid_from``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockwise.functions.geometry import CENTRE_XY, XY
from flockwise.functions.numeric import exprs, all_finite, deterministic_mean
from flockwise.operators.assign import assign_from_array
from flockwise.operators.centres import pack_centres
from flockwise.plans.joins import Lookup
from flockwise.plans.ordering import with_rank
from flockwise.plans.reuse import reuse_shuffle_output

_VERSIONS_PER_ERA = 16
# Maximum number of start times per internal node of the tree that indexes the eras.
_FANOUT = 32


def latest_versions(centres: DataFrame, group: str, count: int = 1) -> DataFrame:
    """Return the centres of each group's latest ``count`` versions, with ``age`` (0 = latest, 1 = previous)."""
    rank = F.dense_rank().over(Window.partitionBy(group).orderBy(F.desc("valid_from")))
    return (
        centres.withColumn("age", rank)
        .where(f"age <= {int(count)}")
        .withColumn("age", F.expr("age - 1"))
    )


def last_change(centres: DataFrame, group: str) -> tuple[DataFrame, DataFrame]:
    """Return the centres before and after each group's latest change. Groups with one version are excluded."""
    recent = latest_versions(centres, group, 2).withColumn(
        "oldest", F.max("age").over(Window.partitionBy(group))
    )
    before, after = (
        recent.where(f"oldest = 1 AND age = {age}").drop("age", "oldest")
        for age in (1, 0)
    )
    return before, after


def assign_as_of(
    points: DataFrame, centres: DataFrame, group: str, time: str
) -> DataFrame:
    """Label each point using the version of its group's centres in effect at its ``time``.

    Adds ``valid_from``, ``clust_id`` and ``dist``. All three are null before the first version, and the last
    two are null if the version has no centre with finite coordinates.
    """
    return CentreHistory(centres, group).assign(points, time)


def get_previous_centres(centres: DataFrame, group: str) -> DataFrame:
    """For each version after a group's first, return the previous version's centres with the newer ``valid_from``."""
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(group).orderBy("valid_from")
    )
    intervals = (
        centres.select(group, "valid_from")
        .distinct()
        .withColumn("_end", next_valid_from)
        .where("_end IS NOT NULL")
    )
    return (
        centres.join(intervals, [group, "valid_from"])
        .withColumn("valid_from", F.col("_end"))
        .drop("_end")
    )


def compare_versions(
    points: DataFrame, centres: DataFrame, group: str, time: str
) -> DataFrame:
    """Compare each version with its predecessor, evaluating both on the points in the newer one's validity interval.

    Returns one row per version with the point count ``n``, the latest point time ``last_seen``, the ``mean_dist`` to
    the nearest centre, and ``prev_mean_dist`` for the previous version. A mean is null without points or valid centres.
    Both lookups run on the points in place, and only per-version partial aggregates are shuffled for the result.
    """
    assigned_current = assign_as_of(
        points.select(group, time, *XY), centres, group, time
    )
    assigned_current = assigned_current.withColumnsRenamed(
        {"valid_from": "_own_from", "dist": "_own_dist"}
    )
    assigned_both = assign_as_of(
        assigned_current, get_previous_centres(centres, group), group, time
    )
    means = (
        f"{deterministic_mean('_own_dist')} AS mean_dist",
        f"{deterministic_mean('dist')} AS prev_mean_dist",
    )
    versions = assigned_both.groupBy(group, F.col("_own_from").alias("valid_from"))
    stats = versions.agg(*exprs("count(*) AS n", f"max({time}) AS last_seen", *means))
    return (
        centres.select(group, "valid_from")
        .distinct()
        .join(stats, [group, "valid_from"], "left")
        .fillna(0, ["n"])
    )


class CentreHistory:
    """An index of all versions, built once and reusable across :func:`assign_as_of` lookups.

    A long history is split into *eras*, buckets with a fixed number of versions regardless of their spacing in time.
    Each point is routed to its era through a tree of start times, one join per level, and joined only to that era.
    """

    def __init__(self, centres: DataFrame, group: str) -> None:
        keys = [group, "valid_from"]
        is_valid = all_finite(*CENTRE_XY)
        centres = reuse_shuffle_output(centres.select(*keys, "clust_id", *CENTRE_XY))
        version_counts = centres.select(*keys).distinct().groupBy(group).count()
        max_versions = version_counts.selectExpr("coalesce(max(count), 0)").first()[0]
        if max_versions > _VERSIONS_PER_ERA:
            versions = with_rank(
                reuse_shuffle_output(pack_centres(centres, keys, is_valid)),
                group,
                ["valid_from"],
                "no",
            )
        else:
            # Every group fits in a single era, so one shuffle serves both the version and the era aggregation.
            versions = pack_centres(
                centres.repartition(group), keys, is_valid
            ).selectExpr("*", "0L AS no")

        def build_nodes(
            df: DataFrame, span: int, entry_sql: str, size_sql: str
        ) -> DataFrame:
            aggs = exprs(
                f"sort_array(collect_list({entry_sql})) AS _entries",
                f"sum({size_sql}) AS _size",
            )
            return df.groupBy(group, F.expr(f"no DIV {span} AS _node")).agg(*aggs)

        self.eras = build_nodes(
            versions,
            _VERSIONS_PER_ERA,
            "struct(valid_from, centres)",
            "size(centres) + 1",
        )
        self._leaves = Lookup(self.eras, [group, "_node"], size="_size", pool_keys=True)
        self._levels = []
        span = _VERSIONS_PER_ERA
        while span < max_versions:
            nodes = build_nodes(
                versions.where(f"no % {span} = 0"), span * _FANOUT, "valid_from", "1"
            )
            self._levels.insert(
                0, Lookup(nodes.where("_size > 1"), [group, "_node"], size="_size")
            )
            span *= _FANOUT

    def assign(self, points: DataFrame, time: str) -> DataFrame:
        points = points.drop("valid_from", "clust_id", "dist")
        df = points.selectExpr("*", "0L AS _node")
        for level in self._levels:
            child = F.expr(
                f"_node * {_FANOUT} + greatest({_as_of_index_sql('_entries', time)}, 0)"
            )
            df = (
                level.attach_to(df, "left")
                .withColumn("_node", child)
                .drop("_entries", "_size")
            )
        effective_version = F.expr(
            f"get(_entries, {_as_of_index_sql('_entries.valid_from', time)})"
        )
        df = self._leaves.attach_to(df, "left").withColumn(
            "_version", effective_version
        )
        labelled = assign_from_array(df, "_version.centres")
        return labelled.select(
            *points.columns, "_version.valid_from", "clust_id", "dist"
        )


def _as_of_index_sql(start_times: str, time: str) -> str:
    return f"size(filter({start_times}, start -> start <= {time})) - 1"

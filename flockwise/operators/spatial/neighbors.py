"""k-nearest-neighbour diagnostics for detecting mislabelled points and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.geometry import XY
from flockwise.functions.numeric import exprs
from flockwise.operators.points import column_of, usable
from flockwise.operators.spatial.cells import CellIndex
from flockwise.operators.spatial.searches import (
    count_labels_within_radius,
    nearest_distances,
)
from flockwise.plans.joins import join_lookup
from flockwise.plans.storage import materialize, working_data

# Distances within this tolerance are treated as equal, so that rounding error does not break ties.
_TIE_TOLERANCE = 1e-9


def neighbor_distance(points: DataFrame, count: int) -> DataFrame:
    """Add ``reach``: the distance to the ``count``-th nearest other point, or to the farthest if there are fewer.

    Duplicate points count separately, and ``reach`` is null if there is no other point. A large value indicates an
    outlier, and a typical value is a good radius for :func:`flockwise.density_clusters`. Rows without two finite
    coordinates are dropped.
    """
    points = usable(points).drop("reach")
    with working_data() as keep:
        index = CellIndex(points.groupBy(*XY).agg(F.expr("count(*) AS n")), weight="n")
        radii = _with_search_radius(
            index.sources.selectExpr(*XY, "true AS _is_source"), index, count
        )
        radii = keep(materialize(radii.drop("_is_source")))
    return join_lookup(points, radii, XY, "left").select(
        *map(column_of, points.columns), "reach"
    )


def review_labels(labelled: DataFrame, count: int = 10) -> DataFrame:
    """Check each point's ``clust_id`` against a majority vote of the ``count`` nearest other labelled points.

    Adds ``reach``, the distance to the farthest of them; ``n_neighbors``, the number of other labelled points within
    that distance, including ties; ``voted_clust_id``, their most frequent label (the lowest on ties); and its
    ``n_votes``. ``status`` is ``unlabelled`` for a null label, ``doubtful`` if a different label gets more than half
    the votes, and ``kept`` otherwise. Both counts are 0 if there is no other labelled point. Rows without two finite
    coordinates are dropped.

    Duplicate points are queried once and aggregated into one weighted vote, so they add no search cost.
    """
    points = usable(labelled).drop(
        "reach", "n_neighbors", "voted_clust_id", "n_votes", "status"
    )
    keyed_points = points.selectExpr("*", "clust_id IS NOT NULL AS _is_source")
    join_keys = [*XY, "_is_source"]
    with working_data() as keep:
        label_counts = (
            points.where("clust_id IS NOT NULL")
            .groupBy(*XY, "clust_id")
            .agg(F.expr("count(*) AS n"))
        )
        index = CellIndex(label_counts, weight="n")
        radii = _with_search_radius(
            keyed_points.select(*join_keys).distinct(), index, count
        ).selectExpr("*", f"reach + {_TIE_TOLERANCE} AS radius")
        top_labels = keep(
            materialize(
                _select_top_two_labels(
                    materialize(count_labels_within_radius(radii, index, "radius")),
                    [*join_keys, "reach"],
                )
            )
        )

    # A location's counts include the point's own vote. After subtracting it, the winner is still one of the top two.
    exclude_own_vote = (
        "vote -> struct(vote.lack + int(vote.label <=> clust_id) AS lack, vote.label)"
    )
    status = (
        "CASE WHEN clust_id IS NULL THEN 'unlabelled' "
        "WHEN voted_clust_id != clust_id AND 2 * n_votes > n_neighbors THEN 'doubtful' ELSE 'kept' END AS status"
    )
    vote_cols = exprs(
        "coalesce(_n_voters - int(_is_source), 0) AS n_neighbors",
        "_winner.label AS voted_clust_id",
        "coalesce(-_winner.lack, 0) AS n_votes",
    )
    return (
        join_lookup(keyed_points, top_labels, join_keys, "left")
        .withColumn(
            "_winner", F.expr(f"array_min(transform(_leaders, {exclude_own_vote}))")
        )
        .select(*map(column_of, points.columns), "reach", *vote_cols)
        .selectExpr("*", status)
    )


def _with_search_radius(
    locations: DataFrame, index: CellIndex, count: int
) -> DataFrame:
    """Add ``reach`` and drop locations with no neighbour. ``_is_source`` rows skip their first match, a self-match."""
    if count < 1:
        raise ValueError(f"count must be at least 1, not {count}")
    kth_position = f"least({int(count)} + int(_is_source), size(distances))"
    neighbors = nearest_distances(locations, index, count + 1).where(
        "size(distances) > int(_is_source)"
    )
    return neighbors.selectExpr(
        *locations.columns, f"element_at(distances, {kth_position}) AS reach"
    )


def _select_top_two_labels(label_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Return each location's total votes and top two labels, with their negated vote counts as ``lack``."""
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY n DESC, clust_id) AS rank"
    top_two = label_counts.selectExpr("*", rank).where("rank <= 2").groupBy(*keys)
    totals = label_counts.groupBy(*keys).agg(F.sum("n").alias("_n_voters"))
    return top_two.agg(
        F.expr("collect_list(struct(-n AS lack, clust_id AS label)) AS _leaders")
    ).join(totals, keys)

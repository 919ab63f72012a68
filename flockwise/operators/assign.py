"""Assign points to existing centres. Streaming input is supported as long as the centres can be broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.geometry import CENTRE_XY, XY, fields, squared_distance
from flockwise.functions.numeric import all_finite
from flockwise.operators.centres import Centres, TooManyCentresError, centres_as_points
from flockwise.operators.nearest import with_nearest
from flockwise.operators.points import column_of
from flockwise.operators.spatial.searches import nearest_label, nearest_labels
from flockwise.plans.joins import join_lookup


def assign_nearest(
    points: DataFrame, centres: DataFrame | Centres, features: Sequence[str] = XY
) -> DataFrame:
    """Add ``clust_id``, the id of the nearest centre, and ``dist``, the Euclidean distance to it.

    Ties are broken by lowest id. Centres with non-finite coordinates are ignored; if none remain, the result is
    empty. The result is exact for any number of centres: above the broadcast limit, this falls back to a join
    on spatial cells.
    """
    points = points.drop("clust_id", "dist")
    try:
        collected = Centres.of(centres, features)
    except TooManyCentresError:
        return _assign_by_cell(points, centres, features)
    ranked = with_nearest(
        points if len(collected) else points.where("false"), collected.coords, features
    )
    return ranked.selectExpr(
        "*", f"{collected.id_at('_slot')} AS clust_id", "sqrt(_d2) AS dist"
    ).drop("_slot", "_d2")


def label_usable(rows: DataFrame, centres: DataFrame | Centres) -> DataFrame:
    """Label rows like :func:`assign_nearest`, but keep every row and use nulls for those that cannot be labelled."""
    rows = rows.drop("clust_id", "dist")
    try:
        collected = Centres.of(centres)
    except TooManyCentresError:
        return _assign_by_cell(rows, centres, XY)
    can_label = all_finite(*XY) if len(collected) else "false"
    label_exprs = {"clust_id": collected.id_at("_slot"), "dist": "sqrt(_d2)"}
    nullable_exprs = (
        f"if({can_label}, {expr}, NULL) AS {name}" for name, expr in label_exprs.items()
    )
    return (
        with_nearest(rows, collected.coords)
        .selectExpr("*", *nullable_exprs)
        .drop("_slot", "_d2")
    )


def assign_from_array(points: DataFrame, centres: str) -> DataFrame:
    """Add ``clust_id`` and ``dist`` from a per-row array of centres sorted by id. Rows with no centres get nulls."""
    sq_dist_expr = squared_distance(XY, fields("centre", CENTRE_XY))
    label_expr = f"get({centres}, int(array_position(_d2s, array_min(_d2s))) - 1).clust_id AS clust_id"
    with_distances = points.selectExpr(
        "*", f"transform({centres}, centre -> {sq_dist_expr}) AS _d2s"
    )
    return with_distances.selectExpr(
        "*", label_expr, "sqrt(array_min(_d2s)) AS dist"
    ).drop("_d2s")


def borderline_points(
    points: DataFrame, centres: DataFrame | Centres, ratio: float = 0.9
) -> DataFrame:
    """Return the points whose nearest centre is at least ``ratio`` times as far away as the second nearest.

    Adds ``clust_id`` and ``dist`` for the nearest, and ``other_clust_id`` and ``other_dist`` for the second nearest.
    Above the broadcast limit, this falls back to a join on spatial cells with the same result.
    """
    points = points.drop("clust_id", "dist")
    try:
        two_nearest = _with_two_nearest(points, Centres.of(centres))
    except TooManyCentresError:
        two_nearest = _with_two_nearest_by_cell(points, centres)
    return two_nearest.where(F.col("dist") >= ratio * F.col("other_dist"))


def _with_two_nearest(points: DataFrame, centres: Centres) -> DataFrame:
    ranked = with_nearest(
        points if len(centres) > 1 else points.where("false"),
        centres.coords,
        runner_up=True,
    )
    first_exprs = [f"{centres.id_at('_slot')} AS clust_id", "sqrt(_d2) AS dist"]
    second_exprs = [
        f"{centres.id_at('_other_slot')} AS other_clust_id",
        "sqrt(_other_d2) AS other_dist",
    ]
    return ranked.selectExpr("*", *first_exprs, *second_exprs).drop(
        "_slot", "_d2", "_other_slot", "_other_d2"
    )


def _with_two_nearest_by_cell(points: DataFrame, centres: DataFrame) -> DataFrame:
    neighbours = nearest_labels(
        points.where(all_finite(*XY)).select(*XY).distinct(),
        centres_as_points(centres),
        2,
    )
    first_exprs = ["nearest[0].clust_id AS clust_id", "sqrt(nearest[0].d2) AS dist"]
    second_exprs = [
        "get(nearest, 1).clust_id AS other_clust_id",
        "sqrt(get(nearest, 1).d2) AS other_dist",
    ]
    two_nearest = neighbours.selectExpr(*XY, *first_exprs, *second_exprs)
    return join_lookup(points, two_nearest, XY).select(
        *map(column_of, points.columns), *two_nearest.drop(*XY).columns
    )


def _assign_by_cell(
    rows: DataFrame, centres: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Assign the nearest centre with one lookup per distinct location, searching only nearby centres."""
    locations = rows.where(all_finite(*features)).select(*features).distinct()
    nearest = nearest_label(locations, centres_as_points(centres, features), features)
    return join_lookup(rows, nearest, features, "left").select(
        *map(column_of, rows.columns), "clust_id", "dist"
    )

"""Exact density-based clustering (DBSCAN: Ester, Kriegel, Sander and Xu, 1996), without enumerating neighbours.

In a large table every point has many neighbours, so points are bucketed into grid *squares* small enough that all
points in a square are neighbours (Gunawan, 2013). Clusters are then connected components of squares, not of points.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.geometry import XY, distance, fields
from flockwise.functions.numeric import exprs, literal
from flockwise.operators.components import components
from flockwise.operators.points import column_of
from flockwise.operators.spatial.cells import CellIndex
from flockwise.operators.spatial.searches import filter_dense_locations, nearest_label
from flockwise.plans.joins import join_lookup
from flockwise.plans.ordering import with_offset
from flockwise.plans.storage import materialize, working_data

CORE, BORDER, NOISE = "core", "border", "noise"

# Each square is keyed by its centre coordinates.
_SQUARE_KEYS = ["square_x", "square_y"]


def density_clusters(
    points: DataFrame, radius: float, min_points: int, min_share: float = 0.0
) -> DataFrame:
    """Cluster ``points`` with DBSCAN, adding ``clust_id`` and ``role`` columns.

    A point is ``core`` if at least ``min_points`` points, and at least ``min_share`` of all points, lie within
    ``radius``, including itself and duplicates. Core points connected by hops of at most ``radius`` form a cluster.
    Clusters are numbered from 1 by the lowest ``pk_col`` of their core points. A non-core point within ``radius`` of
    a core point is ``border`` and takes the nearest one's cluster, with ties going to the lowest ``clust_id``.
    The remaining points are ``noise`` and have a null ``clust_id``.

    Raises:
        ValueError: if ``radius`` is not positive and finite.
    """
    if not 0 < radius < math.inf:
        raise ValueError(f"the radius must be positive and finite, not {radius}")
    points = points.drop("clust_id", "role")
    with working_data() as keep:
        index = CellIndex(
            points.groupBy(*XY).agg(
                *exprs("count(*) AS n", "min(pk_col) AS first_key")
            ),
            weight="n",
        )
        # Round before ceil so that floating-point error cannot push a whole number up to the next integer.
        min_neighbors = max(min_points, math.ceil(round(min_share * index.weight, 6)))
        locations = index.sources.drop("n")
        cores = materialize(
            _cluster_core_points(
                materialize(
                    filter_dense_locations(locations, index, radius, min_neighbors)
                ),
                radius,
            )
        )
        non_cores = locations.select(*XY).join(cores, list(XY), "left_anti")
        borders = (
            nearest_label(non_cores, cores).where(F.col("dist") <= radius).drop("dist")
        )
        roles = cores.withColumn("role", F.lit(CORE)).unionByName(
            borders.withColumn("role", F.lit(BORDER))
        )
        roles = keep(materialize(roles))
    role = F.coalesce("role", F.lit(NOISE)).alias("role")
    return join_lookup(points, roles, XY, "left").select(
        *map(column_of, points.columns), "clust_id", role
    )


def _cluster_core_points(cores: DataFrame, radius: float) -> DataFrame:
    """Assign a ``clust_id`` to every core location."""
    # Division by a power of two is exact. Coordinates too large to round are already on the grid.
    side = 2.0 ** math.floor(math.log2(radius / 1.5))
    square_key_exprs = (
        f"if(abs({name}) < {literal(side * 2**52)}, rint({name} / {literal(side)}) * {literal(side)}, {name}) AS {key}"
        for name, key in zip(XY, _SQUARE_KEYS, strict=True)
    )
    cores = cores.selectExpr("*", *square_key_exprs)
    squares = materialize(_summarize_squares(cores))
    pairs = materialize(_find_candidate_pairs(squares, side, radius))
    node_components = components(pairs.where("is_linked").select("one", "other"))
    if not (
        unresolved_pairs := materialize(
            _filter_unconnected_pairs(pairs.where("NOT is_linked"), node_components)
        )
    ).isEmpty():
        node_components = components(
            node_components.union(
                _filter_pairs_within_radius(unresolved_pairs, cores, squares, radius)
            )
        )

    square_components = squares.join(node_components, "node", "left").selectExpr(
        *_SQUARE_KEYS, "coalesce(component, node) AS component"
    )
    offsets = with_offset(
        square_components.select("component").distinct(), ["component"]
    )
    labels = join_lookup(
        square_components,
        offsets.selectExpr("component", "int(offset + 1) AS clust_id"),
        ["component"],
    )
    return join_lookup(cores, labels, _SQUARE_KEYS).select(*XY, "clust_id")


def _summarize_squares(cores: DataFrame) -> DataFrame:
    """Return each square's lowest key as ``node`` and its extreme core points (min/max x, min/max y) as ``tips``."""
    axis_structs = (
        "struct(x_val AS along, x_val, y_val)",
        "struct(y_val AS along, x_val, y_val)",
    )
    extremes = ", ".join(
        f"{agg}({axis_struct})"
        for axis_struct in axis_structs
        for agg in ("min", "max")
    )
    return cores.groupBy(*_SQUARE_KEYS).agg(
        *exprs("min(first_key) AS node", f"array({extremes}) AS tips")
    )


def _find_candidate_pairs(squares: DataFrame, side: float, radius: float) -> DataFrame:
    """Return pairs of squares whose core-point bounding boxes are within ``radius`` of each other.

    ``is_linked`` is true if a pair of their extreme points is within ``radius``, which proves they are connected.
    """
    steps = range(-math.floor(radius / side) - 1, math.floor(radius / side) + 2)
    forward_offsets = ", ".join(
        f"({literal(i * side)}, {literal(j * side)})"
        for i in steps
        for j in steps
        if (i, j) > (0, 0)
    )
    shifted = squares.selectExpr(
        "*", f"inline(array({forward_offsets})) AS (step_x, step_y)"
    ).selectExpr(
        "square_x + step_x AS square_x",
        "square_y + step_y AS square_y",
        "node AS one",
        "tips AS own",
    )
    gaps = [
        f"greatest(own[{low}].along - tips[{high}].along, tips[{low}].along - own[{high}].along, 0D)"
        for low, high in ((0, 1), (2, 3))
    ]
    within_radius = f"{distance(fields('a', XY), fields('b', XY))} <= {literal(radius)}"
    return (
        shifted.join(squares, _SQUARE_KEYS)
        .where(f"{distance(gaps, ['0D', '0D'])} <= {literal(radius)}")
        .selectExpr(
            "one",
            "node AS other",
            f"exists(own, a -> exists(tips, b -> {within_radius})) AS is_linked",
        )
    )


def _filter_unconnected_pairs(
    pairs: DataFrame, node_components: DataFrame
) -> DataFrame:
    for endpoint in ("one", "other"):
        pairs = pairs.join(
            node_components.toDF(endpoint, f"{endpoint}_root"), endpoint, "left"
        )
    return pairs.where("coalesce(one_root, one) != coalesce(other_root, other)").select(
        "one", "other"
    )


def _filter_pairs_within_radius(
    pairs: DataFrame, cores: DataFrame, squares: DataFrame, radius: float
) -> DataFrame:
    """Return the pairs of squares where a core point of one is within ``radius`` of a core point of the other.

    Pairs are spaced more than ``radius`` apart along an extra ``plane`` dimension, so one search checks them all.
    """
    planes = with_offset(pairs, ["one", "other"]).selectExpr(
        "one", "other", f"offset * {literal(4 * radius)} AS plane"
    )

    def get_core_points(endpoint: str) -> DataFrame:
        square_planes = (
            planes.selectExpr(f"{endpoint} AS node", "plane")
            .join(squares, "node")
            .select(*_SQUARE_KEYS, "plane")
        )
        return join_lookup(cores, square_planes, _SQUARE_KEYS).select(*XY, "plane")

    matches = filter_dense_locations(
        get_core_points("one"),
        CellIndex(get_core_points("other"), [*XY, "plane"]),
        radius,
        1,
    )
    return planes.join(matches.select("plane").distinct(), "plane").select(
        "one", "other"
    )

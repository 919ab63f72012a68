"""Summarize a table of any size as a bounded set of weighted points.

Rows are aggregated into grid cells. When a few cells account for most of the error, for example because an
outlier has stretched the grid, those cells are subdivided. Each pass allocates a fixed fraction of the
remaining cell budget, so a summary never exceeds its size limit or needs truncating.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockwise.functions.geometry import XY, distance
from flockwise.functions.numeric import exprs, deterministic_mean, variance
from flockwise.kernels.batches import to_feature_matrix, sort_table
from flockwise.kernels.cloud import WeightedPoints
from flockwise.plans.bounded import create_small_dataframe
from flockwise.plans.joins import join_small_lookup, with_constants
from flockwise.plans.storage import cached, materialize, working_data

_GRID, _MOST_CELLS = 256, 2_000_000
# Refinement stops once the summary's error is below roughly this fraction of the quantity being estimated.
_PRECISION = 1 / 256
# Cap overflowed errors at a large finite value so that the per-cell error fractions still sum to 1.
_CAPPED_SCATTER_SQL = "least(scatter, 1e280D)"
# Upper bound on the total displacement from replacing a cell's points with their mean.
_SHIFT_SQL = f"sqrt(n * {_CAPPED_SCATTER_SQL})"


def summarize(
    points: DataFrame,
    by: Sequence[str] = (),
    *,
    squared: bool = True,
    grid: int = _GRID,
    most_cells: int = _MOST_CELLS,
) -> DataFrame:
    """Aggregate each group into cells with mean ``x_val`` and ``y_val``, row count ``n`` and squared error ``scatter``.

    ``squared`` optimizes the cells for sums of squared distances, as in k-means; otherwise they are optimized for sums
    of distances, as in the silhouette. Refinement continues until the cells are precise enough or the cell budget is
    exhausted. Each pass adds at most ``grid`` by ``grid`` cells per group, scaled by the unused fraction of
    ``most_cells``. Every row belongs to exactly one cell. ``points`` is read at least twice and should be cached.
    """
    return _refine_cells(points, by, squared, grid, most_cells).select(
        *by, *XY, "n", "scatter"
    )


def collect_summary_cloud(points: DataFrame) -> WeightedPoints:
    """Collect a summary of all points to the driver. Its size is bounded by the grid, regardless of input size."""
    with working_data():
        return cloud_of(summarize(points))


def collect_summary_boxes(points: DataFrame) -> list[np.ndarray]:
    """Collect the lower and upper corners of the summary's cells, a bounded set of small boxes covering all points."""
    corners = [[f"{name}_{bound}" for name in XY] for bound in ("min", "max")]
    with working_data():
        boxes = (
            _refine_cells(points, (), True, _GRID, _MOST_CELLS)
            .select(*corners[0], *corners[1])
            .toArrow()
        )
    return [to_feature_matrix(boxes, names) for names in corners]


def cloud_of(cells: DataFrame) -> WeightedPoints:
    """Collect one group's :func:`summarize` output as weighted points."""
    return WeightedPoints.of(sort_table(cells.toArrow(), [*XY, "n"]))


def point_summary(points: DataFrame, size: int = 5_000) -> DataFrame:
    """Return at most ``size`` points with a ``weight`` that approximate the input's clustering cost for small k."""
    with cached(points, *XY) as cached_points:
        summary = collect_summary_cloud(cached_points).coarsen(size)
    rows = (
        {"x_val": x, "y_val": y, "weight": n}
        for (x, y), n in zip(summary.coords, summary.n, strict=True)
    )
    return create_small_dataframe(
        points.sparkSession, rows, "x_val double, y_val double, weight double"
    )


def _refine_cells(
    points: DataFrame, by: Sequence[str], squared: bool, grid: int, most_cells: int
) -> DataFrame:
    error_sql, find_coarse_groups = (
        (_CAPPED_SCATTER_SQL, _find_coarse_groups_for_sse)
        if squared
        else (_SHIFT_SQL, _find_coarse_groups_for_distances)
    )
    grid = min(grid, math.isqrt(most_cells))

    def build_grid_size_sql(cell_error: str) -> str:
        # Also split cells well under the threshold, or they would exceed it as soon as the total error drops.
        grid_size = (
            f"floor({grid} * sqrt({cell_error} / total * (1 - n_cells / {most_cells})))"
        )
        return f"if({cell_error} > total * {_PRECISION / 8}D, {grid_size}, 1)"

    df = points.select(*by, *XY)
    keys = list(by)
    final_cells = None
    coarse_cells = _boxes(df, keys).selectExpr("*", f"{grid}L AS side")
    while True:
        df = _subdivide(df, coarse_cells, keys)
        keys = [*by, "cell"]
        cells = _aggregate_cells(df.where("has_moved"), keys)
        cells = materialize(
            cells if final_cells is None else cells.unionByName(final_cells)
        )
        if (
            coarse_groups := find_coarse_groups(cells, by).where(
                f"{build_grid_size_sql('largest')} > 1"
            )
        ).isEmpty():
            return cells
        sized_cells = _join_stats(cells, coarse_groups, by).selectExpr(
            "*", f"{build_grid_size_sql(error_sql)} AS side"
        )
        coarse_cells = sized_cells.where("side > 1")
        final_cells = sized_cells.where("side <= 1").select(*cells.columns)


def _find_coarse_groups_for_sse(cells: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the groups where one cell dominates the squared error.

    Error spread over many cells is negligible compared with the clustering cost for small k.
    """
    errors = cells.groupBy(*group).agg(*_totals(_CAPPED_SCATTER_SQL))
    return errors.where(f"largest > total * {_PRECISION}D")


def _find_coarse_groups_for_distances(
    cells: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Return the groups where the error in a sum of distances could be too large relative to the smallest such sum.

    Displacements within a cell cancel out for distant query points. The residual error for any query point is on the
    order of the geometric mean of the largest cell displacement and the total displacement.
    """
    window = f"OVER (PARTITION BY {', '.join(group)})" if group else "OVER ()"
    centroid = [f"sum(n * {name}) {window} / sum(n) {window}" for name in XY]
    return (
        cells.selectExpr("*", f"n * {distance(XY, centroid)} AS spread")
        .groupBy(*group)
        .agg(*_totals(_SHIFT_SQL), F.expr("sum(spread) AS spread"))
        .where(f"sqrt(largest * total) > spread * {_PRECISION}D")
    )


def _totals(error_sql: str) -> list[Column]:
    return exprs(
        f"sum({error_sql}) AS total",
        f"max({error_sql}) AS largest",
        "count(*) AS n_cells",
    )


def _boxes(df: DataFrame, keys: Sequence[str], *extra_aggs: str) -> DataFrame:
    bounds = (f"{agg}({name}) AS {name}_{agg}" for name in XY for agg in ("min", "max"))
    return df.groupBy(*keys).agg(*exprs("count(*) AS n", *bounds, *extra_aggs))


def _aggregate_cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    means = (f"{deterministic_mean(name)} AS {name}" for name in XY)
    return _boxes(df, keys, *means, f"count(*) * {variance(*XY)} AS scatter")


def _subdivide(
    df: DataFrame, coarse_cells: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Reassign the rows of coarse cells to finer cells. A cell with two distinct locations always splits."""
    boxes = coarse_cells.selectExpr(
        *keys,
        "side",
        *(f"{name}_min" for name in XY),
        *(f"{name}_max / 2 - {name}_min / 2 AS {name}_half" for name in XY),
    )
    parent = "cell" if "cell" in keys else "0L"
    # Halve before subtracting so that even the widest box cannot overflow.
    normalized_coords = (
        f"try_divide({name} / 2 - {name}_min / 2, {name}_half)" for name in XY
    )
    grid_indices = ", ".join(
        f"least(floor({coord} * side), side - 1)" for coord in normalized_coords
    )
    cell = f"if(side IS NULL, {parent}, xxhash64({parent}, {grid_indices}))"
    reassigned = _join_stats(df, boxes, keys).withColumns(
        {"cell": F.expr(cell), "has_moved": F.expr("side IS NOT NULL")}
    )
    return reassigned.drop(*boxes.columns[len(keys) :])


def _join_stats(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        join_small_lookup(df, stats, keys, "left")
        if keys
        else with_constants(df, stats)
    )

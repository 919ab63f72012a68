"""Prepare scatter chart data, from full series to samples and aggregates small enough to display."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockwise.functions.draws import DEFAULT_SEED, uniform
from flockwise.functions.geometry import XY
from flockwise.functions.numeric import exprs, literal
from flockwise.kernels.batches import to_feature_matrix, encode, rebatch
from flockwise.kernels.hull import convex_hull
from flockwise.operators.describing import name_clusters
from flockwise.operators.points import usable
from flockwise.plans.joins import join_small_lookup
from flockwise.plans.ordering import with_offset
from flockwise.plans.reuse import reuse_shuffle_output

# Chart titles, legends and axis range for the standard report.
CLUSTERED_CHART = "Clustered"
UNCLUSTERED_CHART = "Unclustered"
CLUSTER_LEGENDS = ("Teachers", "Girls", "Boys")
UNCLUSTERED_LEGEND = "People"
AXIS_RANGE = (0, 100)

_POINTS_PER_HULL = 262_144
_PARTITIONS_PER_MERGE = 1_024


def clustered_series(
    labelled: DataFrame, names: Mapping[int, str] | DataFrame, default: str
) -> DataFrame:
    """Return one series per cluster, named in the ``legend`` column and sorted in plot order.

    Each series is deduplicated by x, keeping the y of the lowest primary key among the ``n`` points with that x.
    """
    series = name_clusters(
        _deduplicate_by_x(labelled.where("clust_id IS NOT NULL"), "clust_id"),
        names,
        default,
    )
    return series.select("clust_id", "legend", *XY, "n").orderBy("clust_id", "x_val")


def unclustered_series(points: DataFrame, name: str = UNCLUSTERED_LEGEND) -> DataFrame:
    """Return all points as a single series; see :func:`clustered_series`."""
    return (
        _deduplicate_by_x(points)
        .select(F.lit(name).alias("legend"), *XY, "n")
        .orderBy("x_val")
    )


def mark_drawn(labelled: DataFrame) -> DataFrame:
    """Add ``is_drawn``, which flags the point that :func:`clustered_series` keeps for each cluster and x."""
    grouped = (
        usable(labelled).where("clust_id IS NOT NULL").groupBy("clust_id", "x_val")
    )
    drawn_keys = grouped.agg(F.min("pk_col").alias("pk_col")).selectExpr(
        "pk_col", "true AS is_drawn"
    )
    return (
        labelled.drop("is_drawn")
        .join(drawn_keys, "pk_col", "left")
        .fillna(False, ["is_drawn"])
    )


def cluster_report(
    labelled: DataFrame,
    names: Sequence[str] | Mapping[int, str] | DataFrame = CLUSTER_LEGENDS,
    default: str = "Other",
    unclustered_name: str = UNCLUSTERED_LEGEND,
) -> DataFrame:
    """Build both charts of the standard report in one scan, with ``seq`` giving the plot order within each chart.

    If ``names`` is a sequence, it maps to ids starting at 1, and out-of-range ids are clamped. Names keyed by id
    are handled as in :func:`flockwise.name_clusters`, with ``default`` for unmapped ids.
    """
    exploded = usable(labelled).selectExpr(
        "*", "explode(array(true, false)) AS by_cluster"
    )
    chart_rows = exploded.where("clust_id IS NOT NULL OR NOT by_cluster")
    series = _deduplicate_by_x(
        chart_rows.withColumn("clust_id", F.expr("if(by_cluster, clust_id, NULL)")),
        "clust_id",
    )
    # Null ids sort first, so the unclustered chart gets the lowest offsets.
    ordered = with_offset(series, ["clust_id", "x_val"])
    n_unclustered = ordered.where("clust_id IS NULL").count()
    if isinstance(names, Sequence):
        legend_idx = F.expr(f"least(greatest(clust_id, 1), {len(names)})")
        ordered = ordered.withColumn(
            "legend", F.element_at(F.lit(list(names)), legend_idx)
        )
    else:
        ordered = name_clusters(ordered, names, default)

    def select_by_chart(unclustered: object, clustered: object) -> Column:
        return F.when(F.isnull("clust_id"), unclustered).otherwise(clustered)

    return ordered.select(
        select_by_chart(UNCLUSTERED_CHART, CLUSTERED_CHART).alias("chart"),
        (F.expr("offset + 1") - select_by_chart(0, n_unclustered)).alias("seq"),
        "clust_id",
        select_by_chart(unclustered_name, F.col("legend")).alias("legend"),
        *XY,
        "n",
    )


def density_grid(
    labelled: DataFrame, axes: tuple[float, float] = AXIS_RANGE, cell_size: float = 1.0
) -> DataFrame:
    """Count the points within the axis range per square grid cell, with each cell's most frequent label and its count.

    The last cell includes the upper bound of the range. Ties are broken by lowest label.
    """
    low, high = axes
    max_idx = math.ceil((high - low) / cell_size) - 1
    in_bounds = " AND ".join(
        f"{name} >= {literal(low)} AND {name} <= {literal(high)}" for name in XY
    )
    cell_x, cell_y = (
        f"int(least(floor(({name} - {literal(low)}) / {literal(cell_size)}), {max_idx}))"
        for name in XY
    )
    top_label_expr = "min(struct(-count AS rank, clust_id)) FILTER (WHERE clust_id IS NOT NULL) AS top"
    return (
        labelled.where(in_bounds)
        .groupBy(*exprs(f"{cell_x} AS cell_x", f"{cell_y} AS cell_y", "clust_id"))
        .count()
        .groupBy("cell_x", "cell_y")
        .agg(*exprs("sum(count) AS n", top_label_expr))
        .selectExpr(
            "cell_x",
            "cell_y",
            "n",
            "top.clust_id AS top_clust_id",
            "coalesce(-top.rank, 0) AS top_n",
        )
    )


def chart_sample(
    labelled: DataFrame, size: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic, uniform sample of up to ``size`` points per cluster.

    Adds ``sample_no`` and ``weight``, the number of points in the cluster that each sampled point represents.
    """
    labelled = reuse_shuffle_output(labelled)
    cluster_sizes = labelled.groupBy("clust_id").agg(F.expr("count(*) AS _n"))
    # Pre-filter to the lowest random values before ranking. Fewer than ``size`` pass with probability below 1e-30.
    oversample_size = size + 12 * math.sqrt(size) + 144
    return (
        join_small_lookup(labelled, cluster_sizes, ["clust_id"])
        .selectExpr("*", f"{uniform(seed, 'sample', 'pk_col')} AS _draw")
        .where(f"_draw * _n < {literal(oversample_size)}")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY clust_id ORDER BY _draw, pk_col) AS sample_no",
        )
        .where(f"sample_no <= {int(size)}")
        .selectExpr("*", f"_n / least(_n, {int(size)}) AS weight")
        .drop("_n", "_draw")
    )


def cluster_outlines(labelled: DataFrame) -> DataFrame:
    """Return each cluster's convex hull vertices, numbered by ``corner_no`` counter-clockwise from the leftmost.

    Partial hulls can be merged exactly, so each partition shuffles only its local hull vertices.
    """
    points = labelled.select("clust_id", *XY)
    schema = points.selectExpr("clust_id", "0 AS corner_no", *XY).schema.toNullable()

    def compute_partial_hulls(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, _POINTS_PER_HULL):
            codes, _ = encode(block["clust_id"])
            for row_indices in np.split(
                np.argsort(codes, kind="stable"), np.bincount(codes).cumsum()
            )[:-1]:
                yield from _compute_hull(block.take(row_indices)).to_batches()

    return (
        points.mapInArrow(compute_partial_hulls, schema)
        .selectExpr("*", f"spark_partition_id() DIV {_PARTITIONS_PER_MERGE} AS lane")
        .groupBy("clust_id", "lane")
        .applyInArrow(_compute_hull, schema)
        .groupBy("clust_id")
        .applyInArrow(_compute_hull, schema)
    )


def _deduplicate_by_x(points: DataFrame, *keys: str) -> DataFrame:
    return (
        usable(points)
        .groupBy(*keys, "x_val")
        .agg(*exprs("min_by(y_val, pk_col) AS y_val", "count(*) AS n"))
    )


def _compute_hull(cluster: pa.Table) -> pa.Table:
    vertices = convex_hull(to_feature_matrix(cluster))
    cluster_ids = cluster["clust_id"].take(np.zeros(len(vertices), dtype=np.int64))
    vertex_numbers = np.arange(1, len(vertices) + 1, dtype=np.int32)
    return pa.table(
        [cluster_ids, vertex_numbers, *vertices.T], names=["clust_id", "corner_no", *XY]
    )

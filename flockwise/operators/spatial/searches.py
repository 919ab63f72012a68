"""Exact nearest-neighbour and radius searches. All require distinct ``locations`` with finite coordinates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockwise.functions.geometry import XY
from flockwise.kernels.batches import to_feature_matrix, counts, encode
from flockwise.kernels.box_tree import PointTree
from flockwise.kernels.nearest import nearest, k_nearest
from flockwise.kernels.ragged import to_list_array, lists_by_row, row_sums
from flockwise.operators.spatial.cells import (
    CellIndex,
    build_cell_lists,
    apply_points_udf,
)
from flockwise.plans.storage import materialize


def nearest_label(
    locations: DataFrame, labelled: DataFrame, features: Sequence[str] = XY
) -> DataFrame:
    """Add the ``clust_id`` of the nearest row of ``labelled`` and the ``dist`` to it.

    Ties go to the lowest ``clust_id``. The result is empty if ``labelled`` is empty.
    """

    def find_nearest(queries: pa.Table, sources: pa.Table) -> list:
        sources = sources.sort_by("clust_id")
        indices, d2 = nearest(
            to_feature_matrix(queries, features), to_feature_matrix(sources, features)
        )
        return [np.sqrt(d2), d2, sources["clust_id"].take(indices)]

    index = CellIndex(
        labelled.groupBy(*features).agg(F.min("clust_id").alias("clust_id")), features
    )
    candidates = index.search_outward(
        locations, find_nearest, labelled.selectExpr("0D AS _d2", "clust_id").schema
    )
    best = candidates.groupBy(*locations.columns).agg(
        F.expr("min(struct(_d2, clust_id)) AS _best")
    )
    return best.selectExpr(
        *locations.columns, "_best.clust_id", "sqrt(_best._d2) AS dist"
    )


def nearest_labels(
    locations: DataFrame, labelled: DataFrame, count: int, features: Sequence[str] = XY
) -> DataFrame:
    """Add ``nearest``: the squared distance ``d2`` and the ``clust_id`` of the ``count`` nearest rows of ``labelled``.

    The array is sorted by ``(d2, clust_id)`` ascending, and is shorter if ``labelled`` has fewer than ``count`` rows.
    The result is empty if ``labelled`` is empty.
    """

    def find_k_nearest(queries: pa.Table, sources: pa.Table) -> list:
        sources, n_neighbors = sources.sort_by("clust_id"), min(count, sources.num_rows)
        indices, d2 = k_nearest(
            to_feature_matrix(queries, features),
            to_feature_matrix(sources, features),
            count,
        )
        query_indices = np.arange(queries.num_rows).repeat(n_neighbors)
        labels = sources["clust_id"].take(indices[:n_neighbors].T.ravel())
        neighbors = lists_by_row(
            query_indices,
            queries.num_rows,
            d2=d2[:n_neighbors].T.ravel(),
            clust_id=labels.combine_chunks(),
        )
        return [np.sqrt(d2[-1]), neighbors]

    # Spark applies this limit in every task before the shuffle, so heavily duplicated locations do not cause skew.
    rank = F.row_number().over(Window.partitionBy(*features).orderBy("clust_id"))
    index = CellIndex(
        labelled.withColumn("_rank", rank)
        .where(f"_rank <= {int(count)}")
        .drop("_rank"),
        features,
    )
    schema = labelled.selectExpr("array(struct(0D AS d2, clust_id)) AS nearest").schema
    merged = F.expr(
        f"slice(sort_array(flatten(collect_list(nearest))), 1, {int(count)}) AS nearest"
    )
    return (
        index.search_outward(locations, find_k_nearest, schema)
        .groupBy(*locations.columns)
        .agg(merged)
    )


def nearest_distances(locations: DataFrame, index: CellIndex, count: int) -> DataFrame:
    """Add the ascending ``distances`` to the ``count`` nearest points of ``index``, or to all if it has fewer.

    Each source row represents ``n`` points. The result is empty if the index is empty.
    """
    features = index.features

    def compute_distances(queries: pa.Table, sources: pa.Table) -> list:
        tree = PointTree(to_feature_matrix(sources, features), counts(sources))
        distances = tree.smallest_distances(
            to_feature_matrix(queries, features), count, queries["_reach"].to_numpy()
        )
        return [
            distances[:, -1].copy(),
            to_list_array(distances.ravel(), np.full(len(distances), count)),
        ]

    merged = f"slice(sort_array(flatten(collect_list(distances))), 1, {int(min(count, index.weight))}) AS distances"
    return (
        index.search_outward(locations, compute_distances, "distances array<double>")
        .groupBy(*locations.columns)
        .agg(F.expr(merged))
    )


def count_labels_within_radius(
    locations: DataFrame, index: CellIndex, radius_col: str
) -> DataFrame:
    """Return one row per location and ``clust_id`` found within its ``radius_col``, with the point count ``n``."""
    features = index.features

    def count_labels(queries: pa.Table, sources: pa.Table) -> list:
        (codes, labels), weights = encode(sources["clust_id"]), counts(sources)
        tree = PointTree(to_feature_matrix(sources, features), weights)
        chunks = [np.zeros((2, 0), np.int64)]
        for query_indices, source_indices, _ in tree.within(
            to_feature_matrix(queries, features), queries[radius_col].to_numpy()
        ):
            keys, inverse = np.unique(
                query_indices * len(labels) + codes[source_indices], return_inverse=True
            )
            chunks.append(
                [keys, np.bincount(inverse, weights[source_indices]).astype(np.int64)]
            )
        keys, n = np.concatenate(chunks, axis=1)
        return [
            lists_by_row(
                keys // len(labels),
                queries.num_rows,
                clust_id=labels.take(keys % len(labels)),
                n=n,
            )
        ]

    queries = locations.withColumn("_cell", F.explode(index.cells_within(radius_col)))
    schema = index.sources.selectExpr(
        "array(struct(clust_id, 0L AS n)) AS _tally"
    ).schema
    partial_counts = index.search(queries, count_labels, schema).selectExpr(
        *locations.columns, "inline(_tally)"
    )
    return partial_counts.groupBy(*locations.columns, "clust_id").agg(
        F.sum("n").alias("n")
    )


def filter_dense_locations(
    locations: DataFrame, index: CellIndex, radius: float, min_neighbors: int
) -> DataFrame:
    """Return the locations that have at least ``min_neighbors`` points of ``index`` within ``radius``.

    Neighbours are never enumerated. Locations well above or below the threshold are resolved from cell weights alone,
    without a shuffle. For the rest, points in boundary cells are counted, stopping early once the outcome is known.
    """
    features = index.features
    boxes = index.boxes
    columns = locations.columns

    def compute_count_bounds(points: np.ndarray) -> pa.Array:
        lower_bounds = np.zeros(len(points))
        thresholds = np.full(len(points), min_neighbors)
        boundary_cells = build_cell_lists(
            boxes.weigh(points, radius, thresholds, thresholds - 1, lower_bounds),
            len(points),
        )
        boundary_weights = boxes.weights[
            boxes.cuts.n_leaves + boundary_cells.flatten().to_numpy()
        ]
        slack = (
            lower_bounds
            + row_sums(
                boundary_weights, boundary_cells.value_lengths().to_numpy(), float
            )
            - min_neighbors
        )
        return pa.StructArray.from_arrays(
            [min_neighbors - lower_bounds, slack, boundary_cells],
            names=["_lacking", "_spare", "_rim"],
        )

    def count_neighbors(queries: pa.Table, sources: pa.Table) -> list:
        weights, (deficit, slack) = (
            counts(sources),
            to_feature_matrix(queries, ["_lacking", "_spare"]).T,
        )
        tree = PointTree(to_feature_matrix(sources, features), weights)
        return [
            tree.weigh(
                to_feature_matrix(queries, features),
                radius,
                deficit,
                weights.sum() - slack - 1,
            )
        ]

    bounds_col = apply_points_udf(
        compute_count_bounds,
        "_lacking double, _spare double, _rim array<int>",
        features,
    )
    count_bounds = materialize(
        locations.select("*", bounds_col.alias("_verdict")).select(
            *columns, "_verdict.*"
        )
    )
    boundary_counts = index.search(
        count_bounds.withColumn("_cell", F.explode("_rim")).drop("_rim"),
        count_neighbors,
        "_found double",
    )
    deficits = boundary_counts.groupBy(*columns).agg(
        F.expr("max(_lacking) - sum(_found) AS _lacking")
    )
    return (
        count_bounds.select(*deficits.columns)
        .union(deficits)
        .where("_lacking <= 0")
        .select(*columns)
    )

"""Candidate pruning for the exact silhouette with many clusters, avoiding a cross join of points and clusters.

The distance to a cluster's centroid is a lower bound on a point's mean distance to that cluster. Once one mean distance
is known, only clusters with a centroid within that radius can be nearer. Clusters are indexed by centroid, each point
queries only the cells within its search radius, and each cell returns only its best candidates.

The index stores small clusters with all their members and large clusters as summaries only. The exact distance to a
large cluster is computed afterwards, for the points that could not prune it.

When small clusters overlap heavily, every cell is within every point's search radius. Few of those clusters are
nearest or second nearest to any point, though, so the rest are pruned before the index is built. Overlapping large
clusters cannot be pruned this way, and each still costs one row per point.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flockwise.functions.geometry import CENTRE_XY, XY, squared_distance
from flockwise.functions.numeric import exprs, deterministic_mean
from flockwise.kernels.batches import to_feature_matrix, counts, flatten_members, places
from flockwise.kernels.many_clusters import Clusters, NeighborClusterSearch
from flockwise.kernels.ragged import lists_by_row, batch_slices
from flockwise.operators.scoring.distances import LOCATION, Locations
from flockwise.operators.spatial.cells import CellIndex
from flockwise.operators.summary import collect_summary_boxes
from flockwise.plans.joins import join_lookup
from flockwise.plans.limits import TILE_ROWS
from flockwise.plans.storage import materialize, release, working_data

_PACKED_SIZE_SQL = "size(members) + 1"
# Up to this many cells, querying all of them is cheaper than pruning clusters first.
_SMALL_CELL_COUNT = 4


def pruned_mean_distances(locations: DataFrame, tolerance: float) -> DataFrame:
    """Return at least the rows of :func:`mean_distances` needed to compute the silhouette.

    For each location, these cover its own cluster, the nearest other cluster, and the lowest label within
    ``tolerance`` of the nearest. ``other_n`` is only guaranteed to be non-null for the location's own cluster.
    """
    location_set = Locations(locations)
    if not location_set.have_many_labels:
        return location_set.to_all_clusters()
    with working_data() as retain:
        candidates = materialize(
            find_candidates_per_location(location_set.rows, tolerance)
        )
        pending = candidates.where("mean_dist IS NULL").drop("mean_dist")
        probes = pending.selectExpr(
            *XY, "other_clust_id AS clust_id", "0L AS n"
        ).distinct()
        intra_dists = materialize(
            Locations(location_set.rows.unionByName(probes)).to_own_cluster()
        )
        probe_dists = intra_dists.where("n = 0").select(
            *XY, "other_clust_id", "mean_dist"
        )
        inter_dists = candidates.where("mean_dist IS NOT NULL").unionByName(
            join_lookup(pending, probe_dists, probe_dists.columns[:-1])
        )
        return retain(
            materialize(
                intra_dists.where("n > 0").unionByName(
                    inter_dists, allowMissingColumns=True
                )
            )
        )


def find_candidates_per_location(locations: DataFrame, tolerance: float) -> DataFrame:
    """Return each location's candidates for its nearest other cluster. ``mean_dist`` is null for large clusters."""

    def search_cell(queries: pa.Table, cell: pa.Table) -> list:
        cell = cell.sort_by("clust_id")
        labels = cell["clust_id"].combine_chunks()
        search = _build_candidate_search(cell, tolerance)
        own_codes = pc.index_in(queries["clust_id"], labels).fill_null(-1).to_numpy()
        bounds, (rows, codes, distances) = search.find(
            to_feature_matrix(queries), own_codes, queries["_reach"].to_numpy()
        )
        candidates = {
            "other_clust_id": labels.take(codes),
            "mean_dist": pa.array(distances, from_pandas=True),
        }
        return [bounds, lists_by_row(rows, queries.num_rows, **candidates)]

    index = CellIndex(
        find_candidate_clusters(locations, tolerance), size=_PACKED_SIZE_SQL
    )
    schema = locations.selectExpr(
        "array(struct(clust_id AS other_clust_id, 0D AS mean_dist)) AS rivals"
    ).schema
    return index.search_outward(locations, search_cell, schema).selectExpr(
        *LOCATION, "n", "inline(rivals)"
    )


def find_candidate_clusters(locations: DataFrame, tolerance: float) -> DataFrame:
    """Return one packed row per cluster that may be a location's nearest other cluster, within ``tolerance``.

    Clusters are pruned in bounded batches against a bounded set of boxes that cover all locations. Pruning repeats
    on the remaining clusters as long as each pass halves their total size. It does not shuffle the locations.
    """
    clusters = _pack_clusters(locations)
    cell_rows = TILE_ROWS.of(locations.sparkSession)
    if (size := _total_packed_size(clusters)) <= _SMALL_CELL_COUNT * cell_rows:
        return clusters
    boxes = locations.sparkSession.sparkContext.broadcast(
        collect_summary_boxes(locations)
    )

    def prune_clusters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(
                pc.list_value_length(batch["members"]).to_numpy() + 1,
                _SMALL_CELL_COUNT * cell_rows,
            ):
                yield batch[chunk].filter(
                    _build_candidate_search(
                        pa.table(batch[chunk]), tolerance
                    ).may_matter(*boxes.value)
                )

    while True:
        remaining = materialize(clusters.mapInArrow(prune_clusters, clusters.schema))
        release(clusters)
        clusters = remaining
        previous_size = size
        size = _total_packed_size(remaining)
        if size <= _SMALL_CELL_COUNT * cell_rows or 2 * size > previous_size:
            return clusters


def _total_packed_size(clusters: DataFrame) -> int:
    return clusters.selectExpr(f"coalesce(sum({_PACKED_SIZE_SQL}), 0)").first()[0]


def _build_candidate_search(
    packed: pa.Table, tolerance: float
) -> NeighborClusterSearch:
    members = flatten_members(packed)
    clusters = Clusters(
        places(members),
        counts(members),
        pc.list_value_length(packed["members"]).to_numpy(),
    )
    return NeighborClusterSearch(
        clusters, to_feature_matrix(packed), packed["spread"].to_numpy(), tolerance
    )


def _pack_clusters(locations: DataFrame) -> DataFrame:
    """Return one row per cluster with its centroid, RMS radius (``spread``) and, for small clusters, ``members``."""
    means = (
        f"{deterministic_mean(name, 'n')} AS {centre}"
        for name, centre in zip(XY, CENTRE_XY, strict=True)
    )
    centroids = locations.groupBy("clust_id").agg(*exprs(*means, "count(*) AS size"))
    member_sql = f"if(size <= {TILE_ROWS.of(locations.sparkSession)}, struct(x_val, y_val, n), NULL)"
    aggregations = exprs(
        f"sqrt(sum(n * {squared_distance(XY, CENTRE_XY)}) / sum(n)) AS spread",
        f"sort_array(collect_list({member_sql})) AS members",
    )
    packed = (
        join_lookup(locations, centroids, ["clust_id"])
        .groupBy(*centroids.columns)
        .agg(*aggregations)
    )
    packed = materialize(
        packed.withColumnsRenamed(dict(zip(CENTRE_XY, XY, strict=True)))
    )
    # Single-location clusters with the same coordinates are interchangeable, so only the two lowest labels are needed.
    rank_sql = "row_number() OVER (PARTITION BY x_val, y_val ORDER BY clust_id) AS rank"
    singletons = (
        packed.where("size = 1")
        .selectExpr("*", rank_sql)
        .where("rank <= 2")
        .drop("rank")
    )
    return packed.where("size > 1").union(singletons).drop("size")

"""Mean distances from each location to each cluster, used to compute the exact silhouette.

Point pairs are never materialized as rows. Duplicate points are aggregated first, and each task sums the distances
for one spatially compact block of locations (see :mod:`flockwise.kernels.distance_sums`).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flockwise.functions.geometry import XY
from flockwise.functions.numeric import exprs
from flockwise.kernels.batches import (
    counts,
    encode,
    rebatch,
    flatten_members,
    places,
    sort_table,
)
from flockwise.kernels.distance_sums import exact_sums, split_by_label
from flockwise.kernels.many_clusters import Clusters
from flockwise.kernels.ragged import row_sums
from flockwise.kernels.silhouette import sums_per_cluster
from flockwise.operators.groups import map_groups, repartition_and_group, split_by_size
from flockwise.operators.points import usable
from flockwise.operators.scoring.tiles import build_tile_inputs
from flockwise.plans.bounded import to_nullable_arrow_schema, collect_if_small
from flockwise.plans.limits import BROADCAST_ROWS, FEW_LABELS, TILE_ROWS, task_count
from flockwise.plans.reuse import reuse_shuffle_output

LOCATION = [*XY, "clust_id"]

_MIN_TARGETS_PER_TASK = 1_024


def aggregate_locations(labelled: DataFrame) -> DataFrame:
    """Return the distinct finite coordinates in each cluster, with their row count ``n``."""
    return (
        usable(labelled)
        .where("clust_id IS NOT NULL")
        .groupBy(*LOCATION)
        .agg(F.expr("count(*) AS n"))
    )


def mean_distances(locations: DataFrame, *, own_only: bool = False) -> DataFrame:
    """Return ``other_clust_id``, its size ``other_n`` and ``mean_dist`` per location and cluster, including its own.

    With ``own_only``, return one row per location, for its own cluster only.
    """
    location_set = Locations(locations)
    return location_set.to_own_cluster() if own_only else location_set.to_all_clusters()


class Locations:
    """Locations with a size-based execution strategy: small inputs are broadcast, larger ones shuffled in chunks."""

    def __init__(self, locations: DataFrame) -> None:
        self.rows = reuse_shuffle_output(locations)
        self._held = collect_if_small(
            self.rows, BROADCAST_ROWS.of(locations.sparkSession)
        )
        sums = self.rows.selectExpr(
            "*", "clust_id AS other_clust_id", "0D AS other_n", "0D AS total"
        )
        self._layout = sums.schema.toNullable()

    @cached_property
    def have_many_labels(self) -> bool:
        """Whether there are enough clusters that processing each separately beats evaluating all at every location."""
        threshold = FEW_LABELS.of(self.rows.sparkSession)
        if self._held is None:
            return (
                self.rows.select("clust_id").distinct().limit(threshold + 1).count()
                > threshold
            )
        return pc.count_distinct(self._held["clust_id"]).as_py() > threshold

    def to_all_clusters(self) -> DataFrame:
        """See :func:`mean_distances`."""
        if self._held is None:
            return _sums_to_means(
                _sum_distances_by_tiles(self.rows, self._layout, own_only=False)
            )
        return _sums_to_means(
            _sum_distances_by_broadcast(
                self.rows, self._held, self._layout, own_only=False
            )
        )

    def to_own_cluster(self) -> DataFrame:
        """Return each location's mean intra-cluster distance. Rows with ``n`` = 0 get a result but are not members."""
        if self._held is not None and not self.have_many_labels:
            return _sums_to_means(
                _sum_distances_by_broadcast(
                    self.rows, self._held, self._layout, own_only=True
                )
            )
        small, large = split_by_size(self.rows, "clust_id")
        sums = map_groups(
            small, ["clust_id"], XY, _sum_distances_within_groups, self._layout
        )
        return _sums_to_means(
            sums
            if large is None
            else sums.unionByName(
                _sum_distances_by_tiles(large, self._layout, own_only=True)
            )
        )


def _sums_to_means(sums: DataFrame) -> DataFrame:
    return sums.selectExpr(
        *LOCATION,
        "n",
        "other_clust_id",
        "bigint(rint(other_n)) AS other_n",
        "total / rint(other_n) AS mean_dist",
    )


def _sum_distances_within_groups(
    block: pa.Table, sizes: np.ndarray
) -> Iterator[pa.Table]:
    coords = places(block)
    n = counts(block)
    codes = np.arange(len(sizes)).repeat(sizes)
    clusters = Clusters(coords[n > 0], n[n > 0], row_sums(n > 0, sizes))
    new_cols = (
        block["clust_id"],
        clusters.totals[codes],
        clusters.distance_sums(coords, codes),
    )
    yield pa.table(
        [*block.columns, *new_cols],
        [*block.column_names, "other_clust_id", "other_n", "total"],
    )


def _sum_distances_by_broadcast(
    locations: DataFrame, sources: pa.Table, schema: StructType, own_only: bool
) -> DataFrame:
    spark = locations.sparkSession
    broadcast_sources = spark.sparkContext.broadcast(sort_table(sources, XY))
    block_rows = 4 * TILE_ROWS.of(spark)

    def sum_distances(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for targets in rebatch(batches, block_rows):
            yield from _iter_distance_sums(targets, broadcast_sources.value, own_only)

    n_partitions = min(
        math.ceil((sources.num_rows + 1) / _MIN_TARGETS_PER_TASK), task_count(spark)
    )
    return locations.repartitionByRange(n_partitions, *XY).mapInArrow(
        sum_distances, schema
    )


def _sum_distances_by_tiles(
    locations: DataFrame, schema: StructType, own_only: bool
) -> DataFrame:
    arrow_schema = to_nullable_arrow_schema(schema)

    def sum_distances(targets: pa.Table, sources: pa.Table) -> pa.Table:
        sums = _iter_distance_sums(
            flatten_members(targets), flatten_members(sources), own_only
        )
        return pa.Table.from_batches(
            (batch.select(arrow_schema.names).cast(arrow_schema) for batch in sums),
            arrow_schema,
        )

    targets, sources = (
        repartition_and_group(df, "tile", "part")
        for df in build_tile_inputs(locations, by_label=own_only)
    )
    return (
        targets.cogroup(sources)
        .applyInArrow(sum_distances, schema)
        .groupBy(*LOCATION, "n", "other_clust_id")
        .agg(*exprs("sum(other_n) AS other_n", "sum(total) AS total"))
    )


def _iter_distance_sums(
    targets: pa.Table, sources: pa.Table, own_only: bool
) -> Iterator[pa.RecordBatch]:
    if not (sources := sources.filter(pc.not_equal(sources["n"], 0))).num_rows:
        return
    codes, labels = encode(sources["clust_id"])
    clusters = split_by_label(places(sources), sources["n"].to_numpy(), codes)
    coords = places(targets)
    batch = {name: targets[name].combine_chunks() for name in LOCATION}
    batch = pa.record_batch(
        {**batch, "n": targets["n"].combine_chunks().cast(pa.int64())}
    )

    def append_sums(
        rows: pa.RecordBatch, code: int, totals: np.ndarray
    ) -> pa.RecordBatch:
        new_cols = (
            labels.take(np.full(len(totals), code)),
            np.full(len(totals), clusters[code].weights.sum()),
            totals,
        )
        return pa.record_batch(
            [*rows.columns, *new_cols],
            [*rows.column_names, "other_clust_id", "other_n", "total"],
        )

    if not own_only:
        yield from (
            append_sums(batch, *result)
            for result in enumerate(sums_per_cluster(coords, clusters, exact_sums))
        )
        return
    target_codes = pc.index_in(batch["clust_id"], labels).fill_null(-1).to_numpy()
    sorted_idx = np.argsort(target_codes, kind="stable")
    unique_codes, starts = np.unique(target_codes[sorted_idx], return_index=True)
    for code, idx in zip(unique_codes, np.split(sorted_idx, starts)[1:], strict=True):
        if code >= 0:
            yield append_sums(
                batch.take(idx), code, exact_sums(coords[idx], [clusters[code]])[0]
            )

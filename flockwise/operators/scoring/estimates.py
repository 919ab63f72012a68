"""Silhouette estimates for tables where the exact computation is too expensive.

No sampling is used. At every input size, points are binned into a fine grid per cluster, and exact distances
are computed to the grid cells. The error stays well below 0.01, and results are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.geometry import XY, silhouette_coefficient
from flockwise.functions.numeric import exprs, literal, deterministic_mean
from flockwise.kernels.batches import (
    encode,
    first_row_per_group,
    rebatch,
    places,
    sort_table,
)
from flockwise.kernels.distance_sums import exact_sums, split_by_label
from flockwise.kernels.many_fits import PointGroups
from flockwise.kernels.silhouette import (
    MIN_RADIUS,
    RING_CELLS,
    DistanceSumFn,
    mean_silhouettes,
    cohesion_and_separation,
    ring_silhouettes,
)
from flockwise.operators.groups import map_groups, split_by_size
from flockwise.operators.scoring.distances import LOCATION
from flockwise.operators.scoring.silhouette import score_locations
from flockwise.operators.summary import summarize
from flockwise.plans.bounded import collect_if_small
from flockwise.plans.joins import join_small_lookup, join_lookup
from flockwise.plans.limits import BROADCAST_ROWS
from flockwise.plans.reuse import reuse_shuffle_output
from flockwise.plans.storage import cached

_TARGETS_PER_BATCH = 262_144


def silhouette_estimate(labelled: DataFrame) -> DataFrame:
    """Return one row with exact counts ``n`` and ``k`` and the estimated mean ``silhouette`` (null if k < 2)."""
    cells = _summarize_clusters(labelled)
    counts = cells.agg(
        *exprs("coalesce(sum(n), 0) AS n", "count(DISTINCT clust_id) AS k")
    )
    return counts.withColumn(
        "silhouette",
        score_locations(cells).agg(F.expr(deterministic_mean("s", "n"))).scalar(),
    )


def silhouette_samples_estimate(labelled: DataFrame) -> DataFrame:
    """Add estimates of ``a``, ``b`` and ``s`` to each point. Returns no rows if there are fewer than two clusters.

    Points are scored map-side, without a shuffle. If there are too many cells to broadcast, the points
    are unioned with the cells as zero-weight locations, which gives the same values.
    """
    labelled = reuse_shuffle_output(labelled)
    cells = _summarize_clusters(labelled)
    if (
        collected_cells := collect_if_small(
            cells, BROADCAST_ROWS.of(labelled.sparkSession)
        )
    ) is not None:
        return _score_against_cells(labelled, collected_cells)
    locations = (
        cells.union(labelled.selectExpr(*LOCATION, "0L"))
        .groupBy(*LOCATION)
        .agg(F.sum("n").alias("n"))
    )
    scores = score_locations(locations).drop("n")
    return join_lookup(labelled, scores, LOCATION).select(
        *labelled.columns, "a", "b", "s"
    )


def silhouette_per_group(labelled: DataFrame, group: str) -> DataFrame:
    """Return exact counts ``n`` and ``k`` and the ``silhouette`` estimated by :func:`ring_silhouettes` per group.

    Small groups need one shuffle. Large groups are first aggregated map-side into the same grid cells.
    """
    small, large = split_by_size(labelled.select(group, *LOCATION), group)
    scores = _score_groups(small, [group], ring_silhouettes)
    return (
        scores
        if large is None
        else scores.unionByName(score_large_groups(large, group))
    )


def score_large_groups(labelled: DataFrame, *keys: str) -> DataFrame:
    """Compute the :func:`ring_silhouettes` estimate for groups too large for a single task."""
    cluster_keys = [*keys, "clust_id"]
    means = labelled.groupBy(*cluster_keys).agg(
        *exprs(*(f"{deterministic_mean(name)} AS clust_{name}" for name in XY))
    )
    dx, dy = (f"({name} - clust_{name})" for name in XY)
    cells = (
        join_small_lookup(labelled, means, cluster_keys)
        .selectExpr(
            "*", f"rint(ln(greatest(abs{dx}, abs{dy}, {literal(MIN_RADIUS)}))) AS ring"
        )
        .groupBy(
            *cluster_keys,
            "ring",
            *exprs(
                *(f"rint({offset} / exp(ring) * {RING_CELLS})" for offset in (dx, dy))
            ),
        )
        .agg(
            *exprs(
                *(f"{deterministic_mean(name)} AS {name}" for name in XY),
                "count(*) AS n",
            )
        )
    )
    return score_blocks(cells.select(*keys, *LOCATION, "n"), *keys)


def score_blocks(
    blocks: DataFrame, *keys: str, method: DistanceSumFn = exact_sums
) -> DataFrame:
    """Return ``(*keys, n, k, silhouette)`` for labelled rows weighted by ``n``. Group sizes must be bounded."""
    return _score_groups(
        blocks,
        keys,
        lambda groups, slots: mean_silhouettes(groups, slots[None], method)[0],
    )


def _score_groups(
    df: DataFrame,
    keys: Sequence[str],
    estimator: Callable[[PointGroups, np.ndarray], np.ndarray],
) -> DataFrame:
    def score_block(block: pa.Table, sizes: np.ndarray) -> Iterator[pa.Table]:
        groups = PointGroups.of(block, sizes)
        cumulative_label_changes = (
            np.diff(encode(block["clust_id"])[0], prepend=0) != 0
        ).cumsum()
        slots = cumulative_label_changes - groups.per_point(
            cumulative_label_changes[groups.starts]
        )
        yield (
            first_row_per_group(block.select(keys), sizes)
            .append_column("n", [groups.total(groups.n)])
            .append_column("k", [slots[sizes.cumsum() - 1] + 1])
            .append_column(
                "silhouette", pa.array(estimator(groups, slots), from_pandas=True)
            )
        )

    schema = df.selectExpr(*keys, "0L AS n", "0L AS k", "0D AS silhouette").schema
    return map_groups(df, keys, ["clust_id", *XY], score_block, schema)


def _summarize_clusters(labelled: DataFrame) -> DataFrame:
    with cached(labelled, *LOCATION) as cached_df:
        return summarize(cached_df, ["clust_id"], squared=False).select(*LOCATION, "n")


def _score_against_cells(targets: DataFrame, cells: pa.Table) -> DataFrame:
    broadcast_cells = targets.sparkSession.sparkContext.broadcast(
        sort_table(cells, LOCATION)
    )

    def add_distances(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, labels = encode(broadcast_cells.value["clust_id"])
        clusters = split_by_label(
            places(broadcast_cells.value), broadcast_cells.value["n"].to_numpy(), codes
        )
        for block in rebatch(batches, _TARGETS_PER_BATCH):
            a, b = cohesion_and_separation(
                places(block),
                pc.index_in(block["clust_id"], labels).to_numpy(),
                clusters,
            )
            yield from block.append_column("a", [a]).append_column(
                "b", [b]
            ).to_batches()

    schema = targets.selectExpr("*", "0D AS a", "0D AS b").schema.toNullable()
    df = (
        targets if len(cells["clust_id"].unique()) > 1 else targets.where("false")
    ).mapInArrow(add_distances, schema)
    return df.selectExpr("*", f"{silhouette_coefficient('a', 'b')} AS s")

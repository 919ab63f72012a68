"""Compare snapshots, sets of centres and time periods."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockwise.functions.geometry import CENTRE_XY, XY, distance, fields
from flockwise.functions.numeric import exprs, all_finite
from flockwise.kernels.batches import to_feature_matrix
from flockwise.kernels.nearest import nearest
from flockwise.operators.assign import assign_nearest
from flockwise.operators.centres import Centres, cluster_moments
from flockwise.operators.groups import map_groups
from flockwise.operators.nearest import replicate_per_run, with_nearest


def snapshot_diff(
    before: DataFrame, after: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the symmetric difference of two snapshots, with ``side`` set to ``old`` or ``new``.

    An empty result means nothing changed. Comparison is exact and null-safe, and NaN equals NaN.
    """
    columns = list(columns or before.columns)
    combined = before.select(*columns, F.lit(False).alias("_is_new")).union(
        after.select(*columns, F.lit(True))
    )
    return (
        combined.groupBy(*columns)
        .agg(
            *exprs(
                "bool_and(_is_new) AS _only_new", "bool_and(NOT _is_new) AS _only_old"
            )
        )
        .where("_only_new OR _only_old")
        .select(*columns, F.expr("if(_only_new, 'new', 'old') AS side"))
    )


def align_cluster_ids(old: DataFrame, new: DataFrame, group: str) -> DataFrame:
    """Match new centres one-to-one to old centres within each group, greedily taking the closest unmatched pair.

    Ties are broken by lowest old id, then lowest new id. Returns one row per new centre, with the matched
    ``old_clust_id`` and the ``dist`` to it; both are null if no old centre is left to match. Centres with
    non-finite coordinates are ignored.
    """
    old, new = (
        centres.where(all_finite(*CENTRE_XY)).selectExpr(
            group, "clust_id", *CENTRE_XY, f"{is_new} AS is_new"
        )
        for centres, is_new in ((old, False), (new, True))
    )

    def match_centres(block: pa.Table, group_sizes: np.ndarray) -> Iterator[pa.Table]:
        coords = to_feature_matrix(block, CENTRE_XY)
        is_new = block["is_new"].to_numpy()
        matches = np.full(block.num_rows, -1)
        for start, end in pairwise([0, *group_sizes.cumsum()]):
            new_start = end - np.count_nonzero(is_new[start:end])
            _match_closest_centres(
                coords, np.arange(start, new_start), np.arange(new_start, end), matches
            )
        old_ids = block["clust_id"].take(pa.array(matches, mask=matches < 0))
        distances = pa.array(
            np.linalg.norm(coords - coords[matches], axis=1), mask=matches < 0
        )
        yield block.append_column("old_clust_id", old_ids).append_column(
            "dist", distances
        ).filter(is_new)

    schema = new.selectExpr(
        group, "clust_id", "clust_id AS old_clust_id", "0D AS dist"
    ).schema
    return map_groups(
        old.union(new), [group], ["is_new", "clust_id"], match_centres, schema
    )


def cluster_migration(
    points: DataFrame, old: DataFrame | Centres, new: DataFrame | Centres
) -> DataFrame:
    """Summarise how points would be reassigned if the ``new`` centres replaced the ``old`` ones.

    Returns one row per observed pair of labels, with its point count ``n``, its ``share`` of the old cluster,
    and the mean distances to the old and new centres.
    """
    old_assignments = assign_nearest(points, old).selectExpr(
        *XY, "clust_id AS old_clust_id", "dist AS old_dist"
    )
    return (
        assign_nearest(old_assignments, new)
        .groupBy("old_clust_id", F.col("clust_id").alias("new_clust_id"))
        .agg(
            *exprs(
                "count(*) AS n",
                "avg(old_dist) AS mean_old_dist",
                "avg(dist) AS mean_new_dist",
            )
        )
        .selectExpr("*", "n / sum(n) OVER (PARTITION BY old_clust_id) AS share")
        .select(
            "old_clust_id",
            "new_clust_id",
            "n",
            "share",
            "mean_old_dist",
            "mean_new_dist",
        )
    )


def centre_drift(
    labelled: DataFrame, cluster_keys: Sequence[str], period: str
) -> DataFrame:
    """Compute each cluster's size and centre per period, and the distance ``moved`` since its last non-empty period."""
    prev_centre = F.lag(F.struct(period, *CENTRE_XY)).over(
        Window.partitionBy(*cluster_keys).orderBy(period)
    )
    return (
        cluster_moments(labelled, [*cluster_keys, period])
        .withColumn("_earlier", prev_centre)
        .withColumn(f"prev_{period}", F.col("_earlier")[period])
        .withColumn("moved", F.expr(distance(CENTRE_XY, fields("_earlier", CENTRE_XY))))
        .drop("variance", "_earlier")
    )


def count_overlaps(
    points: DataFrame, centres: np.ndarray, other_centres: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute a contingency matrix between ``centres`` and each equally sized set in ``other_centres``.

    ``counts[m, i, j]`` is the number of points nearest to both ``centres[i]`` and ``other_centres[m][j]``.
    """
    labelled = with_nearest(points.select(*XY), centres).selectExpr(
        *XY, "_slot AS own_slot"
    )
    label_pairs = with_nearest(
        replicate_per_run(labelled, len(other_centres)), dict(enumerate(other_centres))
    )
    pair_counts = label_pairs.groupBy("_run", "own_slot", "_slot").count().toArrow()
    *indices, n = (column.to_numpy() for column in pair_counts.columns)
    counts = np.zeros((len(other_centres), len(centres), len(centres)), dtype=np.int64)
    counts[tuple(indices)] = n
    return counts


def _match_closest_centres(
    coords: np.ndarray, old_idx: np.ndarray, new_idx: np.ndarray, matches: np.ndarray
) -> None:
    """Update ``matches`` in place with the index of the old centre matched to each new centre.

    Mutual nearest neighbours are matched regardless of the greedy order, so each pass takes all such pairs.
    """
    while len(old_idx) and len(new_idx):
        nearest_old = nearest(coords[new_idx], coords[old_idx])[0]
        nearest_new = nearest(coords[old_idx], coords[new_idx])[0]
        is_mutual = nearest_new[nearest_old] == np.arange(len(new_idx))
        matches[new_idx[is_mutual]] = old_idx[nearest_old[is_mutual]]
        old_idx = old_idx[nearest_old[nearest_new] != np.arange(len(old_idx))]
        new_idx = new_idx[~is_mutual]

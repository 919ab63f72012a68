"""K-means for more centres than fit on one machine. The iterations match those of an in-memory fit."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.geometry import CENTRE_XY, XY, distance, squared_distance
from flockwise.functions.numeric import (
    exprs,
    all_finite,
    deterministic_mean,
    deterministic_sum,
)
from flockwise.kernels.lloyd import CYCLING, CONVERGED, MAX_ITER
from flockwise.operators.centres import centres_as_points, centroids
from flockwise.operators.points import Field, column_of
from flockwise.operators.spatial.searches import nearest_label
from flockwise.plans.joins import join_lookup
from flockwise.plans.ordering import with_offset
from flockwise.plans.storage import materialize, release, working_data

# Checksum of all cluster assignments, so that two iterations can be compared without a join.
_ASSIGNMENT_CHECKSUM_SQL = "sum(CAST(xxhash64(x_val, y_val, int(clust_id)) AS decimal(19)) * CAST(n AS decimal(18)))"


@dataclass(frozen=True)
class TableFit:
    """Like :class:`flockwise.Fit`, but ``centres`` and the per-location ``labels`` are materialized DataFrames."""

    points: DataFrame
    centres: DataFrame
    labels: DataFrame
    steps: int
    status: str

    @property
    def labelled(self) -> DataFrame:
        """The points with the ``clust_id`` assigned in the last iteration."""
        points = self.points.drop("clust_id")
        return join_lookup(points, self.labels, XY).select(
            *map(column_of, points.columns), "clust_id"
        )

    def with_centres(self) -> DataFrame:
        """Return the labelled points with the coordinates of their final centre and their ``dist`` to it."""
        joined = join_lookup(
            self.labelled,
            self.centres.select("clust_id", *CENTRE_XY),
            ["clust_id"],
            "left",
        )
        return joined.withColumn("dist", F.expr(distance(XY, CENTRE_XY)))


def fit_from_centres(
    points: DataFrame,
    centres: DataFrame,
    *,
    has_labels: bool = False,
    weight: Field | None = None,
    max_iter: int | None = None,
) -> TableFit:
    """Fit k-means from the initial ``centres``. Ids are preserved, and the centre of an empty cluster does not move.

    With ``has_labels``, the first iteration's assignments are compared with the points' existing ``clust_id``.
    """
    checksum = (
        points.selectExpr(*XY, "clust_id", "1L AS n")
        .selectExpr(_ASSIGNMENT_CHECKSUM_SQL)
        .first()[0]
        if has_labels
        else None
    )
    initial_centres = centres.where(all_finite(*CENTRE_XY)).select(
        "clust_id", *CENTRE_XY
    )
    return _fit(
        points, initial_centres, lambda moved: moved, checksum, weight, max_iter
    )


def fit_with_reseeding(labelled: DataFrame, k: int) -> TableFit:
    """Fit exactly ``k`` clusters, initialized from the points' labels. Requires at least ``k`` distinct locations."""
    means = with_offset(centroids(labelled), ["clust_id"]).select("offset", *CENTRE_XY)
    # Pad to k centres with copies of the last one. The copies get no members and are then reseeded.
    slots = labelled.sparkSession.range(k)
    ids = slots.selectExpr(
        "int(id + 1) AS clust_id", f"least(id, {means.count() - 1}) AS offset"
    )
    return _fit(
        labelled,
        join_lookup(ids, means, ["offset"]).drop("offset"),
        _reseed_empty_clusters,
    )


def _fit(
    points: DataFrame,
    initial_centres: DataFrame,
    adjust_centres: Callable[[DataFrame], DataFrame],
    initial_checksum: object = None,
    weight: Field | None = None,
    max_iter: int | None = None,
) -> TableFit:
    weighted = points.select(
        *XY,
        (F.lit(1) if weight is None else column_of(weight))
        .cast("double")
        .alias("weight"),
    )
    with working_data() as retain:
        locations = materialize(
            weighted.groupBy(*XY).agg(
                *exprs("count(*) AS n", f"{deterministic_sum('weight')} AS weight")
            )
        )
        centres, checksums = materialize(initial_centres), [initial_checksum]
        while True:
            with working_data() as retain_step_output:
                labels = retain_step_output(
                    materialize(nearest_label(locations, centres_as_points(centres)))
                )
                moved = retain_step_output(
                    materialize(_update_centres(centres, labels))
                )
            release(centres)
            checksum = moved.selectExpr("coalesce(sum(mark), 0)").first()[0]
            # Exact arithmetic never cycles, but points a rounding error apart can swap clusters indefinitely.
            if checksum in checksums or len(checksums) == max_iter:
                break
            checksums.append(checksum)
            centres = materialize(adjust_centres(moved).select("clust_id", *CENTRE_XY))
            release(labels, moved)
        final_centres = retain(moved).select(
            "clust_id", *CENTRE_XY, "n", "weight", "sse"
        )
        labels = retain(materialize(labels.select(*XY, "clust_id")))
    status = (
        CONVERGED
        if checksum == checksums[-1]
        else CYCLING if checksum in checksums else MAX_ITER
    )
    return TableFit(points, final_centres, labels, len(checksums), status)


def _update_centres(centres: DataFrame, labels: DataFrame) -> DataFrame:
    """Move each centre to its cluster's mean, and compute the cluster's size, squared error and farthest member."""
    cluster_stats = labels.groupBy("clust_id").agg(
        *exprs(
            *(f"{deterministic_mean(name, 'weight')} AS {name}" for name in XY),
            "sum(n) AS n",
            f"{deterministic_sum('weight')} AS weight",
            f"{deterministic_sum('weight * dist * dist')} AS error",
            "if(count(*) > 1, max(struct(dist, x_val, y_val)), NULL) AS farthest",
            f"{_ASSIGNMENT_CHECKSUM_SQL} AS mark",
        )
    )
    return centres.join(cluster_stats, "clust_id", "left").selectExpr(
        "clust_id",
        *(f"coalesce({name}, clust_{name}) AS clust_{name}" for name in XY),
        "coalesce(n, 0) AS n",
        "coalesce(weight, 0D) AS weight",
        f"if(farthest IS NULL, 0D, greatest(error - weight * {squared_distance(XY, CENTRE_XY)}, 0D)) AS sse",
        "farthest",
        "mark",
    )


def _reseed_empty_clusters(moved: DataFrame) -> DataFrame:
    """Reseed each empty cluster at the farthest member of a different cluster, in descending order of ``sse``."""
    if (empty_clusters := moved.where("n = 0").select("clust_id")).isEmpty():
        return moved
    candidates = moved.where("farthest IS NOT NULL").selectExpr(
        "-sse AS rank", "clust_id", "farthest AS refill"
    )
    ranked = with_offset(candidates, ["rank", "clust_id"]).select("offset", "refill")
    replacements = with_offset(empty_clusters, ["clust_id"]).join(ranked, "offset")
    coord_exprs = (
        f"coalesce(refill.{name}, clust_{name}) AS clust_{name}" for name in XY
    )
    return moved.join(replacements, "clust_id", "left").selectExpr(
        "clust_id", *coord_exprs
    )

"""Trimmed k-means: the points farthest from their centre are flagged as outliers and excluded from its update."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockwise.functions.geometry import XY
from flockwise.functions.numeric import exprs, array_element, deterministic_mean
from flockwise.kernels.batches import sort_table
from flockwise.kernels.cloud import WeightedPoints
from flockwise.operators.centres import Centres
from flockwise.operators.fitting.condense import DriftBound, max_margin_drift
from flockwise.operators.nearest import replicate_per_run, with_nearest
from flockwise.operators.points import safe_scale, scaled
from flockwise.plans.limits import LARGE_TABLE_ROWS
from flockwise.plans.ordering import with_offset
from flockwise.plans.storage import cached, materialize

log = logging.getLogger(__name__)

_N_BINS = 4_096
# Bins -1 and _N_BINS hold histogram underflow and overflow. Stable points use sentinel bins beyond those.
_SETTLED_MEMBERS = -2
_SETTLED_OUTLIERS = _N_BINS + 1
# Points are pre-aggregated if their assignment cannot change within this many iterations at the current drift rate.
_BAND_STEPS = 3


@dataclass(frozen=True)
class _Cutoff:
    """Outlier threshold: the last outlier in descending (distance, key) order. The key is only a tie-breaker."""

    d2: float = math.inf
    pk: object = None

    def is_outlier(self) -> Column:
        threshold = F.expr(array_element([self.d2], "_run"))
        if self.pk is None:
            return F.col("_d2") >= threshold
        return (F.col("_d2") > threshold) | (
            (F.col("_d2") == threshold) & (F.col("pk_col") >= self.pk)
        )


@dataclass(frozen=True)
class _WorkingSet:
    """Points to scan each iteration, plus aggregates of the rest, valid while the centres stay within ``reach``."""

    points: DataFrame
    settled: tuple[pa.Table, ...] = ()
    reach: DriftBound | None = None


def kmeans_trimmed(
    points: DataFrame, centres: DataFrame | Centres, share: float = 0.05
) -> DataFrame:
    """Add ``clust_id`` and ``is_outlier`` using trimmed k-means from ``centres`` (Cuesta-Albertos et al., 1997).

    Each iteration flags the farthest ``share`` of all points as outliers, breaking ties by highest key, and moves
    each centre to the mean of its inliers. The fit converges when no label or outlier flag changes.
    """
    if not 0 <= share < 1:
        raise ValueError(f"share must be at least 0 and below 1, not {share}")
    initial = Centres.of(centres)
    points = (
        points.drop("clust_id")
        if len(initial)
        else points.drop("clust_id").where("false")
    )
    with cached(points, "pk_col", *XY) as cached_df:
        scale = safe_scale(cached_df)
        coords, cutoff = _fit(
            scaled(cached_df, scale), initial.coords * scale, Fraction(str(share))
        )
    output_columns = {
        "clust_id": F.expr(initial.id_at("_slot")),
        "is_outlier": cutoff.is_outlier(),
    }
    output_columns |= {name: F.col("_given")[name] for name in XY}
    distances_df = _with_distances(
        scaled(points.withColumn("_given", F.struct(*XY)), scale), coords
    )
    return distances_df.withColumns(output_columns).drop(
        "_given", "_run", "_slot", "_d2"
    )


def _fit(
    points: DataFrame, centres: np.ndarray, share: Fraction
) -> tuple[np.ndarray, _Cutoff]:
    """Iterate to convergence and return the final centres and outlier cutoff."""
    n, max_d2 = (
        _with_distances(points, centres).agg(*exprs("count(*)", "max(_d2)")).first()
    )
    if n and math.isinf(max_d2):
        raise ValueError("all starting centres are too far from the points to measure")
    is_large = n > LARGE_TABLE_ROWS.of(points.sparkSession)
    active = _WorkingSet(points)
    cutoff = _Cutoff()
    histogram_range = (0.0, max_d2)
    radius = 0.0
    fingerprints = None
    while n:
        cutoff, bins, is_inlier = _find_cutoff(
            active, centres, math.floor(n * share), *histogram_range
        )
        prev_fingerprints = fingerprints
        fingerprints = _compute_fingerprints(bins, is_inlier, len(centres))
        if np.array_equal(fingerprints, prev_fingerprints):
            break
        means = (
            WeightedPoints.of(bins)
            .take(is_inlier)
            .merge(bins["_slot"].to_numpy()[is_inlier], centres)
            .coords
        )
        drift = max_margin_drift(centres, means)
        centres = means

        # Centre the next histogram on this cutoff. A wrong guess only costs one extra refinement pass.
        prev_radius = radius
        radius = math.sqrt(cutoff.d2 if math.isfinite(cutoff.d2) else max_d2)
        half_width = min(drift, max(2 * abs(radius - prev_radius), drift / 16))
        histogram_range = (
            max(radius - half_width, 0.0) ** 2,
            (radius + half_width) ** 2,
        )
        if active.reach is None or not active.reach.covers(centres):
            is_slow = 0 < _BAND_STEPS * drift < radius / 10
            bound = DriftBound(centres, _BAND_STEPS * drift)
            active = (
                _aggregate_stable_points(points, bound, radius)
                if is_large and is_slow
                else _WorkingSet(points)
            )
    return centres, cutoff


def _with_distances(points: DataFrame, centres: np.ndarray) -> DataFrame:
    return with_nearest(replicate_per_run(points, 1), {0: centres})


def _aggregate_stable_points(
    points: DataFrame, bound: DriftBound, radius: float
) -> _WorkingSet:
    """Pre-aggregate points too far from both a cluster boundary and the cutoff to be reassigned within ``bound``.

    No distance changes by more than the centres move, so the same bound applies to the cutoff.
    """
    log.debug("setting the settled points aside")
    nearest_df = with_nearest(points, bound.centres, runner_up=True)
    excess = F.sqrt("_d2") - radius
    is_stable = (F.sqrt("_other_d2") - F.sqrt("_d2") > bound.gap) & (
        F.abs(excess) > 2 * bound.gap
    )
    totals = _totals(
        nearest_df.where(is_stable),
        F.when(excess > 0, _SETTLED_OUTLIERS).otherwise(_SETTLED_MEMBERS),
    )
    return _WorkingSet(
        materialize(nearest_df.where(~is_stable).select(*points.columns)),
        (totals,),
        bound,
    )


def _find_cutoff(
    active: _WorkingSet, centres: np.ndarray, n_outliers: int, low: float, high: float
) -> tuple[_Cutoff, pa.Table, np.ndarray]:
    """Find the exact cutoff without sorting, by repeatedly refining the histogram bin that contains it.

    Returns the cutoff, the aggregates per cluster and bin, and an inlier mask over those aggregates.
    """
    distances_df = _with_distances(active.points, centres)
    while True:
        scale = _N_BINS / (high - low) if high > low else 0.0
        bin_sql = f"floor((_d2 - {array_element([low], '_run')}) * {array_element([scale], '_run')})"
        bins = _totals(
            distances_df,
            F.expr(f"least(greatest({bin_sql}, -1), {_N_BINS})"),
            *active.settled,
        )
        if not n_outliers:
            return _Cutoff(), bins, np.ones(bins.num_rows, dtype=bool)
        bin_ids = bins["bin"].to_numpy()
        n = bins["n"].to_numpy()
        cutoff_bin = bin_ids[::-1][n[::-1].cumsum().searchsorted(n_outliers)]
        in_cutoff_bin = bin_ids == cutoff_bin
        n_above = n[bin_ids > cutoff_bin].sum()
        low = bins["least"].to_numpy()[in_cutoff_bin].min()
        high = bins["most"].to_numpy()[in_cutoff_bin].max()
        n_bin_inliers = int(n_above + n[in_cutoff_bin].sum() - n_outliers)
        if not n_bin_inliers:
            return _Cutoff(low), bins, bin_ids < cutoff_bin
        if low == high:
            tied = distances_df.where(F.col("_d2") == float(low)).select("pk_col")
            cutoff = _Cutoff(
                low,
                with_offset(tied, ["pk_col"])
                .where(F.col("offset") == n_bin_inliers)
                .first()
                .pk_col,
            )
            bins = _totals(distances_df, cutoff.is_outlier(), *active.settled)
            return cutoff, bins, bins["bin"].to_numpy() <= 0


def _totals(
    distances_df: DataFrame, bin_column: Column, *precomputed: pa.Table
) -> pa.Table:
    """Aggregate by bin and cluster, so the result size does not grow with the number of points."""
    means = (f"{deterministic_mean(name)} AS {name}" for name in XY)
    extremes = ["min(_d2) AS least", "max(_d2) AS most"]
    agg_exprs = exprs(
        "count(*) AS n", *means, *extremes, "bit_xor(xxhash64(pk_col)) AS keys"
    )
    totals = (
        distances_df.groupBy(bin_column.cast("bigint").alias("bin"), "_slot")
        .agg(*agg_exprs)
        .toArrow()
    )
    return sort_table(
        pa.concat_tables([totals, *precomputed], promote_options="default"),
        ["bin", "_slot"],
    )


def _compute_fingerprints(bins: pa.Table, is_inlier: np.ndarray, k: int) -> np.ndarray:
    """Hash each cluster's inlier and outlier keys separately, to detect any change of label or outlier flag."""
    fingerprints = np.zeros((k, 2), dtype=np.int64)
    np.bitwise_xor.at(
        fingerprints,
        (bins["_slot"].to_numpy(), is_inlier.astype(np.int64)),
        bins["keys"].to_numpy(),
    )
    return fingerprints

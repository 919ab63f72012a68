"""Methods for selecting the number of clusters. All candidate values of k share each scan of the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.draws import DEFAULT_SEED, uniform
from flockwise.functions.geometry import XY
from flockwise.functions.numeric import exprs, literal
from flockwise.kernels.batches import sort_table
from flockwise.kernels.cloud import WeightedPoints
from flockwise.kernels.distance_sums import rough_sums
from flockwise.kernels.lloyd import FitOptions
from flockwise.kernels.seeding import centres_for_each_k
from flockwise.operators.fitting.kmeans import Fit, fit_from_starts
from flockwise.operators.fitting.large_groups import fit_large_groups
from flockwise.operators.fitting.quick_fit import DEFAULT_TOLERANCE
from flockwise.operators.groups import repartition_and_group
from flockwise.operators.nearest import replicate_per_run, with_nearest
from flockwise.operators.points import count_locations, safe_scale, scaled
from flockwise.operators.scoring.estimates import score_blocks
from flockwise.operators.summary import cloud_of, summarize
from flockwise.plans.bounded import to_nullable_arrow_schema, create_small_dataframe
from flockwise.plans.storage import cached

_CENTRE_SCHEMA = "clust_id int, clust_x_val double, clust_y_val double, n bigint"
_RULES = FitOptions("refill", DEFAULT_TOLERANCE)


@dataclass(frozen=True)
class KSweep:
    """Fits of one dataset for several values of k, and the summary used to initialize them.

    Both use coordinates multiplied by ``scale``, which is 1 unless squaring them would overflow.
    """

    points: DataFrame
    scale: float
    scaled_fits: dict[int, Fit]
    cells: DataFrame

    @property
    def fits(self) -> dict[int, Fit]:
        """The fits rescaled to the original units."""
        return {
            k: Fit(self.points, fit.run.scaled(1 / self.scale))
            for k, fit in self.scaled_fits.items()
        }


def sweep_k(points: DataFrame, ks: Sequence[int], seed: int = DEFAULT_SEED) -> KSweep:
    """Fit each k for which there are enough distinct locations. No cluster is empty, and the SSE decreases with k."""
    with cached(points, *XY) as cached_points:
        scaled_points = scaled(cached_points, scale := safe_scale(cached_points))
        max_k = count_locations(scaled_points, max(ks, default=0))
        cells = summarize(scaled_points)
        init_centres = centres_for_each_k(
            cloud_of(cells), [k for k in ks if k <= max_k], np.random.default_rng(seed)
        )
        fits = dict(
            zip(
                init_centres,
                fit_from_starts(scaled_points, list(init_centres.values()), _RULES),
                strict=True,
            )
        )
        for prev_k, k in pairwise(fits):
            if fits[k].sse > fits[prev_k].sse:
                warm_start = np.concatenate(
                    [fits[prev_k].model.coords, init_centres[k][prev_k:]]
                )
                fits[k] = fit_from_starts(scaled_points, [warm_start], _RULES)[0]
    return KSweep(points, scale, fits, cells)


def elbow_curve(
    points: DataFrame, max_k: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row per ``k`` and cluster, with its centre, ``n``, ``sse`` and the fit's ``total_sse``."""
    fits = sweep_k(points, range(1, max_k + 1), seed).fits
    rows = (
        {**centre, "k": k, "total_sse": fit.sse}
        for k, fit in fits.items()
        for centre in fit.centre_rows()
    )
    return create_small_dataframe(
        points.sparkSession,
        rows,
        f"k int, {_CENTRE_SCHEMA}, sse double, total_sse double",
    )


def choose_k_by_silhouette(
    points: DataFrame, ks: Sequence[int] = range(2, 7), seed: int = DEFAULT_SEED
) -> tuple[DataFrame, Fit | None]:
    """Select the k with the highest estimated silhouette score, preferring the lowest k on ties.

    Returns one row per ``k`` and cluster, with the fit's ``silhouette`` and ``is_best``, and the best fit.
    """
    sweep = sweep_k(points, [k for k in ks if k > 1], seed)
    fits, scores = sweep.fits, {}
    if fits:
        cells_per_k = sweep.cells.withColumn("_run", F.explode(F.lit(list(fits))))
        labelled = with_nearest(
            cells_per_k, {k: fit.model.coords for k, fit in sweep.scaled_fits.items()}
        )
        scored = score_blocks(
            labelled.withColumnRenamed("_slot", "clust_id"), "_run", method=rough_sums
        )
        scores = dict(scored.select("_run", "silhouette").collect())
    best_k = max(fits, key=scores.get, default=None)
    rows = (
        {**centre, "k": k, "silhouette": scores[k], "is_best": k == best_k}
        for k, fit in fits.items()
        for centre in fit.centre_rows()
    )
    result = create_small_dataframe(
        points.sparkSession,
        rows,
        f"k int, {_CENTRE_SCHEMA}, silhouette double, is_best boolean",
    )
    return result, fits.get(best_k)


def gap_statistic(
    points: DataFrame,
    max_k: int = 8,
    n_baselines: int = 8,
    seed: int = DEFAULT_SEED,
    *,
    min_gain: float = 0.005,
) -> DataFrame:
    """Compare the k-means SSE with that of uniform samples of the same size and bounds (Tibshirani et al., 2001).

    Returns one row per ``k``: ``sse``, its logarithm, the mean logarithm over the uniform baselines, their
    difference ``gap`` and its ``std_error``. ``is_best`` marks the smallest k for which the next k improves the gap
    by at most its standard error; a best k of 1 indicates no cluster structure. A fit with zero SSE has a null
    gap and counts as an improvement on every smaller k.

    An improvement must also exceed ``min_gain``, roughly the relative SSE difference between two good fits of the
    same data. On very large tables the baselines barely vary, so that noise would be mistaken for another cluster.
    """
    sweep = sweep_k(points, range(1, max_k + 1), seed)
    ks = [k for k, fit in sweep.scaled_fits.items() if fit.sse > 0]
    errors = (
        _compute_baseline_errors(
            scaled(points, sweep.scale), ks, n_baselines, seed
        ).collect()
        if ks
        else []
    )
    baselines = {row.k: row for row in errors}
    log_scale_offset = 2 * np.log(sweep.scale)
    rows = [{"k": k, "sse": fit.sse} for k, fit in sweep.fits.items()]
    for row in rows[: len(ks)]:
        baseline = baselines[row["k"]]
        row["log_sse"] = np.log(sweep.scaled_fits[row["k"]].sse) - log_scale_offset
        row["uniform_log_sse"] = baseline.mean - log_scale_offset
        row["gap"] = row["uniform_log_sse"] - row["log_sse"]
        row["std_error"] = baseline.deviation * np.sqrt(1 + 1 / n_baselines)
    best_row = _select_smallest_sufficient_k(rows, min_gain)
    schema = "k int, sse double, log_sse double, uniform_log_sse double, gap double, std_error double, is_best boolean"
    return create_small_dataframe(
        points.sparkSession,
        ({**row, "is_best": row is best_row} for row in rows),
        schema,
    )


def _select_smallest_sufficient_k(rows: Sequence[dict], min_gain: float) -> dict | None:
    for row, next_row in pairwise(rows):
        if "gap" in next_row and row["gap"] >= next_row["gap"] - max(
            next_row["std_error"], min_gain
        ):
            return row
    return rows[-1] if rows else None


def _compute_baseline_errors(
    points: DataFrame, ks: Sequence[int], n_baselines: int, seed: int
) -> DataFrame:
    """Return the mean and standard deviation of log SSE per k, over uniform baselines fitted like the input."""
    ranges = points.agg(
        *exprs(*(f"array(min({name}), max({name}) - min({name}))" for name in XY))
    ).first()
    coord_exprs = (
        f"{literal(low)} + {uniform(seed, f'baseline {name}', 'pk_col', '_run')} * {literal(width)} AS {name}"
        for name, (low, width) in zip(XY, ranges, strict=True)
    )
    samples = replicate_per_run(points.select("pk_col"), n_baselines).selectExpr(
        "_run AS baseline", *coord_exprs
    )

    def seed_centres(cells: pa.Table) -> pa.Table:
        centres_by_k = centres_for_each_k(
            WeightedPoints.of(sort_table(cells, XY)), ks, np.random.default_rng(seed)
        )
        baseline = cells["baseline"][0].as_py()
        rows = [
            (baseline, k, i, *centre)
            for k, centres in centres_by_k.items()
            for i, centre in enumerate(centres, 1)
        ]
        return pa.table(
            [list(column) for column in zip(*rows, strict=True)], schema=arrow_schema
        )

    arrow_schema = to_nullable_arrow_schema(
        schema := "baseline int, k int, clust_id int, clust_x_val double, clust_y_val double"
    )
    init_centres = repartition_and_group(
        summarize(samples, ["baseline"]), "baseline"
    ).applyInArrow(seed_centres, schema)
    errors = (
        fit_large_groups(samples, init_centres, "baseline", _RULES)
        .groupBy("baseline", "k")
        .agg(F.sum("sse").alias("sse"))
    )
    return errors.groupBy("k").agg(
        *exprs("avg(ln(sse)) AS mean", "stddev_pop(ln(sse)) AS deviation")
    )

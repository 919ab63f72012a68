"""Incremental k-means over a sequence of periods, with exponential decay of older points."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.geometry import XY
from flockwise.kernels.cloud import WeightedPoints
from flockwise.kernels.nearest import nearest
from flockwise.operators.fitting.condense import (
    MarginHistogram,
    DriftBound,
    collect_condensed,
    max_margin_drift,
)
from flockwise.plans.limits import CONTESTED_ROWS

_MAX_PERIODS_PER_PASS = 16


def fit_periods_with_decay(
    points: DataFrame,
    period_col: str,
    centres: np.ndarray,
    weights: np.ndarray,
    decay: float,
) -> Iterator[tuple[object, WeightedPoints]]:
    """Yield each period in ascending order, with the updated centres, weights and assigned point counts ``n``.

    Each period multiplies all weights by ``decay``, then moves every centre to the weighted mean of its previous
    position and its new points. ``points`` should be cached. Once the centres move slowly, one pass condenses
    several periods at a time (see :mod:`flockwise.operators.fitting.condense`).
    """
    pending = sorted(
        value for (value,) in points.select(period_col).distinct().collect()
    )
    max_contested = CONTESTED_ROWS.of(points.sparkSession)
    gap, n_periods = 0.0, 1
    while pending:
        bound = DriftBound(centres, gap)
        periods = pending[:n_periods]
        bounds = dict.fromkeys(range(len(periods)), bound)
        results = (
            collect_condensed(
                _with_period_index(points, period_col, periods),
                bounds,
                XY,
                2 * max_contested,
            )
            or {}
        )
        gap, n_periods = 0.0, 1
        for i, result in results.items():
            if i and not bound.covers(centres):
                break
            period_stats = result.cloud.merge(
                nearest(result.cloud.coords, centres)[0] if i else result.slots, centres
            )
            weights = weights * decay + period_stats.n
            learning_rate = period_stats.n / np.where(period_stats.n > 0, weights, 1.0)
            new_centres = centres + learning_rate[:, None] * (
                period_stats.coords - centres
            )
            gap, n_periods = _plan_next_pass(
                result.margins, max_margin_drift(centres, new_centres), max_contested
            )
            centres = new_centres
            yield pending.pop(0), WeightedPoints(
                centres, period_stats.n, weights, period_stats.scatter
            )


def _with_period_index(
    points: DataFrame, period_col: str, periods: Sequence
) -> DataFrame:
    """Filter to the consecutive ``periods`` and add each period's zero-based index as ``_run``."""
    index = F.array_position(F.lit(list(periods)), F.col(period_col)) - 1
    return points.where(F.col(period_col).between(periods[0], periods[-1])).select(
        *XY, index.cast("int").alias("_run")
    )


def _plan_next_pass(
    margins: MarginHistogram, drift: float, max_contested: int
) -> tuple[float, int]:
    """Choose a gap that should cover several periods at the current ``drift``, and the number of periods to collect."""
    gap = min(_MAX_PERIODS_PER_PASS * drift / 2, margins.widest_gap(margins.n_rows / 4))
    n_periods = min(
        int(max_contested / max(margins.contested(gap), 1)), _MAX_PERIODS_PER_PASS
    )
    return (gap, n_periods) if n_periods > 1 and gap > drift else (0.0, 1)

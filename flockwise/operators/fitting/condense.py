"""A single distributed pass of k-means.

A point's *margin* is the distance to its second nearest centre minus the distance to its nearest. The
point cannot change cluster until two centres have moved by that much in total. A pass therefore aggregates
points whose margin is at least a threshold, the *gap*, into a few weighted points per cluster. Only the
remaining *contested* points, near a cluster boundary, are kept individually. While centre drift stays below
the gap, k-means iterations on this condensed table exactly match those on the full table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flockwise.functions.numeric import (
    exprs,
    array_element,
    deterministic_mean,
    deterministic_sum,
)
from flockwise.kernels.batches import to_feature_matrix, sort_table
from flockwise.kernels.cloud import WeightedPoints
from flockwise.operators.nearest import with_nearest
from flockwise.plans.bounded import collect_if_small

# The margin histogram uses equal-width bins on a log scale. Out-of-range values are clamped to the end bins.
_BIN_WIDTH = 0.5
_LAST_BIN = 64


@dataclass(frozen=True)
class DriftBound:
    """The centres and margin threshold (``gap``) used to condense a table."""

    centres: np.ndarray
    gap: float = 0.0

    def covers(self, centres: np.ndarray) -> bool:
        """Return whether an iteration from ``centres`` is still exact on the condensed table."""
        return max_margin_drift(self.centres, centres) < self.gap


def max_margin_drift(old_centres: np.ndarray, new_centres: np.ndarray) -> float:
    """Return an upper bound on the change in any margin: the sum of the two largest centre displacements."""
    return float(np.sort(np.linalg.norm(new_centres - old_centres, axis=1))[-2:].sum())


@dataclass(frozen=True)
class MarginHistogram:
    """Cumulative histogram of margins, used to estimate the cost of a gap in the next pass."""

    gaps: np.ndarray
    rows_below: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray, n_rows: np.ndarray) -> MarginHistogram:
        counts = np.bincount(bins + _LAST_BIN, n_rows, 2 * _LAST_BIN + 1)
        upper_edges = np.exp(np.arange(-_LAST_BIN, _LAST_BIN + 1) * _BIN_WIDTH)
        return cls(np.append(0.0, upper_edges), np.append(0.0, counts.cumsum()))

    @property
    def n_rows(self) -> float:
        return float(self.rows_below[-1])

    def contested(self, gap: float) -> float:
        """Estimate the number of contested rows for ``gap``."""
        return float(np.interp(gap, self.gaps, self.rows_below))

    def widest_gap(self, n_contested: float) -> float:
        """Estimate the largest gap that leaves at most ``n_contested`` rows contested."""
        return float(np.interp(n_contested, self.rows_below, self.gaps))


@dataclass(frozen=True)
class CondensedResult:
    """The condensed points of one run and their cluster assignments from the pass."""

    cloud: WeightedPoints
    slots: np.ndarray
    d2: np.ndarray
    n_moved: int | None
    margins: MarginHistogram


def collect_condensed(
    df: DataFrame,
    bounds: Mapping[int, DriftBound],
    features: Sequence[str],
    max_contested: int,
) -> dict[int, CondensedResult] | None:
    """Run a pass and collect the result to the driver. Return ``None`` if too many points are contested."""
    max_merged_rows = (2 * _LAST_BIN + 1) * sum(
        len(bound.centres) for bound in bounds.values()
    )
    table = collect_if_small(
        _merge_points(df, bounds, features), max_merged_rows + max_contested
    )
    if table is None:
        return None
    table = sort_table(table, ["_run", *features, "_slot", "_bin", "_n"])
    run_ids = table["_run"].to_numpy()
    results = {}
    for run_id, bound in bounds.items():
        start, end = run_ids.searchsorted([run_id, run_id + 1])
        results[run_id] = _build_condensed_result(
            table[start:end], bound.centres, features
        )
    return results


def condense_points(
    df: DataFrame, bounds: Mapping[int, DriftBound], features: Sequence[str]
) -> DataFrame:
    """Return the result of a pass as a DataFrame of weighted points that later passes can read instead of ``df``."""
    merged = _merge_points(df, bounds, features).drop("_slot")
    assigned = with_nearest(
        merged, {run_id: bound.centres for run_id, bound in bounds.items()}, features
    )
    return assigned.selectExpr(
        "_run",
        *features,
        "_n",
        "_weight",
        "greatest(_sse - _weight * _d2, 0D) AS _scatter",
    )


def _merge_points(
    df: DataFrame, bounds: Mapping[int, DriftBound], features: Sequence[str]
) -> DataFrame:
    """Aggregate points by run, cluster and margin bin, keeping contested locations separate.

    ``df`` must have ``_run`` and the features. ``_n``, ``_weight``, ``_scatter`` and ``_old_slot`` are optional.
    """
    columns = df.columns
    count_expr = "_n" if "_n" in columns else "1L"
    weight_col = "_weight" if "_weight" in columns else None
    error_expr = ("_scatter + " if "_scatter" in columns else "") + (
        "_weight * _d2" if weight_col else "_d2"
    )
    gap_expr = array_element(
        (bounds[i].gap if i in bounds else 0.0 for i in range(max(bounds) + 1)), "_run"
    )
    group_keys = exprs(
        "_run",
        "_slot",
        f"int(least(greatest(ceil(ln(_margin) / {_BIN_WIDTH}D), {-_LAST_BIN}), {_LAST_BIN})) AS _bin",
        "_margin < _gap AS _is_contested",
        *(f"if(_margin < _gap, {name}, 0D) AS _at_{name}" for name in features),
    )
    aggregates = exprs(
        *(f"{deterministic_mean(name, weight_col)} AS {name}" for name in features),
        f"sum({count_expr}) AS _n",
        f"{deterministic_sum(weight_col) if weight_col else 'double(count(*))'} AS _weight",
        f"{deterministic_sum(error_expr)} AS _sse",
        "count(*) AS _n_rows",
        *(
            [f"sum(if(_slot <=> _old_slot, 0L, {count_expr})) AS _n_moved"]
            if "_old_slot" in columns
            else []
        ),
    )
    return (
        with_nearest(
            df,
            {run_id: bound.centres for run_id, bound in bounds.items()},
            features,
            runner_up=True,
        )
        .selectExpr(
            "*", "sqrt(_other_d2) - sqrt(_d2) AS _margin", f"{gap_expr} AS _gap"
        )
        .groupBy(*group_keys)
        .agg(*aggregates)
    )


def _build_condensed_result(
    table: pa.Table, centres: np.ndarray, features: Sequence[str]
) -> CondensedResult:
    slots, weight, sse, n = (
        table[name].to_numpy() for name in ("_slot", "_weight", "_sse", "_n")
    )
    coords = to_feature_matrix(table, features)
    d2 = np.square(coords - centres[slots]).sum(axis=1)
    points = WeightedPoints(
        coords, n.astype(float), weight, np.maximum(sse - weight * d2, 0)
    )
    margins = MarginHistogram.of(table["_bin"].to_numpy(), table["_n_rows"].to_numpy())
    n_moved = (
        int(table["_n_moved"].to_numpy().sum())
        if "_n_moved" in table.column_names
        else None
    )
    return CondensedResult(points, slots, d2, n_moved, margins)

"""The k-means loop: exact Lloyd iterations for any number of fits, in as few scans of the data as possible.

Every pass runs one iteration for all unfinished fits. Once centre drift is small, a pass also condenses the
data (see :mod:`flockwise.operators.fitting.condense`), and the remaining iterations run on the points near
the cluster boundaries: cached in Spark while that subset is large, in driver memory once it is small.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from flockwise.functions.geometry import XY
from flockwise.functions.numeric import exprs, array_element
from flockwise.kernels.batches import to_feature_matrix
from flockwise.kernels.lloyd import RUNNING, FitState
from flockwise.operators.fitting.condense import (
    MarginHistogram,
    DriftBound,
    CondensedResult,
    collect_condensed,
    condense_points,
    max_margin_drift,
)
from flockwise.operators.nearest import with_nearest
from flockwise.plans.limits import CONTESTED_ROWS
from flockwise.plans.storage import cached

log = logging.getLogger(__name__)

# A boundary band is only worth caching if it holds at most this fraction of the rows it replaces.
_BAND_FRACTION = 0.25
# A cached band is sized to stay valid for this many iterations at the current drift rate.
_BAND_STEPS = 6

DriftBounds = Mapping[int, DriftBound]


def run_to_completion(
    points: DataFrame,
    runs: Mapping[int, FitState],
    features: Sequence[str] = XY,
    after_pass: Callable[[], None] | None = None,
) -> None:
    """Iterate ``runs`` in place until each meets its stopping criteria.

    ``points`` should be cached. It holds the features, the ``_run`` that each row belongs to, and
    optionally a ``_weight`` and an ``_old_slot`` that the first iteration's labels are compared with.
    """
    loop = _FitLoop(points, runs, features, after_pass)
    loop.refill(runs)
    loop.advance(points, [])


class _FitLoop:
    def __init__(
        self,
        points: DataFrame,
        runs: Mapping[int, FitState],
        features: Sequence[str],
        after_pass: Callable[[], None] | None,
    ) -> None:
        self.points = points
        self.runs = runs
        self.features = list(features)
        self.after_pass = after_pass
        self.max_contested = CONTESTED_ROWS.of(points.sparkSession)

    def advance(self, df: DataFrame, bounds_stack: Sequence[DriftBounds]) -> None:
        """Iterate on ``df`` while results stay exact; ``bounds_stack`` holds the drift bounds used to condense it."""
        margins: dict[int, MarginHistogram] = {}
        while active_runs := {
            run_id: run
            for run_id, run in self.runs.items()
            if self._may_step(run_id, bounds_stack)
        }:
            active_df = self._rows_of(df, active_runs)
            if bounds := self._plan_cached_band(active_runs, margins):
                log.debug("caching the contested points of %d run(s)", len(active_runs))
                with cached(
                    condense_points(active_df.drop("_old_slot"), bounds, self.features)
                ) as band_df:
                    self.advance(band_df, [*bounds_stack, bounds])
                continue
            bounds, results = self._take_pass(active_df, active_runs, margins)
            for run_id, result in results.items():
                margins[run_id] = result.margins
                self._step_in_memory(run_id, result, [*bounds_stack, bounds])
            self.refill(active_runs)
            log.debug(
                "pass done; steps so far: %s",
                {run_id: run.n_steps for run_id, run in active_runs.items()},
            )
            if self.after_pass:
                self.after_pass()

    def _may_step(self, run_id: int, bounds_stack: Sequence[DriftBounds]) -> bool:
        run = self.runs[run_id]
        within_bounds = all(
            run_id in bounds and bounds[run_id].covers(run.centres)
            for bounds in bounds_stack
        )
        return run.status == RUNNING and not run.wants_refill and within_bounds

    def _rows_of(self, df: DataFrame, runs: Mapping[int, FitState]) -> DataFrame:
        if len(self.runs) == 1:
            return df
        return df.where(
            f"{array_element((run_id in runs for run_id in range(max(self.runs) + 1)), '_run')} > 0"
        )

    def _plan_cached_band(
        self,
        active_runs: Mapping[int, FitState],
        margins: Mapping[int, MarginHistogram],
    ) -> DriftBounds | None:
        """Return drift bounds for a boundary band far too large to collect but much smaller than the input, if any."""
        if not margins:
            return None
        bounds = {
            run_id: DriftBound(
                run.centres,
                max(
                    _BAND_STEPS * max_margin_drift(run.previous, run.centres),
                    sys.float_info.min,
                ),
            )
            for run_id, run in active_runs.items()
        }
        n_boundary_points = sum(
            margins[run_id].contested(bound.gap) for run_id, bound in bounds.items()
        )
        n_rows = sum(margins[run_id].n_rows for run_id in active_runs)
        return (
            bounds
            if 4 * self.max_contested < n_boundary_points <= _BAND_FRACTION * n_rows
            else None
        )

    def _take_pass(
        self,
        df: DataFrame,
        active_runs: Mapping[int, FitState],
        margins: Mapping[int, MarginHistogram],
    ) -> tuple[DriftBounds, dict[int, CondensedResult]]:
        df = self._with_old_slots(df, active_runs)
        bounds = {
            run_id: DriftBound(
                run.centres, self._gap(run, margins.get(run_id), len(active_runs))
            )
            for run_id, run in active_runs.items()
        }
        results = collect_condensed(df, bounds, self.features, 2 * self.max_contested)
        if results is None:
            bounds = {
                run_id: DriftBound(run.centres) for run_id, run in active_runs.items()
            }
            results = collect_condensed(df, bounds, self.features, 0)
        return bounds, results

    def _with_old_slots(
        self, df: DataFrame, active_runs: Mapping[int, FitState]
    ) -> DataFrame:
        """Recompute ``_old_slot`` from the previous centres when needed, since labels are never stored."""
        if "_old_slot" in df.columns and all(
            run.previous is None for run in active_runs.values()
        ):
            return df
        df = df.drop("_old_slot")
        if not any(run.rules.count_moves for run in active_runs.values()):
            return df
        previous_centres = {
            run_id: run.centres if run.previous is None else run.previous
            for run_id, run in active_runs.items()
        }
        return (
            with_nearest(df, previous_centres, self.features)
            .withColumnRenamed("_slot", "_old_slot")
            .drop("_d2")
        )

    def _gap(
        self, run: FitState, margins: MarginHistogram | None, n_active: int
    ) -> float:
        """Return the widest margin whose boundary points can be collected, or 0 if too narrow for one iteration."""
        if margins is None:
            return 0.0
        max_gap = margins.widest_gap(
            min(self.max_contested / n_active, margins.n_rows / 2)
        )
        drift = max_margin_drift(run.previous, run.centres)
        return min(max_gap, 4 * _BAND_STEPS * drift) if max_gap > drift / 4 else 0.0

    def _step_in_memory(
        self, run_id: int, result: CondensedResult, bounds_stack: Sequence[DriftBounds]
    ) -> None:
        run = self.runs[run_id]
        had_labels = run.previous is not None or "_old_slot" in self.points.columns
        run.record(
            result.cloud,
            result.slots,
            result.d2,
            result.n_moved if had_labels else int(result.cloud.n.sum()),
        )
        slots = result.slots
        while self._may_step(run_id, bounds_stack):
            slots = run.step(result.cloud, slots)

    def refill(self, runs: Mapping[int, FitState]) -> None:
        """Reseed empty clusters where needed, from the farthest member of each cluster with multiple locations."""
        if not (
            runs := {run_id: run for run_id, run in runs.items() if run.wants_refill}
        ):
            return
        centres = {run_id: run.previous for run_id, run in runs.items()}
        is_divisible = " OR ".join(
            f"min({name}) < max({name})" for name in self.features
        )
        candidates = (
            with_nearest(self._rows_of(self.points, runs), centres, self.features)
            .groupBy("_run", "_slot")
            .agg(
                *exprs(
                    f"max(struct(_d2, {', '.join(self.features)})) AS member",
                    f"{is_divisible} AS is_divisible",
                )
            )
            .where("is_divisible")
            .selectExpr("_run", "_slot", "member.*")
            .toArrow()
            .sort_by("_slot")
        )
        for run_id, run in runs.items():
            run_candidates = candidates.take(
                np.flatnonzero(candidates["_run"].to_numpy() == run_id)
            )
            run.refill(
                run_candidates["_slot"].to_numpy(),
                to_feature_matrix(run_candidates, self.features),
            )

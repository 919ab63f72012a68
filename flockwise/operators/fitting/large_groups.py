"""Distributed k-means for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flockwise.functions.geometry import XY
from flockwise.kernels.lloyd import EMPTY_CLUSTER, FitOptions
from flockwise.operators.fitting.fit_table import (
    IS_RUNNING,
    FitTable,
    deserialize_run,
    serialize_run,
)
from flockwise.operators.fitting.iterate import run_to_completion
from flockwise.plans.bounded import create_small_dataframe
from flockwise.plans.limits import HELD_CENTRES
from flockwise.plans.storage import cached

_FIT_SCHEMA = (
    "k int, clust_id int, clust_x_val double, clust_y_val double, n bigint, sse double, "
    "n_steps int, ended_empty boolean"
)


def build_fit_schema(points: DataFrame, group_col: str) -> StructType:
    """Build the schema for per-group fit results: one row per group, ``k`` and cluster."""
    return StructType(
        [points.schema[group_col], *StructType.fromDDL(_FIT_SCHEMA)]
    ).toNullable()


def fit_large_groups(
    points: DataFrame, initial_centres: DataFrame, group_col: str, options: FitOptions
) -> DataFrame:
    """Run one fit for each group and ``k`` in ``initial_centres``, which holds up to k centres per fit.

    All fits share every scan, so the number of jobs does not depend on the number of fits. Their state stays in a
    DataFrame while it is too large for the driver. The last few fits, those of the largest groups, are finished by
    the loop that reads only the points near a cluster boundary.
    """
    fit_table = FitTable(initial_centres, group_col, options)
    fit_table.advance(points, until=HELD_CENTRES.of(points.sparkSession))
    unfinished = (
        fit_table.fits.where(IS_RUNNING)
        .toArrow()
        .sort_by([(group_col, "ascending"), ("k", "ascending")])
    )
    finished = _finish_fits(points, unfinished.to_pylist(), group_col, options)
    fits = fit_table.fits.where(f"NOT {IS_RUNNING}").union(
        create_small_dataframe(points.sparkSession, finished, fit_table.layout)
    )
    return fits.selectExpr(
        group_col,
        "k",
        "inline(centres)",
        "n_steps",
        f"status = '{EMPTY_CLUSTER}' AS ended_empty",
    )


def _finish_fits(
    points: DataFrame, fits: Sequence[dict], group_col: str, options: FitOptions
) -> list[dict]:
    """Run ``fits`` to completion. They must be sorted by group so that each group's run ids are consecutive."""
    runs = {run_id: deserialize_run(fit, options) for run_id, fit in enumerate(fits)}
    run_ids_by_group = (
        (key, list(run_ids))
        for key, run_ids in groupby(runs, lambda run_id: fits[run_id][group_col])
    )
    run_ranges = create_small_dataframe(
        points.sparkSession,
        (
            {group_col: key, "first_run": run_ids[0], "last_run": run_ids[-1]}
            for key, run_ids in run_ids_by_group
        ),
        points.selectExpr(group_col, "0 AS first_run", "0 AS last_run").schema,
    )
    with cached(
        points.join(F.broadcast(run_ranges), group_col), *XY, "first_run", "last_run"
    ) as df:
        run_to_completion(
            df.selectExpr(*XY, "explode(sequence(first_run, last_run)) AS _run"), runs
        )
    return [
        fit | serialize_run(run) for fit, run in zip(fits, runs.values(), strict=True)
    ]

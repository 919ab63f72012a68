"""Hierarchical clustering with bisecting k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.draws import DEFAULT_SEED
from flockwise.functions.geometry import XY
from flockwise.functions.numeric import optimizer_barrier
from flockwise.kernels.cloud import WeightedPoints
from flockwise.kernels.lloyd import FitOptions, FitState
from flockwise.kernels.nearest import nearest
from flockwise.kernels.seeding import best_centres, padded
from flockwise.operators.fitting.iterate import run_to_completion
from flockwise.operators.nearest import with_nearest
from flockwise.operators.summary import collect_summary_cloud
from flockwise.plans.storage import cached

Splits = dict[int, np.ndarray]


def cluster_hierarchy(
    points: DataFrame, depth: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Bisect the points with 2-means for up to ``depth`` levels, and add each point's leaf node as ``node_no``.

    The root is node 1, and node m splits into 2m and 2m + 1 unless all of its points coincide. Nodes on the
    same level share their scans. A point's node is recomputed from its ancestors' splits rather than stored.
    """
    rng, levels = np.random.default_rng(seed), []
    with cached(points, *XY) as cached_points:
        summary = collect_summary_cloud(cached_points)
        frontier = {1: summary} if len(summary) else {}
        while frontier and len(levels) < depth:
            runs = {
                node: FitState(
                    padded(best_centres(subset, 2, rng, tries=3), 2),
                    FitOptions(on_empty="refill"),
                )
                for node, subset in frontier.items()
            }
            run_to_completion(
                _descend(cached_points, levels).where(F.col("_run").isin(*runs)), runs
            )
            split_runs = {
                node: run for node, run in runs.items() if run.outcome.n.all()
            }
            levels.append({node: run.previous for node, run in split_runs.items()})
            frontier = {
                2 * node + side: _select_split_side(frontier[node], run, side)
                for node, run in split_runs.items()
                for side in (0, 1)
            }
    return _descend(points, levels).withColumnRenamed("_run", "node_no")


def _descend(points: DataFrame, levels: list[Splits]) -> DataFrame:
    """Route each point through the splits in ``levels`` and add the resulting node as ``_run``."""
    df = points.selectExpr("*", f"{optimizer_barrier('1')} AS _run")
    for depth, splits in enumerate(filter(None, levels), 1):
        centres_by_node = {
            node: splits.get(node, np.zeros((1, len(XY)))) for node in range(2**depth)
        }
        child_expr = (
            f"if(_run IN ({', '.join(map(str, splits))}), 2 * _run + _slot, _run)"
        )
        df = (
            with_nearest(df, centres_by_node)
            .withColumn("_run", F.expr(optimizer_barrier(child_expr)))
            .drop("_slot", "_d2")
        )
    return df


def _select_split_side(
    summary: WeightedPoints, run: FitState, side: int
) -> WeightedPoints:
    """Return the summary points on one side of a split, or that side's mean if the summary is too coarse to have any."""
    subset = summary.take(nearest(summary.coords, run.previous)[0] == side)
    return subset if len(subset) else run.outcome.take(np.array([side]))

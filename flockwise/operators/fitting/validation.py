"""Stability and holdout checks for how well a clustering generalizes beyond its training data."""

from __future__ import annotations

from datetime import timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.geometry import CENTRE_XY, XY
from flockwise.functions.numeric import exprs
from flockwise.kernels.lloyd import FitState
from flockwise.operators.assign import assign_nearest
from flockwise.operators.centres import Centres
from flockwise.operators.comparing import count_overlaps
from flockwise.operators.fitting.iterate import run_to_completion
from flockwise.plans.bounded import create_small_dataframe
from flockwise.plans.storage import cached

_PERIODS_PER_BATCH = 64


def cluster_stability(
    points: DataFrame, centres: DataFrame | Centres, period: str
) -> DataFrame:
    """Refit on each period separately and measure each cluster's overlap with the overall fit.

    All fits are initialized from ``centres`` and then label all points. Returns one row per period and cluster:
    ``n_both`` and ``n_either`` are the sizes of the intersection and union of the cluster's members under the
    two fits, and ``jaccard`` is their ratio.
    """
    spark = points.sparkSession
    initial = Centres.of(centres)
    lookup_schema = points.selectExpr(period, "0 AS own_run").schema
    overall_fit = FitState(initial.coords)
    results = []
    with cached(points, period, *XY) as df:
        periods = (
            df.select(period).dropna().distinct().toLocalIterator()
            if len(initial)
            else ()
        )
        for batch in batched(periods, _PERIODS_PER_BATCH):
            runs = {
                run_id: FitState(initial.coords) for run_id in range(1, len(batch) + 1)
            }
            run_lookup = [
                {period: value, "own_run": run_id}
                for run_id, (value,) in zip(runs, batch, strict=True)
            ]
            joined_df = df.join(
                F.broadcast(create_small_dataframe(spark, run_lookup, lookup_schema)),
                period,
                "left",
            )
            runs_df = joined_df.selectExpr(
                *XY, "explode(array(0, own_run)) AS _run"
            ).where("_run IS NOT NULL")
            run_to_completion(runs_df, {0: overall_fit, **runs})
            overlaps = count_overlaps(
                df, overall_fit.centres, [run.centres for run in runs.values()]
            )
            for (value,), counts in zip(batch, overlaps, strict=True):
                intersection_sizes = counts.diagonal()
                union_sizes = (
                    counts.sum(axis=0) + counts.sum(axis=1) - intersection_sizes
                )
                results += (
                    {
                        period: value,
                        "clust_id": label,
                        "n_both": n_both,
                        "n_either": n_either,
                    }
                    for label, n_both, n_either in zip(
                        initial.ids, intersection_sizes, union_sizes, strict=True
                    )
                )
    schema = points.selectExpr(
        period, "0 AS clust_id", "0L AS n_both", "0L AS n_either"
    ).schema
    return create_small_dataframe(spark, results, schema).selectExpr(
        "*", "try_divide(n_both, n_either) AS jaccard"
    )


def hold_out_latest(points: DataFrame, time: str, span: timedelta) -> DataFrame:
    """Add ``is_test``, which is true for rows less than ``span`` older than the latest timestamp."""
    micros = F.unix_micros(time)
    latest = points.agg(F.max(micros)).first()[0] or 0
    return points.withColumn(
        "is_test", micros > latest - span // timedelta(microseconds=1)
    )


def holdout_error(points: DataFrame, model: DataFrame) -> DataFrame:
    """Return the count and mean squared distance of the training and test points for each centre in ``model``."""
    agg_exprs = exprs(
        "count_if(NOT is_test) AS n_train",
        "avg(dist * dist) FILTER (WHERE NOT is_test) AS mse_train",
        "count_if(is_test) AS n_test",
        "avg(dist * dist) FILTER (WHERE is_test) AS mse_test",
    )
    errors = assign_nearest(points, model).groupBy("clust_id").agg(*agg_exprs)
    return (
        model.select("clust_id", *CENTRE_XY)
        .join(errors, "clust_id", "left")
        .fillna(0, ["n_train", "n_test"])
    )

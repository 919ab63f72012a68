"""Good k-means fits in two or three scans.

The search for a good optimum runs on a bounded-size summary of the data. The full dataset is then only
used to confirm or refine the result, so cluster sizes and SSE are exact for the returned centres.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.draws import DEFAULT_SEED, uniform
from flockwise.functions.geometry import XY
from flockwise.functions.numeric import exprs, deterministic_mean, deterministic_sum
from flockwise.kernels.batches import to_feature_matrix, sort_table
from flockwise.kernels.cloud import WeightedPoints
from flockwise.kernels.lloyd import CONVERGED, FitOptions, FitState
from flockwise.kernels.seeding import best_centres, padded
from flockwise.operators.assign import assign_nearest
from flockwise.operators.centres import validate_k
from flockwise.operators.fitting.kmeans import Fit, fit_from_starts
from flockwise.operators.nearest import with_nearest
from flockwise.operators.summary import collect_summary_cloud
from flockwise.plans.storage import cached, materialize

DEFAULT_TOLERANCE = 1e-3

_SEEDING_PASSES = 4
_DRAWS_PER_CENTRE = 8
_CENTRES_TO_TRY = 96
_MAX_TRIALS = 16


def quick_fit(
    points: DataFrame,
    k: int,
    seed: int = DEFAULT_SEED,
    tolerance: float = DEFAULT_TOLERANCE,
) -> Fit:
    """Fit ``min(k, distinct locations)`` non-empty clusters to 2D points.

    The fit stops when moving the centres to their means would give a relative SSE reduction of at most ``tolerance``.
    """
    validate_k(k)
    with cached(points, *XY) as df:
        run = _search_and_refine(
            df, collect_summary_cloud(df), k, FitOptions("refill", tolerance), seed, XY
        )
    return Fit(points, run)


def fit_features(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = DEFAULT_SEED,
    tolerance: float = DEFAULT_TOLERANCE,
) -> Fit:
    """Like :func:`quick_fit`, over any number of features. ``points`` needs a ``pk_col``.

    Grids do not scale to high dimensions, so initialization uses :func:`_build_oversampled_summary`. The fit then
    runs until another iteration from the cluster means would improve it by no more than ``tolerance``.
    """
    validate_k(k)
    with cached(points, *features, "pk_col") as df:
        summary = _build_oversampled_summary(df, features, _DRAWS_PER_CENTRE * k, seed)
        run = _search_and_refine(
            df,
            summary,
            k,
            FitOptions("refill", tolerance, look_ahead=True),
            seed,
            features,
        )
    return Fit(points, run, features=features)


def spread_start_centres(
    points: DataFrame, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select ``min(k, distinct locations)`` of the points as initial centres that need little refinement.

    Returns centres with the selected ``pk_col``, and the count ``n`` and error ``sse`` of their nearest points.
    Each is the member nearest to a fitted cluster mean, which at most doubles that cluster's SSE.
    """
    initial_centres = materialize(
        assign_nearest(points, quick_fit(points, k, seed, tolerance=0.05).model)
        .groupBy("clust_id")
        .agg(
            F.expr(
                "min(struct(dist, pk_col, x_val AS clust_x_val, y_val AS clust_y_val)) AS member"
            )
        )
        .select("clust_id", "member.*")
        .drop("dist")
    )
    agg_exprs = exprs("count(*) AS n", f"{deterministic_sum('dist * dist')} AS sse")
    return initial_centres.join(
        assign_nearest(points, initial_centres).groupBy("clust_id").agg(*agg_exprs),
        "clust_id",
    )


def _build_oversampled_summary(
    df: DataFrame, features: Sequence[str], n_buckets: int, seed: int
) -> WeightedPoints:
    """Sample candidate centres as in k-means|| (Bahmani et al., 2012) and aggregate all rows by nearest candidate.

    Each pass splits the rows into ``n_buckets`` random buckets and samples one row from each, weighted by its
    squared distance to the nearest existing candidate, so even a small group of outliers gets a candidate.
    """
    candidates = np.zeros((0, len(features)))
    with_distances = df.selectExpr("*", "1D AS _d2")
    for pass_idx in range(_SEEDING_PASSES):
        bucket = F.expr(
            f"floor({uniform(seed, f'lot {pass_idx}', 'pk_col')} * {n_buckets})"
        )
        sampling_key = f"-log1p(-{uniform(seed, f'draw {pass_idx}', 'pk_col')}) / _d2"
        sample_expr = F.expr(
            f"min(if(_d2 > 0, struct({sampling_key} AS _wait, {', '.join(features)}), NULL)) AS drawn"
        )
        samples = (
            with_distances.groupBy(bucket)
            .agg(sample_expr)
            .where("drawn IS NOT NULL")
            .select("drawn.*")
            .toArrow()
        )
        candidates = np.concatenate(
            [candidates, to_feature_matrix(sort_table(samples, features), features)]
        )
        with_distances = with_nearest(df, candidates, features)
    agg_exprs = exprs(
        *(f"{deterministic_mean(name)} AS {name}" for name in features), "count(*) AS n"
    )
    return WeightedPoints.of(
        sort_table(with_distances.groupBy("_slot").agg(*agg_exprs).toArrow(), features),
        features,
    )


def _search_and_refine(
    df: DataFrame,
    summary: WeightedPoints,
    k: int,
    options: FitOptions,
    seed: int,
    features: Sequence[str],
) -> FitState:
    if not len(summary):
        return FitState(summary.coords, options, status=CONVERGED)
    # Run more trials for small k, where one misplaced centre increases the error most.
    initial_centres = best_centres(
        summary,
        k,
        np.random.default_rng(seed),
        tries=min(max(_CENTRES_TO_TRY // k, 1), _MAX_TRIALS),
    )
    return fit_from_starts(df, [padded(initial_centres, k)], options, features)[0].run

"""K-means with random restarts: best-fit selection and consensus clustering."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.draws import DEFAULT_SEED, random_label
from flockwise.functions.geometry import XY
from flockwise.kernels.lloyd import FitOptions
from flockwise.kernels.nearest import nearest
from flockwise.kernels.seeding import refine_centres, padded
from flockwise.operators.centres import Centres, centroids, validate_k
from flockwise.operators.comparing import count_overlaps
from flockwise.operators.fitting.kmeans import Fit, fit_from_starts
from flockwise.operators.fitting.quick_fit import DEFAULT_TOLERANCE
from flockwise.operators.nearest import replicate_per_run
from flockwise.operators.summary import collect_summary_cloud
from flockwise.plans.bounded import create_small_dataframe
from flockwise.plans.storage import cached


def fit_random_restarts(
    points: DataFrame,
    k: int,
    n_runs: int,
    seed: int = DEFAULT_SEED,
    tolerance: float = DEFAULT_TOLERANCE,
) -> list[Fit]:
    """Run ``n_runs`` fits with ``min(k, distinct locations)`` clusters, each from its own uniformly random labels.

    Early iterations, where the centres move most, run on a summary of the points; the final ones use the full data.
    """
    validate_k(k)
    with cached(points, "pk_col", *XY) as df:
        summary = collect_summary_cloud(df)
        if not len(summary):
            return []
        label_expr = (
            f"_run * {k} + {random_label(k, seed, 'pk_col', '_run')} - 1 AS clust_id"
        )
        means = Centres.of(
            centroids(replicate_per_run(df, n_runs).selectExpr(*XY, label_expr))
        )
        initial_centres = [
            refine_centres(summary, padded(means.coords[means.ids // k == run_id], k))
            for run_id in range(n_runs)
        ]
        return [
            replace(fit, points=points)
            for fit in fit_from_starts(
                df, initial_centres, FitOptions("refill", tolerance)
            )
        ]


def best_of_restarts(
    points: DataFrame, k: int, n_runs: int = 5, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, Fit | None]:
    """Fit ``n_runs`` times and select the fit with the lowest SSE, breaking ties by earliest run.

    Returns one row per ``run_no`` and cluster, with the run's ``total_sse`` and ``is_best``, and the best fit.
    """
    fits = fit_random_restarts(points, k, n_runs, seed)
    best_fit = min(fits, key=lambda fit: fit.sse, default=None)
    rows = (
        {**centre, "run_no": run_no, "total_sse": fit.sse, "is_best": fit is best_fit}
        for run_no, fit in enumerate(fits, 1)
        for centre in fit.centre_rows()
    )
    schema = "run_no int, clust_id int, clust_x_val double, clust_y_val double, n bigint, total_sse double"
    return (
        create_small_dataframe(points.sparkSession, rows, f"{schema}, is_best boolean"),
        best_fit,
    )


def consensus_clusters(
    points: DataFrame, k: int, n_runs: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each point's most frequent ``clust_id`` across runs, and ``agreement``, the fraction of runs assigning it.

    Cluster ids are arbitrary within each run, so they are first aligned with the best run's clusters by
    largest overlap. The vote itself is a projection; ties are broken by lowest id.
    """
    fits = fit_random_restarts(points, k, n_runs, seed)
    if not fits:
        return points.selectExpr(
            "*", "int(NULL) AS clust_id", "double(NULL) AS agreement"
        )
    run_centres = [fit.model.coords for fit in fits]
    overlaps = count_overlaps(
        points, min(fits, key=lambda fit: fit.sse).model.coords, run_centres
    )
    aligned_centres = [
        centres[_match_slots(counts)]
        for centres, counts in zip(run_centres, overlaps, strict=True)
    ]

    @F.arrow_udf("clust_id int, agreement double")
    def vote(x: pa.Array, y: pa.Array) -> pa.Array:
        coords = np.array([x, y], dtype=float).T
        votes = np.zeros((len(aligned_centres[0]), len(x)))
        for centres in aligned_centres:
            votes[nearest(coords, centres)[0], np.arange(len(x))] += 1
        consensus_labels = (votes.argmax(axis=0) + 1).astype(np.int32)
        agreement = votes.max(axis=0) / n_runs
        return pa.StructArray.from_arrays(
            [consensus_labels, agreement], names=["clust_id", "agreement"]
        )

    return (
        points.drop("clust_id")
        .withColumn("_vote", vote(*XY))
        .selectExpr("*", "_vote.*")
        .drop("_vote")
    )


def _match_slots(counts: np.ndarray) -> np.ndarray:
    """Greedily match each row of a square contingency matrix to a distinct column, largest overlap first."""
    counts, matched_columns = counts.copy(), np.zeros(len(counts), dtype=np.int64)
    for _ in matched_columns:
        row, column = np.unravel_index(counts.argmax(), counts.shape)
        matched_columns[row] = column
        counts[row, :] = counts[:, column] = -1
    return matched_columns

"""K-means over a DataFrame of points."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.draws import DEFAULT_SEED, random_label
from flockwise.functions.geometry import XY, distance
from flockwise.kernels.cloud import WeightedPoints
from flockwise.kernels.lloyd import CONVERGED, EMPTY_CLUSTER, FitOptions, FitState
from flockwise.kernels.seeding import padded
from flockwise.operators.assign import assign_nearest, label_usable
from flockwise.operators.centres import (
    Centres,
    TooManyCentresError,
    centre_columns,
    centroids,
    validate_k,
)
from flockwise.operators.fitting.centre_table import (
    TableFit,
    fit_from_centres,
    fit_with_reseeding,
)
from flockwise.operators.fitting.iterate import run_to_completion
from flockwise.operators.nearest import replicate_per_run
from flockwise.operators.points import Field, column_of, count_locations, usable
from flockwise.plans.bounded import create_small_dataframe
from flockwise.plans.joins import join_small_lookup
from flockwise.plans.limits import BROADCAST_ROWS
from flockwise.plans.storage import cached


@dataclass(frozen=True)
class Fit:
    """The result of running k-means on ``points``."""

    points: DataFrame
    run: FitState
    ids: np.ndarray | None = None
    features: Sequence[str] = XY

    @property
    def steps(self) -> int:
        """The number of iterations run, including the last one."""
        return self.run.n_steps

    @property
    def status(self) -> str:
        """``converged``, ``max_iter``, ``empty_cluster``, or ``circling`` if rounding makes the labels oscillate."""
        return self.run.status

    @property
    def model(self) -> Centres:
        """The final centres, ready for :func:`flockwise.assign_nearest`."""
        return Centres(self._ids, self._clusters.coords)

    @property
    def last_used(self) -> Centres:
        """The centres used to assign labels in the last iteration."""
        return Centres(
            self._ids,
            (self.run.centres if self.run.previous is None else self.run.previous)[
                self._slots
            ],
        )

    @property
    def n_points(self) -> int:
        """The number of points clustered."""
        return int(self._clusters.n.sum())

    @property
    def sse(self) -> float:
        """The sum of squared distances from the points to their centres."""
        return float(np.sort(self._clusters.scatter).sum())

    @property
    def labelled(self) -> DataFrame:
        """The points with the ``clust_id`` assigned in the last iteration."""
        if self.run.previous is None and self.status == EMPTY_CLUSTER:
            return self.points
        return assign_nearest(self.points, self.last_used, self.features).drop("dist")

    @property
    def centres(self) -> DataFrame:
        """One row per centre: its coordinates, member count ``n``, total ``weight`` and squared error ``sse``."""
        coord_fields = ", ".join(
            f"{name} double" for name in centre_columns(self.features)
        )
        schema = f"clust_id int, {coord_fields}, n bigint, weight double, sse double"
        return create_small_dataframe(
            self.points.sparkSession, self.centre_rows(), schema
        )

    @property
    def trace(self) -> DataFrame:
        """One row per iteration: counts of reassigned points and empty clusters, and SSE before the centre update."""
        first_step_no = self.steps - len(self.run.steps) + 1
        rows = (
            {
                "step_no": step_no,
                "n_moved": step.n_moved,
                "n_empty": (step.clusters.n == 0).sum(),
                "sse": step.sse.sum(),
            }
            for step_no, step in enumerate(self.run.steps, first_step_no)
        )
        return create_small_dataframe(
            self.points.sparkSession,
            rows,
            "step_no int, n_moved bigint, n_empty bigint, sse double",
        )

    def with_centres(self) -> DataFrame:
        """Return the labelled points with the coordinates of their final centre and their ``dist`` to it."""
        centre_cols = centre_columns(self.features)
        joined = join_small_lookup(
            self.labelled,
            self.centres.select("clust_id", *centre_cols),
            ["clust_id"],
            "left",
        )
        return joined.withColumn("dist", F.expr(distance(self.features, centre_cols)))

    def centre_rows(self) -> list[dict]:
        """Return the rows of :attr:`centres` as dicts."""
        clusters = self._clusters
        names = ["clust_id", *centre_columns(self.features), "n", "weight", "sse"]
        columns = [
            self._ids,
            *clusters.coords.T,
            clusters.n.astype(np.int64),
            clusters.weight,
            clusters.scatter,
        ]
        return [
            dict(zip(names, values, strict=True))
            for values in zip(*columns, strict=True)
        ]

    @property
    def _slots(self) -> np.ndarray:
        """Indices of all clusters if ``ids`` is set; otherwise of the non-empty ones, which get ids from 1."""
        return (
            np.flatnonzero(self.run.outcome.n)
            if self.ids is None
            else np.arange(len(self.ids))
        )

    @property
    def _ids(self) -> np.ndarray:
        return np.arange(1, len(self._slots) + 1) if self.ids is None else self.ids

    @property
    def _clusters(self) -> WeightedPoints:
        return self.run.outcome.take(self._slots)


def random_partition(points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign each point a uniformly random ``clust_id`` from 1 to ``k``, determined by its key and the seed."""
    validate_k(k)
    return points.withColumn("clust_id", F.expr(random_label(k, seed, "pk_col")))


def kmeans(
    points: DataFrame,
    k: int | None = None,
    seed: int = DEFAULT_SEED,
    *,
    init: Field | DataFrame | Centres | None = None,
    max_iter: int | None = None,
    on_empty: str = "keep",
    weight: Field | None = None,
    features: Sequence[str] = XY,
    count_moves: bool = False,
) -> Fit:
    """Run k-means until no label changes.

    Each iteration assigns every point to its nearest centre, breaking ties by lowest id, and then moves each
    centre to the mean of its members. The same seed gives the same fit regardless of row order or partitioning.

    Args:
        points: rows with finite features, and with ``pk_col`` if initialization is random.
        k: the number of clusters; optional when ``init`` is given.
        seed: the seed for random initialization.
        init: ``None`` for random initial labels, a column of initial integer labels, or the initial centres.
        max_iter: the maximum number of iterations.
        on_empty: ``keep`` leaves an empty cluster's centre unchanged, and ``stop`` ends the fit.
            ``refill`` reseeds it from the widest cluster, producing ``min(k, distinct locations)`` clusters
            numbered from 1.
        weight: a column of positive sample weights used to compute the centres.
        features: the coordinate columns.
        count_moves: populate ``n_moved`` for every iteration in the fit's ``trace``, at some extra cost.
    """
    options = FitOptions(on_empty=on_empty, max_iter=max_iter, count_moves=count_moves)
    if k is not None or init is None:
        validate_k(k)
    if init is None:
        points = random_partition(points, k, seed)
    elif not isinstance(init, DataFrame | Centres):
        points = points.withColumn("clust_id", column_of(init))

    weighted = (
        points
        if weight is None
        else points.withColumn("_weight", column_of(weight).cast("double"))
    )
    columns = [f"double({name}) AS {name}" for name in features] + (
        [] if weight is None else ["_weight"]
    )
    if isinstance(init, DataFrame | Centres):
        initial_centres = Centres.of(init, features)
        with cached(weighted, *columns) as df:
            run = _fit_single_run(df, initial_centres.coords, options, features)
    else:
        with cached(weighted, *columns, "clust_id") as df:
            initial_centres = Centres.of(centroids(df, features=features), features)
            if init is not None:
                df = df.selectExpr(
                    "*", f"{initial_centres.slot_of('clust_id')} AS _old_slot"
                )
            run = _fit_single_run(df, initial_centres.coords, options, features, k)
    return Fit(
        points, run, None if on_empty == "refill" else initial_centres.ids, features
    )


def cluster_points(points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> Fit:
    """Run the standard fit from random labels to convergence, with ``min(k, distinct locations)`` clusters.

    A :class:`Fit` holds its centres in driver memory. :func:`cluster_labels` gives the same labels for any k.
    """
    validate_k(k)
    k = max(count_locations(points, k), 1)
    if k > BROADCAST_ROWS.of(points.sparkSession):
        raise TooManyCentresError(
            f"{k} centres are too many to hold; see {BROADCAST_ROWS.key}"
        )
    return replace(kmeans(points, k, seed, on_empty="refill"), points=points)


def cluster_labels(points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Label points as :func:`cluster_points` does, keeping the centres in a DataFrame if too many to broadcast."""
    try:
        return cluster_points(points, k, seed).labelled
    except TooManyCentresError:
        k = count_locations(points, k)
        return fit_with_reseeding(random_partition(points, k, seed), k).labelled


def kmeans_from(
    points: DataFrame,
    start: Field | DataFrame,
    *,
    weight: Field | None = None,
    max_iter: int | None = None,
) -> Fit | TableFit:
    """Run k-means from a label column or a DataFrame of centres, for any number of clusters, preserving their ids.

    Equivalent to :func:`kmeans` with ``init=start``. If there are too many centres to broadcast, they stay in a
    DataFrame and give the same result.
    """
    try:
        return kmeans(points, init=start, weight=weight, max_iter=max_iter)
    except TooManyCentresError:
        if isinstance(start, DataFrame):
            return fit_from_centres(points, start, weight=weight, max_iter=max_iter)
        labelled = points.withColumn("clust_id", column_of(start))
        return fit_from_centres(
            labelled,
            centroids(labelled),
            has_labels=True,
            weight=weight,
            max_iter=max_iter,
        )


def cluster_rows(df: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``clust_id`` to a DataFrame with no primary key. Rows without finite coordinates are kept and get null.

    The fit runs on the distinct locations, weighted by row count, so duplicates always share a label.
    """
    locations = (
        usable(df)
        .groupBy(*XY)
        .count()
        .selectExpr("*", "struct(x_val, y_val) AS pk_col")
    )
    fit = kmeans(locations, k, seed, on_empty="refill", weight="count")
    return label_usable(df, fit.last_used).drop("dist")


def fit_from_starts(
    points: DataFrame,
    initial_centres: Sequence[np.ndarray],
    options: FitOptions,
    features: Sequence[str] = XY,
) -> list[Fit]:
    """Fit the same cached points once per set of initial centres. All fits share every scan."""
    runs = {
        run_id: FitState(centres, options)
        for run_id, centres in enumerate(initial_centres)
    }
    if runs:
        run_to_completion(replicate_per_run(points, len(runs)), runs, features)
    return [Fit(points, run, features=features) for run in runs.values()]


def _fit_single_run(
    df: DataFrame,
    initial_centres: np.ndarray,
    options: FitOptions,
    features: Sequence[str],
    k: int | None = None,
) -> FitState:
    """Run one fit. ``k`` is the expected number of clusters, which may exceed the number of initial centres."""
    has_missing_centres = k is not None and len(initial_centres) < k
    if has_missing_centres and options.on_empty == "stop":
        return FitState(initial_centres, options, status=EMPTY_CLUSTER)
    if not len(initial_centres):
        return FitState(initial_centres, options, status=CONVERGED)
    run = FitState(
        (
            padded(initial_centres, k)
            if has_missing_centres and options.on_empty == "refill"
            else initial_centres
        ),
        options,
    )
    run_to_completion(replicate_per_run(df, 1), {0: run}, features)
    return run

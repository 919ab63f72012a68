"""Compute cluster centres from labelled points and collect a bounded set of them into memory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.geometry import CENTRE_XY, XY
from flockwise.functions.numeric import exprs, all_finite, deterministic_mean, variance
from flockwise.kernels.batches import to_feature_matrix
from flockwise.plans.bounded import collect_if_small
from flockwise.plans.limits import BROADCAST_ROWS


class TooManyCentresError(ValueError):
    """Raised when the number of centres exceeds the broadcast limit."""


def centre_columns(features: Sequence[str] = XY) -> list[str]:
    """Return the names of the centre coordinate columns."""
    return [f"clust_{name}" for name in features]


def centres_as_points(centres: DataFrame, features: Sequence[str] = XY) -> DataFrame:
    """Convert centres to labelled points, keeping only those whose coordinates are all finite."""
    columns = centre_columns(features)
    return (
        centres.where(all_finite(*columns))
        .select("clust_id", *columns)
        .toDF("clust_id", *features)
    )


def validate_k(k: int | None) -> None:
    """Raise ``ValueError`` if the number of clusters is ``None`` or less than 1."""
    if k is None or k < 1:
        raise ValueError(f"k must be at least 1, not {k}")


@dataclass(frozen=True)
class Centres:
    """In-memory centres sorted by ascending id. A centre's *slot* is its index in that order."""

    ids: np.ndarray
    coords: np.ndarray

    @classmethod
    def of(cls, centres: DataFrame | Centres, features: Sequence[str] = XY) -> Centres:
        """Collect the centres whose coordinates are all finite, enforcing the broadcast limit."""
        if isinstance(centres, Centres):
            return centres
        columns = centre_columns(features)
        limit = BROADCAST_ROWS.of(centres.sparkSession)
        table = collect_if_small(
            centres.where(all_finite(*columns)).selectExpr("clust_id", *columns), limit
        )
        if table is None:
            raise TooManyCentresError(
                f"more than {limit} centres; see {BROADCAST_ROWS.key}"
            )
        table = table.sort_by("clust_id")
        return cls(table["clust_id"].to_numpy(), to_feature_matrix(table, columns))

    def __len__(self) -> int:
        return len(self.ids)

    def id_at(self, slot: str) -> str:
        """Return a SQL expression for the id of the centre in the given slot."""
        return f"get({self._id_array}, {slot})"

    def slot_of(self, label: str) -> str:
        """Return a SQL expression for the slot of the centre with the given id, evaluating to -1 if not found."""
        return f"(int(array_position({self._id_array}, {label})) - 1)"

    @property
    def _id_array(self) -> str:
        return f"from_json('{self.ids.astype(int).tolist()}', 'array<int>')"


def centroids(
    labelled: DataFrame, k: int | None = None, features: Sequence[str] = XY
) -> DataFrame:
    """Compute the mean and size ``n`` of each cluster.

    If ``k`` is given, returns exactly one row for each id from 1 to k, with null coordinates for empty clusters.
    """
    columns = centre_columns(features)
    mean_exprs = (
        f"{deterministic_mean(name)} AS {column}"
        for name, column in zip(features, columns, strict=True)
    )
    id_filter = (
        "clust_id IS NOT NULL" if k is None else f"clust_id BETWEEN 1 AND {int(k)}"
    )
    stats = (
        labelled.where(id_filter)
        .groupBy("clust_id")
        .agg(*exprs(*mean_exprs, "count(*) AS n"))
    )
    if k is None:
        return stats
    expected_ids = _expected_ids(labelled.sparkSession.range(1), k, [])
    return expected_ids.join(stats, "clust_id", "left").selectExpr(
        "clust_id", *columns, "coalesce(n, 0) AS n"
    )


def cluster_moments(labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the size ``n``, mean and ``variance`` (mean squared distance to the mean) for each key."""
    mean_exprs = (
        f"{deterministic_mean(name)} AS {column}"
        for name, column in zip(XY, CENTRE_XY, strict=True)
    )
    return labelled.groupBy(*keys).agg(
        *exprs("count(*) AS n", *mean_exprs, f"{variance(*XY)} AS variance")
    )


def empty_clusters(
    labelled: DataFrame, k: int, groups: DataFrame | None = None
) -> DataFrame:
    """Return the cluster ids from 1 to ``k`` that have no points, per key in ``groups`` if given."""
    keys = [] if groups is None else groups.columns
    expected_ids = _expected_ids(
        labelled.sparkSession.range(1) if groups is None else groups, k, keys
    )
    observed_ids = (
        labelled.where(f"clust_id BETWEEN 1 AND {int(k)}")
        .select(*keys, "clust_id")
        .distinct()
    )
    return expected_ids.join(observed_ids, [*keys, "clust_id"], "left_anti")


def pack_centres(
    centres: DataFrame, keys: Sequence[str], predicate: str = "true"
) -> DataFrame:
    """Return one row per key, with the centres matching ``predicate`` in a ``centres`` array sorted by id."""
    centre = f"struct(clust_id, {', '.join(CENTRE_XY)})"
    return centres.groupBy(*keys).agg(
        F.expr(f"sort_array(collect_list(if({predicate}, {centre}, NULL))) AS centres")
    )


def _expected_ids(groups: DataFrame, k: int, keys: Sequence[str]) -> DataFrame:
    validate_k(k)
    return groups.select(*keys, F.expr(f"explode(sequence(1, {int(k)})) AS clust_id"))

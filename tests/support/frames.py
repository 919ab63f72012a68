"""Helpers for building small test DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from flockwise.plans.bounded import to_nullable_arrow_schema, create_small_dataframe


def make_df(spark, rows, schema: str) -> DataFrame:
    column_names = to_nullable_arrow_schema(schema).names
    return create_small_dataframe(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def make_points(spark, coords, labels=None) -> DataFrame:
    """Build a points DataFrame with sequential keys starting at 1. A scalar ``x`` is treated as ``(x, 0)``."""
    rows = [(key, *_to_xy(point)) for key, point in enumerate(coords, 1)]
    if labels is None:
        return make_df(spark, rows, "pk_col bigint, x_val double, y_val double")
    rows = [(*row, label) for row, label in zip(rows, labels, strict=True)]
    return make_df(
        spark, rows, "pk_col bigint, x_val double, y_val double, clust_id int"
    )


def make_centres(spark, coords) -> DataFrame:
    rows = [(label, *_to_xy(centre)) for label, centre in enumerate(coords, 1)]
    return make_df(spark, rows, "clust_id int, clust_x_val double, clust_y_val double")


def collect_labels(labelled_df: DataFrame, column: str = "clust_id") -> list:
    return [
        label for _, label in sorted(labelled_df.select("pk_col", column).collect())
    ]


def make_blobs(
    n: int, centres, spread: float = 3.0, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate Gaussian blobs around ``centres``. Return the points and their zero-based cluster labels."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(len(centres), size=n)
    return (
        np.array(centres, dtype=float)[labels]
        + rng.normal(0, spread, (n, len(centres[0]))),
        labels,
    )


def _to_xy(point) -> tuple:
    return (point, 0) if np.isscalar(point) else tuple(point)

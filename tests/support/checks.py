"""Assertion helpers for tables and clustering results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support import brute_force

XY = ["x_val", "y_val"]
CENTRE_XY = ["clust_x_val", "clust_y_val"]


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return (
        df.toArrow().to_pandas().sort_values(list(sort_columns)).reset_index(drop=True)
    )


def xy(df: pd.DataFrame, columns=XY) -> np.ndarray:
    return df[columns].to_numpy(dtype=float)


def n_locations(points: np.ndarray) -> int:
    return len(np.unique(points + 0.0, axis=0))


def assert_close(actual, expected, atol=1e-9, rtol=1e-9) -> None:
    """Assert that values are equal within tolerance, treating nulls as NaN."""
    np.testing.assert_allclose(
        np.asarray(actual, dtype=float), np.asarray(expected, dtype=float), rtol, atol
    )


def assert_rows(actual: pd.DataFrame, expected: list[tuple]) -> None:
    """Assert that ``actual`` contains exactly the expected rows, in order."""
    assert len(actual) == len(expected)
    for name, values in zip(
        actual.columns, zip(*expected, strict=True), strict=bool(expected)
    ):
        if pd.api.types.is_float_dtype(actual[name]):
            assert_close(actual[name], values)
        else:
            assert actual[name].tolist() == list(values), name


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""

    def get_column_types(table: pa.Table) -> list:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            assert_close(actual[name].to_numpy(), expected[name].to_numpy())
        else:
            assert actual[name].equals(expected[name].cast(actual[name].type)), name


def assert_same_points(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert actual["pk_col"].tolist() == expected["pk_col"].tolist()
    assert_close(xy(actual), xy(expected), atol=1e-12, rtol=1e-12)


def assert_converged(points: np.ndarray, labels, k: int) -> None:
    """Assert that there are min(k, distinct points) clusters and each point is nearest to its own cluster's mean."""
    cluster_indices = np.asarray(labels, dtype=int) - 1
    assert sorted(set(cluster_indices)) == list(range(min(k, n_locations(points))))
    if len(points):
        means = brute_force.compute_cluster_means(
            points,
            cluster_indices,
            np.zeros((cluster_indices.max() + 1, points.shape[1])),
        )
        distances = np.sqrt(brute_force.squared(points, means))
        assert (
            distances[np.arange(len(points)), cluster_indices]
            <= distances.min(axis=1) + 1e-9
        ).all()


def assert_centres_fit(
    points: np.ndarray, centres: pd.DataFrame, k: int, tolerance: float = 1e-3
) -> np.ndarray:
    """Assert non-empty clusters, correct sizes and SSE, and convergence within ``tolerance``. Return the labels."""
    assert centres["clust_id"].tolist() == list(
        range(1, min(k, n_locations(points)) + 1)
    )
    if not len(points):
        return np.zeros(0, dtype=int)
    labels, sq_distances = brute_force.find_nearest_centres(
        points, xy(centres, CENTRE_XY)
    )
    assert centres["n"].tolist() == np.bincount(labels).tolist()
    assert centres["n"].min() > 0
    if "sse" in centres:
        assert_close(centres["sse"], np.bincount(labels, sq_distances))
    if "total_sse" in centres:
        assert_close(centres["total_sse"], sq_distances.sum())
    means = brute_force.compute_cluster_means(points, labels, xy(centres, CENTRE_XY))
    assert ((points - means[labels]) ** 2).sum() >= (1 - tolerance) * sq_distances.sum()
    return labels


def assert_labels_fit(
    points: np.ndarray, labels, k: int, tolerance: float = 1e-3
) -> np.ndarray:
    """Assert that another Lloyd iteration barely reduces SSE. Return each point's distance to its cluster mean."""
    cluster_indices = np.asarray(labels, dtype=int) - 1
    assert sorted(set(cluster_indices)) == list(range(min(k, n_locations(points))))
    if not len(points):
        return np.zeros(0)
    means = brute_force.compute_cluster_means(
        points, cluster_indices, np.zeros((cluster_indices.max() + 1, points.shape[1]))
    )
    next_indices = brute_force.find_nearest_centres(points, means)[0]
    sq_distances = ((points - means[cluster_indices]) ** 2).sum(axis=1)
    next_sse = (
        (
            points
            - brute_force.compute_cluster_means(points, next_indices, means)[
                next_indices
            ]
        )
        ** 2
    ).sum()
    assert next_sse >= (1 - tolerance) * sq_distances.sum()
    return np.sqrt(sq_distances)

"""Tests for PCA and missing-value imputation, which turn wide or incomplete rows into points."""

from __future__ import annotations

import numpy as np
import pytest

import flockwise as fw
from flockwise.kernels.leading import top_eigenpairs
from flockwise.sources.catalog import new_table_name
from tests.support import brute_force
from tests.support.checks import assert_close, assert_converged, to_sorted_pandas, xy
from tests.support.frames import make_df

NAN = float("nan")


def make_vectors(spark, values):
    return make_df(
        spark,
        enumerate(np.asarray(values).tolist()),
        "pk_col bigint, vector array<double>",
    )


@pytest.mark.parametrize(
    ("size", "offset", "n_tasks"), [(5, 0, 1), (5, 1e9, 20), (300, 0, 3)]
)
def test_principal_axes_and_projections_match_svd(spark, size, offset, n_tasks):
    rng = np.random.default_rng(size)
    values = offset + rng.normal(size=(400, size)) * 0.7 ** np.arange(
        size
    ) @ rng.normal(size=(size, size))
    vectors = make_vectors(spark, values).repartition(n_tasks)
    axes, (variances, directions) = fw.principal_axes(
        vectors, size
    ), brute_force.principal_axes(values - offset)
    assert_close(axes.variances, variances, rtol=1e-6)
    assert_close(axes.kept_share(), variances[:2].sum() / variances.sum(), rtol=1e-6)
    assert_close(
        xy(to_sorted_pandas(axes.project(vectors), "pk_col")),
        (values - values.mean(axis=0)) @ directions[:2].T,
        1e-5,
    )


def test_constant_vectors_have_no_explained_variance_ratio_and_form_one_cluster(spark):
    table = new_table_name(spark, "t")
    vectors = make_vectors(spark, [[0.1, 0.7, 1e9 / 3]] * 30).repartition(7)
    assert (
        fw.cluster_vector_table(vectors, "pk_col", "vector", 3, 3, table).kept_share()
        is None
    )
    assert spark.table(table).drop("pk_col").distinct().collect() == [(0, 0, 1)]
    assert fw.cluster_vector_table(vectors, "pk_col", "vector", 3, 3, table) is None


def test_first_of_tied_largest_loadings_is_positive(spark):
    axes = fw.principal_axes(
        make_vectors(spark, [[-0.1, 0.1], [0.2, -0.2], [0.7, -0.7]]), 2
    )
    assert_close(axes.axes * 2**0.5, [[1, -1], [1, 1]])


def test_saved_axes_project_new_rows_into_same_space(spark, tmp_path):
    fw.save_model(
        fw.principal_axes(make_vectors(spark, [[1.0], [3.0]]), 1).as_table(spark),
        str(tmp_path),
    )
    axes = fw.PrincipalAxes.from_table(fw.load_model(spark, str(tmp_path)))
    assert axes.project(make_vectors(spark, [[7.0]])).select(
        "x_val", "y_val"
    ).collect() == [(5, 0)]


@pytest.mark.parametrize(("size", "offset"), [(1, 0), (3, 0), (150, 0), (150, 1e9)])
def test_leading_axes_match_top_components_of_full_pca(spark, size, offset):
    values = offset + np.random.default_rng(size).normal(size=(300, size))
    vectors = make_vectors(spark, values).repartition(3)
    leading = fw.leading_axes(vectors, size)
    full = fw.principal_axes(vectors, size)
    assert_close(leading.variances, full.variances[:2], rtol=1e-6)
    assert_close(leading.axes, full.axes[:2], 1e-5 if offset else 1e-9)
    assert_close(
        fw.PrincipalAxes.from_table(leading.as_table(spark)).kept_share(),
        full.kept_share(),
        rtol=1e-6,
    )


@pytest.mark.parametrize(
    ("variances", "most_scans"),
    [
        (0.9 ** np.arange(2_000), 5),
        (np.linspace(1, 0, 2_000), 100),
        (np.ones(2_000), 1),
        (np.zeros(2_000), 1),
    ],
    ids=["falling", "flat", "equal", "none"],
)
def test_top_eigenpairs_converge_with_bounded_scans_and_block_width(
    variances, most_scans
):
    widths = []

    def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
        widths.append(block.shape[1])
        return variances[:, None] * block

    eigenvalues, eigenvectors = top_eigenpairs(
        multiply_by_covariance, len(variances), 2
    )
    assert_close(eigenvalues, variances[:2])
    assert_close(eigenvectors * variances, eigenvectors * eigenvalues[:, None])
    assert_close(eigenvectors @ eigenvectors.T, np.eye(2))
    assert len(widths) <= most_scans
    assert max(widths) < 50


def test_clusters_vectors_too_wide_for_covariance_matrix(spark):
    rng = np.random.default_rng(0)
    size = 3_072
    table = new_table_name(spark, "t")
    values = rng.normal(size=(90, size)) + rng.normal(size=(3, size)).repeat(
        [20, 30, 40], axis=0
    )
    incomplete = make_df(
        spark,
        [(-1, None), (-2, [1.0]), (-3, [NAN] * size)],
        "pk_col bigint, vector array<double>",
    )
    axes = fw.cluster_vector_table(
        make_vectors(spark, values).union(incomplete),
        "pk_col",
        "vector",
        size,
        3,
        table,
    )
    result, (variances, directions) = to_sorted_pandas(
        spark.table(table), "pk_col"
    ), brute_force.principal_axes(values)
    assert_close(axes.kept_share(), variances[:2].sum() / variances.sum())
    assert_close(xy(result), (values - values.mean(axis=0)) @ directions[:2].T)
    assert_converged(xy(result), result["clust_id"], 3)


def test_constant_wide_vectors_project_to_origin(spark):
    vectors = make_vectors(spark, [np.linspace(0.1, 1e9 / 3, 600)] * 20).repartition(3)
    axes = fw.leading_axes(vectors, 600)
    assert axes.kept_share() is None
    assert axes.project(vectors).select(
        "x_val", "y_val", axes.residual()
    ).distinct().collect() == [(0, 0, 0)]


def test_imputes_missing_values_using_observed_features(spark):
    complete = [(1, 0, 0.0, 7), (2, 0, 0.0, 7), (3, 10, 1000.0, 7)]
    rows = [
        *complete,
        (4, 9, NAN, 500),
        (5, None, 100.0, None),
        (6, None, float("inf"), None),
    ]
    source = make_df(spark, rows, "id int, `a b` int, c double, constant int")
    imputed = sorted(fw.fill_gaps(source, "id", source.columns[1:], k=3).collect())
    low_id = imputed[0].clust_id
    high_id = imputed[2].clust_id
    assert {low_id, high_id} == {1, 2}
    assert imputed[3:] == [
        (4, 9, 1000, 500, high_id, 1),
        (5, 0, 100, 7, low_id, 2),
        (6, None, None, None, None, 0),
    ]


def test_imputes_nothing_without_complete_rows(spark):
    source = make_df(spark, [(1, 5, NAN), (2, None, 3.0)], "id int, a int, b double")
    assert sorted(fw.fill_gaps(source, "id", ["a", "b"], 3).collect()) == [
        (1, 5, None, None, 0),
        (2, None, 3, None, 0),
    ]

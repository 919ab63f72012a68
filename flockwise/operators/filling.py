"""Cluster-mean imputation for rows that clustering would otherwise drop because of missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.draws import DEFAULT_SEED
from flockwise.functions.geometry import squared_distance
from flockwise.functions.numeric import (
    optimizer_barrier,
    all_finite,
    literal,
    array_element,
)
from flockwise.operators.centres import Centres, centroids
from flockwise.operators.fitting.kmeans import kmeans
from flockwise.operators.points import Field, column_of, standardize


def fill_gaps(
    df: DataFrame, pk: Field, measures: Sequence[str], k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Impute missing ``measures`` with the mean of the row's cluster, and add ``clust_id`` and ``n_filled``.

    Measures are cast to double, and null, NaN and infinite values count as missing. Only complete rows are clustered,
    with each measure scaled by its standard deviation over those rows. Every row is then assigned to the nearest
    centre by its non-missing measures, with ties going to the lowest id. Assignment is a projection, so the table is
    never shuffled.

    Rows with every measure missing are neither labelled nor imputed. The same applies to all rows if none is complete.
    """
    value_cols, features = (
        [f"_{kind}_{i}" for i in range(len(measures))] for kind in ("value", "feature")
    )
    doubles = df.withColumns(
        {col: column_of(name).cast("double") for col, name in zip(value_cols, measures)}
    )
    cleaned = doubles.withColumns(
        {col: F.expr(f"if({all_finite(col)}, {col}, NULL)") for col in value_cols}
    )
    cleaned = cleaned.withColumns(dict(zip(features, map(F.col, value_cols))))
    is_complete = " AND ".join(f"{col} IS NOT NULL" for col in value_cols)
    scaled = standardize(cleaned, features, among=is_complete)

    complete = scaled.where(is_complete).select(
        column_of(pk).alias("pk_col"), *value_cols, *features
    )
    fit = kmeans(complete, k, seed, on_empty="refill", features=features)
    centres = fit.last_used
    means = Centres.of(centroids(fit.labelled, features=value_cols), value_cols)

    def build_distance_expr(centre: Sequence[float]) -> str:
        terms = (
            squared_distance([feature], [literal(coord)])
            for feature, coord in zip(features, centre)
        )
        return " + ".join(
            f"if({col} IS NULL, 0D, {term})" for col, term in zip(value_cols, terms)
        )

    n_missing = " + ".join(f"int({col} IS NULL)" for col in value_cols)
    distances = f"CAST(array({', '.join(map(build_distance_expr, centres.coords))}) AS array<double>)"
    slot_expr = f"if({n_missing} < {len(value_cols)}, int(array_position(_d2s, array_min(_d2s))) - 1, NULL)"
    assigned = scaled.withColumn("_d2s", F.expr(distances)).withColumn(
        "_slot", F.expr(optimizer_barrier(slot_expr))
    )
    imputed_cols = {
        name: f"if({col} IS NULL AND _slot IS NOT NULL, {array_element(mean, '_slot')}, {col})"
        for name, col, mean in zip(measures, value_cols, means.coords.T, strict=True)
    }
    new_cols = {
        "clust_id": centres.id_at("_slot"),
        "n_filled": f"if(_slot IS NULL, 0, {n_missing})",
    }
    result = assigned.withColumns(
        {name: F.expr(sql) for name, sql in (imputed_cols | new_cols).items()}
    )
    return result.drop(*value_cols, *features, "_d2s", "_slot")

"""Preparation of points from any table: column selection, primary key validation and feature scaling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from flockwise.functions.geometry import XY
from flockwise.functions.numeric import (
    exprs,
    all_finite,
    literal,
    deterministic_mean,
    variance,
)

Source = DataFrame | str
Field = Column | str

_PROBE_ROWS = 10_000
_SAFE_EXPONENT = 480


class BadKeyError(ValueError):
    """Raised when the key column contains null or duplicate values."""


def resolve_table(source: Source) -> DataFrame:
    """Load a catalog table by name, or return a DataFrame unchanged."""
    return SparkSession.active().table(source) if isinstance(source, str) else source


def column_of(field: Field) -> Column:
    """Resolve a column by its exact name, or return a Column unchanged. Names are never parsed as SQL."""
    return (
        F.col("`" + field.replace("`", "``") + "`") if isinstance(field, str) else field
    )


def usable(df: DataFrame) -> DataFrame:
    """Drop rows where either coordinate is null, NaN or infinite."""
    return df.where(all_finite(*XY))


def prepare_points(
    source: Source, pk: Field, x: Field, y: Field, check_key: bool = True
) -> DataFrame:
    """Select a key and two numeric columns or expressions, and drop rows with a null or non-finite coordinate.

    Coordinates are cast to double and are not scaled.

    Raises:
        BadKeyError: if ``check_key`` is set and any source row has a null or duplicate key.
    """
    df = resolve_table(source)
    if check_key:
        validate_primary_key(df, pk)
    return usable(df.select(*_point_columns(pk, x, y)))


def as_labelled(
    source: Source,
    pk: Field = "pk_col",
    x: Field = "x_val",
    y: Field = "y_val",
    cluster: Field = "clust_id",
) -> DataFrame:
    """Map the columns of a labelled table to the standard schema without dropping any rows."""
    return resolve_table(source).select(
        *_point_columns(pk, x, y), column_of(cluster).alias("clust_id")
    )


def validate_primary_key(df: DataFrame, pk: Field) -> None:
    """Raise :class:`BadKeyError` unless ``pk`` is unique and non-null."""
    keys = df.select(column_of(pk).alias("key"))
    if isinstance(keys.schema["key"].dataType, IntegralType):
        # Pack 64 consecutive ids into one bitmap, which shrinks the shuffle by that factor for dense keys.
        bucket = "shiftright(bigint(key), 6)"
        distinct_count = "bit_count(bit_or(shiftleft(1L, int(key & 63))))"
    else:
        bucket = "key"
        distinct_count = "least(count(key), 1)"
    violation_counts = keys.groupBy(F.expr(bucket)).agg(
        F.expr(f"count(*) - coalesce({distinct_count}, 0) AS n")
    )
    if n_violations := violation_counts.agg(F.sum("n")).first()[0]:
        raise BadKeyError(
            f"the key is null or repeated on {n_violations} row(s); key_violations lists them"
        )


def count_locations(points: DataFrame, limit: int) -> int:
    """Count distinct locations, capped at ``limit``."""
    locations = points.select(*XY)
    # The first few rows almost always reach the limit. Fall back to a full count only if they do not.
    if (
        limit <= _PROBE_ROWS
        and len(set(locations.take(min(16 * limit, _PROBE_ROWS)))) >= limit
    ):
        return limit
    return min(locations.distinct().count(), limit)


def safe_scale(points: DataFrame) -> float:
    """Return a power-of-two scale factor, usually 1, that keeps sums of squared coordinates from overflowing."""
    max_abs = points.selectExpr(
        "coalesce(max(greatest(abs(x_val), abs(y_val))), 0D)"
    ).first()[0]
    return 2.0 ** min(_SAFE_EXPONENT - math.frexp(max_abs)[1], 0)


def scaled(points: DataFrame, factor: float) -> DataFrame:
    """Multiply both coordinates by ``factor``."""
    return (
        points
        if factor == 1
        else points.withColumns({name: F.col(name) * factor for name in XY})
    )


def key_violations(
    df: DataFrame, key: str, row_id: str, x: Field, y: Field
) -> DataFrame:
    """Report primary key violations in ``key``: ``missing`` for nulls and ``repeated`` for duplicates.

    ``n_points`` counts the distinct non-null coordinate pairs per key value. If it exceeds 1, the rows conflict,
    so deduplicating them would not make the key unique.
    """
    selected_df = df.select(*map(column_of, (key, row_id, x, y))).toDF(
        "key", "id", "x", "y"
    )
    location_counts = selected_df.groupBy("key", "x", "y").agg(
        *exprs("count(*) AS n", "min(id) AS id")
    )
    return (
        location_counts.groupBy("key")
        .agg(
            *exprs(
                "min(id) AS id",
                "sum(n) AS n_rows",
                "count_if(x IS NOT NULL AND y IS NOT NULL) AS n_points",
            )
        )
        .where("key IS NULL OR n_rows > 1")
        .selectExpr(
            "id", "key", "if(key IS NULL, 'missing', 'repeated')", "n_rows", "n_points"
        )
        .toDF(f"first_{row_id}", key, "problem", "n_rows", "n_points")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per candidate coordinate with null and non-finite counts and statistics of its finite values."""
    values = df.select(
        *(
            column_of(name).cast("double").alias(f"v{i}")
            for i, name in enumerate(columns)
        )
    )

    def build_profile(name: str, value: str) -> Column:
        finite_value = f"if({all_finite(value)}, {value}, NULL)"
        agg_exprs = exprs(
            f"count_if({value} IS NULL) AS n_null",
            f"count_if(NOT {all_finite(value)}) AS n_not_finite",
            f"count({finite_value}) AS n_usable",
            f"min({finite_value}) AS min_val",
            f"max({finite_value}) AS max_val",
            f"avg({finite_value}) AS mean_val",
            f"sqrt({variance(finite_value)}) AS std_val",
        )
        return F.struct(F.lit(name).alias("column_name"), *agg_exprs)

    profiles = F.array(
        *(build_profile(name, f"v{i}") for i, name in enumerate(columns))
    )
    return values.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def complete_vectors(df: DataFrame, vector: str, size: int) -> DataFrame:
    """Cast the given array to doubles in a ``vector`` column and keep rows with exactly ``size`` values, all finite."""
    as_doubles = df.withColumn("vector", column_of(vector).cast("array<double>"))
    return as_doubles.where(
        f"size(vector) = {int(size)} AND forall(vector, value -> {all_finite('value')})"
    )


def unpack_vectors(vectors: DataFrame, size: int) -> tuple[DataFrame, list[str]]:
    """Replace ``vector`` with one column per element. Returns the DataFrame and the feature column names."""
    features = [f"feature_{i}" for i in range(size)]
    elements = (f"vector[{i}] AS {name}" for i, name in enumerate(features))
    return vectors.selectExpr("*", *elements).drop("vector"), features


def standardize(
    points: DataFrame, features: Sequence[str] = XY, among: str = "true"
) -> DataFrame:
    """Rescale each feature to mean 0 and population standard deviation 1. Constant features become 0.

    Statistics are computed on the rows matching the predicate ``among`` and applied to all rows.
    """
    agg_exprs = (
        f"array({deterministic_mean(name)}, sqrt({variance(name)}))"
        for name in features
    )
    moments = points.where(among).selectExpr(*agg_exprs).first()
    scaled_columns = {
        name: F.expr(
            f"({name} - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        )
        for name, (mean, stddev) in zip(features, moments, strict=True)
    }
    return points.withColumns(scaled_columns)


def _point_columns(pk: Field, x: Field, y: Field) -> list[Column]:
    coordinates = [
        column_of(field).cast("double").alias(name)
        for field, name in zip((x, y), XY, strict=True)
    ]
    return [column_of(pk).alias("pk_col"), *coordinates]

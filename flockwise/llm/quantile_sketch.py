"""A mergeable quantile sketch stored as rows and built using only SQL functions.

Values are counted in buckets whose bounds grow geometrically, as in Masson, Rim and Lee, "DDSketch", VLDB 2019.
Sketches merge by adding counts, so they are independent of partitioning and row order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.numeric import exprs, literal

# Maximum relative error of a quantile estimate.
RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**30)


def sketch(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``(*keys, bucket, n)`` for a ``column`` of finite values. Nulls are ignored and negatives count as 0."""
    bucket_sql = f"if({column} > 0, int(ceil(ln({column}) / {literal(math.log(_BUCKET_GROWTH_FACTOR))})), {_ZERO_BUCKET}) AS bucket"
    return (
        df.where(f"{column} IS NOT NULL")
        .groupBy(*keys, F.expr(bucket_sql))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge finer-grained sketches, or a union of sketch tables, into one sketch per ``keys`` group."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``(*keys, n, *probabilities)`` from one sketch per ``keys``. The value range bounds the bucket count."""

    def quantile_sql(probability: float) -> str:
        accumulate_sql = f"if(so_far.n >= greatest({literal(probability)} * total, 1), so_far, struct(b.bucket, so_far.n + b.n AS n))"
        bucket_sql = f"aggregate(buckets, struct(0 AS bucket, 0L AS n), (so_far, b) -> {accumulate_sql}).bucket"
        return f"pow({literal(_BUCKET_GROWTH_FACTOR)}, {bucket_sql}) * {literal(1 - RELATIVE_ERROR)}"

    aggs = exprs(
        "sum(n) AS total", "sort_array(collect_list(struct(bucket, n))) AS buckets"
    )
    quantiles = (
        f"{quantile_sql(probability)} AS {name}"
        for name, probability in probabilities.items()
    )
    return (
        sketches.groupBy(*keys).agg(*aggs).selectExpr(*keys, "total AS n", *quantiles)
    )

"""Dimensionality reduction of feature vectors using principal component analysis (PCA)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockwise.functions.geometry import XY
from flockwise.functions.numeric import literal
from flockwise.kernels.leading import top_eigenpairs
from flockwise.kernels.moments import Moments, normalize_signs
from flockwise.plans.bounded import create_small_dataframe

# A covariance matrix of this many features takes 32 MB.
MAX_AXES = 2_048
# Sums with more terms are too large for code generation and fall back to NumPy.
_MAX_TERMS = 512
# Per-task moments are merged into this many partial aggregates before being collected to the driver.
_MERGED_PARTS = 8
_AXES_SCHEMA = "axis_no int, variance double, share double, loadings array<double>, origin array<double>, total_variance double"


@dataclass(frozen=True)
class PrincipalAxes:
    """Fitted PCA model: the mean, the leading or all principal ``axes`` as rows, and the population variance of each.

    Axes are unit vectors. ``total_variance`` is the variance summed over all input features.
    """

    origin: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    @classmethod
    def from_table(cls, df: DataFrame) -> PrincipalAxes:
        """Load a model from the output of :meth:`as_table`, so that new rows can be projected onto the same axes."""
        axes_df = (
            df.orderBy("axis_no")
            .limit(MAX_AXES)
            .select("origin", "variance", "loadings", "total_variance")
        )
        origins, variances, axes, total_variances = map(
            np.array, zip(*axes_df.collect(), strict=True)
        )
        return cls(origins[0], variances, axes, total_variances[0])

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per axis with its ``variance``, explained variance ratio (``share``) and ``loadings``."""
        common_fields = {"origin": self.origin, "total_variance": self.total_variance}
        rows = (
            {
                "axis_no": axis_no,
                "variance": variance,
                "share": self._share(variance),
                "loadings": axis,
                **common_fields,
            }
            for axis_no, (variance, axis) in enumerate(
                zip(self.variances, self.axes, strict=True), 1
            )
        )
        return create_small_dataframe(spark, rows, _AXES_SCHEMA)

    def kept_share(self, count: int = len(XY)) -> float | None:
        """Return the explained variance ratio of the first ``count`` axes, or ``None`` if the total variance is 0."""
        return self._share(self.variances[:count].sum())

    def project(self, vectors: DataFrame, names: Sequence[str] = XY) -> DataFrame:
        """Project ``vector`` onto the principal axes in order, adding one column per name.

        No shuffle is needed, so this also works on streaming DataFrames. Columns beyond the last axis are set to 0.
        """
        projections = [self._place_along(axis) for axis in self.axes[: len(names)]] + [
            F.lit(0.0)
        ] * len(names)
        return vectors.withColumns(dict(zip(names, projections, strict=False)))

    def residual(self, count: int = len(XY)) -> Column:
        """Return the reconstruction error: the distance from ``vector`` to its projection on the top ``count`` axes."""
        axes = self.axes[:count]
        return self._from_offsets(
            lambda centred: np.linalg.norm(centred - centred @ axes.T @ axes, axis=1)
        )

    def _place_along(self, axis: np.ndarray) -> Column:
        if len(axis) > _MAX_TERMS:
            # Unlike a matrix product, this rounds identically regardless of a row's position in its batch.
            return self._from_offsets(lambda centred: (centred * axis).sum(axis=1))
        return F.expr(
            _dot_product_sql(
                [
                    f"(get(vector, {i}) - {literal(mean)})"
                    for i, mean in enumerate(self.origin)
                ],
                axis,
            )
        )

    def _from_offsets(self, func: Callable[[np.ndarray], np.ndarray]) -> Column:
        origin = self.origin

        def centre_and_apply(vectors: pa.Array) -> pa.Array:
            return pa.array(func(_as_matrix(vectors, len(origin)) - origin))

        # Mark the UDF nondeterministic so Spark cannot evaluate it before the filter that drops incomplete vectors.
        return F.arrow_udf(centre_and_apply, "double").asNondeterministic()("vector")

    def _share(self, variance: float) -> float | None:
        return (
            min(float(variance / self.total_variance), 1.0)
            if self.total_variance
            else None
        )


def principal_axes(vectors: DataFrame, size: int) -> PrincipalAxes:
    """Compute the exact principal axes of the ``vector`` column produced by :func:`flockwise.complete_vectors`.

    The input is scanned once and not shuffled: each task emits a single covariance matrix. Features are not scaled,
    and vectors are not deduplicated. Empty input has zero variance. Use :func:`leading_axes` for wider vectors.
    """
    if not 1 <= size <= MAX_AXES:
        raise ValueError(
            f"all axes can be found for 1 to {MAX_AXES} features, not {size}; see leading_axes"
        )
    moments = _compute_moments(vectors, np.zeros(size))
    variances, axes = moments.axes()
    return PrincipalAxes(moments.mean, variances, axes, variances.sum())


def leading_axes(vectors: DataFrame, size: int, count: int = len(XY)) -> PrincipalAxes:
    """Compute the first ``count`` axes of :func:`principal_axes` for vectors of any dimension.

    The covariance matrix is never built, so memory and compute are linear in ``size`` rather than quadratic. Instead,
    the input is scanned until the axes converge to about 12 digits: a few passes when a few axes dominate,
    and dozens for pure noise. Cache ``vectors`` if they are expensive to compute.
    """
    if size < 1 or not 1 <= count <= MAX_AXES:
        raise ValueError(f"give at least one feature, and ask for 1 to {MAX_AXES} axes")
    moments = _compute_moments(vectors, np.zeros(size), np.zeros((size, 0)))
    n = max(moments.n, 1)
    variances, axes = top_eigenpairs(
        lambda block: _compute_moments(vectors, moments.mean, block).products / n,
        size,
        count,
    )
    return PrincipalAxes(
        moments.mean, variances, normalize_signs(axes), moments.squares / n
    )


def _compute_moments(
    vectors: DataFrame, origin: np.ndarray, directions: np.ndarray | None = None
) -> Moments:
    """Compute the moments of the vectors relative to ``origin`` in a single scan."""
    size = len(origin)

    def merge_all(partials: Iterable[Moments]) -> Moments:
        return reduce(
            lambda acc, partial: acc.merge(partial, directions),
            partials,
            Moments.none(size, directions),
        )

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[Moments]:
        return (
            Moments.from_bytes(data.as_py(), size)
            for batch in batches
            for data in batch["moments"]
        )

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            _as_matrix(batch["vector"], size) - origin
            for batch in batches
            if batch.num_rows
        )
        yield pa.record_batch(
            {
                "moments": [
                    merge_all(
                        Moments.of(block, directions) for block in blocks
                    ).to_bytes()
                ]
            }
        )

    def merge_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"moments": [merge_all(deserialize(batches)).to_bytes()]})

    partials_df = vectors.select("vector").mapInArrow(
        aggregate_partition, "moments binary"
    )
    grouped = partials_df.withColumn(
        "part", F.spark_partition_id() % _MERGED_PARTS
    ).groupBy("part")
    return merge_all(
        deserialize(
            grouped.applyInArrow(merge_group, "moments binary")
            .toArrow()
            .sort_by("moments")
            .to_batches()
        )
    )


def _as_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, size)


def _dot_product_sql(values: Sequence[str], weights: np.ndarray) -> str:
    """Build a dot product as a balanced expression tree, since a linear chain would overflow the planner's stack."""
    if mid := len(values) // 2:
        return f"({_dot_product_sql(values[:mid], weights[:mid])} + {_dot_product_sql(values[mid:], weights[mid:])})"
    return f"{values[0]} * {literal(weights[0])}"

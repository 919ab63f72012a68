"""Per-group computation for data with heavily skewed group sizes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

from flockwise.kernels.batches import rebatch_by_group
from flockwise.plans.bounded import to_nullable_arrow_schema
from flockwise.plans.joins import join_small_lookup
from flockwise.plans.limits import GROUP_ROWS, task_count
from flockwise.plans.reuse import reuse_shuffle_output

_ROWS_PER_BLOCK = 32_768


def split_by_size(points: DataFrame, group: str) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (``None`` if there are none)."""
    points = reuse_shuffle_output(points)
    large_groups = (
        points.groupBy(group)
        .count()
        .where(f"count > {GROUP_ROWS.of(points.sparkSession)}")
        .select(group)
    )
    if large_groups.isEmpty():
        return points, None
    flagged_df = join_small_lookup(
        points, large_groups.selectExpr("*", "true AS _is_large"), [group], "left"
    )
    return flagged_df.where("_is_large IS NULL").drop("_is_large"), flagged_df.where(
        "_is_large"
    ).drop("_is_large")


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], Iterable[pa.Table]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to blocks of complete groups, each of bounded size and sorted by ``order_by``.

    ``func`` receives a block and its group sizes, and yields tables with the columns of ``schema``.
    This avoids the per-group call overhead of ``applyInArrow``, which dominates for small groups.
    """
    schema = schema.toNullable()
    arrow_schema = to_nullable_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, sizes in rebatch_by_group(batches, keys, _ROWS_PER_BLOCK):
            for result in func(block, sizes):
                yield from result.select(arrow_schema.names).cast(
                    arrow_schema
                ).to_batches()

    return (
        spread(df, keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(map_partition, schema)
    )


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by ``keys`` for ``applyInArrow`` or ``cogroup`` on bounded but expensive groups."""
    # Fresh column ids let two DataFrames with shared lineage be cogrouped.
    return spread(df.toDF(*df.columns), keys).groupBy(*keys)


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` across all cores. A later join on the keys or a repeated call needs no extra shuffle."""
    return df.repartition(task_count(df.sparkSession), *keys)

"""Prefix sums, ranks and medians computed without shuffling the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.numeric import exprs
from flockwise.plans.joins import join_lookup
from flockwise.plans.storage import materialize


def with_offset(df: DataFrame, order_by: Sequence[str], weight: str = "1") -> DataFrame:
    """Add ``offset``: the sum of ``weight`` over all preceding rows. ``order_by`` must uniquely identify each row.

    The table is range-partitioned. Per-partition totals give each partition's starting offset,
    which is added to the running sum within that partition.
    """
    partitioned = df.repartitionByRange(*order_by)
    if weight == "1":
        # The lower 33 bits of the ID are the row number within the partition, which avoids a window and its shuffle.
        partitioned = partitioned.sortWithinPartitions(*order_by).withColumn(
            "_row", F.monotonically_increasing_id()
        )
        local_offset = f"_row % {2**33}"
    else:
        window = f"PARTITION BY _range ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
        local_offset = f"sum({weight}) OVER ({window}) - {weight}"
    # Range boundaries are sampled, so materialize to ensure both reads see the same partitioning.
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    totals = dict(partitioned.groupBy("_range").agg(F.expr(f"sum({weight})")).collect())
    start_offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    start_offset = f"array({', '.join(f'{value}L' for value in start_offsets)})[_range]"
    return partitioned.selectExpr(
        "*", f"{start_offset} + {local_offset} AS offset"
    ).drop("_range", "_row")


def with_rank(
    df: DataFrame, group: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number per group, without moving a group into one task. ``group`` must not be null."""
    ranked = with_offset(df, [group, *order_by])
    group_offsets = ranked.groupBy(group).agg(F.min("offset").alias("_first"))
    return (
        join_lookup(ranked, group_offsets, [group])
        .withColumn(output_col, F.expr("offset - _first"))
        .drop("offset", "_first")
    )


def exact_median(
    df: DataFrame, group: str, value_col: str, weight: str = "1"
) -> DataFrame:
    """Return ``(group, median)``, treating each row as ``weight`` occurrences of its value.

    Spark's built-in ``median`` gathers all values of a group in one task; this ranks them across tasks.
    """
    value_counts = df.groupBy(group, value_col).agg(F.expr(f"sum({weight}) AS _count"))
    ranked = with_offset(value_counts, [group, value_col], "_count")
    median_offsets = ranked.groupBy(group).agg(
        *exprs(
            "min(offset) + (sum(_count) - 1) DIV 2 AS _lower",
            "min(offset) + sum(_count) DIV 2 AS _upper",
        )
    )
    return (
        join_lookup(ranked, median_offsets, [group])
        .where("offset <= _upper AND offset + _count > _lower")
        .groupBy(group)
        .agg(F.avg(value_col).alias("median"))
    )

"""Partition rows into size-balanced shards with similar metadata. Each shard is a leaf of a k-d tree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from flockwise.functions.numeric import exprs, literal
from flockwise.plans.joins import join_small_lookup
from flockwise.plans.ordering import with_offset, with_rank
from flockwise.plans.storage import materialize, release, working_data


def assign_shards(
    rows: DataFrame,
    size: Column | str,
    dimensions: Sequence[Column | str],
    *,
    target_bytes: int | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns. Specify exactly one of ``target_bytes`` and ``n_shards``.

    Each node is split on the dimension with the largest spread relative to the whole table: range for numeric
    and timestamp columns, cardinality for all others. The split point is the exact median weighted by ``size``,
    or the corresponding quantile if the node has an odd number of shards. Each tree level requires one
    distributed sort, so pass only metadata and join the texts afterwards, as :func:`write_shards` does.

    Shard sizes deviate from the mean by at most the size of the largest row; an oversized row can leave a shard
    empty. Ties, including duplicate rows, are broken by row hash, so a frequent value can span several shards.
    Null dimensions sort first, and null or negative sizes are treated as 0. Empty input produces empty output.
    Existing ``shard`` and ``slot`` columns are replaced; all other columns are preserved.
    """
    if (
        (target_bytes is None) == (n_shards is None)
        or (target_bytes or n_shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give at least one dimension and either a positive target_bytes or a positive n_shards"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    row_struct = F.struct(
        *(
            rows[f"`{name.replace('`', '``')}`"]
            for name in rows.drop("shard", "slot").columns
        )
    )
    packed = rows.select(
        row_struct, F.greatest(size, F.lit(0)).cast("bigint"), *dimensions
    ).toDF("row", "size", *axes)
    with working_data() as keep:
        tie_breakers = (
            "xxhash64(string(row)) AS tie",
            "monotonically_increasing_id() AS no",
        )
        nodes = materialize(packed.selectExpr("*", *tie_breakers, "0 AS shard"))
        widths = [
            _width(
                axis,
                isinstance(nodes.schema[axis].dataType, (NumericType, TimestampType)),
            )
            for axis in axes
        ]
        total_bytes, *root_widths = nodes.selectExpr(
            "coalesce(sum(size), 0)", *widths
        ).first()
        n_shards = n_shards or max(-(-total_bytes // target_bytes), 1)
        relative_widths = [
            f"{width} / {literal(root_width or 1)}"
            for width, root_width in zip(widths, root_widths)
        ]

        # Each node covers the half-open shard range [``shard``, ``beyond``).
        nodes = nodes.withColumn("beyond", F.lit(n_shards))
        for _ in range((n_shards - 1).bit_length()):
            parents, nodes = nodes, _split_nodes(
                nodes, axes, relative_widths, total_bytes / n_shards
            )
            release(parents)
        ranked = with_rank(
            nodes.select("row", "shard", "tie", "no"), "shard", ["tie", "no"], "slot"
        )
        return keep(materialize(ranked.select("row.*", "shard", "slot")))


def write_shards(
    docs: DataFrame, plan: DataFrame, folder: str, key: str = "doc_id"
) -> None:
    """Write ``docs`` as Parquet, partitioned by the shard assigned in ``plan`` and sorted by slot.

    The join key ``key`` must be unique in ``plan``. Unmatched documents get a null shard.
    """
    assigned = docs.drop("shard", "slot").join(
        plan.select(key, "shard", "slot"), key, "left"
    )
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _width(axis: str, is_numeric: bool) -> str:
    if not is_numeric:
        return f"double(approx_count_distinct(xxhash64({axis}), 0.1) - 1)"
    half_value = f"if(abs(double({axis})) < double('inf'), double({axis}) / 2, NULL)"
    return f"coalesce(max({half_value}) - min({half_value}), 0)"


def _split_nodes(
    nodes: DataFrame,
    axes: Sequence[str],
    relative_widths: Sequence[str],
    shard_size: float,
) -> DataFrame:
    """Assign each row to one of its node's two children. Leaf nodes are unchanged."""
    widths = f"array({', '.join(relative_widths)})"
    sort_keys = {
        f"along_{axis}": F.expr(f"if(widest = {i + 1}, {axis}, NULL)")
        for i, axis in enumerate(axes)
    }
    with working_data() as keep:
        split_axes = nodes.groupBy("shard").agg(
            *exprs(f"array_position({widths}, array_max({widths})) AS widest")
        )
        with_sort_keys = join_small_lookup(nodes, split_axes, ["shard"]).withColumns(
            sort_keys
        )
        # Use global byte offsets so that split errors do not accumulate across levels.
        with_offsets = with_offset(
            with_sort_keys, ["shard", *sort_keys, "tie", "no"], "size"
        )
        mid_shard = F.expr("int((shard + beyond + 1) DIV 2)")
        in_right_child = (F.expr("offset + size / 2") > mid_shard * shard_size) & (
            mid_shard < F.col("beyond")
        )
        child_bounds = {
            "shard": F.when(in_right_child, mid_shard).otherwise(F.col("shard")),
            "beyond": F.when(in_right_child, F.col("beyond")).otherwise(mid_shard),
        }
        return keep(
            materialize(with_offsets.withColumns(child_bounds).select(nodes.columns))
        )

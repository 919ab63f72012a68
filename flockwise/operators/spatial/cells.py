"""A distance join that does not require either side to fit on one executor and never materializes row pairs.

The *sources* are partitioned into compact *cells* with roughly equal row counts. Only the cells' bounding boxes are
sent to every task. A *query* is routed to its home cell first, and then only to other cells that could still change its
result; most queries need none. Skewed cells are split across several tasks on either side of the join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flockwise.functions.draws import DEFAULT_SEED, uniform
from flockwise.functions.geometry import XY
from flockwise.functions.numeric import exprs, literal
from flockwise.kernels.batches import to_feature_matrix
from flockwise.kernels.box_tree import BoxTree, NodeSplits
from flockwise.kernels.ragged import to_list_array
from flockwise.operators.groups import repartition_and_group
from flockwise.plans.bounded import to_nullable_arrow_schema, create_small_dataframe
from flockwise.plans.limits import BROADCAST_ROWS, TILE_ROWS, task_count
from flockwise.plans.storage import materialize

# Source rows sampled per cell to choose the cell boundaries. Boundaries affect load balance, never results.
_SAMPLES_PER_CELL = 8
# Maximum task size in full cells, applied separately to sources and queries.
_CELLS_PER_TASK = 4
_MIN_QUERIES_PER_TASK = 2_048

SearchFunction = Callable[[pa.Table, pa.Table], Sequence[np.ndarray | pa.Array]]


class CellIndex:
    """A spatial index that materializes ``sources`` once and partitions them into cells for repeated searches.

    ``features`` must be finite. ``weight`` and ``size`` are SQL expressions for the number of points a source
    represents and the number of rows it counts as when sizing tasks.
    """

    def __init__(
        self,
        sources: DataFrame,
        features: Sequence[str] = XY,
        *,
        weight: str = "1",
        size: str = "1",
    ) -> None:
        self.features = list(features)
        self._spark = sources.sparkSession
        self._task_rows = _CELLS_PER_TASK * TILE_ROWS.of(self._spark)
        self.sources = materialize(sources)
        splits = self._cuts(size)
        self._placed = self.sources.withColumn(
            "_cell", self._cell_by(splits.leaf_of, splits)
        )

        bounds = (
            f"{agg}({name}) AS {agg}_{name}"
            for agg in ("min", "max")
            for name in features
        )
        aggregations = exprs(
            *bounds, f"double(sum({weight})) AS weight", f"double(sum({size})) AS size"
        )
        cell_stats = self._placed.groupBy("_cell").agg(*aggregations).toArrow()

        def to_dense(columns: Sequence[str], fill_value: float) -> np.ndarray:
            values = np.full((len(columns), splits.n_leaves), fill_value)
            values[:, cell_stats["_cell"].to_numpy()] = to_feature_matrix(
                cell_stats, columns
            ).T
            return values

        weights, sizes = to_dense(["weight", "size"], 0.0)
        lower = to_dense([f"min_{name}" for name in features], np.inf)
        self.boxes = BoxTree.above(
            splits,
            lower,
            to_dense([f"max_{name}" for name in features], -np.inf),
            weights,
        )
        self._n_shares = np.ceil(sizes / self._task_rows).astype(int)

    @property
    def weight(self) -> float:
        """The total weight of all sources."""
        return float(self.boxes.weights[1])

    def cells_within(self, radius_col: str) -> Column:
        """Return an array column of the cells within distance ``radius_col`` of each row."""
        boxes = self.boxes

        def find_cells(values: np.ndarray) -> pa.Array:
            return build_cell_lists(
                boxes.leaves_within(values[:, :-1], values[:, -1]), len(values)
            )

        return apply_points_udf(find_cells, "array<int>", [*self.features, radius_col])

    def search_outward(
        self, queries: DataFrame, search_fn: SearchFunction, schema: StructType | str
    ) -> DataFrame:
        """Search each query's home cell, then every other cell within the search radius found by that first pass.

        ``search_fn`` works as in :meth:`search`, but returns an extra leading column: the radius beyond which no source
        can affect the result. The current radius is passed in the queries' ``_reach`` column. Queries must be distinct.
        """
        schema = StructType(
            [*_to_struct_type("_reach double"), *_to_struct_type(schema)]
        )
        boxes, columns = self.boxes, queries.columns
        home_queries = queries.withColumns(
            {
                "_cell": self._cell_by(boxes.home_of, boxes.cuts),
                "_reach": F.lit(math.inf),
            }
        )
        home_results = self.search(home_queries, search_fn, schema)
        if boxes.cuts.n_leaves == 1:
            return home_results.drop("_cell")
        home_results = materialize(home_results)
        radii = home_results.select(*columns, "_cell", "_reach")
        if self._n_shares.max() > 1:
            radii = radii.groupBy(*columns, "_cell").agg(
                F.min("_reach").alias("_reach")
            )
        neighbor_cells = F.array_remove(self.cells_within("_reach"), F.col("_cell"))
        neighbor_queries = radii.select(
            *columns, "_reach", F.explode(neighbor_cells).alias("_cell")
        )
        return home_results.unionByName(
            self.search(neighbor_queries, search_fn, schema)
        ).drop("_cell")

    def search(
        self, queries: DataFrame, search_fn: SearchFunction, schema: StructType | str
    ) -> DataFrame:
        """Cogroup ``queries`` with the sources in their ``_cell`` and append the result columns in ``schema``.

        ``search_fn`` takes a bounded batch from each side and returns those columns for the queries. A cell too large
        for one task is split into *shards*, so a query can produce several rows, which the caller must merge.
        """
        queries, result_schema = materialize(queries), _to_struct_type(schema)
        passthrough_cols = [
            name for name in queries.columns if name not in result_schema.names
        ]
        schema = StructType(
            [*queries.select(*passthrough_cols).schema, *result_schema]
        ).toNullable()
        arrow_schema = to_nullable_arrow_schema(schema)
        if (tasks := self._tasks(queries)) is None:
            return create_small_dataframe(self._spark, [], schema)

        def search_group(query_batch: pa.Table, sources: pa.Table) -> pa.Table:
            if not (query_batch.num_rows and sources.num_rows):
                return arrow_schema.empty_table()
            return pa.table(
                [
                    *query_batch.select(passthrough_cols).columns,
                    *search_fn(query_batch, sources),
                ],
                names=arrow_schema.names,
            ).cast(arrow_schema)

        def salt_and_group(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> GroupedData:
            salt_sql = (
                f"pmod(hash({', '.join(df.columns)}), _n{salt_col}s) AS {salt_col}"
            )
            replicas_sql = (
                f"explode(sequence(0, _n{replica_col}s - 1)) AS {replica_col}"
            )
            salted = df.join(tasks, "_cell").selectExpr(
                *df.columns, salt_sql, replicas_sql
            )
            return repartition_and_group(salted, "_cell", "_part", "_share")

        cogrouped = salt_and_group(queries, "_part", "_share").cogroup(
            salt_and_group(self._placed, "_share", "_part")
        )
        return cogrouped.applyInArrow(search_group, schema)

    def _tasks(self, queries: DataFrame) -> DataFrame | None:
        """Return the query partition and source shard counts per queried cell, or ``None`` if none has sources."""
        query_counts = dict(queries.groupBy("_cell").count().collect())
        target_rows = sum(query_counts.values()) / task_count(self._spark) / 2
        rows_per_part = min(max(target_rows, _MIN_QUERIES_PER_TASK), self._task_rows)
        rows = [
            {
                "_cell": cell,
                "_n_parts": math.ceil(count / rows_per_part),
                "_n_shares": self._n_shares[cell],
            }
            for cell, count in query_counts.items()
            if self._n_shares[cell]
        ]
        return (
            F.broadcast(
                create_small_dataframe(
                    self._spark, rows, "_cell int, _n_parts int, _n_shares int"
                )
            )
            if rows
            else None
        )

    def _cuts(self, size: str) -> NodeSplits:
        """Compute median splits from a sample. The broadcast limit caps the cell count; beyond it, cells grow."""
        total_size = self.sources.selectExpr(f"sum({size})").first()[0] or 0
        limit = BROADCAST_ROWS.of(self._spark)
        n_cells = min(
            math.ceil(total_size / TILE_ROWS.of(self._spark)),
            limit // _SAMPLES_PER_CELL,
        )
        sample = np.zeros((0, len(self.features)))
        if n_cells > 1:
            probability = (
                f"({size}) * {literal(n_cells * _SAMPLES_PER_CELL / total_size)}"
            )
            sampled_df = self.sources.where(
                f"{uniform(DEFAULT_SEED, 'cells', *self.sources.columns)} < {probability}"
            )
            sample = to_feature_matrix(
                sampled_df.select(*self.features).limit(2 * limit).toArrow(),
                self.features,
            )
        return NodeSplits.at_medians(
            sample, (n_cells - 1).bit_length() if len(sample) else 0
        )[0]

    def _cell_by(
        self, find_cell: Callable[[np.ndarray], np.ndarray], splits: NodeSplits
    ) -> Column:
        if splits.n_leaves == 1:
            return F.lit(0)
        return apply_points_udf(
            lambda points: pa.array(find_cell(points), pa.int32()), "int", self.features
        )


def apply_points_udf(
    function: Callable[[np.ndarray], pa.Array], data_type: str, columns: Sequence[str]
) -> Column:
    """Apply ``function`` as an Arrow UDF, passing each batch of the numeric ``columns`` as one matrix."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield function(
                to_feature_matrix(pa.Table.from_struct_array(batch), columns)
            )

    # Marked nondeterministic only to stop Spark from inlining the UDF into filters and evaluating it twice.
    return F.arrow_udf(apply, data_type).asNondeterministic()(F.struct(*columns))


def build_cell_lists(
    pairs: Iterator[tuple[np.ndarray, np.ndarray]], n_points: int
) -> pa.ListArray:
    """Build one list of cell IDs per point from the batches of ``(row, cell)`` pairs that a :class:`BoxTree` yields."""
    rows, cells = np.concatenate([np.zeros((2, 0), np.intp), *pairs], axis=1)
    return to_list_array(cells.astype(np.int32), np.bincount(rows, minlength=n_points))


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema

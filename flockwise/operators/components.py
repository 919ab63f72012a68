"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.numeric import exprs
from flockwise.kernels.batches import rebatch
from flockwise.kernels.forest import union_roots
from flockwise.plans.joins import Lookup
from flockwise.plans.limits import GROUP_ROWS
from flockwise.plans.storage import materialize, release


def components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node that is connected to a node with a smaller id.

    ``edge_list`` has two id columns, and a component is identified by its smallest id. Each iteration hooks every node
    to its smallest neighbour and applies pointer jumping, which halves path lengths. The edge count never grows, and
    high-degree nodes only go through partial aggregations and salted joins. Graphs with at most ``GROUP_ROWS`` edges
    are instead solved with union-find in a single task.
    """
    oriented = edge_list.toDF("one", "other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    edges = materialize(oriented.where("node != parent").distinct())
    if (n_edges := edges.count()) <= GROUP_ROWS.of(edge_list.sparkSession):
        schema = edges.toDF("node", "component").schema.toNullable()
        return materialize(
            edges.coalesce(1).mapInArrow(partial(_union_find_batches, n_edges), schema)
        )
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("low"))
        )
        lookup = Lookup(min_parents, ["node"])
        hooked = lookup.attach_to(edges).selectExpr(
            "parent AS node", "node AS child", "low AS own_low"
        )
        endpoint_exprs = (
            "if(node = own_low, child, own_low) AS one",
            "coalesce(low, node) AS other",
        )
        next_edges = materialize(
            lookup.attach_to(hooked, "left")
            .selectExpr("child", "node", *endpoint_exprs)
            .where("one != other")
            .groupBy(*exprs("greatest(one, other) AS high", "least(one, other) AS low"))
            .agg(F.expr("bool_or(one != child OR other != node) AS has_moved"))
            .toDF("node", "parent", "has_moved")
        )
        if next_edges.where("has_moved").isEmpty():
            release(edges, next_edges)
            return min_parents.toDF("node", "component")
        release(edges, min_parents)
        edges = next_edges


def _union_find_batches(
    n_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in rebatch(batches, n_edges + 1):
        ids = (
            pa.chunked_array([*edges["node"].chunks, *edges["parent"].chunks])
            .unique()
            .sort()
        )
        indices = np.arange(len(ids))
        roots = union_roots(
            indices,
            *(
                pc.index_in(edges[column], ids).to_numpy()
                for column in ("node", "parent")
            ),
        )
        yield pa.record_batch({"node": ids, "component": ids.take(roots)}).filter(
            roots != indices
        )

"""Exact silhouette for labelled high-dimensional vectors.

In high dimensions all points are roughly equidistant, so far-field approximations do not apply and the
computation is quadratic. It is structured like a block matrix product: the vectors are packed once into blocks
of bounded size, and each pair of blocks is multiplied once, producing one distance sum per point and cluster
for both blocks. Point pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.geometry import silhouette_coefficient
from flockwise.functions.numeric import exprs, deterministic_mean
from flockwise.kernels.batches import encode
from flockwise.kernels.distance_sums import split_by_label, vector_sums
from flockwise.operators.groups import spread
from flockwise.plans.bounded import to_nullable_arrow_schema
from flockwise.plans.joins import Lookup
from flockwise.plans.limits import TILE_ROWS, task_count
from flockwise.plans.reuse import reuse_shuffle_output


def vector_silhouette(labelled: DataFrame) -> DataFrame:
    """Return the size ``n`` and mean ``silhouette`` (null if there is no other cluster) for each ``clust_id``.

    ``labelled`` must have a ``vector`` column of finite doubles with the same length in every row. A point's
    mean intra-cluster distance includes the point itself.
    """
    return (
        sum_block_distances(labelled)
        .groupBy("id", "clust_id", "n", "other")
        .agg(F.expr("sum(total) / sum(other_n) AS mean"))
        .groupBy("id", "clust_id", "n")
        .agg(
            *exprs(
                "max(if(other = clust_id, mean, NULL)) AS a",
                "min(if(other = clust_id, NULL, mean)) AS b",
            )
        )
        .selectExpr("clust_id", "n", f"{silhouette_coefficient('a', 'b')} AS s")
        .groupBy("clust_id")
        .agg(*exprs("sum(n) AS n", f"{deterministic_mean('s', 'n')} AS silhouette"))
    )


def sum_block_distances(labelled: DataFrame) -> DataFrame:
    """Return partial distance sums for each distinct vector, block and cluster.

    ``total`` is the sum of the vector's distances to the ``other_n`` members of cluster ``other`` in that block.
    """
    spark = labelled.sparkSession
    vector_counts = reuse_shuffle_output(
        labelled.where("clust_id IS NOT NULL").groupBy("vector", "clust_id").count()
    )
    n_blocks = math.ceil(
        max(
            vector_counts.count() / TILE_ROWS.of(spark),
            math.sqrt(4 * task_count(spark)),
        )
    )
    member_sql = "struct(vector, clust_id, count AS n)"
    packed = vector_counts.groupBy(
        F.expr(f"pmod(xxhash64(vector, clust_id), {n_blocks}) AS block")
    ).agg(
        *exprs(
            f"collect_list({member_sql}) AS members",
            "sum(size(vector) DIV 4 + 1) AS size",
        )
    )
    blocks = Lookup(packed, ["block"], size="size")

    # Repartition only the block IDs, then attach the vectors by broadcast if they fit, or by a shuffle join otherwise.
    pairs = spark.range(n_blocks).selectExpr(
        "id AS block", f"explode(sequence(id, {n_blocks - 1})) AS partner"
    )
    with_left = blocks.attach_to(spread(pairs, ["block", "partner"]))
    with_both = blocks.attach_to(
        with_left.selectExpr(
            "block AS first", "members AS first_members", "partner AS block"
        )
    )
    template = vector_counts.selectExpr(
        "0L AS id",
        "clust_id",
        "0L AS n",
        "clust_id AS other",
        "0L AS other_n",
        "0D AS total",
    )
    arrow_schema = to_nullable_arrow_schema(template.schema)

    def compute_distance_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                left = _VectorBlock(
                    batch["first"][row].as_py(), batch["first_members"][row].values
                )
                right = _VectorBlock(
                    batch["block"][row].as_py(), batch["members"][row].values
                )
                left_sums, right_sums = vector_sums(left.clusters, right.clusters)
                yield left.rows_of(left_sums, right, arrow_schema)
                if left.number != right.number:
                    yield right.rows_of(right_sums, left, arrow_schema)

    return with_both.mapInArrow(compute_distance_sums, template.schema.toNullable())


class _VectorBlock:
    """The vectors of one block, grouped by cluster."""

    def __init__(self, block_id: int, members: pa.StructArray) -> None:
        self.number = block_id
        table = pa.Table.from_struct_array(members)
        codes, self.labels = encode(table["clust_id"])
        vectors = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(table.num_rows, -1)
        )
        self.clusters = split_by_label(vectors, table["n"].to_numpy(), codes)
        self.members = (
            table.select(["clust_id", "n"])
            .take(np.argsort(codes, kind="stable"))
            .to_batches()[0]
        )

    def rows_of(
        self, sums: np.ndarray, other: _VectorBlock, schema: pa.Schema
    ) -> pa.RecordBatch:
        member_idx, cluster_idx = np.divmod(np.arange(sums.size), sums.shape[1])
        sizes = np.array([int(members.weights.sum()) for members in other.clusters])
        member_cols = (self.number << 32) + member_idx, *self.members.take(
            member_idx
        ).columns
        return pa.record_batch(
            [
                *member_cols,
                other.labels.take(cluster_idx),
                sizes[cluster_idx],
                sums.ravel(),
            ],
            schema=schema,
        )

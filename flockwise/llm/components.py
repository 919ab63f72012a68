"""Connected components of documents, from an edge list or from a pairwise predicate within groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.numeric import exprs
from flockwise.kernels.batches import rebatch_by_group
from flockwise.llm.kernels.forest import PairPredicate, spanning_forest
from flockwise.operators.components import components
from flockwise.plans.joins import Lookup, join_lookup
from flockwise.plans.limits import task_count
from flockwise.plans.storage import materialize, release, working_data

# Keep repartitioning fragmented groups while each round merges at least this fraction of their components.
_REPARTITION_THRESHOLD = 0.05


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, component_id)`` for each document connected to a smaller id by ``(doc_id, other_id)`` edges."""
    return components(edges_df).toDF("doc_id", "component_id")


@dataclass(frozen=True)
class GroupLinker:
    """Finds which members of a group are connected, without materializing candidate pairs.

    ``payloads`` holds ``doc_id`` and the columns the predicate needs. ``make_test`` turns a batch of such rows into
    a predicate on pairs of row indices. ``loners`` selects, from a table of ids, those proven to match none of the
    others. ``regroup`` assigns ids to new groups ``(group, doc_id)`` such that every matching pair shares a group.
    A task holds at most about two partitions of any one group, each of weight ``part_weight``.
    """

    payloads: DataFrame
    make_test: Callable[[pa.Table], PairPredicate]
    loners: Callable[[DataFrame], DataFrame]
    regroup: Callable[[DataFrame], DataFrame]
    part_weight: int

    def links(self, members_df: DataFrame) -> DataFrame:
        """Return edges that give the same connected components as all matching pairs within each group.

        ``members_df`` has the columns ``(group, doc_id, weight)``. An oversized group is hash-partitioned, and its
        lowest-id member is replicated to every partition. That resolves a group of near-duplicates in linear time,
        and :meth:`_dealt_again` does the same for a transitively connected group. Any components still separate
        afterwards are resolved by :meth:`_remaining_tiles`.
        """
        agg_exprs = exprs(
            "count(*) AS n",
            "min(doc_id) AS leader",
            f"{self._parts('sum(weight)')} AS n_parts",
        )
        groups_df = materialize(
            members_df.groupBy("group").agg(*agg_exprs).where("n > 1").drop("n")
        )
        joined_df = materialize(_join_groups(members_df, groups_df))
        partitions_expr = "if(doc_id = leader, sequence(0, n_parts - 1), array(pmod(hash(doc_id), n_parts)))"
        partitioned_df = joined_df.selectExpr(
            "group", "doc_id", f"explode({partitions_expr}) AS part"
        )
        edges_df = self._forests(
            partitioned_df.selectExpr(
                "xxhash64(group, part) AS tile", "doc_id", "doc_id AS component_id"
            )
        )
        if groups_df.where("n_parts > 1").isEmpty():
            return edges_df
        components_df = connected_components(edges_df)
        edges_df = components_df.toDF("doc_id", "other_id")
        columns = (
            "group",
            "doc_id",
            "weight",
            "coalesce(component_id, doc_id) AS component_id",
        )
        oversized_df = materialize(
            joined_df.where("n_parts > 1")
            .join(components_df, "doc_id", "left")
            .selectExpr(*columns)
        )
        if (disconnected_df := self._layouts(oversized_df)).isEmpty():
            return edges_df
        # Documents that only share a passage also inflate groups. Filter them out first, in linear time.
        unresolved_df = materialize(
            join_lookup(oversized_df, disconnected_df, ["group"], "left_semi")
        )
        isolated_df = self.loners(unresolved_df.select("doc_id").distinct())
        unresolved_df = materialize(
            unresolved_df.join(isolated_df, "doc_id", "left_anti")
        )
        unresolved_df = self._dealt_again(unresolved_df)
        edges_df = edges_df.union(unresolved_df.select("doc_id", "component_id"))
        return edges_df.union(
            self._forests(self._remaining_tiles(self._untangled(unresolved_df)))
        )

    def _dealt_again(self, unresolved_df: DataFrame) -> DataFrame:
        """Merge components by repeatedly repartitioning fragmented groups (``n_loose > 1``) into random tiles.

        Among templated documents, each matches only a small fraction of the others. But once components have formed,
        a document needs a single edge to join one, so each round leaves a constant fraction of the unmerged
        documents, at the cost of one row per member.
        """
        for iteration in count():
            with working_data() as retain:
                if (
                    fragmented_df := self._layouts(unresolved_df).where("n_loose > 1")
                ).isEmpty():
                    return unresolved_df
                tile_expr = f"xxhash64(group, pmod(xxhash64({iteration}, group, doc_id), (n_main + n_loose + 1) DIV 2)) AS tile"
                tiles_df = join_lookup(
                    unresolved_df, fragmented_df, ["group"]
                ).selectExpr(tile_expr, "doc_id", "component_id")
                merges_df = connected_components(self._forests(tiles_df)).toDF(
                    "component_id", "into"
                )
                made_progress = (
                    merges_df.count()
                    >= _REPARTITION_THRESHOLD
                    * tiles_df.select("component_id").distinct().count()
                )
                updated_df = join_lookup(
                    unresolved_df, merges_df, ["component_id"], "left"
                )
                updated_df = updated_df.withColumn(
                    "component_id", F.coalesce("into", "component_id")
                ).drop("into")
                previous_df, unresolved_df = unresolved_df, retain(
                    materialize(updated_df)
                )
            release(previous_df)
            if not made_progress:
                return unresolved_df

    def _untangled(self, unresolved_df: DataFrame) -> DataFrame:
        """Regroup the members of fragmented groups (``n_loose > 1``) to avoid comparing all pairs of partitions."""
        if (
            fragmented_df := materialize(
                self._layouts(unresolved_df).where("n_loose > 1")
            )
        ).isEmpty():
            return unresolved_df
        lookup = Lookup(fragmented_df, ["group"])
        members_df = materialize(
            lookup.attach_to(unresolved_df, "left_semi").drop("group").distinct()
        )
        regrouped_df = self.regroup(members_df.select("doc_id")).join(
            members_df, "doc_id"
        )
        return materialize(
            lookup.attach_to(unresolved_df, "left_anti").unionByName(regrouped_df)
        )

    def _remaining_tiles(self, unresolved_df: DataFrame) -> DataFrame:
        """Build tiles that co-locate each member outside its group's main component with every other group member."""
        partition_expr = "if(component_id = main, n_loose + pmod(hash(doc_id), n_main), pmod(hash(doc_id), n_loose))"
        return (
            join_lookup(unresolved_df, self._layouts(unresolved_df), ["group"])
            .selectExpr("*", f"{partition_expr} AS part")
            .selectExpr(
                "*",
                "explode(sequence(0, n_loose + if(part < n_loose, n_main, 0) - 1)) AS other",
            )
            .selectExpr(
                "xxhash64(group, least(part, other), greatest(part, other)) AS tile",
                "doc_id",
                "component_id",
            )
        )

    def _layouts(self, members_df: DataFrame) -> DataFrame:
        """Compute the partition layout of each group that has multiple components.

        ``main`` is the largest component by weight. ``n_main`` and ``n_loose`` are the partition counts for that
        component and for the rest of the group.
        """
        layout_exprs = exprs(
            "max_by(component_id, struct(weight, component_id)) AS main",
            f"{self._parts('max(weight)')} AS n_main",
            f"{self._parts('sum(weight) - max(weight)')} AS n_loose",
        )
        components_df = members_df.groupBy("group", "component_id").agg(
            F.sum("weight").alias("weight")
        )
        return materialize(
            components_df.groupBy("group").agg(*layout_exprs).where("n_loose > 0")
        )

    def _parts(self, weight_expr: str) -> str:
        return f"int(ceil(({weight_expr}) / {self.part_weight}))"

    def _forests(self, tiles_df: DataFrame) -> DataFrame:
        make_predicate = self.make_test

        def build_forests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table, sizes in rebatch_by_group(batches, ["tile"], 1):
                ids = table["component_id"].to_numpy()
                _, first_indices, inverse = np.unique(
                    ids, return_index=True, return_inverse=True
                )
                roots = spanning_forest(
                    sizes, first_indices[inverse], make_predicate(table)
                )[first_indices]
                min_ids = ids.copy()
                np.minimum.at(min_ids, roots, ids[first_indices])
                is_edge = ids[first_indices] != min_ids[roots]
                yield pa.record_batch(
                    {
                        "doc_id": ids[first_indices][is_edge],
                        "other_id": min_ids[roots][is_edge],
                    }
                )

        tile_payloads_df = tiles_df.join(self.payloads, "doc_id").repartition(
            task_count(tiles_df.sparkSession), "tile"
        )
        return tile_payloads_df.sortWithinPartitions("tile", "doc_id").mapInArrow(
            build_forests, "doc_id bigint, other_id bigint"
        )


def _join_groups(members_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Join members to their groups. Group sizes are known, so only oversized groups need skew handling."""
    oversized_lookup = Lookup(groups_df.where("n_parts > 1"), ["group"])
    small_df = oversized_lookup.attach_to(members_df, "left_anti").join(
        groups_df.where("n_parts = 1"), "group"
    )
    return (
        small_df
        if oversized_lookup.is_empty
        else small_df.unionByName(oversized_lookup.attach_to(members_df))
    )

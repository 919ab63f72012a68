"""Build a prefix trie of conversation turns to measure the savings from a shared prefix cache.

A turn's id is a 128-bit hash of its position, role and text, and a node's id is the XOR of the turn ids on its path.
Each conversation's turn ids are pivoted into columns, so a single ``ROLLUP`` aggregates all prefixes at once. Long
conversations are split into multiple rows, or *blocks*, each keyed by the last node of the previous block. The
number of Spark stages is therefore independent of conversation length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockwise.functions.numeric import exprs
from flockwise.plans.joins import join_lookup
from flockwise.plans.limits import GROUP_ROWS
from flockwise.plans.ordering import with_rank
from flockwise.plans.storage import materialize, working_data

_HASH_HALVES = ("high", "low")
_IDS_PER_CHUNK = 4_096
_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node_id``."""

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    size: Column | None = None,
    block_turns: int = 8,
) -> PrefixTrie:
    """Build one node per distinct prefix of ``turns`` ``(conv_id, turn, role, text)``, including the empty prefix.

    A node's *members* are the conversations that start with its prefix. Each node has ``node_id``, ``parent_id`` and
    ``depth``; ``conv_id`` and ``parent_conv_id``, the smallest member ids of the node and its parent; ``n_convs``, its
    member count; ``n_children``; and ``size``, the size of its last turn. Its subtree, including the node itself, is
    summarised by ``n_leaves`` and ``saved``, the sum of ``(n_convs - 1) * size``. The root has no parent.

    ``size`` must depend only on role and text, such as a token count; it defaults to the text's length in UTF-8 bytes.
    ``conversations`` may list extra ``conv_id`` values with no turns. ``block_turns`` does not affect the result.

    Turns are ordered by ``turn``, nulls first, with ties broken by content hash so identical conversations sort alike.
    Duplicate rows count as separate turns. A null role or text is treated as empty, and rows with a null ``conv_id``
    are dropped. Text is hashed in full and never shuffled. Other columns are ignored. Empty input produces no nodes.
    """
    if not 1 <= block_turns <= 32:
        raise ValueError("a block holds 1 to 32 turns")
    with working_data() as keep:
        blocks = materialize(
            _build_blocks(_index_turns(turns, size), conversations, block_turns)
        )
        nodes = materialize(
            _aggregate_prefixes(
                blocks, block_turns, conv_id="min(conv_id)", n_convs="count(*)"
            )
        )
        child_counts = nodes.groupBy(F.col("parent_id").alias("node_id")).agg(
            F.expr("count(*) AS n_children")
        )
        nodes = nodes.join(child_counts, "node_id", "left").fillna(0, ["n_children"])
        nodes = materialize(nodes.selectExpr("*", "(n_convs - 1) * size AS own_saved"))

        # A single-member parent has the same conv_id as its child, so only shared nodes need a lookup.
        shared_nodes = nodes.where("n_convs > 1").selectExpr(
            "node_id AS parent_id", "conv_id AS shared_conv_id"
        )
        enriched = join_lookup(
            _with_subtree_stats(nodes, blocks, block_turns),
            shared_nodes,
            ["parent_id"],
            "left",
        )
        parent_conv_sql = (
            "if(depth > 0, coalesce(shared_conv_id, conv_id), NULL) AS parent_conv_id"
        )
        stat_columns = "n_convs", "n_children", "n_leaves", "size", "saved"
        nodes = enriched.selectExpr(
            "node_id", "parent_id", "depth", "conv_id", parent_conv_sql, *stat_columns
        )

        last_node_sql = _node_id_sql(
            [f"bit_xor({_turn_xor_sql(half, block_turns)})" for half in _HASH_HALVES]
        )
        ends = blocks.groupBy("conv_id").agg(F.expr(f"{last_node_sql} AS node_id"))
        return PrefixTrie(keep(materialize(nodes)), keep(materialize(ends)))


def end_digests(ends: DataFrame) -> DataFrame:
    """Return ``(node_id, ends_sha256)``, the SHA-256 of the integer conversation ids that end at each node.

    Ids are sorted ascending and joined by commas. They are first concatenated into bounded chunks, which a task hashes
    incrementally, so a node's ids never need to fit in memory at once, however many duplicates a conversation has.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node_id"].to_pylist(), batch["ids"].to_pylist())
        )
        for node_id, node_chunks in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(node_chunks)[1].encode())
            for _, ids in node_chunks:
                digest.update(f",{ids}".encode())
            yield node_id, digest.hexdigest()

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), _DIGESTS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), names=["node_id", "ends_sha256"])

    joined_ids = F.expr(
        "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',') AS ids"
    )
    chunks = ends.groupBy(
        "node_id", F.expr(f"conv_id DIV {_IDS_PER_CHUNK} AS piece")
    ).agg(joined_ids)
    sorted_chunks = chunks.repartition("node_id").sortWithinPartitions(
        "node_id", "piece"
    )
    return sorted_chunks.mapInArrow(
        iter_digest_batches, "node_id string, ends_sha256 string"
    )


def _index_turns(turns: DataFrame, size: Column | None) -> DataFrame:
    """Return ``(conv_id, place, id)`` with a zero-based ``place``, without moving a whole conversation to one task."""
    content_sql = "coalesce(role, ''), coalesce(text, '')"
    hashes = exprs(
        *(f"xxhash64('{half}', {content_sql}) AS {half}" for half in _HASH_HALVES)
    )
    size = F.coalesce(
        (F.octet_length("text") if size is None else size).cast("bigint"), F.lit(0)
    ).alias("size")
    # The partition id is only a salt to spread out heavily duplicated rows, which are interchangeable.
    hashed = turns.select(
        "conv_id", "turn", *hashes, size, F.spark_partition_id().alias("task")
    )
    ranked = with_rank(
        materialize(hashed.dropna(subset="conv_id")),
        "conv_id",
        ["turn", *_HASH_HALVES, "task"],
        "place",
    )
    turn_id_sql = "struct(xxhash64(place, high, low) AS high, xxhash64(place, low, high) AS low, size) AS id"
    return ranked.selectExpr("conv_id", "place", turn_id_sql)


def _build_blocks(
    indexed_turns: DataFrame, conversations: DataFrame | None, width: int
) -> DataFrame:
    """Pivot turns to one row per conversation and block, with ``turn_0`` onwards and the preceding node's hash."""
    if conversations is not None:
        placeholders = conversations.where("conv_id IS NOT NULL").selectExpr(
            "conv_id", "0L AS place"
        )
        indexed_turns = indexed_turns.unionByName(
            placeholders, allowMissingColumns=True
        )
    columns = exprs(
        *(f"max(if(place % {width} = {i}, id, NULL)) AS turn_{i}" for i in range(width))
    )
    blocks = indexed_turns.groupBy(
        "conv_id", F.expr(f"place DIV {width} AS block")
    ).agg(*columns)
    blocks = materialize(
        blocks.selectExpr(
            "*", *(f"{_turn_xor_sql(half, width)} AS {half}" for half in _HASH_HALVES)
        )
    )
    return _with_preceding_aggregates(
        blocks, "block", _HASH_HALVES, "bit_xor", "^"
    ).drop(*_HASH_HALVES)


def _aggregate_prefixes(blocks: DataFrame, width: int, **aggs: str) -> DataFrame:
    """Compute ``aggs`` over the members of each node. Partial aggregation prevents skew from common prefixes."""
    columns = ", ".join(f"turn_{i}" for i in range(width))
    prefixes = blocks.sparkSession.sql(
        f"""
        SELECT block, earlier_high, earlier_low, {columns}, {width} - bit_count(grouping_id()) AS level,
            {", ".join(f"{agg_sql} AS {name}" for name, agg_sql in aggs.items())}
        FROM {{blocks}}
        GROUP BY block, earlier_high, earlier_low, ROLLUP({columns})
        """,
        blocks=blocks,
    )
    # A block's empty prefix is the previous block's last node, and columns past a conversation's end are null.
    nodes = prefixes.selectExpr(
        "*",
        f"get(array({columns}), level - 1) AS last",
        f"block * {width} + level AS depth",
    )
    node_hash = [
        f"earlier_{half} ^ {_turn_xor_sql(half, width)}" for half in _HASH_HALVES
    ]
    parent_hash = [
        f"{value} ^ last.{half}"
        for value, half in zip(node_hash, _HASH_HALVES, strict=True)
    ]
    ids = (
        f"{_node_id_sql(node_hash)} AS node_id",
        f"{_node_id_sql(parent_hash)} AS parent_id",
    )
    return nodes.where("last IS NOT NULL OR depth = 0").selectExpr(
        *ids, "depth", "nvl(last.size, 0) AS size", *aggs
    )


def _with_subtree_stats(nodes: DataFrame, blocks: DataFrame, width: int) -> DataFrame:
    """Add ``n_leaves`` and ``saved`` using a second rollup instead of a bottom-up traversal.

    Each node is attributed to its smallest member. A subtree's total is then the sum attributed to the members of its
    root, minus the amount that the root's ancestors attribute to the smallest of those members.
    """
    conv_aggs = exprs(
        "sum(own_saved) AS own_saved", "count_if(n_children = 0) AS own_leaves"
    )
    blocks_with_totals = join_lookup(
        blocks, nodes.groupBy("conv_id").agg(*conv_aggs), ["conv_id"]
    )
    prefix_totals = _aggregate_prefixes(
        blocks_with_totals, width, total="sum(own_saved)", n_leaves="sum(own_leaves)"
    )
    nodes = _with_preceding_aggregates(nodes, "depth", ["own_saved"], "sum", "+")
    joined = nodes.join(prefix_totals.select("node_id", "total", "n_leaves"), "node_id")
    return joined.selectExpr("*", "total - earlier_own_saved AS saved")


def _with_preceding_aggregates(
    df: DataFrame, order_by: str, columns: Sequence[str], agg_fn: str, operator: str
) -> DataFrame:
    """Add ``earlier_<column>``, the running aggregate over a conversation's preceding rows, using bounded windows."""

    def preceding_sql(col: str, window: str) -> str:
        return f"nvl({agg_fn}({col}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L)"

    chunked = df.selectExpr(
        "*", f"{order_by} DIV {GROUP_ROWS.of(df.sparkSession)} AS chunk"
    )
    totals = chunked.groupBy("conv_id", "chunk").agg(
        *exprs(*(f"{agg_fn}({col}) AS {col}" for col in columns))
    )
    conv_window = "PARTITION BY conv_id ORDER BY chunk"
    chunk_window = f"PARTITION BY conv_id, chunk ORDER BY {order_by}"
    offsets = totals.selectExpr(
        "conv_id",
        "chunk",
        *(f"{preceding_sql(col, conv_window)} AS past_{col}" for col in columns),
    )
    running_aggs = (
        f"nvl(past_{col}, 0L) {operator} {preceding_sql(col, chunk_window)} AS earlier_{col}"
        for col in columns
    )
    return chunked.join(
        offsets.where("chunk > 0"), ["conv_id", "chunk"], "left"
    ).selectExpr(*df.columns, *running_aggs)


def _turn_xor_sql(half: str, width: int) -> str:
    return " ^ ".join(f"nvl(turn_{i}.{half}, 0L)" for i in range(width))


def _node_id_sql(halves: Sequence[str]) -> str:
    return (
        "lower(" + " || ".join(f"lpad(hex({half}), 16, '0')" for half in halves) + ")"
    )

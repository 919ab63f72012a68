"""Reconstruct email or forum threads from quoted text and format the messages as chat turns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.numeric import exprs
from flockwise.llm.frames import annotate
from flockwise.llm.kernels.arrays import text_blocks
from flockwise.llm.kernels.quotes import parse_message, passage_keys
from flockwise.plans.joins import Lookup, join_lookup
from flockwise.plans.limits import GROUP_ROWS
from flockwise.plans.ordering import with_offset, with_rank
from flockwise.plans.storage import materialize, working_data

_PARSED_SCHEMA = "text string, quote_depth int, passages array<struct<level int, agreement int, hash bigint, n_chars int>>"


def link_quotations(
    messages: DataFrame,
    *,
    turn_format: str = "<|%s|>\n%s<|end|>\n",
    context_levels: int = 3,
) -> DataFrame:
    """Assign each row of ``messages`` ``(message_id, scope, sent_at, role, text)`` to a conversation.

    Returns ``message_id``, ``scope``, ``sent_at``, ``role``, ``conversation_id`` (the id of the root message),
    ``parent_id``, ``depth``, ``position``, ``quote_depth``, ``text`` with quotes removed, and ``chat_turn``, the role
    and text rendered with ``turn_format``. Positions are zero-based and ordered by depth, then time, so every reply
    follows its parent. Conversations are returned as one row per message and may be of any size.

    The source of a quoted passage or sentence is the latest earlier message in the same ``scope`` (such as a mailing
    list) that contains it unquoted. The parent is chosen at the shallowest quote level that has a source, so a reply
    to a missing message attaches to the next ancestor. Within that level, the source of a whole passage is preferred
    if its own quotes match the deeper levels, ranked by how many of ``context_levels`` match. Otherwise the source of
    the most text is chosen, with ties going to the later message. A message with no matched quotes starts a new
    conversation.

    Null text is treated as empty, a null role is rendered as ``unknown``, and a null scope forms its own scope.
    Messages are ordered by time, nulls first, then by id. Every row gets a position, including duplicates and rows
    with a null id. Text is never truncated. Other columns are ignored, and empty input produces empty output.
    """
    metadata_columns = ["message_id", "scope", "sent_at", "role"]
    with working_data() as keep:
        parsed = annotate(
            messages.select(*metadata_columns, "text"),
            "text",
            _PARSED_SCHEMA,
            _make_parser(context_levels),
        )
        parsed = materialize(parsed.withColumn("row", F.monotonically_increasing_id()))
        # Assign node ids in chronological order. Edges always point to a smaller id, so the graph is acyclic.
        order_by = ["sent_at", "message_id", "content", "row"]
        node_ids = with_offset(
            parsed.withColumn("content", F.xxhash64("role", "text", "passages")).select(
                order_by
            ),
            order_by,
        )
        node_ids = node_ids.selectExpr("row", "offset AS node", "message_id")

        parents = materialize(_find_parents(parsed, node_ids))
        tree = (
            node_ids.select("row", "node")
            .join(_find_roots(parents), "node", "left")
            .join(parents, "node", "left")
        )
        tree = tree.withColumns(
            {"root": F.coalesce("root", "node"), "depth": F.expr("coalesce(depth, 0)")}
        )
        tree = with_rank(materialize(tree), "root", ["depth", "node"], "position")

        id_lookup = Lookup(
            node_ids.selectExpr("node AS wanted", "message_id"), ["wanted"]
        )
        for node_col, id_col in (("root", "conversation_id"), ("parent", "parent_id")):
            tree = id_lookup.attach_to(
                tree.withColumn("wanted", F.col(node_col)), "left"
            ).withColumnRenamed("message_id", id_col)
        columns = (
            *metadata_columns,
            "conversation_id",
            "parent_id",
            "depth",
            "position",
            "quote_depth",
            "text",
        )
        threaded = keep(materialize(parsed.join(tree, "row").select(*columns)))
    return threaded.withColumn(
        "chat_turn",
        F.format_string(turn_format, F.expr("coalesce(role, 'unknown')"), "text"),
    )


def _make_parser(
    context_levels: int,
) -> Callable[[Iterator[pa.Array]], Iterator[tuple]]:
    def parse(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in text_blocks(batches):
            unquoted_texts, passage_lists = zip(*map(parse_message, texts.to_pylist()))
            depths = [
                max((level for level, _ in passages), default=0)
                for passages in passage_lists
            ]
            yield unquoted_texts, depths, [
                sorted(set(passage_keys(passages, context_levels)))
                for passages in passage_lists
            ]

    return parse


def _find_parents(parsed: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Return ``(node, parent)``. Each quote matches at most one source, so common phrases cause no join fan-out."""
    passages = parsed.selectExpr("row", "xxhash64(scope) AS scope", "passages").join(
        node_ids, "row"
    )
    keyed = passages.selectExpr("node", "scope", "inline(passages)").withColumn(
        "hash", F.xxhash64("scope", "hash")
    )
    score_aggs = exprs(
        "max(agreement) AS agreement", "sum(if(agreement = 0, n_chars, 0)) AS n_chars"
    )
    candidates = (
        _with_latest_writer(keyed.drop("scope"))
        .groupBy("node", "parent", "level")
        .agg(*score_aggs)
    )
    return candidates.groupBy("node").agg(
        F.expr("max(struct(-level, agreement, n_chars, parent)).parent AS parent")
    )


def _with_latest_writer(passages: DataFrame) -> DataFrame:
    """As-of join quoted passages to unquoted ones, adding the source message as ``parent``.

    Messages are grouped into chronological buckets (``era``) of bounded size, which spreads a frequent phrase across
    tasks. A quote is matched within its own bucket first, falling back to the latest source in earlier buckets.
    """
    bucketed = passages.selectExpr(
        "*", f"node DIV {GROUP_ROWS.of(passages.sparkSession)} AS era"
    )
    latest_source = "max(if(level = 0, node, NULL))"
    frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    buckets = bucketed.groupBy("hash", "era").agg(
        *exprs(f"{latest_source} AS last", "max(level) > 0 AS is_quoted")
    )
    fallbacks = buckets.selectExpr(
        "*", f"max(last) OVER (PARTITION BY hash ORDER BY era {frame}) AS earlier"
    )
    parent_sql = f"coalesce({latest_source} OVER (PARTITION BY hash, era ORDER BY node {frame}), earlier) AS parent"
    joined = bucketed.join(
        fallbacks.where("is_quoted AND earlier IS NOT NULL"), ["hash", "era"], "left"
    )
    return joined.selectExpr("*", parent_sql).where("level > 0 AND parent IS NOT NULL")


def _find_roots(parents: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)`` for every reply, using pointer jumping until each one reaches its root."""
    pending = parents.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS has_arrived"
    )
    resolved = pending.where("false")
    jump_exprs = (
        "node",
        "coalesce(higher, root)",
        "depth + coalesce(further, 0)",
        "at_top IS NOT FALSE",
    )
    while not pending.isEmpty():
        ancestors = resolved.union(pending).toDF("root", "higher", "further", "at_top")
        updated = materialize(
            join_lookup(pending, ancestors, ["root"], "left")
            .selectExpr(*jump_exprs)
            .toDF(*pending.columns)
        )
        resolved = resolved.union(updated.where("has_arrived"))
        pending = updated.where("NOT has_arrived")
    return resolved.drop("has_arrived")

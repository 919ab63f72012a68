"""All chat turns here are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from flockwise import llm
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_sorted,
    prose,
    inject_task_failures,
    with_conflicting_columns,
)
from tests.support.frames import make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_trie_nodes(trie: llm.PrefixTrie) -> list[tuple]:
    nodes_df = trie.nodes.join(llm.end_digests(trie.ends), "node_id", "left")
    count_columns = "n_convs", "n_children", "n_leaves", "saved"
    return collect_sorted(
        nodes_df,
        "conv_id",
        "depth",
        "parent_conv_id",
        *count_columns,
        "coalesce(ends_sha256, sha2('', 256))",
    )


def make_branching_conversations() -> dict[int, list[tuple[str, str]]]:
    """Generate conversations that extend prefixes of earlier ones, including duplicate, empty and long cases."""
    rng = random.Random(0)
    turns = [
        (role, text) for role in ("user", "assistant") for text in ("", "yes", "é é")
    ]
    conversations = [rng.choices(turns, k=40)]
    for _ in range(120):
        conversations.append(
            rng.choice(conversations)[: rng.choice([0, 3, 8, 16, 99, 99])]
            + rng.choices(turns, k=rng.randint(0, 3))
        )
    return dict(
        zip(
            rng.sample(range(-20_000, 20_000), 180),
            conversations + [conversations[5]] * 57 + [[]] * 2,
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("block_turns", "sizes"), [(8, {}), (3, {"group_rows": 4, "broadcast_rows": 10})]
)
def test_nodes_match_reference_trie(spark, limits, block_turns, sizes):
    limits(**sizes)
    conversations = make_branching_conversations()
    rows = [
        (conv_id, 7 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns = inject_task_failures(
        make_df(spark, random.Random(1).sample(rows, len(rows)), TURNS_SCHEMA).coalesce(
            2
        )
    )
    trie = llm.build_trie(
        turns,
        make_df(spark, zip(conversations), "conv_id bigint"),
        block_turns=block_turns,
    )
    assert collect_trie_nodes(trie) == brute_force.build_trie_nodes(conversations)
    depths = dict(trie.nodes.select("node_id", "depth").collect())
    assert all(
        depths.get(parent_id, -1) == depth - 1
        for parent_id, depth in collect_sorted(trie.nodes, "parent_id", "depth")
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(200_000, "long")
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        *[(2, 1, "user", long_text)] * 2,
    ]
    rows += [
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (None, 0, "user", "nobody's"),
        (None,) * 4,
    ]
    prefix = [("", ""), ("user", long_text)]
    conversations = {
        1: prefix,
        2: [*prefix, ("user", long_text)],
        3: [("ab", "c")],
        4: [("a", "bc")],
    }
    trie = llm.build_trie(with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA)))
    assert collect_trie_nodes(trie) == brute_force.build_trie_nodes(conversations)


def test_breaks_turn_ties_deterministically_and_uses_custom_size(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 4, "user", "b"),
        (2, 4, "user", "a"),
    ]
    nodes_df = llm.build_trie(make_df(spark, rows, TURNS_SCHEMA), size=F.lit(10)).nodes
    assert collect_sorted(nodes_df, "depth", "n_convs", "size", "saved") == [
        (0, 2, 0, 20),
        (1, 2, 10, 20),
        (2, 2, 10, 10),
    ]


def test_empty_input_returns_no_nodes(spark):
    assert collect_trie_nodes(llm.build_trie(make_df(spark, [], TURNS_SCHEMA))) == []

"""All messages here are made up for the tests."""

from __future__ import annotations

import random
import textwrap

import pytest

from flockwise import llm
from flockwise.llm.kernels.quotes import parse_message
from tests.llm.corpus import (
    collect_by_key,
    collect_sorted,
    prose,
    with_conflicting_columns,
)
from tests.support.frames import make_df

MESSAGES_SCHEMA = (
    "message_id bigint, scope string, sent_at bigint, role string, text string"
)


def quote_message(text: str) -> str:
    return "On Monday, Kim wrote:\n" + textwrap.indent(text, "> ", lambda line: True)


@pytest.mark.parametrize(
    ("text", "own", "passages"),
    [
        ("", "", []),
        ("a > b\n\nc", "a > b\n\nc", [(0, "a > b\n\nc")]),
        (
            "Kim wrote:\r\n> Lee wrote:\r\n> > one\r\n>>two\r\n> three\r\n\r\nfour",
            "four",
            [(2, "one\ntwo"), (1, "three"), (0, "four")],
        ),
        (
            "> one\nyes\n> two\nno",
            "yes\nno",
            [(1, "one"), (0, "yes"), (1, "two"), (0, "no")],
        ),
        ("She wrote:\nnothing", "She wrote:\nnothing", [(0, "She wrote:\nnothing")]),
    ],
)
def test_parses_quote_levels(text, own, passages):
    assert parse_message(text) == (own, passages)


def test_reconstructs_random_reply_trees(spark):
    rng = random.Random(0)
    bodies = []
    full_texts = []
    parent_ids = []
    for message_id in range(300):
        bodies.append(f"{prose(12, message_id)}. {prose(15, -message_id - 1)}.")
        parent_id = (
            None
            if message_id % 100 == 0
            else rng.choice(
                [
                    message_id - 1,
                    message_id - 1,
                    message_id - 1,
                    rng.randrange(message_id),
                ]
            )
        )
        if parent_id is None:
            full_texts.append(bodies[message_id])
        else:
            rewrapped = textwrap.fill(bodies[parent_id].upper(), 30)
            excerpt = bodies[parent_id].split(". ")[1]
            full_texts.append(
                f"{quote_message(rng.choice([full_texts[parent_id], rewrapped, excerpt]))}\n\n{bodies[message_id]}"
            )
        parent_ids.append(parent_id)
    rows = [
        (message_id, "list", message_id, "user", text)
        for message_id, text in enumerate(full_texts)
    ]
    actual = collect_by_key(
        llm.link_quotations(
            make_df(spark, rng.sample(rows, len(rows)), MESSAGES_SCHEMA)
        ),
        "message_id",
    )

    nodes = []
    for message_id, parent_id in enumerate(parent_ids):
        nodes.append(
            (message_id, 0, message_id)
            if parent_id is None
            else (nodes[parent_id][0], nodes[parent_id][1] + 1, message_id)
        )
    for root_id, depth, message_id in nodes:
        position = sorted(node for node in nodes if node[0] == root_id).index(
            (root_id, depth, message_id)
        )
        columns = "conversation_id", "parent_id", "depth", "position", "text"
        assert [actual[message_id][name] for name in columns] == [
            root_id,
            parent_ids[message_id],
            depth,
            position,
            bodies[message_id],
        ]


def test_handles_missing_parents_ties_scopes_and_quotes_of_later_messages(spark):
    rows = [
        (1, "a", 1, "user", "First question."),
        (2, "a", 2, "user", "First question."),
        (
            3,
            "a",
            3,
            "assistant",
            quote_message(f"{quote_message('First question.')}\nA lost answer.")
            + "\nAgreed.",
        ),
        (4, "b", 4, "user", "> First question.\nOther list."),
        (5, "a", 5, "user", "> Said only later.\nHow?"),
        (6, "a", 6, "user", "Said only later."),
        (7, "a", 7, "user", "Other question."),
        (8, "a", 8, "user", "> First question.\nYes\n> Other question.\nNo"),
    ]
    linked_df = llm.link_quotations(make_df(spark, rows, MESSAGES_SCHEMA))
    assert collect_sorted(
        linked_df.where("depth > 0"), "message_id", "parent_id", "chat_turn"
    ) == [
        (3, 2, "<|assistant|>\nAgreed.<|end|>\n"),
        (8, 7, "<|user|>\nYes\nNo<|end|>\n"),
    ]


def find_parent_brute_force(texts: list[str], message_id: int) -> int | None:
    """Find a message's parent by scanning all earlier messages. Assumes one sentence per quote level."""
    quotes, *candidates = (
        dict(parse_message(text)[1])
        for text in (texts[message_id], *texts[:message_id])
    )

    def count_matching_levels(candidate: dict, level: int) -> int:
        return next(
            (
                n
                for n in range(3)
                if candidate.get(n + 1, "none") != quotes.get(level + n + 1)
            ),
            3,
        )

    for level in sorted(quotes.keys() - {0}):
        if matches := [
            (count_matching_levels(candidate, level), i)
            for i, candidate in enumerate(candidates)
            if candidate[0] == quotes[level]
        ]:
            return max(matches)[1]
    return None


@pytest.mark.parametrize(
    "sizes",
    [{}, {"group_rows": 16, "broadcast_rows": 16}],
    ids=["one era", "many eras"],
)
def test_disambiguates_threads_with_identical_replies_in_same_scope(
    spark, limits, sizes
):
    limits(**sizes)
    rng = random.Random(0)
    canned_replies = ["Please send the log.", "Thanks.", "Here it is."]
    texts = [
        "Why is it slow?",
        f"> Why is it slow?\n{canned_replies[0]}",
        "Why is it red?",
        f"> Why is it red?\n{canned_replies[0]}",
    ]
    texts += [
        f"{quote_message(texts[3])}\n{canned_replies[2]}",
        f"{quote_message(texts[1])}\n{canned_replies[2]}",
    ]
    for i in range(120):
        reply = f"{quote_message(rng.choice([*texts, *canned_replies * 5]))}\n{rng.choice(canned_replies)}"
        texts.append(reply if i % 4 else f"{prose(5, i)}?")
    rows = [(i, "list", i, "user", text) for i, text in enumerate(texts)]
    parent_links = collect_sorted(
        llm.link_quotations(make_df(spark, rows, MESSAGES_SCHEMA)),
        "message_id",
        "parent_id",
    )
    assert parent_links[4:6] == [(4, 3), (5, 1)]
    assert parent_links == [
        (i, find_parent_brute_force(texts, i)) for i in range(len(texts))
    ]


def test_handles_edge_case_rows(spark):
    long_text = prose(200_000, "long")
    rows = [
        (1, None, None, None, long_text),
        *[(2, None, 5, "user", f"> {long_text}\nok")] * 2,
        (3, "a", 1, "user", ""),
    ]
    messages = with_conflicting_columns(
        make_df(
            spark,
            [*rows, (None, None, 6, "user", "> ok"), (None,) * 5],
            MESSAGES_SCHEMA,
        )
    )
    assert collect_sorted(
        llm.link_quotations(messages),
        "message_id",
        "parent_id",
        "position",
        "left(chat_turn, 11)",
    ) == [
        (1, None, 0, "<|unknown|>"),
        (2, 1, 1, "<|user|>\nok"),
        (2, 1, 2, "<|user|>\nok"),
        (3, None, 0, "<|user|>\n<|"),
        (None, 2, 3, "<|user|>\n<|"),
        (None, None, 0, "<|unknown|>"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert llm.link_quotations(make_df(spark, [], MESSAGES_SCHEMA)).isEmpty()

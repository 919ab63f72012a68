"""Brute-force reference implementations of the text operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def build_shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_lowercase_words(text)
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def near_duplicate_groups(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple[int, int]]:
    """Map each document ID to (shingle count, component ID), using exact Jaccard on all pairs sharing a shingle."""
    shingle_sets = {
        doc_id: build_shingle_set(text, width) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in texts}
    for left, right in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        if components[left] is not components[right]:
            n_shared = len(shingle_sets[left] & shingle_sets[right])
            if 100 * n_shared >= 80 * (
                len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
            ):
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id])) for doc_id in texts
    }


def text_measures(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def compute_unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, int, float]]:
    """Return (token count, in-vocabulary token count, training token count, log10 probability) for each text."""
    counts = Counter(
        token for text in train_texts for token in [*split_lowercase_words(text), None]
    )
    total, scores = counts.total(), []
    for text in texts:
        frequencies = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in frequencies
        )
        scores.append(
            (len(frequencies), sum(count > 0 for count in frequencies), total, score)
        )
    return scores


def find_rule_spans(text: str | None, group: int = 2) -> list[tuple[str, int, int]]:
    """Return (rule, start, end) for each match of the fixed secret-detection rules.

    For assignments, ``group=2`` spans the value and ``group=0`` spans the whole match.
    """
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(assign_pattern, text or "", re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def overlap(text: str | None, item: str | None) -> tuple[int, int, int] | None:
    """Compare all window pairs and return (start word, end word, minimum substitutions) across matches, or None."""
    text_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    width, matches = min(len(item_words), 13), []
    for start in range(len(text_words) - width + 1 if width else 0):
        for item_start in range(len(item_words) - width + 1):
            distance = sum(
                a != b
                for a, b in zip(
                    text_words[start : start + width],
                    item_words[item_start : item_start + width],
                )
            )
            if distance <= (2 if width == 13 else 1 if width >= 7 else 0):
                matches.append((start, distance))
    return (
        (
            matches[0][0],
            matches[-1][0] + width,
            min(distance for _, distance in matches),
        )
        if matches
        else None
    )


def build_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build a prefix trie of the conversations and return one tuple per node.

    Each tuple holds the minimum member ID, depth, parent's minimum member ID, member count, child count,
    leaf count, bytes saved in the subtree and a digest of the conversation IDs ending at the node.
    """
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, members):
        children[node[:-1]].add(node)

    def walk_subtree(node: tuple) -> list[tuple]:
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in walk_subtree(child)
            ),
        ]

    def describe_node(node: tuple) -> tuple:
        saved_bytes = sum(
            (len(members[prefix]) - 1) * len(prefix[-1][1].encode())
            for prefix in walk_subtree(node)
            if prefix
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in members[node]
            if len(conversations[conv_id]) == len(node)
        )
        counts = (
            len(members[node]),
            len(children[node]),
            sum(not children[prefix] for prefix in walk_subtree(node)),
        )
        parent_id = members[node[:-1]][0] if node else None
        return (
            members[node][0],
            len(node),
            parent_id,
            *counts,
            saved_bytes,
            sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(map(describe_node, members))

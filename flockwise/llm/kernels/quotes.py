"""Parse a message into the author's own text and quoted passages, by quote level."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby, takewhile
from operator import itemgetter

_QUOTE_MARKERS = re.compile(r"[ \t]{0,3}>[> \t]*")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|schrieb[^:]{0,80}|a écrit|escribió) ?:\s*$"
)
_SENTENCE_END = re.compile(r"(?<=[.!?]) ")
_PARAGRAPH_END = re.compile(r"\n[^\S\n]*\n")


def parse_message(text: str) -> tuple[str, list[tuple[int, str]]]:
    """Return the text with quotes removed, and all passages with their quote level (0 for the author's own text).

    Attribution lines that introduce a quote, such as "On Monday, Kim wrote:", are excluded from both.
    """
    lines, next_level = [], 0
    for line in reversed(text.replace("\r\n", "\n").split("\n")):
        markers = _QUOTE_MARKERS.match(line)
        level, content = (
            (markers[0].count(">"), line[markers.end() :]) if markers else (0, line)
        )
        if not (next_level > level and _ATTRIBUTION.search(content)):
            lines.append((level, content))
        if content.strip():
            next_level = level
    groups = groupby(reversed(lines), itemgetter(0))
    passages = [
        (level, "\n".join(content for _, content in group).strip("\n"))
        for level, group in groups
    ]
    passages = [(level, passage) for level, passage in passages if passage.strip()]
    return "\n".join(passage for level, passage in passages if level == 0), passages


def passage_keys(
    passages: list[tuple[int, str]], context_levels: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(level, agreement, hash, length)`` for every passage and sentence, normalizing case and whitespace.

    Sentence keys match replies that quote only part of a passage. To disambiguate messages with identical text, each
    passage is also hashed together with deeper quote levels; ``agreement`` is the number of levels included.
    """
    split_passages = [(level, _split_paragraphs(text)) for level, text in passages]
    full_texts = [
        " ".join(filter(None, paragraphs)) for _, paragraphs in split_passages
    ]
    by_level = defaultdict(list)
    for (level, _), full_text in zip(split_passages, full_texts, strict=True):
        by_level[level].append(full_text)
    level_hashes = {
        level: _hash(" ".join(texts)) for level, texts in by_level.items() if level
    }
    for (level, paragraphs), full_text in zip(split_passages, full_texts, strict=True):
        sentences = (
            sentence
            for paragraph in paragraphs
            for sentence in _SENTENCE_END.split(paragraph)
            if sentence
        )
        yield from (
            (level, 0, _hash(sentence), len(sentence)) for sentence in sentences
        )
        yield level, 0, (key := _hash(full_text)), len(full_text)
        for deeper_level in takewhile(
            level_hashes.__contains__, range(level + 1, level + context_levels + 1)
        ):
            yield level, deeper_level - level, (
                key := _hash(f"{key}\n{level_hashes[deeper_level]}")
            ), len(full_text)


def _split_paragraphs(text: str) -> list[str]:
    return [
        " ".join(paragraph.split())
        for paragraph in _PARAGRAPH_END.split(text.casefold())
    ]


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)

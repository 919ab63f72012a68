"""Regex patterns and helpers for finding and redacting high-confidence and candidate secrets."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARS = 24


class Pattern(NamedTuple):
    """A regex whose only capture group is the secret, which must be at least ``least_chars`` characters long."""

    kind: str
    regex: str
    least_chars: int = 1


class Span(NamedTuple):
    """A secret's ``[start, end)`` range in code points, and the start offset of the enclosing regex match."""

    kind: str
    start: int
    end: int
    match_start: int


class Finding(NamedTuple):
    """A candidate secret with its surrounding context."""

    kind: str
    before: str
    value: str
    after: str


def _case_insensitive(regex: str) -> str:
    """Expand lowercase ASCII letters to match either case. Unlike a flag, this works the same in Arrow and ``re``."""
    return re.sub("[a-z]", lambda match: f"[{match[0]}{match[0].upper()}]", regex)


_HIGH_CONFIDENCE_NAMES = _case_insensitive("password|passwd|secret|token|api_?key")
_CANDIDATE_NAMES = _case_insensitive(
    "key|pass|passphrase|password|passwd|pwd|secret|token|auth|credentials?"
)

# High-confidence patterns: matches are always reported.
RULES = (
    Pattern(
        "assign",
        rf"""(?:{_HIGH_CONFIDENCE_NAMES})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Pattern("access", r"(AKIA[A-Z0-9]{16,})"),
    Pattern("hex", r"([0-9a-f]{24,})"),
)

# Candidate patterns: matches are scored by the neural network.
CANDIDATES = (
    Pattern(
        "named",
        rf"""(?:{_CANDIDATE_NAMES})["']?(?: *(?:=>|:=|[:=>])| is ) *["']?([^\x00-\x20"',;<]{{6,}})""",
    ),
    Pattern("login", r"://[^\x00-\x20:/@]*:([^\x00-\x20/@]{4,})@"),
    Pattern("opaque", r"([A-Za-z0-9+/_-]{16,}=*)"),
)


def find_matches(
    texts: pa.Array, patterns: Iterable[Pattern]
) -> Iterator[tuple[int, str, Span]]:
    """Yield the row index, text and span for the leftmost non-overlapping matches of each pattern."""
    for kind, regex, min_chars in patterns:
        # Prefilter with Arrow's much faster regex engine, then use Python's to get the match offsets.
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, regex).to_numpy(zero_copy_only=False)
        ).tolist():
            text = texts[row].as_py()
            for match in re.finditer(regex, text):
                if match.end(1) - match.start(1) >= min_chars:
                    yield row, text, Span(kind, *match.span(1), match.start())


def extract_finding(text: str, span: Span) -> Finding:
    kind, start, end, _ = span
    return Finding(
        kind,
        text[max(start - CONTEXT_CHARS, 0) : start],
        text[start:end],
        text[end : end + CONTEXT_CHARS],
    )


def redact(text: str, spans: Iterable[Span], placeholder: str) -> str:
    """Replace each span with ``placeholder``, merging overlapping spans. ``spans`` must be sorted by start offset."""
    parts, cursor = [], 0
    for _, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]

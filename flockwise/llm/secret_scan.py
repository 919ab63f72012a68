"""Detect and redact secrets using fixed rules for high-confidence matches and a character CNN for other candidates."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.llm.frames import annotate
from flockwise.llm.kernels import char_cnn
from flockwise.llm.kernels.arrays import text_blocks, text_slices
from flockwise.llm.kernels.char_cnn import SecretModel
from flockwise.llm.kernels.secret_patterns import (
    CANDIDATES,
    CONTEXT_CHARS,
    RULES,
    Finding,
    Span,
    extract_finding,
    find_matches,
    redact,
)

MODEL_KIND = "model"
KINDS = (*(rule.kind for rule in RULES), MODEL_KIND)


def train_secret_model(
    findings: DataFrame,
    *,
    recall: float = 0.98,
    max_rows: int = 50_000,
    steps: int = 400,
    seed: int = 0,
) -> SecretModel:
    """Train the character CNN on labelled ``findings`` ``(kind, before, value, after, is_secret)``.

    Collects at most ``max_rows`` distinct findings, sampled by hash. A quarter is held out to calibrate the
    probabilities and to choose a threshold for each candidate kind that achieves the target ``recall``.

    Rows without a label or value are dropped, and other nulls are treated as empty strings. Extra columns are
    ignored. Raises ``ValueError`` if either class has fewer than two findings.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    valid_findings = findings.where("is_secret IS NOT NULL AND value != ''").selectExpr(
        "coalesce(kind, '') AS kind",
        f"right(coalesce(before, ''), {CONTEXT_CHARS}) AS before",
        "value",
        f"left(coalesce(after, ''), {CONTEXT_CHARS}) AS after",
        "boolean(is_secret) AS is_secret",
    )
    rows = (
        valid_findings.distinct()
        .orderBy(F.xxhash64(F.lit(seed), *valid_findings.columns))
        .limit(max_rows)
        .collect()
    )
    labels = np.array([row.is_secret for row in rows], bool)
    if min(labels.sum(), (~labels).sum()) < 2:
        raise ValueError(
            "training needs at least two findings that are secrets and two that are not"
        )
    return char_cnn.fit(
        [Finding(*row[:4]) for row in rows], labels, recall, steps, seed
    )


def secret_candidates(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, kind, before, value, after)`` for every candidate, for manual labelling and training."""

    def extract_candidates(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in text_blocks(batches):
            findings = [[] for _ in range(len(texts))]
            for row_idx, text, span in find_matches(texts, CANDIDATES):
                findings[row_idx].append(extract_finding(text, span))
            yield (findings,)

    schema = (
        "found array<struct<kind string, before string, value string, after string>>"
    )
    annotated = annotate(
        docs.select("doc_id", "text"), "text", schema, extract_candidates
    )
    return annotated.selectExpr("doc_id", "inline_outer(found)").where(
        "value IS NOT NULL"
    )


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``secrets``: the ``(kind, start, end, probability, match_start)`` of every secret in the ``text`` column.

    Offsets are in code points, with ``end`` exclusive. Spans are sorted by start, then in ``KINDS`` order. Rule
    matches are always reported and have a null probability. The model scores each candidate without truncation
    and adds those that meet their threshold and are not contained in another span.

    ``start`` is the offset of the secret itself. ``match_start`` is the offset of the full rule match, which for
    an assignment begins at the variable name. For all other kinds the two are equal.

    Null or empty text has no secrets. Rows are scanned independently, so duplicates are preserved and empty input
    produces empty output. An existing ``secrets`` column is replaced; all other columns are preserved.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in text_blocks(batches):
            findings = [[] for _ in range(len(texts))]
            for row_idx, secrets in _detect_secret_spans(texts, model).items():
                findings[row_idx] = [
                    {**span._asdict(), "probability": prob} for span, prob in secrets
                ]
            yield (findings,)

    schema = "secrets array<struct<kind string, start int, end int, probability double, match_start int>>"
    return annotate(docs, "text", schema, scan_batches)


def redact_secrets(
    docs: DataFrame, model: SecretModel, mark: str = "[SECRET]"
) -> DataFrame:
    """Replace every span detected by :func:`scan_secrets` with ``mark``. Null texts and other data are unchanged."""

    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for batch in batches:
            for texts in (
                batch[row_slice] for row_slice in text_slices(batch, 1 << 20)
            ):
                redacted = texts.to_pylist()
                for row_idx, secrets in _detect_secret_spans(
                    texts.fill_null(""), model
                ).items():
                    redacted[row_idx] = redact(
                        redacted[row_idx], (span for span, _ in secrets), mark
                    )
                yield (redacted,)

    return annotate(docs, "text", "text string", redact_batches)


def _detect_secret_spans(
    texts: pa.Array, model: SecretModel
) -> dict[int, list[tuple[Span, float | None]]]:
    """Return sorted ``(span, probability)`` pairs keyed by row index, omitting texts without secrets."""
    rule_spans = defaultdict(list)
    scored_spans = defaultdict(list)
    for row_idx, _, span in find_matches(texts, RULES):
        rule_spans[row_idx].append(span)
    candidates = list(find_matches(texts, CANDIDATES))
    probs = model.probabilities(
        [extract_finding(text, span) for _, text, span in candidates]
    )
    for (row_idx, _, span), prob in zip(candidates, probs.tolist()):
        if prob >= model.threshold(span.kind):
            scored_spans[row_idx].append(
                (span._replace(kind=MODEL_KIND, match_start=span.start), prob)
            )
    return {
        i: _merge_findings(rule_spans[i], scored_spans[i])
        for i in {*rule_spans, *scored_spans}
    }


def _merge_findings(
    rule_spans: list[Span], scored_spans: list[tuple[Span, float]]
) -> list[tuple[Span, float | None]]:
    rule_spans = sorted(rule_spans, key=lambda span: span.start)
    starts = [s.start for s in rule_spans]
    max_ends = list(accumulate((s.end for s in rule_spans), max, initial=0))
    merged = [(span, None) for span in rule_spans]
    max_model_end = 0
    for span, prob in sorted(
        scored_spans, key=lambda pair: (pair[0].start, -pair[0].end)
    ):
        if span.end > max(max_model_end, max_ends[bisect_right(starts, span.start)]):
            merged.append((span, prob))
            max_model_end = span.end
    return sorted(merged, key=lambda pair: (pair[0].start, KINDS.index(pair[0].kind)))

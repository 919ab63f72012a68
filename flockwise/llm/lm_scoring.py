"""Score texts with a context-mixing language model trained on a corpus, alongside a unigram baseline."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.numeric import exprs, literal
from flockwise.kernels.ragged import to_list_array, row_sums
from flockwise.llm.frames import annotate, share
from flockwise.llm.kernels.arrays import text_blocks
from flockwise.llm.kernels.context_mixing import (
    SLOT_CELLS,
    CaseEncoder,
    ContextMixer,
    Contexts,
    ByteStream,
    WordPredictor,
    fit_initial_weights,
    quantize_odds,
    predict_log_odds,
)
from flockwise.llm.kernels.words import split_words
from flockwise.plans.bounded import to_nullable_arrow_schema
from flockwise.plans.joins import salted_join
from flockwise.plans.limits import GROUP_ROWS
from flockwise.plans.storage import materialize, working_data

# Counts are shuffled and aggregated in sections of this many cells.
_SECTION_CELLS = 8_192
# A task flushes its word or case counts once it has buffered more than this many keys.
_MAX_BUFFERED_KEYS = 1_000_000
# Key spaces up to this size are counted in a dense array. Larger ones are counted by sorting, _SORTED_PARTS parts at a time.
_TABLE_CASES = 1 << 24
_SORTED_PARTS = 64
# A scoring block holds enough texts to keep the mixer's other lanes busy while one processes a long text.
_SCORING_BLOCK_BYTES = 3 << 20
_SCORE_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double, n_bytes bigint, nats double, refined_nats double, "
    "rare_words array<bigint>, rare_nats array<double>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Fixed-size byte predictors and a ``(word, n)`` DataFrame of word counts.

    The word counts grow with the corpus, so they stay distributed. Words are keyed by a 64-bit hash, and every
    text also has one end-of-text token.
    """

    mixer: ContextMixer
    word_counts: DataFrame
    n_texts: int


def train_language_model(
    docs: DataFrame, contexts: Contexts = Contexts()
) -> LanguageModel:
    """Train on the byte and word counts of the ``text`` column. Nulls are treated as empty; duplicates are counted.

    The mixer's initial weights are then fitted to every bit of every text, grouped by the predictors' odds quantized
    to 21 levels each. Bytes are predicted from leave-one-out counts, so the weights generalize to unseen text.

    The model does not depend on partitioning. With empty input it assigns all bytes equal probability.
    """
    texts = docs.select("text")
    return LanguageModel(
        _train_mixer(texts, contexts), materialize(_count_words(texts)), texts.count()
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    word_share: float = 0.5,
    common_bits: int = 20,
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte, refined_score)`` per row.

    Each text is split into words, with A-Z lowercased, followed by an end-of-text token. ``score`` is the log10
    probability of that sequence under the mixer, which adapts online to each text, and ``bits_per_byte`` is the
    corresponding cross-entropy. ``refined_score`` mixes in a :class:`WordPredictor` with initial weight ``word_share``
    for each token. That predictor covers the full training vocabulary, so it keeps improving once the hash tables
    are saturated. ``base_score`` is the log10 probability under a unigram model with add-0.5 smoothing.

    The counts of up to ``2 ** common_bits`` frequent words are broadcast to keep them out of the shuffle. All
    other words are looked up with a join, so the result does not depend on this limit.

    A null text is treated as empty and has only the end-of-text token. Texts are never truncated. Rows are scored
    independently, regardless of ``doc_id``. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < word_share < 1:
        raise ValueError("word_share must lie between 0 and 1")
    n_words, vocab_size = model.word_counts.selectExpr(
        "coalesce(sum(n), 0)", "count(*)"
    ).first()
    train_tokens = n_words + model.n_texts
    vocab_size = vocab_size + (model.n_texts > 0)
    word_predictor = WordPredictor(word_share, train_tokens)
    with working_data() as retain:
        scored_df = _score_with_common_words(
            docs.select("doc_id", "text"), model, word_predictor, common_bits
        )
        scored_df = materialize(
            scored_df.withColumn("row", F.monotonically_increasing_id())
        )
        log_total = literal(np.log10(train_tokens + 0.5 * (vocab_size + 1)))
        result_df = scored_df.join(
            _rare_word_gains(scored_df, model.word_counts, word_predictor),
            "row",
            "left",
        ).selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(n_rare, 0) AS n_known",
            f"{train_tokens}L AS train_tokens",
            f"log_counts + coalesce(rare_gain, 0) - n_tokens * {log_total} AS base_score",
            "-nats / ln(10) AS score",
            "nats / ln(2) / n_bytes AS bits_per_byte",
            "(coalesce(saved_nats, 0) - refined_nats) / ln(10) AS refined_score",
        )
        return retain(materialize(result_df))


def _rare_word_gains(
    scored_df: DataFrame, word_counts: DataFrame, word_predictor: WordPredictor
) -> DataFrame:
    """Compute per-row score corrections from the counts of rare words, which were initially scored as unseen."""
    rare_words_df = scored_df.selectExpr(
        "row", "inline(arrays_zip(rare_words, rare_nats)) AS (word, nats)"
    )
    matched_df = salted_join(
        rare_words_df,
        word_counts,
        ["word"],
        "inner",
        GROUP_ROWS.of(scored_df.sparkSession),
    )
    log_ratio = f"nats + ln(n * {literal(word_predictor.per_count)})"
    saved_nats_expr = (
        f"sum(greatest({log_ratio}, 0) + log1p(exp(-abs({log_ratio})))) AS saved_nats"
    )
    return matched_df.groupBy("row").agg(
        *exprs(
            "count(*) AS n_rare", "sum(log10(2 * n + 1)) AS rare_gain", saved_nats_expr
        )
    )


def _merge_counts(
    keys: np.ndarray,
    counts: np.ndarray,
    other_keys: np.ndarray,
    other_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sets of counts, each sorted by key. May modify ``counts`` in place."""
    if not len(keys):
        return other_keys.astype(np.int64), other_counts.astype(np.int64)
    positions = keys.searchsorted(other_keys)
    is_new = keys.take(positions, mode="clip") != other_keys
    counts[positions[~is_new]] += other_counts[~is_new]
    return np.insert(keys, positions[is_new], other_keys[is_new]), np.insert(
        counts, positions[is_new], other_counts[is_new]
    )


def _count_keys(
    blocks: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count the keys in ``blocks``, yielding bounded-size partial aggregates as ``(sorted keys, counts)``."""
    keys = counts = np.zeros(0, np.int64)
    for block in blocks:
        keys, counts = _merge_counts(
            keys, counts, *np.unique(block, return_counts=True)
        )
        if len(keys) > _MAX_BUFFERED_KEYS:
            yield keys, counts
            keys = counts = np.zeros(0, np.int64)
    yield keys, counts


def _iter_case_counts(
    parts: Iterable[np.ndarray], key_space_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial counts like :func:`_count_keys`, for small ``parts`` with keys less than ``key_space_size``."""
    if key_space_size > _TABLE_CASES:
        yield from _count_keys(map(np.concatenate, batched(parts, _SORTED_PARTS)))
        return
    counts = np.zeros(key_space_size, np.uint32)
    n_bits = 0
    for part in parts:
        np.add.at(counts, part, counts.dtype.type(1))
        n_bits += len(part)
        # Flush well before the uint32 counts can overflow.
        if n_bits > 1 << 31:
            yield (keys := np.flatnonzero(counts)), counts[keys].astype(np.int64)
            counts[keys] = n_bits = 0
    yield (keys := np.flatnonzero(counts)), counts[keys].astype(np.int64)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = text_blocks(batch["text"] for batch in batches)
        for words, counts in _count_keys(
            split_words(block).hashes().view(np.int64) for block in blocks
        ):
            yield pa.record_batch({"word": words, "n": counts})

    return (
        texts.mapInArrow(count_words, "word bigint, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _train_mixer(texts: DataFrame, contexts: Contexts) -> ContextMixer:
    # Safe to collect: the sections make up the model, whose size depends on ``contexts`` and not on the data.
    sections = _predict_sections(texts, contexts).toArrow()
    n_slots = _SECTION_CELLS // SLOT_CELLS

    def concat_sections(column: str, width: int, dtype: type) -> np.ndarray:
        table = np.zeros((-(-contexts.n_cells // _SECTION_CELLS), width), dtype)
        for section_id, compressed in zip(
            sections["section"].to_pylist(), sections[column], strict=True
        ):
            table[section_id] = np.frombuffer(
                pa.decompress(compressed.as_py(), table[section_id].nbytes, "zstd"),
                dtype,
            )
        return table.ravel()

    leave_one_out = concat_sections(
        "unseen_levels", _SECTION_CELLS, np.uint32
    ), concat_sections("unseen_trust", n_slots, np.uint8)
    encoder = CaseEncoder(contexts)
    load_leave_one_out = share(texts.sparkSession, leave_one_out)
    del leave_one_out
    with working_data():
        weights = _fit_weights(
            materialize(_count_cases(texts, encoder, load_leave_one_out)), encoder
        )
    odds = concat_sections("odds", _SECTION_CELLS, np.uint32)
    confidence = concat_sections("trust", n_slots, np.uint8)
    return ContextMixer(contexts, odds, confidence, weights)


def _predict_sections(texts: DataFrame, contexts: Contexts) -> DataFrame:
    """Compute compressed prediction tables per section: full-count for scoring, leave-one-out for fitting weights."""

    def flush_counts(counts: np.ndarray) -> pa.RecordBatch:
        cells = np.flatnonzero(counts)
        sections, sizes = np.unique(
            (cells // _SECTION_CELLS).astype(np.int32), return_counts=True
        )
        offsets = (cells % _SECTION_CELLS).astype(np.int16)
        cell_counts = counts[cells].astype(np.int64)
        counts[cells] = 0
        return pa.record_batch(
            {
                "section": sections,
                "cells": to_list_array(offsets, sizes),
                "n": to_list_array(cell_counts, sizes),
            }
        )

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(contexts.n_cells, np.uint32)
        n_bytes = 0
        for block in text_blocks(batch["text"] for batch in batches):
            contexts.count(stream := ByteStream.of(split_words(block)), counts)
            n_bytes += len(stream.data)
            # Flush well before the uint32 counts can overflow.
            if n_bytes > 1 << 28:
                yield flush_counts(counts)
                n_bytes = 0
        yield flush_counts(counts)

    def predict_section(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SECTION_CELLS, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                batch["cells"].flatten().to_numpy(),
                batch["n"].flatten().to_numpy(),
            )
        leave_one_out_odds, leave_one_out_confidence = predict_log_odds(
            counts, left_out=1
        )
        tables = (
            *predict_log_odds(counts),
            quantize_odds(leave_one_out_odds),
            leave_one_out_confidence,
        )
        compressed = (
            [pa.compress(table.tobytes(), "zstd", asbytes=True)] for table in tables
        )
        yield pa.record_batch([pa.array(key), *compressed], schema=arrow_schema)

    partial_counts_df = texts.mapInArrow(
        count_contexts, "section int, cells array<smallint>, n array<bigint>"
    )
    schema = "section int, odds binary, trust binary, unseen_levels binary, unseen_trust binary"
    arrow_schema = to_nullable_arrow_schema(schema)
    return partial_counts_df.groupBy("section").applyInArrow(predict_section, schema)


def _count_cases(
    texts: DataFrame, encoder: CaseEncoder, load_leave_one_out: Callable[[], tuple]
) -> DataFrame:
    """Count the bits of ``texts`` by encoded case, returning one row per section."""

    def to_section_batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        sections, sizes = np.unique(encoder.sections(keys), return_counts=True)
        return pa.record_batch(
            {
                "section": sections,
                "cases": to_list_array(keys, sizes),
                "n": to_list_array(counts, sizes),
            }
        )

    def count_cases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leave_one_out = load_leave_one_out()
        blocks = text_blocks(batch["text"] for batch in batches)
        parts = (
            part
            for block in blocks
            for part in encoder.of(ByteStream.of(split_words(block)), *leave_one_out)
        )
        for partial_counts in _count_keys(
            map(np.concatenate, batched(parts, _SORTED_PARTS))
        ):
            yield to_section_batch(*partial_counts)

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = counts = np.zeros(0, np.int64)
        for batch in batches:
            for row in zip(batch["cases"], batch["n"], strict=True):
                keys, counts = _merge_counts(
                    keys, counts, *(column.values.to_numpy() for column in row)
                )
        yield to_section_batch(keys, counts)

    schema = "section bigint, cases array<bigint>, n array<bigint>"
    return (
        texts.mapInArrow(count_cases, schema)
        .groupBy("section")
        .applyInArrow(merge_partial_counts, schema)
    )


def _fit_weights(case_counts_df: DataFrame, encoder: CaseEncoder) -> np.ndarray:
    def evaluate_weights(weights: np.ndarray) -> Iterator[tuple]:
        def evaluate_sections(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = zip(batch["cases"], batch["n"], strict=True)
                results = (
                    encoder.measure(
                        *(column.values.to_numpy() for column in row), weights
                    )
                    for row in rows
                )
                yield pa.record_batch(
                    [batch["section"], *map(list, zip(*results))],
                    names=["section", "number", "terms"],
                )

        terms_df = case_counts_df.mapInArrow(
            evaluate_sections, "section bigint, number bigint, terms array<double>"
        )
        # The section count is small regardless of data size. Sort so that floating-point sums are deterministic.
        return (row[1:] for row in sorted(terms_df.collect()))

    return fit_initial_weights(evaluate_weights, encoder.contexts.n_predictors)


def _score_with_common_words(
    docs: DataFrame,
    model: LanguageModel,
    word_predictor: WordPredictor,
    common_bits: int,
) -> DataFrame:
    mask = (1 << common_bits) - 1
    n_end_tokens = model.n_texts
    # Keep only the most frequent word in each hash table slot, so a lookup takes a single probe.
    slots = model.word_counts.groupBy(F.expr(f"word & {mask}"))
    common = (
        slots.agg(*exprs("max_by(word, n) AS word", "max(n) AS n"))
        .select("word", "n")
        .toArrow()
    )
    table = np.zeros((mask + 1, 2), np.int64)
    table[common["word"].to_numpy() & mask] = np.column_stack(
        [common["word"].to_numpy(), common["n"].to_numpy()]
    )
    # Arrow would otherwise retain the memory used to collect the model while it is copied for the broadcast.
    pa.default_memory_pool().release_unused()
    load_model = share(docs.sparkSession, (model.mixer, table))

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        mixer, lookup_table = load_model()
        for block in text_blocks(batches, _SCORING_BLOCK_BYTES):
            words = split_words(block)
            hashes = words.hashes().view(np.int64)
            stream = ByteStream.of(words)
            entries = lookup_table.take(hashes & mask, axis=0)
            counts = entries[:, 1] * (entries[:, 0] == hashes)
            n_common = row_sums(counts > 0, words.per_text)
            log_counts = row_sums(
                np.log10(counts + 0.5), words.per_text, np.float64
            ) + np.log10(n_end_tokens + 0.5)
            word_costs, end_costs = stream.by_token(mixer.costs(stream), words)
            word_nats = word_predictor.refine(word_costs, counts)
            nats = row_sums(word_costs, words.per_text, np.float64) + end_costs
            refined_nats = row_sums(
                word_nats, words.per_text, np.float64
            ) + word_predictor.refine(end_costs, n_end_tokens)
            is_rare = counts == 0
            n_rare = words.per_text - n_common
            rare_columns = to_list_array(hashes[is_rare], n_rare), to_list_array(
                word_nats[is_rare], n_rare
            )
            yield words.per_text + 1, n_common + (
                n_end_tokens > 0
            ), log_counts, stream.sizes, nats, refined_nats, *rare_columns

    return annotate(docs, "text", _SCORE_SCHEMA, score_batches).drop("text")

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from flockwise import llm
from flockwise.llm import jobs
from flockwise.llm.kernels.context_mixing import (
    N_GATES,
    ContextMixer,
    ByteStream,
    predict_log_odds,
    hash_prefixes,
)
from flockwise.llm.kernels.words import split_words
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    collect_by_key,
    documents,
    sort_nulls_last,
    collect_sorted,
    prose,
    get_sample_dir,
    load_sample_texts,
)
from tests.llm.plain_mixer import ReferenceMixer
from tests.support.checks import assert_close

SMALL_CONTEXTS = llm.Contexts(orders=(1, 2, 4), slot_bits=(10, 12, 14), word_bits=13)
EQUAL_WEIGHTS = np.full((4, N_GATES, 8), 0.25, np.float32)
BASE_SCORE_COLUMNS = "n_tokens", "n_known", "train_tokens", "base_score"


def make_stream(*texts: str) -> ByteStream:
    return ByteStream.of(split_words(pa.array(texts)))


@pytest.fixture(scope="module")
def mixer() -> ContextMixer:
    counts = np.zeros(SMALL_CONTEXTS.n_cells, np.int64)
    SMALL_CONTEXTS.count(
        make_stream(*(prose(200, seed) for seed in range(200))), counts
    )
    return ContextMixer(SMALL_CONTEXTS, *predict_log_odds(counts), EQUAL_WEIGHTS)


def test_sample_base_scores_match_reference_and_held_out_compression_beats_zlib(spark):
    texts = load_sample_texts()
    actual = collect_by_key(jobs.language_model_scores(spark, get_sample_dir()))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    for doc_id, expected in zip(
        texts,
        brute_force.compute_unigram_scores(train_texts, list(texts.values())),
        strict=True,
    ):
        assert [actual[doc_id][name] for name in BASE_SCORE_COLUMNS] == pytest.approx(
            expected, rel=1e-9
        )
        assert actual[doc_id]["held_out"] == (doc_id in held_out_ids)

    held_out_bytes = "".join(
        " ".join([*brute_force.split_lowercase_words(texts[doc_id]), "\n"])
        for doc_id in held_out_ids
    ).encode()
    bits = -sum(actual[doc_id]["score"] for doc_id in held_out_ids) / math.log10(2)
    assert 0 < bits < 0.85 * 8 * len(zlib.compress(held_out_bytes, 9))


def test_next_byte_probabilities_sum_to_one(mixer):
    prefix = np.frombuffer(b"\n" * 8 + prose(70, "start").encode(), np.uint8)
    data = np.column_stack(
        [np.tile(prefix, (256, 1)), np.arange(256, dtype=np.uint8)]
    ).ravel()
    starts = 8 + (len(prefix) + 1) * np.arange(256)
    sizes = np.full(256, len(prefix) - 8)
    prefix_bits, total_bits = (
        mixer.bits(ByteStream(data, starts, sizes + extra, hash_prefixes(data)))
        for extra in (0, 1)
    )
    assert np.exp2(prefix_bits - total_bits).sum() == pytest.approx(1, abs=1e-3)


def test_batched_scores_match_individual_scores(mixer):
    texts = [prose(7 * size, size) for size in range(50)]
    individual_bits = [mixer.bits(make_stream(text))[0] for text in texts]
    assert mixer.bits(make_stream(*texts)) == pytest.approx(individual_bits, rel=1e-5)


def test_out_of_distribution_text_costs_more_bits_and_mixer_adapts(mixer):
    stream = make_stream(text := prose(3_000, "new"), text[::-1])
    forward_bits, reversed_bits = mixer.bits(stream)
    assert forward_bits < reversed_bits / 2
    assert reversed_bits < 0.8 * replace(mixer, learning_rate=0).bits(stream)[1]


@pytest.mark.parametrize("common_bits", [0, 12])
def test_edge_case_base_scores_are_independent_of_common_bits(spark, common_bits):
    train_texts = [prose(60, "twice"), None, prose(900, 1)]
    model = llm.train_language_model(documents(spark, train_texts), SMALL_CONTEXTS)
    scores_df = llm.score_texts(
        make_edge_case_documents(spark), model, common_bits=common_bits
    )
    ids, texts, *_ = zip(*EDGE_CASE_ROWS)
    expected = sort_nulls_last(
        (doc_id, *base_scores)
        for doc_id, base_scores in zip(
            ids, brute_force.compute_unigram_scores(train_texts, texts)
        )
    )
    assert_close(collect_sorted(scores_df, "doc_id", *BASE_SCORE_COLUMNS), expected)
    assert all(
        -math.inf < score < 0 < bits_per_byte
        for score, bits_per_byte in collect_sorted(scores_df, "score", "bits_per_byte")
    )


def test_scores_match_bit_by_bit_reference_mixer(spark):
    train_texts = [prose(300, 1), prose(300, 2), "", "Über often"]
    texts = [prose(200, "new"), "", "über", "often " * 90]
    model = llm.train_language_model(documents(spark, train_texts), SMALL_CONTEXTS)
    reference = ReferenceMixer(
        train_texts,
        SMALL_CONTEXTS.orders,
        (*SMALL_CONTEXTS.slot_bits, SMALL_CONTEXTS.word_bits),
    )
    expected = [
        (doc_id, reference.score(text, model.mixer.first_weights))
        for doc_id, text in enumerate(texts)
    ]
    assert_close(
        collect_sorted(
            llm.score_texts(documents(spark, texts), model), "doc_id", "score"
        ),
        expected,
        rtol=1e-4,
    )


def test_learned_initial_weights_beat_equal_weights_on_short_unseen_texts(spark):
    texts = list(load_sample_texts().values())
    trained_mixer = llm.train_language_model(
        documents(spark, texts[:100]), SMALL_CONTEXTS
    ).mixer
    unseen = make_stream(*(text[:100] for text in texts[100:]))
    assert (
        trained_mixer.bits(unseen).sum()
        < 0.98 * replace(trained_mixer, first_weights=EQUAL_WEIGHTS).bits(unseen).sum()
    )


@pytest.mark.parametrize(
    ("contexts", "n_texts"),
    [
        (SMALL_CONTEXTS, 4_000),
        (llm.Contexts(tuple(range(1, 8)), (10,) * 7, word_bits=10), 100),
    ],
)
def test_initial_weights_minimize_regularized_loss_on_full_training_set(
    spark, contexts, n_texts
):
    train_texts = [
        *(prose(4, seed) for seed in range(n_texts)),
        *["Über often"] * 50,
        "",
    ]
    weights = llm.train_language_model(
        documents(spark, train_texts), contexts
    ).mixer.first_weights
    reference = ReferenceMixer(
        train_texts, contexts.orders, (*contexts.slot_bits, contexts.word_bits)
    )
    for (gate, bit), cases in reference.cases(train_texts).items():
        log_odds = np.array(list(cases))
        counts = np.array(list(cases.values()))
        gate_weights = weights[:, gate, bit]
        errors = 1 / (1 + np.exp(log_odds @ gate_weights))
        neg_gradient = (counts * errors) @ log_odds - 20 * (
            gate_weights - 1 / len(gate_weights)
        )
        hessian = (
            counts * errors * (1 - errors) * log_odds.T
        ) @ log_odds + 20 * np.eye(len(gate_weights))
        assert np.abs(np.linalg.solve(hessian, neg_gradient)).max() < 1e-3


def compute_reference_score(
    mixer: ContextMixer, train_texts: list[str], text: str, word_share: float
) -> float:
    """Score a text by blending the mixer with a token-prefix model, updating the blend weights after each byte."""

    def tokenize(text: str) -> list[bytes]:
        return [
            *(f"{word} ".encode() for word in brute_force.split_lowercase_words(text)),
            b"\n",
        ]

    prefix_counts = Counter(
        token[:n]
        for train_text in train_texts
        for token in tokenize(train_text)
        for n in range(len(token) + 1)
    )
    stream, score = make_stream(text), 0.0
    byte_probs = iter(np.exp(-mixer.costs(stream)[stream.starts[0] :].astype(float)))
    for token in tokenize(text):
        weights = np.array([1 - word_share, word_share])
        for n in range(len(token)):
            weights *= next(byte_probs), prefix_counts[token[: n + 1]] / max(
                prefix_counts[token[:n]], 1
            )
            score += math.log10(weights.sum())
            weights /= weights.sum()
    return score


@pytest.mark.parametrize("common_bits", [0, 12])
def test_refined_scores_match_byte_by_byte_reference(spark, limits, common_bits):
    limits(group_rows=20)
    train_texts = [prose(300, 1), prose(300, 2), "", "Über often often"]
    texts = [prose(300, 1), prose(200, "new"), "", "über Über", "often " * 500]
    model = llm.train_language_model(documents(spark, train_texts), SMALL_CONTEXTS)
    scores = collect_by_key(
        llm.score_texts(
            documents(spark, texts), model, word_share=0.3, common_bits=common_bits
        )
    )
    expected = [
        compute_reference_score(model.mixer, train_texts, text, 0.3) for text in texts
    ]
    assert [
        scores[doc_id]["refined_score"] for doc_id in range(len(texts))
    ] == pytest.approx(expected, rel=1e-5)


def test_learns_words_when_hash_tables_are_saturated(spark):
    word_bytes = np.random.default_rng(0).integers(
        ord("a"), ord("z"), (4_000, 12), np.uint8
    )
    seen, unseen = (
        b" ".join(map(bytes, half)).decode() for half in np.split(word_bytes, 2)
    )
    model = llm.train_language_model(
        documents(spark, [seen]), llm.Contexts((1, 4), slot_bits=(8, 8), word_bits=8)
    )
    scores = collect_by_key(
        llm.score_texts(documents(spark, [seen, unseen]), model, common_bits=4)
    )
    assert -scores[0]["refined_score"] < -scores[1]["refined_score"] / 3


def test_training_counts_edge_case_rows_and_is_independent_of_partitioning(spark):
    single_partition_model, multi_partition_model = (
        llm.train_language_model(
            make_edge_case_documents(spark).repartition(n_partitions), SMALL_CONTEXTS
        )
        for n_partitions in (1, 3)
    )
    assert single_partition_model.n_texts == len(EDGE_CASE_ROWS)
    assert np.array_equal(
        single_partition_model.mixer.odds, multi_partition_model.mixer.odds
    )
    assert np.array_equal(
        single_partition_model.mixer.first_weights,
        multi_partition_model.mixer.first_weights,
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    model = llm.train_language_model(documents(spark, []), SMALL_CONTEXTS)
    assert llm.score_texts(documents(spark, []), model).isEmpty()
    scores_df = llm.score_texts(documents(spark, ["a b"]), model)
    assert collect_sorted(scores_df, *BASE_SCORE_COLUMNS, "bits_per_byte") == [
        pytest.approx((3, 0, 0, 0, 8))
    ]

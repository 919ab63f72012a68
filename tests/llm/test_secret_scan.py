"""Every credential here is made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from flockwise import llm
from flockwise.llm import jobs
from flockwise.llm.kernels import char_cnn
from flockwise.llm.kernels.secret_patterns import Finding
from flockwise.llm.secret_examples import FINDINGS_SCHEMA
from tests.llm import brute_force
from tests.llm.corpus import (
    make_edge_case_documents,
    collect_by_key,
    documents,
    collect_sorted,
    prose,
    get_sample_dir,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support.frames import make_df

FAKE_GITHUB_TOKEN = "ghp_Xq7Lm2Rt9VbN4kZc8WpJ3hYd6FsG1uEa5TiO"


@pytest.fixture(scope="module")
def model(spark) -> llm.SecretModel:
    return llm.train_secret_model(llm.starter_findings(spark))


def test_sample_document_spans_match_reference_rules(spark):
    actual = collect_by_key(jobs.secret_scan(spark, get_sample_dir()))
    for doc_id, text in load_sample_texts().items():
        spans = brute_force.find_rule_spans(text, group=0)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        }
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert actual[doc_id] == {
            "doc_id": doc_id,
            **counts,
            "base_sha256": digest,
            "spans": serialized_spans,
        }


def test_job_assignment_spans_start_at_key_name(spark, tmp_path):
    # Fake credentials for testing.
    expected = {
        "😀 Password = 'hunter22'": "assign:2:22",
        f'token="{"3fa9" * 6}"': "assign:0:31,hex:7:31",
        f"api_key:AKIA{'Z' * 16}": "assign:0:28,access:8:28",
        f"{'0' * 23}apikey=abcdef": "hex:0:24,assign:23:36",
        "token=token: abcdefgh": "",
        None: "",
    }
    documents(spark, expected).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_key(jobs.secret_scan(spark, str(tmp_path)))
    for doc_id, serialized_spans in enumerate(expected.values()):
        row = actual[doc_id]
        assert (
            ",".join(
                span for span in row["spans"].split(",") if not span.startswith("model")
            )
            == serialized_spans
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind)
            for kind in ("assign", "access", "hex")
        )


def test_rule_spans_match_reference_on_fuzzed_texts(spark, model):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "\n",
        "AKIA",
        "ABCD1234",
    ]
    texts = [
        "".join(rng.choices([*fragments, "token=", "0123456789ab", "abc"], k=40))
        for _ in range(500)
    ]
    actual = collect_by_key(llm.scan_secrets(documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        spans = [
            (s["kind"], s["start"], s["end"])
            for s in actual[doc_id]["secrets"]
            if s["kind"] != "model"
        ]
        assert spans == brute_force.find_rule_spans(text)


def test_model_redacts_secrets_missed_by_rules_and_preserves_benign_text(spark, model):
    expected_redactions = {
        f"😀 use {FAKE_GITHUB_TOKEN} for now": "😀 use [SECRET] for now",
        "postgres://admin:r8Tq!x2LmZ9w@db.example.com": "postgres://admin:[SECRET]@db.example.com",
        'db_pass = "Kx9#mQ2$vL7p"': 'db_pass = "[SECRET]"',
        "password=Kx9wm2#Q2$vL7p next": "password=[SECRET] next",
        f'token = "{"3fa9" * 10}"': 'token = "[SECRET]"',
        f"{prose(100_000, 0)} {FAKE_GITHUB_TOKEN}": f"{prose(100_000, 0)} [SECRET]",
    }
    benign_texts = [
        "the Donaudampfschifffahrtsgesellschaft and its internationalization",
        "see https://example.com/docs/getting-started/install for more",
        "password: ${PASSWORD}",
        "order 4068516892505468 was sent",
        "request_id=123e4567-e89b-42d3-a456-426614174000",
    ]
    redacted_df = llm.redact_secrets(
        documents(spark, [*expected_redactions, *benign_texts]), model
    )
    assert [text for _, text in collect_sorted(redacted_df, "doc_id", "text")] == [
        *expected_redactions.values(),
        *benign_texts,
    ]


def test_model_meets_target_recall_and_is_calibrated_on_held_out_findings(spark, model):
    rows = llm.starter_findings(spark, seed=1).collect()
    labels = np.array([row.is_secret for row in rows])
    probs = model.probabilities([Finding(*row[:4]) for row in rows])
    flagged = probs >= [model.threshold(row.kind) for row in rows]
    assert flagged[labels].mean() >= 0.98
    assert flagged[~labels].mean() < 0.01
    assert probs.mean() == pytest.approx(labels.mean(), abs=0.01)


def test_lowers_threshold_to_meet_target_recall_on_noisy_labels():
    rng = np.random.default_rng(0)
    is_digits = rng.random(2_000) < 0.5
    labels = rng.random(2_000) < np.where(is_digits, 0.8, 0.2)
    findings = [
        Finding("named", "", "".join(rng.choice(list("0123" if d else "abcd"), 9)), "")
        for d in is_digits
    ]
    model = char_cnn.fit(findings, labels, recall=0.95, steps=60, seed=0)
    probs = model.probabilities(findings)
    assert (probs[is_digits].mean(), probs[~is_digits].mean()) == pytest.approx(
        (0.8, 0.2), abs=0.05
    )
    assert model.threshold("named") < 0.3
    assert (probs[labels] >= model.threshold("named")).mean() > 0.92


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = char_cnn.Network(
        *(param.astype(float) for param in char_cnn.Network.untrained(rng))
    )
    windows, _ = char_cnn.encode_windows(
        [Finding("", "key = ", FAKE_GITHUB_TOKEN, " é"), Finding("", "", "short", "")]
    )
    labels = np.array([1.0, 0.0])

    def compute_loss(perturbed_network: char_cnn.Network) -> float:
        logits = perturbed_network.forward(windows)[0]
        return (np.logaddexp(0, logits) - labels * logits).mean()

    for name, param, gradient in zip(
        network._fields, network, network.gradients(windows, labels), strict=True
    ):
        step = 1e-7 * rng.normal(size=param.shape)
        loss_delta = compute_loss(
            network._replace(**{name: param + step})
        ) - compute_loss(network._replace(**{name: param - step}))
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-3), name


def test_suffix_of_long_candidate_affects_probability(model):
    baseline_prob, token_prob = model.probabilities(
        [
            Finding("opaque", "", "a" * 100 + suffix, "")
            for suffix in ("a" * 40, FAKE_GITHUB_TOKEN)
        ]
    )
    assert token_prob > baseline_prob


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    assert (
        collect_sorted(llm.scan_secrets(docs, model), "size(secrets)", "kept")
        == [(0, "mine")] * docs.count()
    )
    redacted_df = llm.redact_secrets(docs, model)
    assert (redacted_df.columns, redacted_df.collect()) == (
        docs.columns,
        docs.collect(),
    )
    assert llm.secret_candidates(docs).isEmpty()


def test_extracts_candidates_and_trains_on_findings_with_nulls(spark):
    assert llm.secret_candidates(
        documents(spark, [f"a {FAKE_GITHUB_TOKEN}."])
    ).collect() == [(0, "opaque", "a ", FAKE_GITHUB_TOKEN, ".")]
    rows = [(None, None, f"value{i}", None, i % 2 == 0) for i in range(4)] + [
        ("a", "", None, "", True),
        (None,) * 5,
    ]
    assert llm.train_secret_model(
        with_conflicting_columns(make_df(spark, rows * 2, FINDINGS_SCHEMA)), steps=2
    ).thresholds
    with pytest.raises(ValueError, match="at least two"):
        llm.train_secret_model(make_df(spark, [], FINDINGS_SCHEMA))


def test_empty_input_returns_no_rows(spark, model):
    assert llm.scan_secrets(
        llm.redact_secrets(documents(spark, []), model), model
    ).isEmpty()


def test_forward_pass_matches_reference_convolution():
    network = char_cnn.Network.untrained(np.random.default_rng(1))
    value = "aB3dE5fé"
    prefix = "my key is ".rjust(char_cnn.CONTEXT_CHARS, "\0")
    suffix = " ok".ljust(12, "\0")
    text = "\0\0" + prefix + value.ljust(40, "\0") + suffix + "\0\0"

    def compute_activations(pos: int) -> np.ndarray:
        embeddings = np.concatenate(
            [network.embedding[min(ord(char), 127)] for char in text[pos : pos + 5]]
        )
        return np.maximum(embeddings @ network.kernel + network.kernel_bias, 0)

    activations = np.array([compute_activations(pos) for pos in range(len(text) - 4)])
    prefix_activations = activations[: len(prefix)]
    value_activations = activations[len(prefix) :][: len(value)]
    expected = np.vdot(
        [
            prefix_activations.max(axis=0),
            value_activations.mean(axis=0),
            activations[-12:].max(axis=0),
        ],
        network.output,
    )
    assert network.logits(
        [Finding("any", "my key is ", value, " ok")]
    ) == pytest.approx([expected], rel=1e-4)

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from flockwise import llm
from flockwise.llm.kernels.arrays import mix64
from flockwise.llm.kernels.words import split_words
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    documents,
    sort_nulls_last,
    collect_sorted,
    prose,
    words,
)
from tests.support.frames import make_df


def compute_reference_fingerprint(text: str | None, scheme: llm.Fingerprinter) -> str:
    """Compute the hex-encoded MinHash fingerprint one shingle and one bin at a time."""
    bins: dict[int, int] = {}
    for shingle_hash in mix64(
        split_words(pa.array([text or ""])).shingles(scheme.shingle_words)[0]
    ).tolist():
        high_bits, low_bits = divmod(shingle_hash, 2**32)
        bins[bin_idx] = min(
            bins.get(bin_idx := high_bits * scheme.n_bins // 2**32, low_bits), low_bits
        )
    bins = bins or {0: 2**32 - 1}
    source_bins = [
        next(probe for probe in (i, *scheme.probes[:, i]) if probe in bins)
        for i in range(scheme.n_bins)
    ]
    values = mix64(
        np.array(
            [bins[source_bin] + i * 2**32 for i, source_bin in enumerate(source_bins)]
        )
    ).tolist()
    packed = sum(
        value % 2**scheme.bits << i * scheme.bits for i, value in enumerate(values)
    )
    return "".join(
        f"{packed >> shift & 2**64 - 1:016x}"
        for shift in range(0, scheme.n_bins * scheme.bits, 64)
    )


def add_hex_fingerprints(docs, scheme: llm.Fingerprinter):
    return llm.add_fingerprints(docs, scheme).withColumn(
        "fingerprint", llm.fingerprint_hex("fingerprint")
    )


def compute_similarities(spark, pairs, scheme: llm.Fingerprinter) -> list[float]:
    pairs_df = make_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "no int, text string, other string",
    )
    fingerprints_df = llm.add_fingerprints(
        llm.add_fingerprints(pairs_df, scheme), scheme, text="other", into="second"
    )
    return [
        value
        for _, value in sorted(
            fingerprints_df.select(
                "no", llm.likeness("fingerprint", "second", scheme)
            ).collect()
        )
    ]


@pytest.mark.parametrize(
    "scheme",
    [llm.Fingerprinter(), llm.Fingerprinter(2, 96, 2)],
    ids=["default", "small"],
)
def test_fingerprints_match_reference(spark, scheme):
    texts = [prose(size, size) for size in (0, 1, 4, 5, 6, 30, 300, 5_000)]
    expected = [
        (doc_id, compute_reference_fingerprint(text, scheme))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted(
            add_hex_fingerprints(documents(spark, texts), scheme),
            "doc_id",
            "fingerprint",
        )
        == expected
    )


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize(
    "size", [24, 1_004], ids=["most bins empty", "most bins filled"]
)
def test_jaccard_similarity_estimate_is_unbiased(spark, bits, size):
    sequences = [words(size + (size - 4) // 4, seed) for seed in range(400)]
    pairs = [
        (" ".join(sequence[:size]), " ".join(sequence[-size:]))
        for sequence in sequences
    ]
    left, right = (brute_force.build_shingle_set(text, 5) for text in pairs[0])
    errors = np.array(
        compute_similarities(spark, pairs, llm.Fingerprinter(bits=bits))
    ) - len(left & right) / len(left | right)
    assert abs(errors.mean()) < 0.008
    assert errors.std() < (0.06 if bits == 1 else 0.045)


def test_similarity_is_one_for_equal_sets_and_near_zero_for_unrelated_sets(spark):
    text = prose(50, 0)
    pairs = [
        (text, text.replace(" ", "\n ").replace("a", "A")),
        (None, " "),
        ("", text),
        ("one", "two"),
    ]
    similarities = compute_similarities(
        spark,
        pairs + [(text, prose(50, seed)) for seed in range(1, 50)],
        llm.Fingerprinter(),
    )
    assert similarities[:2] == [1, 1]
    assert min(similarities[2:]) == 0 < max(similarities[2:]) < 0.06
    null_fingerprint_df = spark.sql(
        "SELECT array(1L) AS a, CAST(NULL AS array<bigint>) AS b"
    )
    assert null_fingerprint_df.select(llm.likeness("a", "b")).first() == (None,)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).selectExpr("*", "'mine' AS fingerprint")
    scheme = llm.Fingerprinter()
    expected = [
        (doc_id, compute_reference_fingerprint(text, scheme), "mine")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert collect_sorted(
        add_hex_fingerprints(docs, scheme), "doc_id", "fingerprint", "size"
    ) == sort_nulls_last(expected)
    assert llm.add_fingerprints(docs).columns == docs.columns


def test_handles_empty_input_and_rejects_invalid_sizes(spark):
    assert llm.add_fingerprints(documents(spark, [])).isEmpty()
    for invalid_kwargs in ({"bits": 3}, {"n_bins": 10}, {"shingle_words": 0}):
        with pytest.raises(ValueError, match="bits"):
            llm.Fingerprinter(**invalid_kwargs)

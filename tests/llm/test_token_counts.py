from __future__ import annotations

import random

import pytest
from tokenizers import AddedToken, Tokenizer

from flockwise import llm
from flockwise.llm import jobs
from flockwise.llm.kernels.splicing import SplicingEncoder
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


@pytest.fixture(scope="module")
def file():
    return jobs.tokenizer_file(jobs.BYTE_TOKENIZER)


def encode_with_library(tokenizer_path, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(str(tokenizer_path)).encode_batch_fast(
            texts, add_special_tokens=False
        )
    ]


def test_sample_document_counts_match_reference_tokenizer(spark, file):
    texts = load_sample_texts()
    rows_by_id = collect_by_key(jobs.token_counts(spark, get_sample_dir()))
    for (doc_id, text), ids in zip(
        texts.items(), encode_with_library(file, list(texts.values())), strict=True
    ):
        row = rows_by_id[doc_id]
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (
            len(text.encode()),
            len(ids),
            len(ids) > 512,
        )
    assert max(row["n_chunks"] for row in rows_by_id.values()) > 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize(("chunk", "overlap"), [(2, 1), (50, 7), (150, 90)])
def test_spliced_token_ids_match_full_text_encoding(name, chunk, overlap):
    rng = random.Random(0)
    tokenizer_path = jobs.tokenizer_file(name)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "'",
        "'ll",
        "l",
        "s",
        "the",
        "é",
        "😀",
        "漢字",
        "12",
        "!?",
    ]
    parts += ["<|endoftext|>", "<|"]
    texts = [
        "".join(rng.choices([*parts, "a" * 40, " " * 33], k=rng.randint(0, 300)))
        for _ in range(60)
    ]
    encoder = SplicingEncoder(
        tokenizer_path.read_text(encoding="utf-8"), chunk, overlap
    )
    spliced_ids = [
        [token for ids, _ in encoder.runs(text) for token in ids] for text in texts
    ]
    assert spliced_ids == encode_with_library(tokenizer_path, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize(
    "added", [[], ["the the"], ["s."], ["hes"], [AddedToken("12", rstrip=True)]]
)
def test_single_chunk_counts_match_reference_tokenizer_with_added_tokens(name, added):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(str(jobs.tokenizer_file(name)))
    tokenizer.add_tokens(added)
    parts = [
        *"    \n\t\x1c\x85\xa0\u2028\0'sSéí×.,😀",
        "'ll",
        "the",
        "12",
        "!?",
        "<|endoftext|>",
        "<|",
        "a" * 40,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(2_000)]
    encoder = SplicingEncoder(tokenizer.to_str(), 16_384, 256)
    expected = [
        len(encoding)
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    assert [encoder.count(text)[0] for text in texts] == expected


def test_overlap_widens_only_when_it_contains_no_boundary(spark, file):
    texts = [
        prose(2_000, 0),
        f"{prose(100, 1)} {'ab' * 5_000} {prose(5_000, 2)}",
        "x" * 30_000,
    ]
    result_df = llm.count_tokens(
        documents(spark, texts), file, chunk_chars=1_000, overlap_chars=150
    )
    counts = [len(ids) for ids in encode_with_library(file, texts)]
    expected = [
        (0, counts[0], True, False),
        (1, counts[1], True, True),
        (2, counts[2], False, True),
    ]
    assert (
        collect_sorted(
            result_df, "doc_id", "n_tokens", "n_chunks > 1", "n_widenings > 0"
        )
        == expected
    )


def test_handles_edge_case_rows(spark, file):
    doc_ids, texts = zip(*((doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS))
    counts = map(len, encode_with_library(file, list(texts)))
    expected = [
        (doc_id, len(text.encode()), count, "mine")
        for doc_id, text, count in zip(doc_ids, texts, counts)
    ]
    assert collect_sorted(
        llm.count_tokens(make_edge_case_documents(spark), file),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "size",
    ) == sort_nulls_last(expected)


def test_handles_empty_input_and_rejects_invalid_overlap(spark, file):
    assert llm.count_tokens(documents(spark, []), file).isEmpty()
    with pytest.raises(ValueError, match="overlap"):
        llm.count_tokens(documents(spark, []), file, chunk_chars=10, overlap_chars=10)

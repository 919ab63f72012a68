from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flockwise import llm
from flockwise.llm import jobs
from flockwise.llm.kernels.anchored_windows import WindowAligner
from flockwise.llm.kernels.vocabularies import read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    documents,
    sort_nulls_last,
    collect_sorted,
    prose,
    get_sample_dir,
    load_sample_texts,
)

# Bytes that a byte-level vocabulary maps to their own code points. The rest map to consecutive code points from 256.
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}

COUNT_COLUMNS = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"


def files() -> list:
    return [
        jobs.tokenizer_file(name) for name in (jobs.BYTE_TOKENIZER, jobs.PIECE_MODEL)
    ]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_file(str(files()[0]))
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=str(files()[1]))


def compute_reference_alignment(
    text: str | None,
) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Align the two tokenizations byte by byte and return both token counts, the groups and the links."""
    byte_tokenizer, sp_model = libraries()
    encoded = byte_tokenizer.encode(f" {text or ''}", add_special_tokens=False)
    b_ids = sp_model.encode(text or "")
    a_ids = encoded.ids
    a_tokens = [bytes(map(CHAR_TO_BYTE.get, token)) for token in encoded.tokens]
    pieces = zip(sp_model.is_byte(b_ids), sp_model.id_to_piece(b_ids))
    b_tokens = [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()
        for is_byte, piece in pieces
    ]
    if not text or {b"".join(a_tokens), b"".join(b_tokens)} != {f" {text}".encode()}:
        return 0, 0, [], []
    byte_to_token = (
        [i for i, token in enumerate(tokens) for _ in token]
        for tokens in (a_tokens, b_tokens)
    )
    links = [(a_ids[i], b_ids[j]) for i, j in sorted(set(zip(*byte_to_token)))]
    end_offsets = [
        list(accumulate(map(len, tokens))) for tokens in (a_tokens, b_tokens)
    ]
    shared_ends = set(end_offsets[0]) & set(end_offsets[1])
    serialized_groups = (
        "".join(
            f"{token_id}{';' if end in shared_ends else ','}"
            for token_id, end in zip(ids, ends)
        ).split(";")[:-1]
        for ids, ends in zip((a_ids, b_ids), end_offsets)
    )
    return (
        len(a_tokens),
        len(b_tokens),
        [f"{a_group}|{b_group}" for a_group, b_group in zip(*serialized_groups)],
        links,
    )


def compute_reference_scores(texts) -> list[tuple]:
    alignments = [compute_reference_alignment(text) for text in texts]
    doc_freq = Counter(pair for *_, links in alignments for pair in set(links))
    max_doc_freq = defaultdict(int)
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)

    def build_row(n_a: int, n_b: int, groups: list[str], links: list) -> tuple:
        n_best = sum(doc_freq[link] == max_doc_freq[link[0]] for link in links)
        return (
            n_a,
            n_b,
            len(groups),
            len(links),
            n_best,
            sum(map(doc_freq.get, links)),
            ";".join(groups),
        )

    return [build_row(*alignment) for alignment in alignments]


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    parts = [
        *"     \n\t\0\xa0'sé漢😀.1",
        "  ",
        "the",
        "ing",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(count)] + [
        "a ▁ b",
        " ",
        "x",
    ]


def test_sample_alignment_matches_reference(spark):
    texts = load_sample_texts()
    rows = zip(texts, compute_reference_scores(texts.values()), strict=True)
    expected = [
        (doc_id, *counts, groups and sha256(groups.encode()).hexdigest())
        for doc_id, (*counts, groups) in rows
    ]
    assert collect_sorted(jobs.token_alignment(spark, get_sample_dir()), "*") == sorted(
        expected
    )


def test_scores_match_reference_when_pairs_exceed_broadcast_limit(spark, limits):
    limits(broadcast_rows=10, group_rows=20)
    texts = make_edge_case_texts(300)
    scored = llm.score_links(llm.align_tokens(documents(spark, texts), *files()))
    expected = [
        (doc_id, *row) for doc_id, row in enumerate(compute_reference_scores(texts))
    ]
    assert collect_sorted(scored, "doc_id", *COUNT_COLUMNS, "groups") == expected
    assert expected[300][1:] == (0, 0, 0, 0, 0, 0, "")


@pytest.mark.parametrize("memo_windows", [0, 20, 100_000])
def test_window_cache_preserves_results_and_avoids_realignment(memo_windows):
    aligner = WindowAligner(*map(read_vocabulary, files()), memo_windows)
    texts = make_edge_case_texts(200)
    for batch in (texts[:120], [""], texts[80:]):
        assert aligner.align(pa.array(batch))[4].to_pylist() == [
            ";".join(compute_reference_alignment(t)[2]) for t in batch
        ]
    n_aligned_before = aligner.n_aligned
    aligner.align(pa.array(texts))
    assert (aligner.n_aligned == n_aligned_before) == (memo_windows > n_aligned_before)


def test_count_pairs_uses_document_frequency_and_marks_ties_as_best(spark):
    texts = [prose(30, 1), prose(30, 1), prose(40, 2), None]
    doc_freq = Counter(
        pair for text in texts for pair in set(compute_reference_alignment(text)[3])
    )
    max_doc_freq = {
        a_id: count
        for (a_id, _), count in sorted(doc_freq.items(), key=lambda item: item[1])
    }
    result = llm.count_pairs(llm.align_tokens(documents(spark, texts), *files()))
    expected = sorted(
        (*pair, count, count == max_doc_freq[pair[0]])
        for pair, count in doc_freq.items()
    )
    assert collect_sorted(result, "a_id", "b_id", "n_docs", "is_best") == expected


def test_byte_level_ids_match_tokenizers_library_across_unicode():
    vocabulary = read_vocabulary(files()[0])
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    # A character's class (letter, digit or whitespace) determines whether the following apostrophe starts a new word.
    texts = [
        "".join(f"a{chr(code)}'s\n\n{chr(code)}" for code in code_points[offset::64])
        for offset in range(64)
    ]
    texts.append(" " * 1_100_000 + "<|endoftext|>")
    expected = libraries()[0].encode_batch_fast(texts, add_special_tokens=False)
    assert all(
        vocabulary.encode(text) == encoding.ids
        for text, encoding in zip(texts, expected, strict=True)
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).selectExpr(
        "*", "'mine' AS pairs", "'mine' AS n_best", "'mine' AS given"
    )
    scored = llm.score_links(llm.align_tokens(docs, *files()).drop("groups"))
    ids, texts, *_ = zip(*EDGE_CASE_ROWS)
    expected = [
        (doc_id, *counts, "mine", "mine")
        for doc_id, (*counts, _) in zip(ids, compute_reference_scores(texts))
    ]
    assert collect_sorted(
        scored, "doc_id", *COUNT_COLUMNS, "row", "given"
    ) == sort_nulls_last(expected)


def test_handles_empty_input_and_rejects_unsupported_vocabularies(spark):
    assert llm.score_links(llm.align_tokens(documents(spark, []), *files())).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        llm.align_tokens(
            documents(spark, []), jobs.tokenizer_file("word_bpe_49k.json"), files()[1]
        )

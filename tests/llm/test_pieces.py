from __future__ import annotations

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from flockwise import llm
from flockwise.llm import jobs
from flockwise.llm.kernels.piece_codec import PieceCodec
from tests.llm.corpus import (
    make_edge_case_documents,
    collect_by_key,
    documents,
    collect_sorted,
    get_sample_dir,
    load_sample_texts,
)
from tests.support.frames import make_df


@pytest.fixture(scope="module")
def model_file():
    return jobs.tokenizer_file(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def codec(model_file) -> PieceCodec:
    return PieceCodec(model_file.read_bytes())


def assert_matches_library(
    codec: PieceCodec, library: SentencePieceProcessor, texts: list[str]
) -> None:
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(encoded).to_pylist() == [
        library.decode(token_ids) for token_ids in encoded.to_pylist()
    ]


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece unigram model protobuf with the given piece scores and no normalization."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(text, score, 1) for text, score in scores.items()
    )


def test_sample_document_token_ids_match_sentencepiece(spark, library):
    actual = collect_by_key(jobs.sentence_pieces(spark, get_sample_dir()))
    for doc_id, text in load_sample_texts().items():
        token_ids = library.encode(text)
        assert actual[doc_id] == {
            "doc_id": doc_id,
            "n_tokens": len(token_ids),
            "round_trip": True,
            "token_ids": token_ids,
        }


def test_piece_sequences_and_repeated_characters_match_sentencepiece(codec, library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(259, library.get_piece_size())
    ]
    texts = pieces + ["".join(rng.choices(pieces, k=20)) for _ in range(1_000)]
    texts += [char * size + "x" for char in " -=a\n" for size in range(70)] + [
        "ab" * 20_000
    ]
    assert_matches_library(codec, library, texts)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text(" ▁ae\n\0é😀𝕏"), min_size=1, max_size=4))
def test_arbitrary_text_matches_sentencepiece(codec, library, texts):
    assert_matches_library(codec, library, texts)


def test_unigram_model_selects_highest_scoring_segmentation():
    rng = random.Random(0)
    pieces = {
        rng.choice(["", "▁"]) + "".join(rng.sample("abcde", rng.randint(2, 4)))
        for _ in range(90)
    }
    model = build_unigram_model(
        {piece: -rng.uniform(2, 9) for piece in sorted(pieces | set("▁abcde"))}
    )
    texts = ["".join(rng.choices("abcde abcde?é", k=size)) for size in range(200)]
    assert_matches_library(
        PieceCodec(model), SentencePieceProcessor(model_proto=model), texts
    )


def test_edge_case_rows_round_trip(spark, model_file):
    docs = make_edge_case_documents(spark)
    encoded_df = llm.encode_pieces(docs, model_file).withColumnRenamed(
        "text", "original"
    )
    decoded_df = llm.decode_pieces(encoded_df, model_file)
    checks = (
        "text = coalesce(original, '')",
        "round_trip",
        "n_tokens = size(token_ids)",
        "`odd.name here`",
    )
    assert (
        collect_sorted(decoded_df, *checks)
        == [(True, True, True, "mine")] * docs.count()
    )


def test_decodes_null_special_and_invalid_token_ids(spark, model_file, library):
    hello_ids = library.encode("Hello")
    unk_text = library.decode([0])
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [None],
        [-5],
        [10**6],
        [library.piece_to_id("<0xFF>")],
    ]
    decoded_df = llm.decode_pieces(
        make_df(spark, enumerate(id_lists), "id int, token_ids array<int>"), model_file
    )
    assert [text for _, text in collect_sorted(decoded_df, "id", "text")] == [
        "",
        "",
        "Hello",
        unk_text,
        unk_text,
        unk_text,
        "�",
    ]


def test_empty_input_returns_no_rows(spark, model_file):
    assert llm.decode_pieces(
        llm.encode_pieces(documents(spark, []), model_file), model_file
    ).isEmpty()

"""Tokenizers whose tokens are byte strings, so token offsets can be computed from the ids alone."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

# Regex that a byte-level tokenizer uses to split text into words.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A byte-level vocabulary represents non-printable bytes as code points starting at 256.
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet()))), 256)
)
# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class ByteBpe:
    """A ``tokenizers`` byte-level BPE run through ``tiktoken``, which produces the same ids faster."""

    definition: str
    spellings: list[bytes]
    specials: dict[str, int]

    @classmethod
    def of(cls, tokenizer_json: str) -> ByteBpe | None:
        """Build the vocabulary, or return ``None`` unless ranking merges by token id provably matches the merge list.

        The two are equivalent if ids increase in merge order and every token, taken as a word, encodes to itself.
        """
        if not _is_plain_byte_level(tokenizer := load_plain_tokenizer(tokenizer_json)):
            return None
        model = json.loads(tokenizer_json)["model"]
        added_tokens = tokenizer.get_added_tokens_decoder()
        vocab = {
            token: token_id
            for token, token_id in model["vocab"].items()
            if token_id not in added_tokens
        }
        merged_ids = [
            vocab.get("".join(pair).replace(" ", ""), -1) for pair in model["merges"]
        ]
        ids_increase = all(
            prev_id < next_id for prev_id, next_id in pairwise(merged_ids)
        )
        tokens_round_trip = all(
            len(tokens) == 1 for tokens in map(tokenizer.model.tokenize, vocab)
        )
        if not (
            ids_increase
            and tokens_round_trip
            and vocab.keys() >= set(ByteLevel.alphabet())
        ):
            return None
        id_to_bytes = {
            token_id: token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        special_tokens = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        return cls(
            tokenizer_json,
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            special_tokens,
        )

    def encode(self, text: str, *, read_specials: bool = False) -> list[int]:
        """Encode a text to token ids. Special tokens are treated as plain text unless ``read_specials`` is set."""
        try:
            return self._fast.encode(
                text,
                allowed_special="all" if read_specials else set(),
                disallowed_special=(),
            )
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive whitespace characters.
            tokenizer = load_plain_tokenizer(self.definition)
            tokenizer.encode_special_tokens = not read_specials
            return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_spaced(self, texts: Sequence[str]) -> list[Sequence[int]]:
        """Encode each text with a leading space."""
        return [self.encode(f" {text}") for text in texts]

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        special_ids = set(self.specials.values())
        ranks = {
            token: token_id
            for token_id, token in enumerate(self.spellings)
            if token and token_id not in special_ids
        }
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.specials,
        )


@dataclass(frozen=True)
class SentencePieces:
    """A SentencePiece model that automatically prepends a space to every text."""

    model: bytes
    spellings: list[bytes]

    @classmethod
    def of(cls, model: bytes) -> SentencePieces:
        processor = SentencePieceProcessor(model_proto=model)

        def id_to_bytes(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )

        return cls(
            model, [id_to_bytes(token_id) for token_id in range(processor.vocab_size())]
        )

    def encode_spaced(self, texts: Sequence[str]) -> list[Sequence[int]]:
        """Encode each text with a leading space."""
        return self._library.encode(list(texts), num_threads=1)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)


Vocabulary = ByteBpe | SentencePieces


def read_vocabulary(file: str | Path) -> Vocabulary:
    """Load a byte-level BPE from a ``.json`` file, or a SentencePiece model from any other file."""
    if Path(file).suffix != ".json":
        return SentencePieces.of(Path(file).read_bytes())
    if vocabulary := ByteBpe.of(Path(file).read_text(encoding="utf-8")):
        return vocabulary
    raise ValueError(f"{file} is no plain byte-level BPE")


def load_plain_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a ``tokenizers.Tokenizer`` with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not (isinstance(pre_tokenizer, ByteLevel) and isinstance(model, BPE)):
        return False
    context_sensitive = any(
        token.lstrip or token.rstrip or token.single_word for token in added_tokens
    )
    unsupported = (
        tokenizer.normalizer is not None,
        pre_tokenizer.add_prefix_space,
        model.dropout,
        model.ignore_merges,
        context_sensitive,
    )
    return (
        pre_tokenizer.use_regex
        and all(token.special for token in added_tokens)
        and not any(unsupported)
    )

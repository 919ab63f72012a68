"""Tokenize a text in overlapping chunks, producing the same tokens as encoding it in one call.

A tokenizer first splits a text into words from left to right, then encodes each word independently. The next
word boundary depends only on the text after the previous one. So once two chunks share a boundary, they match
from there on, and only the words at the end of a chunk can be affected by the text that follows it.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
from tokenizers import Encoding, Tokenizer

from flockwise.kernels.ragged import sizes_to_offsets
from flockwise.llm.kernels.vocabularies import ByteBpe, load_plain_tokenizer

# Number of trailing words in a chunk that the following text could extend or split differently.
_OPEN_WORDS = 3
# Non-leading bytes of a multi-byte UTF-8 character.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class _Chunk(NamedTuple):
    start: int
    end: int
    ids: list[int]
    encoding: Encoding | None = None


class _GenericChunkEncoder:
    """Chunk encoder for any tokenizer, using the offsets and word indices reported by ``tokenizers``."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    @cached_property
    def _library(self) -> Tokenizer:
        return load_plain_tokenizer(self._definition)

    def encode(self, text: str, start: int, end: int) -> _Chunk:
        encoding = self._library.encode(text[start:end], add_special_tokens=False)
        return _Chunk(start, end, encoding.ids, encoding)

    def stable_cuts(
        self, text: str, chunk: _Chunk, start: int, end: int
    ) -> dict[int, int]:
        """Return ``{character offset: token index}`` for word boundaries that text outside the span cannot affect."""

        def char_offset(token_idx: int) -> int:
            return chunk.start + chunk.encoding.token_to_chars(token_idx)[0]

        token_indices = range(1, len(chunk.ids))
        token_to_word = chunk.encoding.token_to_word
        lo, hi = (
            bisect(token_indices, bound, key=char_offset) for bound in (start, end)
        )
        word_starts = [
            i for i in token_indices[lo:hi] if token_to_word(i) != token_to_word(i - 1)
        ]
        return {char_offset(i): i for i in word_starts[:-_OPEN_WORDS]}


class _ByteLevelChunkEncoder:
    """Chunk encoder for byte-level BPE. Tokens concatenate to the input, so offsets are derived from token ids."""

    def __init__(self, vocabulary: ByteBpe) -> None:
        self._vocabulary = vocabulary
        self._n_chars = np.array(
            [
                len(token.translate(None, _UTF8_CONTINUATION_BYTES))
                for token in vocabulary.spellings
            ]
        )

    def encode(self, text: str, start: int, end: int) -> _Chunk:
        return _Chunk(
            start, end, self._vocabulary.encode(text[start:end], read_specials=True)
        )

    def stable_cuts(
        self, text: str, chunk: _Chunk, start: int, end: int
    ) -> dict[int, int]:
        """See :meth:`_GenericChunkEncoder.stable_cuts`."""
        offsets = chunk.start + sizes_to_offsets(self._n_chars[chunk.ids])[:-1]
        token_bytes = self._vocabulary.spellings
        span_indices = np.flatnonzero((offsets > start) & (offsets < end)).tolist()
        starts = {
            int(offsets[i]): i
            for i in span_indices
            if token_bytes[chunk.ids[i]][0] not in _UTF8_CONTINUATION_BYTES
        }
        return {
            offset: i
            for offset, i in starts.items()
            if _is_safe_boundary(*text[offset - 1 : offset + 1])
        }


def _is_safe_boundary(prev_char: str, next_char: str) -> bool:
    """Return whether the byte-level pre-tokenizer is guaranteed to split between two characters.

    A word can only include a space as its prefix, and a letter in a word can only be followed by letters.
    """
    if next_char in " \n":
        return not prev_char.isspace()
    return prev_char.isalpha() and next_char.isprintable() and not next_char.isalpha()


class SplicingEncoder:
    """Tokenize about ``chunk_chars`` characters at a time, extending a chunk as needed to reach a stable boundary."""

    def __init__(
        self, tokenizer_json: str, chunk_chars: int, overlap_chars: int
    ) -> None:
        if not 0 < overlap_chars < chunk_chars:
            raise ValueError("the overlap must be positive and shorter than a chunk")
        self._chunk_chars = chunk_chars
        self._overlap_chars = overlap_chars
        vocabulary = ByteBpe.of(tokenizer_json)
        added_tokens = (
            load_plain_tokenizer(tokenizer_json).get_added_tokens_decoder().values()
        )
        self._words = (
            _ByteLevelChunkEncoder(vocabulary)
            if vocabulary
            else _GenericChunkEncoder(tokenizer_json)
        )
        self._margin = max((len(token.content) for token in added_tokens), default=0)

    def count(self, text: str) -> tuple[int, int, int]:
        """Return the number of tokens, chunks and overlap extensions."""
        run_stats = [(len(ids), n_extensions) for ids, n_extensions in self.runs(text)]
        return (
            sum(n_tokens for n_tokens, _ in run_stats),
            len(run_stats),
            sum(n_extensions for _, n_extensions in run_stats),
        )

    def runs(self, text: str) -> Iterator[tuple[list[int], int]]:
        """Yield consecutive runs of token ids, each with the number of times its trailing overlap was extended."""
        left = self._words.encode(text, 0, self._chunk_chars)
        run_start = 0
        overlap_start = left.end - self._overlap_chars
        n_extensions = 0
        while left.end < len(text):
            right = self._words.encode(
                text, overlap_start, left.end + self._chunk_chars - self._overlap_chars
            )
            if boundary := self._common_cut(text, left, right, run_start):
                yield left.ids[run_start : boundary[0]], n_extensions
                left, run_start = right, boundary[1]
                overlap_start = left.end - self._overlap_chars
                n_extensions = 0
            else:
                left = self._words.encode(
                    text, left.start, 2 * left.end - overlap_start
                )
                n_extensions = n_extensions + 1
        yield left.ids[run_start:], n_extensions

    def _common_cut(
        self, text: str, left: _Chunk, right: _Chunk, run_start: int
    ) -> tuple[int, int] | None:
        """Return each chunk's token index at the last shared stable boundary, if the preceding word's tokens match."""
        # Either end of the overlap may have split a special token.
        span = right.start + self._margin, left.end - self._margin
        left_boundaries, right_boundaries = (
            self._words.stable_cuts(text, chunk, *span) for chunk in (left, right)
        )
        shared = sorted(left_boundaries.keys() & right_boundaries.keys())[-2:]
        if len(shared) < 2:
            return None
        (left_start, left_end), (right_start, right_end) = map(
            left_boundaries.get, shared
        ), map(right_boundaries.get, shared)
        is_match = (
            left_end >= run_start
            and left.ids[left_start:left_end] == right.ids[right_start:right_end]
        )
        return (left_end, right_end) if is_match else None

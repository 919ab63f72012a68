"""Align two tokenisations of the same texts, window by window.

An *anchor* is a byte offset where both tokenisations start a token with a space. No token crosses an anchor, so the
tokens between two anchors (a *window*) can be aligned from their ids alone. Most windows are single words, so they
repeat often.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flockwise.kernels.ragged import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
)
from flockwise.llm.kernels.vocabularies import Vocabulary

# An id pair is packed into one integer, with the first id shifted left by this many bits.
TOKEN_ID_BITS = 21

_MEMO_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "groups": pa.string(),
        "n_groups": pa.int64(),
        "links": pa.list_(pa.int64()),
    }
)
# Separator between the two id sequences in a cache key. No valid id has this byte pattern.
_NO_ID = b"\xff" * 4


class TokenSequences(NamedTuple):
    """Concatenated token ids of several texts or windows, with the length of each sequence."""

    ids: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> TokenSequences:
        return TokenSequences(
            self.ids[
                concat_ranges(
                    sizes_to_offsets(self.sizes)[indices], self.sizes[indices]
                )
            ],
            self.sizes[indices],
        )

    def emptied_unless(self, keep_mask: np.ndarray) -> TokenSequences:
        return TokenSequences(
            self.ids[keep_mask.repeat(self.sizes)], self.sizes * keep_mask
        )

    def as_bytes(self) -> pa.Array:
        offsets = (self.ids.itemsize * sizes_to_offsets(self.sizes)).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(self.sizes),
            [None, *map(pa.py_buffer, (offsets, self.ids))],
        )


class _VocabularyArrays:
    """A vocabulary with its token properties stored as arrays indexed by token id."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._spellings = pa.array(vocabulary.spellings, pa.binary())
        self.lengths = pc.binary_length(self._spellings).to_numpy()
        self.is_spaced = np.array(
            [token_bytes.startswith(b" ") for token_bytes in vocabulary.spellings]
        )
        self.decimals = pa.array(np.arange(len(self.lengths))).cast(pa.string())

    def encode(self, texts: Sequence[str]) -> TokenSequences:
        encoded = self._vocabulary.encode_spaced(texts)
        sizes = np.fromiter(map(len, encoded), np.int64)
        return TokenSequences(
            np.fromiter(chain.from_iterable(encoded), np.int32, sizes.sum()), sizes
        )

    def spells(self, tokens: TokenSequences, expected: pa.Array) -> np.ndarray:
        decoded = pc.binary_join(
            to_list_array(self._spellings.take(tokens.ids), tokens.sizes), b""
        )
        return np.asarray(pc.equal(decoded, expected))


class WindowAligner:
    """Aligns blocks of texts, caching up to ``memo_windows`` window alignments across blocks."""

    def __init__(
        self, first: Vocabulary, second: Vocabulary, memo_windows: int
    ) -> None:
        self._sides = (_VocabularyArrays(first), _VocabularyArrays(second))
        self._memo_windows = memo_windows
        self._memo = pa.RecordBatch.from_pylist([], _MEMO_SCHEMA)
        self._uses = np.zeros(0)
        self.n_aligned = 0

    def align(self, texts: pa.Array) -> tuple:
        """Return per text: both token counts, group and link counts, serialized groups, id pairs and links per pair."""
        strings = texts.to_pylist()
        expected = pc.binary_join_element_wise(" ", texts, "").cast(pa.binary())
        encoded = [vocab.encode(strings) for vocab in self._sides]
        is_valid = pc.binary_length(texts).to_numpy() > 0
        for vocab, tokens in zip(self._sides, encoded, strict=True):
            is_valid &= vocab.spells(tokens, expected)
        first, second = (tokens.emptied_unless(is_valid) for tokens in encoded)

        windows, windows_per_text = self._windows(first, second)
        aligned = self._recall(*windows)
        n_groups = row_sums(aligned["n_groups"].to_numpy(), windows_per_text)
        n_links = row_sums(
            aligned["links"].value_lengths().to_numpy(), windows_per_text
        )
        groups = pc.binary_join(to_list_array(aligned["groups"], windows_per_text), ";")
        return (
            first.sizes,
            second.sizes,
            n_groups,
            n_links,
            groups,
            *_count_links(aligned["links"].flatten(), n_links),
        )

    def _windows(
        self, *encoded: TokenSequences
    ) -> tuple[list[TokenSequences], np.ndarray]:
        """Split both tokenisations at their anchors, and return the windows and the window count per text.

        Every text starts with a space, so it always starts at an anchor.
        """
        starts = [
            sizes_to_offsets(vocab.lengths[tokens.ids])
            for vocab, tokens in zip(self._sides, encoded, strict=True)
        ]
        space_indices = [
            np.flatnonzero(vocab.is_spaced[tokens.ids])
            for vocab, tokens in zip(self._sides, encoded, strict=True)
        ]
        boundary_counts = np.zeros(starts[0][-1], np.uint8)
        for offsets, indices in zip(starts, space_indices, strict=True):
            boundary_counts[offsets[indices]] += 1
        anchor_indices = [
            indices[boundary_counts[offsets[indices]] == 2]
            for offsets, indices in zip(starts, space_indices, strict=True)
        ]
        windows = [
            TokenSequences(ids, np.diff(anchors, append=len(ids)))
            for (ids, _), anchors in zip(encoded, anchor_indices, strict=True)
        ]
        return windows, np.diff(
            anchor_indices[0].searchsorted(sizes_to_offsets(encoded[0].sizes))
        )

    def _recall(self, first: TokenSequences, second: TokenSequences) -> pa.RecordBatch:
        """Return the alignment of every window, computing only cache misses, once per distinct key."""
        keys = pc.binary_join_element_wise(first.as_bytes(), second.as_bytes(), _NO_ID)
        # Dictionary encoding assigns codes in order of first appearance, so cached keys keep their indices.
        encoded_keys = pa.concat_arrays([self._memo["key"], keys]).dictionary_encode()
        n_cached = len(self._memo)
        codes = encoded_keys.indices.to_numpy()[n_cached:]
        window_by_code = np.zeros(len(encoded_keys.dictionary), np.intp)
        window_by_code[codes] = np.arange(len(codes))
        misses = window_by_code[n_cached:]
        new_entries = pa.record_batch(
            [
                keys.take(misses),
                *self._align_windows(first.take(misses), second.take(misses)),
            ],
            _MEMO_SCHEMA,
        )
        entries = pa.concat_batches([self._memo, new_entries])
        self.n_aligned += len(misses)

        use_counts = np.bincount(codes, minlength=len(entries)) + np.pad(
            self._uses, (0, len(misses))
        )
        most_used = np.argsort(-use_counts)[: self._memo_windows]
        self._memo, self._uses = entries.take(most_used), use_counts[most_used]
        return entries.drop_columns("key").take(codes)

    def _align_windows(self, first: TokenSequences, second: TokenSequences) -> list:
        """Align windows by byte offset. Each token boundary ends a link, and a shared boundary also ends a group."""
        ends = [
            vocab.lengths[tokens.ids].cumsum()
            for vocab, tokens in zip(self._sides, (first, second), strict=True)
        ]
        is_token_end = np.zeros((2, ends[0].max(initial=0) + 1), bool)
        is_token_end[0, ends[0]] = is_token_end[1, ends[1]] = True
        link_ends = np.flatnonzero(is_token_end[0] | is_token_end[1])
        is_token_end = is_token_end[:, link_ends]
        cumulative_counts = is_token_end.cumsum(axis=1)
        is_shared = is_token_end[0] & is_token_end[1]
        first_indices, second_indices = cumulative_counts - is_token_end
        links = (
            first.ids[first_indices].astype(np.int64) << TOKEN_ID_BITS
            | second.ids[second_indices]
        )

        n_links = np.diff(
            link_ends.searchsorted(ends[0][first.sizes.cumsum() - 1], side="right"),
            prepend=0,
        )
        n_groups = row_sums(is_shared, n_links)
        id_strings = [
            pc.binary_join(
                to_list_array(
                    vocab.decimals.take(tokens.ids),
                    np.diff(counts[is_shared], prepend=0),
                ),
                ",",
            )
            for vocab, tokens, counts in zip(
                self._sides, (first, second), cumulative_counts, strict=True
            )
        ]
        groups = pc.binary_join(
            to_list_array(pc.binary_join_element_wise(*id_strings, "|"), n_groups), ";"
        )
        return [groups, n_groups, to_list_array(links, n_links)]


def _count_links(
    links: pa.Array, links_per_text: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return each text's distinct id pairs in ascending order, and the link count of each pair."""
    keys = (
        np.repeat(np.arange(len(links_per_text)) << 2 * TOKEN_ID_BITS, links_per_text)
        | links.to_numpy()
    )
    keys, n_links = np.unique(keys, return_counts=True)
    sizes = np.bincount(keys >> 2 * TOKEN_ID_BITS, minlength=len(links_per_text))
    return to_list_array(keys & ((1 << 2 * TOKEN_ID_BITS) - 1), sizes), to_list_array(
        n_links.astype(np.int32), sizes
    )

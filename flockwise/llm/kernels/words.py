"""Split a block of texts into words and hash them, without allocating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flockwise.kernels.ragged import sizes_to_offsets, concat_ranges, row_sums
from flockwise.llm.kernels.arrays import GOLDEN_GAMMA, sliding_uint64_view, mix64

WHITE_SPACE = b" \t\n\v\f\r"
SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a block of texts, stored as offsets and lengths into ``data`` with a word count per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Words may be of any length."""
        hashes = mix64(
            self._first_bytes(self.starts, self.lengths)
        ) + self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        n_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_chunks)
        offsets = 8 * concat_ranges(1, n_chunks)
        chunks = self._first_bytes(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        hashes[long_words] += row_sums(
            mix64(mix64(chunks) + offsets.view(np.uint64)), n_chunks, np.uint64
        )
        return mix64(hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, including duplicates, and the shingle count per text."""
        # Pad texts with fewer than ``width`` words so the whole text forms a single shingle.
        padding = np.where(self.per_text > 0, np.maximum(width - self.per_text, 0), 0)
        hashes = np.insert(self.hashes(), np.repeat(self.per_text.cumsum(), padding), 0)
        rolling_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
        for offset in range(width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += hashes[offset : offset + len(rolling_hashes)]
        n_windows = np.maximum(self.per_text + padding - width + 1, 0)
        return (
            rolling_hashes[
                concat_ranges(sizes_to_offsets(self.per_text + padding)[:-1], n_windows)
            ],
            n_windows,
        )

    def _first_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            sliding_uint64_view(self.data)[starts]
            & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Lowercase A-Z and split on the ASCII ``separators``, replacing them with spaces. Texts must be non-null."""
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    padded = pc.binary_join_element_wise(" ", texts, " ", "")
    text_offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(
        (padded.buffers()[2][: text_offsets[-1]].to_pybytes() + b" " * 8).translate(
            translation_table
        ),
        np.uint8,
    )
    in_word = data != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2].copy()
    return Words(
        data,
        starts,
        boundaries[1::2] - starts,
        np.diff(np.searchsorted(starts, text_offsets)),
    )

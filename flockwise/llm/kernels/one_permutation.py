"""One-permutation MinHash signatures, which hash each shingle only once.

See Li, Owen and Zhang, "One permutation hashing", 2012; Shrivastava, "Optimal densification for fast and accurate
minwise hashing", 2017; and Li and König, "b-bit minwise hashing", 2010.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from flockwise.llm.kernels.arrays import mix64
from flockwise.llm.kernels.words import split_words

# Sentinel for an empty bin, larger than any of the 32-bit hash values that bins hold.
EMPTY = np.uint64(1 << 32)


@dataclass(frozen=True)
class Fingerprinter:
    """Computes b-bit MinHash fingerprints over shingles of ``shingle_words`` words: ``n_bins`` bins of ``bits`` bits."""

    shingle_words: int = 5
    n_bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 1 <= self.n_bins <= 1_024
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "give at least one word per shingle, 1 to 1024 bins, and 1, 2, 4, 8 or 16 bits"
            )
        if self.n_bins * self.bits % 64:
            raise ValueError("the bins must fill whole words of 64 bits")

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Return each text's fingerprint as a row of 64-bit words."""
        shingles, sizes = split_words(texts).shingles(self.shingle_words)
        return self.packed(self.densified(self.binned(mix64(shingles), sizes)))

    def binned(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Bin hashes by their upper 32 bits and keep the minimum of the lower 32 bits in each bin."""
        min_hashes = np.full((len(sizes), self.n_bins), EMPTY)
        bins = ((hashes >> 32) * np.uint64(self.n_bins) >> 32).view(np.int64)
        np.minimum.at(
            min_hashes.ravel(),
            bins + np.repeat(self.n_bins * np.arange(len(sizes)), sizes),
            hashes & (EMPTY - 1),
        )
        # Give all empty sets the same placeholder element so that they match only each other.
        min_hashes[sizes == 0, 0] = EMPTY - 1
        return min_hashes

    def densified(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its random probe sequence, which all sets share."""
        dense, (rows, bins) = min_hashes.copy(), np.nonzero(min_hashes == EMPTY)
        for source_bins in self.probes:
            if not len(rows):
                break
            dense[rows, bins] = values = min_hashes[rows, source_bins[bins]]
            rows = rows[values == EMPTY]
            bins = bins[values == EMPTY]
        return dense

    def packed(self, dense: np.ndarray) -> np.ndarray:
        """Pack the low bits of each bin. Rehashing with the bin index avoids correlated collisions in copied bins."""
        low_bits = mix64(
            dense + (np.arange(self.n_bins, dtype=np.uint64) << 32)
        ) & np.uint64((1 << self.bits) - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return (low_bits.reshape(len(dense), -1, len(shifts)) << shifts).sum(
            axis=2, dtype=np.uint64
        )

    @cached_property
    def probes(self) -> np.ndarray:
        """Probe sequences with shape (attempt, bin). Each is a permutation of the bins, so probing terminates."""
        return (
            mix64(np.arange(self.n_bins**2))
            .reshape(self.n_bins, self.n_bins)
            .argsort(axis=0)
        )

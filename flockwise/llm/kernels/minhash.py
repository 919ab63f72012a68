"""Shingle sets, MinHash signatures, LSH band keys and odd sketches for near-duplicate detection.

Odd sketches are from Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd
sketches", WWW 2014.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa

from flockwise.kernels.ragged import (
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    batch_slices,
)
from flockwise.llm.kernels.arrays import mix64
from flockwise.llm.kernels.words import split_words

_MIN_DOC_FREQUENCY = 16
_MAX_BITMAP_BITS = 2_048
_SEARCH_BATCH_SIZE = 262_144


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configured by a near-duplicate threshold and a target false negative rate.

    Two texts are near-duplicates if their shingle sets (``shingle_words`` consecutive words per shingle) have a Jaccard
    similarity of at least ``percent``. The number of bands and the sketch distance cutoff are each chosen to miss a
    pair exactly at the threshold with probability about ``miss_rate``; more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-7
    band_rows: int = 5
    sketch_words: int = 8

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_rows, self.sketch_words) < 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "sizes must be positive, and miss_rate must lie between 0 and 1"
            )
        if not 50 <= self.percent < 100:
            raise ValueError(
                "odd sketches are for high similarities: percent must be from 50 to 99"
            )

    @property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((self.percent / 100) ** self.band_rows))
        )

    @property
    def n_samples(self) -> int:
        return self.n_bands * self.band_rows

    @property
    def most_differing_bits(self) -> float:
        """The sketch Hamming distance cutoff, which a pair at the threshold exceeds at about ``miss_rate``.

        Each mismatched sample flips one random bit in each sketch, and two flips of the same bit cancel out.
        """
        bits = 64 * self.sketch_words
        p_mismatch = 1 - self.percent / 100
        bit_bias, pair_bias = (
            (1 - p_mismatch + p_mismatch * (1 - 2 * n / bits) ** 2) ** self.n_samples
            for n in (1, 2)
        )
        mean = bits * (1 - bit_bias) / 2
        variance = (bits + bits * (bits - 1) * pair_bias - (bits * bit_bias) ** 2) / 4
        return mean - NormalDist().inv_cdf(self.miss_rate) * math.sqrt(variance)

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated shingle hashes as one flat array, and the count per text."""
        hashes, sizes = split_words(texts).shingles(self.shingle_words)
        for text_hashes in np.split(hashes, sizes.cumsum()[:-1]):
            text_hashes.sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[sizes_to_offsets(sizes)[:-1][sizes > 0]] = True
        return hashes[is_first], row_sums(is_first, sizes)

    def samples(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one MinHash signature per set, with each sample hashed together with its index."""
        values = mix64(shingles).astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(values)
        sample_indices = np.arange(self.n_samples, dtype=np.uint64)
        min_hashes = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in mix64(sample_indices).astype(np.uint32) | 1
        ]
        signatures = np.zeros((len(sizes), self.n_samples), np.uint64)
        signatures[sizes > 0] = np.transpose(min_hashes)
        return mix64(signatures + (sample_indices << 32))

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all their samples in that band match."""
        return signatures.reshape(len(signatures), self.n_bands, self.band_rows).sum(
            axis=2
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Compress each signature into a bitmap in which a bit is set if an odd number of samples hash to it."""
        n_sets = len(signatures)
        bits = 64 * self.sketch_words
        positions = (signatures % bits).astype(np.int64) + bits * np.arange(n_sets)[
            :, None
        ]
        parities = (
            np.bincount(positions.ravel(), minlength=n_sets * bits).astype(np.uint8) & 1
        )
        return np.packbits(parities).view(np.uint64).reshape(n_sets, self.sketch_words)


class ShingleSetBlock:
    """The shingle sets of a block of texts, indexed for vectorized exact Jaccard comparisons.

    Frequent shingles, such as boilerplate, are stored in bitmaps. Shingles that occur in only one set are dropped, and
    the rest are matched by binary search.
    """

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray) -> None:
        self._sizes = sizes
        rows = np.arange(len(sizes)).repeat(sizes)
        ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
        doc_freqs = np.bincount(ids)
        frequent_ids = np.flatnonzero(doc_freqs >= _MIN_DOC_FREQUENCY)
        frequent_ids = frequent_ids[
            np.argsort(-doc_freqs[frequent_ids])[:_MAX_BITMAP_BITS]
        ]
        id_to_bit = np.full(len(doc_freqs), -1, np.int16)
        id_to_bit[frequent_ids] = np.arange(len(frequent_ids))
        bits = id_to_bit[ids]
        flags = np.zeros((len(sizes), len(frequent_ids) // 64 * 64 + 64), bool)
        flags[rows[bits >= 0], bits[bits >= 0]] = True
        self._bitmaps = np.packbits(flags, axis=1).view(np.uint64).T.copy()
        is_listed = (bits < 0) & (doc_freqs > 1)[ids]
        self._listed = np.sort(rows[is_listed] << 32 | ids[is_listed])
        self._n_listed = row_sums(is_listed, sizes)
        self._starts = sizes_to_offsets(self._n_listed)

    def are_similar(
        self, left: np.ndarray, right: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return whether each pair of rows has a Jaccard similarity of at least ``percent``. Empty sets never match."""
        overlap = sum(
            np.bitwise_count(word[left] & word[right]).astype(np.int64)
            for word in self._bitmaps
        )
        for batch in batch_slices(self._n_listed[left], _SEARCH_BATCH_SIZE):
            sizes = self._n_listed[left[batch]]
            keys = self._listed[concat_ranges(self._starts[left[batch]], sizes)] + (
                (right - left)[batch] << 32
            ).repeat(sizes)
            overlap[batch] += row_sums(
                self._listed.take(self._listed.searchsorted(keys), mode="clip") == keys,
                sizes,
            )
        return (overlap > 0) & (
            100 * overlap
            >= percent * (self._sizes[left] + self._sizes[right] - overlap)
        )


def set_fingerprints(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return an order-independent 128-bit fingerprint of each set."""
    base_hashes = mix64(shingles)
    return np.column_stack(
        [
            row_sums(hashes, sizes, np.uint64)
            for hashes in (base_hashes, mix64(base_hashes))
        ]
    )


def hamming_distances(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance for each pair of sketches. ``sketches`` holds one sketch per column."""
    return sum(
        np.bitwise_count(word[left] ^ word[right]).astype(np.int32) for word in sketches
    )

"""Spaced seeds: hashes of the words selected by fixed masks, at every position in a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flockwise.kernels.ragged import sizes_to_offsets
from flockwise.llm.kernels.arrays import GOLDEN_GAMMA
from flockwise.llm.kernels.words import split_words

# Each seed sets three Bloom filter bits, whose indices are taken from its hash at these bit offsets.
FILTER_SHIFTS = (36, 18, 0)

_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_OTHER_SEPARATORS = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"


class Seeds(NamedTuple):
    """Parallel arrays of each seed's hash, text index, word position, bitmask, window width and context word hashes."""

    hashes: np.ndarray
    texts: np.ndarray
    places: np.ndarray
    masks: np.ndarray
    widths: np.ndarray
    around: np.ndarray


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks that are validated to match every ``window`` of words with up to ``substitutions`` changed words.

    A shorter item is treated as a window of its own length, with proportionally fewer substitutions: by default one
    for 7 to 12 words and none below that. Items with fewer than ``least_words`` words are skipped.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    window: int = 13
    substitutions: int = 2
    least_words: int = 1

    def __post_init__(self) -> None:
        if (
            not all(0 < len(mask) <= self.window <= 31 for mask in self.masks)
            or self.least_words < 1
        ):
            raise ValueError(
                "all masks must fit a window of up to 31, and least_words must be positive"
            )
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed_positions in combinations(range(self.window), self.substitutions):
            if all(
                any(mask >> position & 1 for position in changed_positions)
                for mask in shifted_masks
            ):
                raise ValueError(
                    "these masks would miss some windows with that many substitutions"
                )

    @property
    def lead(self) -> int:
        """The maximum offset of a seed from the start of its window, in words."""
        return self.window - min(map(len, self.masks))

    def masks_for(self, width: int) -> Sequence[str]:
        """Return the masks for ``width``. Short windows allowing k changes use k + 2 segments, so two always match."""
        if width == self.window:
            return self.masks
        n_segments = self.substitutions * width // self.window + 2
        segments = [position * n_segments // width for position in range(width)]
        return [
            "".join("01"[segment in pair] for segment in segments)
            for pair in combinations(range(n_segments), 2)
        ]

    def find(
        self, texts: pa.Array, widths: Sequence[int], bloom: np.ndarray | None
    ) -> Seeds:
        """Return the seeds for the given window ``widths`` that pass the Bloom filter. Context is zero-padded.

        If ``bloom`` is None, the texts are the items to search for, and each produces all seeds for its own width.
        """
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts.cast(pa.string()).fill_null("")), _OTHER_SEPARATORS, " "
        )
        words = split_words(normalized, _ASCII_SEPARATORS)
        hashes = words.hashes()
        offsets = sizes_to_offsets(words.per_text)
        text_widths = np.minimum(words.per_text, self.window) * (
            words.per_text >= self.least_words
        )
        results = []
        for width, mask in (
            (width, mask) for width in widths for mask in self.masks_for(width)
        ):
            bitmask = int(mask[::-1], 2)
            seeds = np.full(
                max(len(hashes) - len(mask) + 1, 0), bitmask << 8 | width, np.uint64
            )
            for position in (
                position for position, flag in enumerate(mask) if flag == "1"
            ):
                seeds *= GOLDEN_GAMMA
                seeds += hashes[position : position + len(seeds)]
            starts = (
                np.arange(len(seeds))
                if bloom is None
                else _probe_bloom_filter(seeds, bloom)
            )
            rows = np.searchsorted(offsets, starts, side="right") - 1
            valid = (starts + len(mask) <= offsets[rows + 1]) & (
                (text_widths[rows] == width) | (bloom is not None)
            )
            results.append(
                (
                    seeds[starts[valid]],
                    starts[valid],
                    rows[valid],
                    *np.full((valid.sum(), 2), (bitmask, width)).T,
                )
            )
        seeds, starts, rows, masks, widths = map(np.concatenate, zip(*results))
        context_indices = starts[:, None] + np.arange(-self.lead, self.window)
        in_bounds = (context_indices >= offsets[rows, None]) & (
            context_indices < offsets[rows + 1, None]
        )
        return Seeds(
            seeds,
            rows,
            starts - offsets[rows],
            masks,
            widths,
            hashes.take(context_indices, mode="clip") * in_bounds,
        )


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    positions = np.arange(len(seeds))
    for shift in FILTER_SHIFTS:
        bit_indices = (seeds >> shift).view(np.int64) & (8 * len(bloom) - 1)
        hits = np.flatnonzero(
            (bloom[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7) & 1).view(
                bool
            )
        )
        positions, seeds = positions[hits], seeds[hits]
    return positions

"""One level of a spatial partitioning tree, in which every node (patch) has its own candidate list."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from flockwise.kernels.ragged import (
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    batch_slices,
)


class Patches(NamedTuple):
    """The row indices (``rows``) and candidate indices (``codes``) of several patches, stored as ragged arrays."""

    rows: np.ndarray
    sizes: np.ndarray
    codes: np.ndarray
    n_codes: np.ndarray

    @classmethod
    def whole(cls, n_rows: int, n_codes: int) -> Patches:
        return cls(
            np.arange(n_rows),
            np.array([n_rows]),
            np.arange(n_codes),
            np.array([n_codes]),
        )

    def take(self, selection: np.ndarray | slice) -> Patches:
        rows, codes = (
            concat_ranges(sizes_to_offsets(sizes)[:-1][selection], sizes[selection])
            for sizes in (self.sizes, self.n_codes)
        )
        return Patches(
            self.rows[rows],
            self.sizes[selection],
            self.codes[codes],
            self.n_codes[selection],
        )

    def keeping(self, candidate_mask: np.ndarray) -> Patches:
        """Return the same patches with their candidates filtered by ``candidate_mask``."""
        return self._replace(
            codes=self.codes[candidate_mask],
            n_codes=row_sums(candidate_mask, self.n_codes),
        )

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce the row values of each patch with ``ufunc``."""
        return ufunc.reduceat(
            values.take(self.rows, axis=0), sizes_to_offsets(self.sizes)[:-1]
        )

    def have_extent(self, coords: np.ndarray) -> np.ndarray:
        return (self.reduce(np.minimum, coords) < self.reduce(np.maximum, coords)).any(
            axis=1
        )

    def halved(self, coords: np.ndarray) -> Patches:
        """Split each patch at the midpoint of its longest axis.

        Patches must have a nonzero extent. Both children inherit all candidates.
        """
        low = self.reduce(np.minimum, coords)
        high = self.reduce(np.maximum, coords)
        patch_ids = np.arange(len(self.sizes)).repeat(self.sizes)
        split_axes = np.where(low < high, high / 2 - low / 2, -1).argmax(axis=1)[
            patch_ids
        ]
        split_values = np.maximum(low / 2 + high / 2, np.nextafter(low, high))
        child_ids = 2 * patch_ids + (
            coords[self.rows, split_axes] >= split_values[patch_ids, split_axes]
        )
        codes = self.codes[
            concat_ranges(
                sizes_to_offsets(self.n_codes)[:-1].repeat(2), self.n_codes.repeat(2)
            )
        ]
        return Patches(
            self.rows[child_ids.argsort(kind="stable")],
            np.bincount(child_ids),
            codes,
            self.n_codes.repeat(2),
        )

    def pairs(self, batch_size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each patch's (row, candidate) pairs in batches of about ``batch_size``. A row never spans batches."""
        starts = sizes_to_offsets(self.n_codes)[:-1].repeat(self.sizes)
        counts = self.n_codes.repeat(self.sizes)
        for batch in batch_slices(counts, batch_size):
            yield self.rows[batch].repeat(counts[batch]), self.codes[
                concat_ranges(starts[batch], counts[batch])
            ]

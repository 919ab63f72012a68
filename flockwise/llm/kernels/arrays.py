"""Array helpers for hashing and for splitting text batches into bounded-size blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flockwise.kernels.ragged import to_list_array, batch_slices

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def matrix_as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert each row of a 64-bit hash matrix to a list of signed integers, as Spark has no unsigned types."""
    return to_list_array(
        matrix.ravel().view(np.int64), np.full(len(matrix), matrix.shape[1])
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is bytes ``i`` to ``i + 7`` of ``data`` as a little-endian uint64."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def text_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Return row slices of about ``block_bytes`` each, without splitting any text."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, block_bytes
    )


def text_blocks(
    batches: Iterable[pa.Array], block_bytes: int = 1 << 20
) -> Iterator[pa.Array]:
    """Yield the texts in blocks of about ``block_bytes``, replacing nulls with empty strings."""
    for texts in batches:
        for row_slice in text_slices(texts, block_bytes):
            yield texts[row_slice].cast(pa.string()).fill_null("")

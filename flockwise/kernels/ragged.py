"""Helpers for ragged arrays, stored as flat values with one size per row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sums(
    values: np.ndarray, sizes: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row. Empty rows sum to 0."""
    sums = np.zeros(len(sizes), dtype)
    sums[sizes > 0] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][sizes > 0], dtype=dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def lists_by_row(
    row_indices: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group ``fields`` into ``n_rows`` lists of structs. Entries must be in ascending order of ``row_indices``."""
    entries = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return to_list_array(entries, np.bincount(row_indices, minlength=n_rows))


def batch_slices(sizes: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Slice rows into consecutive batches of about ``batch_size`` values. A row is never split."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // batch_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])

"""Conversions between Arrow data and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from flockwise.functions.geometry import XY


def to_feature_matrix(table: pa.Table, feature_cols: Sequence[str] = XY) -> np.ndarray:
    """Convert the feature columns to a matrix with one row per point."""
    return np.array([table[name].to_numpy() for name in feature_cols], dtype=float).T


def places(table: pa.Table) -> np.ndarray:
    """Convert 2D points to complex numbers, so that ``abs`` of a difference is the Euclidean distance."""
    return table["x_val"].to_numpy() + 1j * table["y_val"].to_numpy()


def counts(table: pa.Table) -> np.ndarray:
    """Return each row's weight: its point count ``n``, or 1 if that column is absent."""
    return (
        table["n"].to_numpy().astype(float)
        if "n" in table.column_names
        else np.ones(table.num_rows)
    )


def flatten_members(table: pa.Table) -> pa.Table:
    """Explode the ``members`` arrays of ``table`` into one row per member."""
    return pa.Table.from_struct_array(table["members"].combine_chunks().flatten())


def sort_table(table: pa.Table, columns: Sequence[str]) -> pa.Table:
    """Sort a table by ``columns`` so that downstream results do not depend on input row order."""
    return table.sort_by([(name, "ascending") for name in columns])


def encode(labels: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the labels. Returns each row's zero-based index and the dictionary of distinct labels."""
    encoded = labels.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy(), encoded.dictionary


def rebatch(batches: Iterable[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine a stream of record batches into tables of about ``target_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_rows: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Combine batches sorted by ``keys`` without splitting groups. Yields each table with its group sizes."""
    remainder = None
    for table in rebatch(batches, target_rows):
        table = (
            table
            if remainder is None
            else pa.concat_tables([remainder, table]).combine_chunks()
        )
        is_group_start = np.any(
            [np.diff(encode(table[key])[0], prepend=-1) != 0 for key in keys], axis=0
        )
        group_starts = np.flatnonzero(is_group_start)
        if len(group_starts) > 1:
            yield table[: group_starts[-1]], np.diff(group_starts)
        remainder = table[group_starts[-1] :]
    if remainder is not None:
        yield remainder, np.array([remainder.num_rows])


def first_row_per_group(table: pa.Table, group_sizes: np.ndarray) -> pa.Table:
    """Return the first row of each contiguous group in ``table``."""
    return table.take(group_sizes.cumsum() - group_sizes)

"""Stateful streaming updates by key, whose cost scales with micro-batch size rather than total key count.

Rows are held in Spark's state store, which is looked up by key and never scanned. Calling Python once per key would
be slow, so adjacent integer keys are bucketed into one state entry, a *page*. Spark converts each column to pandas
separately for every page, which costs more than the update, so a page's rows are packed into one column as *parts*.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, IntegralType, StructField, StructType

from flockwise.kernels.batches import rebatch
from flockwise.plans.bounded import to_nullable_arrow_schema

_PAGE_BITS = 5
_DEDUP_BATCH_ROWS = 262_144


def track_latest_per_key(
    stream_df: DataFrame, key: str, order_cols: Sequence[str], keep: int = 1
) -> DataFrame:
    """Track the latest ``keep`` rows per ``key``, regardless of arrival order, and emit a changelog.

    For each key that a micro-batch changes, emit that key's rows with a ``change`` column: 1 if the row entered the
    latest ``keep``, -1 if it was evicted, and 0 if it was retained. Rows of a key with equal ``order_cols`` are
    duplicates. Columns must be non-null numbers, booleans or strings.

    Each task pre-filters to its latest rows per key before the shuffle, so hot keys do not cause skew.
    """
    schema = to_nullable_arrow_schema(stream_df.schema)
    output_cols = pd.Index([*stream_df.columns, "change"])

    def get_latest_indices(rows: pa.RecordBatch) -> np.ndarray:
        return _get_latest_row_indices(rows, key, order_cols, keep)

    def prefilter_and_pack(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, _DEDUP_BATCH_ROWS):
            yield from (
                _parts(rows.take(get_latest_indices(rows)))
                for rows in chunk.to_batches()
            )

    def update_state(
        _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored = (
            [pa.ipc.read_record_batch(pa.py_buffer(state.get[0]), schema)]
            if state.exists
            else []
        )
        incoming = (_rows(pdf["part"].tolist(), schema) for pdf in pdfs)
        rows = pa.concat_batches(
            [*stored, *(batch.take(get_latest_indices(batch)) for batch in incoming)]
        )
        was_latest = np.arange(len(rows)) < sum(map(len, stored))
        is_latest = np.zeros(len(rows), bool)
        is_latest[get_latest_indices(rows)] = True
        if (is_latest != was_latest).any():
            state.update((rows.filter(is_latest).serialize().to_pybytes(),))
            keys = np.asarray(rows[key])
            change = is_latest.astype(np.int32) - was_latest
            output_mask = (is_latest | was_latest) & np.isin(keys, keys[change != 0])
            # Pandas builds and concatenates single-dtype frames much faster, and Spark restores the column types.
            output_arrays = [
                np.asarray(values)[output_mask] for values in (*rows.columns, change)
            ]
            yield pd.DataFrame(
                np.array(output_arrays, dtype=object).T,
                columns=output_cols,
                dtype=object,
            )

    is_integer_key = isinstance(stream_df.schema[key].dataType, IntegralType)
    page_expr = (
        f"shiftright(bigint({key}), {_PAGE_BITS})"
        if is_integer_key
        else f"xxhash64({key})"
    )
    paged_df = stream_df.selectExpr("*", f"{page_expr} AS _page")
    part_schema = StructType(
        [
            StructField(field.name, ArrayType(field.dataType))
            for field in stream_df.schema
        ]
    )
    pages = paged_df.mapInArrow(
        prefilter_and_pack,
        StructType([paged_df.schema["_page"], StructField("part", part_schema)]),
    ).groupBy("_page")
    output_schema = stream_df.selectExpr("*", "0 AS change").schema.toNullable()
    return pages.applyInPandasWithState(
        update_state,
        output_schema,
        "rows binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _parts(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Pack each run of equal ``_page`` values into one row, whose ``part`` struct holds the other columns as lists."""
    runs = pc.run_end_encode(rows["_page"])
    payload = rows.drop_columns(["_page"])
    arrays = [
        pa.ListArray.from_arrays(np.append(0, runs.run_ends), values)
        for values in payload.columns
    ]
    return pa.record_batch(
        {
            "_page": runs.values,
            "part": pa.StructArray.from_arrays(arrays, payload.schema.names),
        }
    )


def _rows(parts: Sequence[dict[str, np.ndarray]], schema: pa.Schema) -> pa.RecordBatch:
    """Unpack ``parts`` into a single record batch, preserving order."""
    return pa.record_batch(
        [np.concatenate([part[name] for part in parts]) for name in schema.names],
        schema,
    )


def _get_latest_row_indices(
    rows: pa.RecordBatch, key: str, order_cols: Sequence[str], keep: int
) -> np.ndarray:
    """Return indices of the latest ``keep`` distinct rows per key. The stable sort keeps the first duplicate."""
    sorted_indices = pc.sort_indices(
        rows, [(name, "descending") for name in (key, *order_cols)]
    ).to_numpy()
    columns = [np.asarray(rows[name])[sorted_indices] for name in (key, *order_cols)]
    differs_from_prev = np.array(
        [np.append(True, values[1:] != values[:-1]) for values in columns]
    )
    is_distinct = differs_from_prev.any(axis=0)
    dense_rank = is_distinct.cumsum()
    return sorted_indices[
        is_distinct
        & (dense_rank - np.maximum.accumulate(dense_rank * differs_from_prev[0]) < keep)
    ]

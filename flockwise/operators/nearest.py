"""Nearest-centre lookup as a projection, with no join or shuffle.

Internal columns are prefixed with an underscore to avoid collisions with the caller's columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockwise.functions.geometry import XY, squared_distance
from flockwise.functions.numeric import optimizer_barrier, literal, array_element
from flockwise.kernels.batches import to_feature_matrix, rebatch
from flockwise.kernels.nearest import k_nearest

# Above this many coordinates per centre set, the generated method is too large for the JVM to compile.
_MAX_INLINE_COORDINATES = 24
_MAX_INLINE_RUNS = 128
_ROWS_PER_SEARCH = 131_072


def replicate_per_run(points: DataFrame, n_runs: int) -> DataFrame:
    """Replicate each point once per run with a zero-based ``_run`` id, so that several fits can share one scan."""
    return points.selectExpr("*", f"explode(sequence(0, {n_runs - 1})) AS _run")


def with_nearest(
    points: DataFrame,
    centres: np.ndarray | Mapping[int, np.ndarray],
    features: Sequence[str] = XY,
    *,
    runner_up: bool = False,
) -> DataFrame:
    """Add ``_slot``, the index of the nearest centre, and ``_d2``, the squared distance to it.

    Ties go to the lowest slot. ``runner_up`` adds ``_other_slot`` and ``_other_d2`` for the second nearest.
    If ``centres`` is a mapping, the ``_run`` column selects the centre set for each row.

    Small centre sets are inlined in generated code. Larger ones use a pruned search over Arrow batches.
    """
    per_run = isinstance(centres, Mapping)
    centres_by_run = dict(centres) if per_run else {0: centres}
    k = max(2, *map(len, centres_by_run.values()))
    if (
        k * len(features) > _MAX_INLINE_COORDINATES
        or max(centres_by_run) >= _MAX_INLINE_RUNS
    ):
        return _with_nearest_udf(
            points,
            centres_by_run,
            features,
            F.col("_run") if per_run else F.lit(0),
            runner_up,
        )

    # Pad smaller sets with centres at infinity.
    padded = np.full((k, len(features), max(centres_by_run) + 1), np.inf)
    for run_id, coords in centres_by_run.items():
        padded[: len(coords), :, run_id] = coords
    inlined = [
        [
            array_element(vals, "_run") if per_run else literal(vals[0])
            for vals in centre
        ]
        for centre in padded
    ]
    return _with_nearest_inline(
        points, [squared_distance(features, centre) for centre in inlined], runner_up
    )


def _with_nearest_inline(
    points: DataFrame, distances: Sequence[str], runner_up: bool
) -> DataFrame:
    nearest_exprs = [
        "int(array_position(_d2s, array_min(_d2s))) - 1 AS _slot",
        "array_min(_d2s) AS _d2",
    ]
    df = points.selectExpr("*", f"array({', '.join(distances)}) AS _d2s").selectExpr(
        "*", *nearest_exprs
    )
    if runner_up:
        other_d2s = ", ".join(
            f"if(_slot = {slot}, NULL, _d2s[{slot}])" for slot in range(len(distances))
        )
        tied_slot = (
            f"_slot + array_position(slice(_d2s, _slot + 2, {len(distances)}), _d2)"
        )
        other_slot = f"int(if(_other_d2 = _d2, {tied_slot}, array_position(_d2s, _other_d2) - 1)) AS _other_slot"
        df = df.selectExpr(
            "*", f"{optimizer_barrier(f'least({other_d2s})')} AS _other_d2"
        ).selectExpr("*", other_slot)
    return df.drop("_d2s")


def _with_nearest_udf(
    points: DataFrame,
    centres: Mapping[int, np.ndarray],
    features: Sequence[str],
    run_column: Column,
    runner_up: bool,
) -> DataFrame:
    prefixes = ["_", "_other_"] if runner_up else ["_"]
    types = {
        prefix + name: data_type
        for name, data_type in (("slot", "int"), ("d2", "double"))
        for prefix in prefixes
    }

    @F.arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in types.items()))
    def find_nearest(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        record_batches = (
            pa.record_batch(list(columns), names=["_run", *features])
            for columns in batches
        )
        for block in rebatch(record_batches, _ROWS_PER_SEARCH):
            run_ids = block["_run"].to_numpy()
            coords = to_feature_matrix(block, features)
            slots = np.zeros((len(prefixes), len(run_ids)), dtype=np.int32)
            d2 = np.full(slots.shape, np.inf)
            valid_idx = np.flatnonzero(np.isfinite(coords).all(axis=1))
            sorted_idx = valid_idx[np.argsort(run_ids[valid_idx], kind="stable")]
            unique_run_ids, starts = np.unique(run_ids[sorted_idx], return_index=True)
            for run_id, idx in zip(
                unique_run_ids.tolist(), np.split(sorted_idx, starts)[1:], strict=True
            ):
                if run_id in centres:
                    slots[:, idx], d2[:, idx] = k_nearest(
                        coords.T.take(idx, axis=1).T, centres[run_id], len(prefixes)
                    )
            yield pa.StructArray.from_arrays([*slots, *d2], names=list(types))

    return (
        points.withColumn("_found", find_nearest(run_column, *features))
        .selectExpr("*", "_found.*")
        .drop("_found")
    )

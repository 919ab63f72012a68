"""A shared k-means loop for any number of large groups. Each fit is a DataFrame row, never collected to the driver.

Points are hash-partitioned once into cached *blocks* and are not shuffled again. Each pass joins a fit's centres to
its blocks. A block returns one merged point per cluster, plus the few *contested* points closest to a cluster
boundary. The fit then runs exact iterations on these results for as long as no merged point can have changed cluster
(see :mod:`flockwise.operators.fitting.condense`), so it needs far fewer passes than iterations.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flockwise.functions.geometry import CENTRE_XY, XY
from flockwise.functions.numeric import exprs, deterministic_mean, deterministic_sum
from flockwise.kernels.batches import to_feature_matrix, flatten_members, sort_table
from flockwise.kernels.cloud import WeightedPoints
from flockwise.kernels.lloyd import RUNNING, FitOptions, FitState
from flockwise.kernels.nearest import nearest, k_nearest
from flockwise.kernels.ragged import lists_by_row
from flockwise.kernels.seeding import padded
from flockwise.operators.centres import pack_centres
from flockwise.operators.fitting.condense import DriftBound
from flockwise.operators.groups import repartition_and_group, spread
from flockwise.plans.bounded import to_nullable_arrow_schema
from flockwise.plans.joins import join_lookup
from flockwise.plans.limits import CONTESTED_ROWS, GROUP_ROWS
from flockwise.plans.reuse import reuse_shuffle_output
from flockwise.plans.storage import cached, materialize, release

log = logging.getLogger(__name__)

IS_RUNNING = f"status = '{RUNNING}'"

# A block returns at most its size divided by this value as contested points.
_CONTESTED_LIMIT_DIVISOR = 8
_PASS_RESULT_SCHEMA = (
    "k int, slot int, x_val double, y_val double, n double, sse double, gap double, n_places bigint, "
    "farthest array<double>, members array<struct<x_val: double, y_val: double, n: double>>"
)


class FitTable:
    """``fits`` has one row per group and ``k``, with its ``centres``, ``n_steps``, ``status`` and serialized ``run``."""

    def __init__(
        self, initial_centres: DataFrame, group: str, rules: FitOptions
    ) -> None:
        self._group, self._rules = group, rules
        centre_expr = (
            "struct(c.clust_id, c.clust_x_val, c.clust_y_val, 0L AS n, 0D AS sse)"
        )
        state_exprs = (
            f"transform(centres, c -> {centre_expr}) AS centres",
            "0 AS n_steps",
            f"'{RUNNING}' AS status",
        )
        packed = pack_centres(initial_centres, [group, "k"])
        self.fits = materialize(
            packed.selectExpr(group, "k", *state_exprs, "binary(NULL) AS run")
        )
        self.layout = self.fits.schema.toNullable()

    def advance(self, points: DataFrame, until: int = 0) -> None:
        """Run passes until the unfinished fits have at most ``until`` centres in total."""
        if self._n_running_centres() <= until:
            return
        blocks, block_counts = _partition_into_blocks(points, self._group)
        with cached(blocks) as cached_blocks:
            while (n_centres := self._n_running_centres()) > until:
                log.debug("a pass for %d centres", n_centres)
                previous_fits, self.fits = self.fits, materialize(
                    self._take_pass(cached_blocks, block_counts)
                )
                release(previous_fits)
        release(block_counts)

    def _n_running_centres(self) -> int:
        return self.fits.where(IS_RUNNING).selectExpr("coalesce(sum(k), 0)").first()[0]

    def _take_pass(self, blocks: DataFrame, block_counts: DataFrame) -> DataFrame:
        group = self._group
        rules = self._rules
        arrow_schema = to_nullable_arrow_schema(self.layout)

        def advance_fit(fits: pa.Table, pass_results: pa.Table) -> pa.Table:
            (fit,) = fits.to_pylist()
            _advance_run(run := deserialize_run(fit, rules), pass_results)
            return pa.Table.from_pylist([fit | serialize_run(run)], arrow_schema)

        running = self.fits.where(IS_RUNNING)
        pass_results = _compute_pass_results(
            blocks, running.join(block_counts, group), group
        )
        cogrouped = repartition_and_group(running, group, "k").cogroup(
            repartition_and_group(pass_results, group, "k")
        )
        return cogrouped.applyInArrow(advance_fit, self.layout).union(
            self.fits.where(f"NOT {IS_RUNNING}")
        )


def deserialize_run(fit: Mapping, rules: FitOptions) -> FitState:
    """Restore a run from a :class:`FitTable` row, or initialize it from the row's centres if it has no saved state."""
    return (
        FitState.from_bytes(fit["run"])
        if fit["run"]
        else FitState(_extract_centres(fit), rules)
    )


def serialize_run(run: FitState) -> dict:
    """Convert a run to :class:`FitTable` column values. An unfinished run stores the centres for its next pass."""
    outcome = run.outcome
    is_running = run.status == RUNNING
    coords = (
        (run.previous if run.wants_refill else run.centres)
        if is_running
        else outcome.coords
    )
    centres = zip(
        range(1, len(coords) + 1),
        *coords.T,
        outcome.n.astype(np.int64),
        outcome.scatter,
        strict=True,
    )
    serialized = run.to_bytes() if is_running else None
    return {
        "centres": list(centres),
        "n_steps": run.n_steps,
        "status": run.status,
        "run": serialized,
    }


def _extract_centres(fit: Mapping) -> np.ndarray:
    return padded(
        np.array([[centre[name] for name in CENTRE_XY] for centre in fit["centres"]]),
        fit["k"],
    )


def _partition_into_blocks(
    points: DataFrame, group: str
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each group's distinct locations so that every block is an unbiased sample.

    Returns the blocks and the number of blocks per group.
    """
    locations = reuse_shuffle_output(
        points.groupBy(group, *XY).agg(F.expr("double(count(*)) AS n"))
    )
    n_blocks = F.expr(
        f"int(ceil(count(*) / {GROUP_ROWS.of(points.sparkSession)})) AS n_blocks"
    )
    block_counts = materialize(locations.groupBy(group).agg(n_blocks))
    bucketed = join_lookup(locations, block_counts, [group]).selectExpr(
        "*", "pmod(hash(x_val, y_val), n_blocks) AS block"
    )
    members = F.expr("sort_array(collect_list(struct(x_val, y_val, n))) AS members")
    return (
        spread(bucketed, [group, "block"]).groupBy(group, "block").agg(members),
        block_counts,
    )


def _compute_pass_results(blocks: DataFrame, fits: DataFrame, group: str) -> DataFrame:
    """Return one row per fit and non-empty cluster, with at most ``CONTESTED_ROWS`` contested ``members`` per fit."""
    schema = StructType(
        [blocks.schema[group], *StructType.fromDDL(_PASS_RESULT_SCHEMA)]
    ).toNullable()
    arrow_schema = to_nullable_arrow_schema(schema)
    max_contested = CONTESTED_ROWS.of(blocks.sparkSession)

    def condense_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, fit in enumerate(
                batch.select(["k", "centres", "n_blocks"]).to_pylist()
            ):
                block = WeightedPoints.of(flatten_members(pa.table(batch[i : i + 1])))
                result_columns = _condense_block(
                    block, _extract_centres(fit), max_contested // fit["n_blocks"]
                )
                keys = batch.select([group, "k"]).take(
                    np.full(len(result_columns[0]), i)
                )
                yield pa.record_batch(
                    [*keys.columns, *result_columns], names=arrow_schema.names
                ).cast(arrow_schema)

    block_fits = fits.selectExpr(
        group, "k", "centres", "n_blocks", "explode(sequence(0, n_blocks - 1)) AS block"
    )
    aggregates = exprs(
        *(
            f"{deterministic_mean(f'if(n > 0, {name}, NULL)', 'n')} AS {name}"
            for name in XY
        ),
        "sum(n) AS n",
        f"{deterministic_sum('sse')} AS sse",
        "min(gap) AS gap",
        "sum(n_places) AS n_places",
        "max(farthest) AS farthest",
        "flatten(collect_list(if(size(members) > 0, members, NULL))) AS members",
    )
    block_results = blocks.join(
        block_fits.hint("shuffle_hash"), [group, "block"]
    ).mapInArrow(condense_batches, schema)
    return block_results.groupBy(group, "k", "slot").agg(*aggregates)


def _condense_block(
    block: WeightedPoints, centres: np.ndarray, max_contested: int
) -> list:
    """Condense one block and return its result columns. Every merged point has a margin of at least ``gap``."""
    (slots, _), (d2, second_d2) = k_nearest(block.coords, centres, 2)
    margins = np.sqrt(second_d2) - np.sqrt(d2)
    n_contested = min(max_contested, len(block) // _CONTESTED_LIMIT_DIVISOR)
    contested, stable = np.split(np.argpartition(margins, n_contested), [n_contested])
    merged = block.take(stable).merge(slots[stable], centres)
    sse = np.bincount(slots[stable], (block.n * d2)[stable], len(centres))

    occupied, ranks, n_locations = np.unique(
        slots, return_inverse=True, return_counts=True
    )
    # Blocks are sorted, so taking the last index breaks distance ties in favour of the largest coordinates.
    max_d2 = np.zeros(len(occupied))
    farthest = np.zeros(len(occupied), np.intp)
    np.maximum.at(max_d2, ranks, d2)
    np.maximum.at(farthest, ranks, np.arange(len(block)) * (d2 == max_d2[ranks]))
    contested = contested[np.argsort(ranks[contested])]
    x, y = block.coords[contested].T
    return [
        occupied,
        *(values[occupied] for values in (*merged.coords.T, merged.n, sse)),
        np.full(len(occupied), margins[stable[0]]),
        n_locations,
        pa.array(np.column_stack([max_d2, block.coords[farthest]]).tolist()),
        lists_by_row(
            ranks[contested], len(occupied), x_val=x, y_val=y, n=block.n[contested]
        ),
    ]


def _advance_run(run: FitState, pass_results: pa.Table) -> None:
    """Iterate ``run`` on the results of one pass for as long as the iterations remain exact."""
    pass_results = pass_results.sort_by("slot")
    bound = DriftBound(
        run.previous if run.wants_refill else run.centres,
        pass_results["gap"].to_numpy().min(initial=np.inf),
    )
    merged = pass_results.filter(pass_results["n"].to_numpy() > 0)
    contested = sort_table(flatten_members(pass_results), XY)
    points = WeightedPoints.of(
        pa.concat_tables([merged.select(contested.column_names), contested])
    )
    slots = np.append(
        merged["slot"], nearest(to_feature_matrix(contested), bound.centres)[0]
    )
    d2 = np.square(points.coords - bound.centres[slots]).sum(axis=1)
    points.scatter[: merged.num_rows] = np.maximum(
        merged["sse"] - (points.n * d2)[: merged.num_rows], 0
    )

    if not run.wants_refill:
        run.record(
            points, slots, d2, int(points.n.sum()) if run.previous is None else None
        )
    if run.wants_refill:
        splittable = pass_results.filter(pass_results["n_places"].to_numpy() > 1)
        run.refill(
            splittable["slot"].to_numpy(),
            np.reshape(splittable["farthest"].to_pylist(), (-1, 3))[:, 1:],
        )
    while run.status == RUNNING and not run.wants_refill and bound.covers(run.centres):
        slots = run.step(points, slots)

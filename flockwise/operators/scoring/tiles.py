"""Distance sums in near-linear time for location sets too large for one executor.

Locations are sorted along a Z-order curve and partitioned into *tiles* of bounded size, each inside one
quadtree cell. A tile is *near* a cell if it overlaps that cell or one of its eight neighbours. In the near field,
a tile reads the other tiles' locations directly. The far field is represented by the largest cells that the tile
is not near, each as a fixed grid of weighted *proxy nodes*, which is accurate to floating-point precision.
A *patch* is either kind of source: a tile, or the proxy nodes of one label in one cell.
Tiles interact only within their own *layer*, which contains either all labels or a single one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.geometry import XY, z_order
from flockwise.functions.numeric import exprs, literal
from flockwise.kernels.batches import encode, rebatch, flatten_members, places
from flockwise.kernels.distance_sums import NODES, node_weights, split_by_label
from flockwise.plans.joins import salted_join
from flockwise.plans.limits import TILE_ROWS, task_count
from flockwise.plans.storage import materialize

_MAX_DEPTH = 44
_CELL_KEYS = ["layer", "level", "i", "j"]
# Approximate maximum number of full tiles read per task. A tile with more sources is split across several tasks.
_TILES_PER_TASK = 24
_READERS_PER_REPLICA = 64


@dataclass(frozen=True)
class _RootCell:
    """The quadtree root (level 0). Its side is a power of two, so all cell corners are exactly representable."""

    corner: complex
    side: float

    @classmethod
    def around(cls, lower: complex, upper: complex) -> _RootCell:
        half_side = (
            2.0 ** math.frexp(max((upper - lower).real, (upper - lower).imag))[1]
        )
        return cls(
            complex(
                math.floor(lower.real / half_side), math.floor(lower.imag / half_side)
            )
            * half_side,
            2 * half_side,
        )

    @property
    def depth(self) -> int:
        """The deepest level at which cells are still much wider than a coordinate's rounding error."""
        return max(
            _MAX_DEPTH - math.ceil(math.log2(1 + abs(self.corner) / self.side)), 0
        )

    def square(self, level: int, i: int, j: int) -> tuple[complex, float]:
        """Return a cell's centre and half its side length."""
        side = self.side / 2**level
        return self.corner + complex(i + 0.5, j + 0.5) * side, side / 2


def build_tile_inputs(
    locations: DataFrame, *, by_label: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the target tiles and the matching source patches that represent all of ``locations``.

    ``locations`` has ``x_val``, ``y_val``, ``clust_id`` and ``n``. Both results have ``tile``, ``part`` and
    a ``members`` array of such rows. Across its parts, each tile's sources cover every location exactly once.
    With ``by_label``, they only need to cover the locations with the tile's own label.
    """
    extent = exprs(
        "count(*)", "array(min(x_val), min(y_val))", "array(max(x_val), max(y_val))"
    )
    n_locations, lower, upper = locations.agg(*extent).first()
    root = _RootCell.around(complex(*lower), complex(*upper))
    tiles = materialize(
        _partition_into_tiles(
            locations, n_locations, root, "xxhash64(clust_id)" if by_label else "0L"
        )
    )
    proxies = materialize(_build_proxy_nodes(tiles, root))
    tile_index = materialize(tiles.drop("members"))
    proxy_index = materialize(proxies.drop("members"))
    rows_per_part = _TILES_PER_TASK * max(
        TILE_ROWS.of(locations.sparkSession), 16 * len(NODES)
    )
    row_offset = "sum(size) OVER (PARTITION BY tile ORDER BY patch) - size"
    pairs = materialize(
        _build_interaction_pairs(tile_index, proxy_index).selectExpr(
            "tile", "patch", f"({row_offset}) DIV {rows_per_part} AS part"
        )
    )
    tasks = pairs.select("tile", "part").distinct()
    targets = tasks.join(
        tiles.selectExpr("patch AS tile", "members").hint("merge"), "tile"
    )

    # Salt the join: most tiles read the cells near the root, which makes their patches hot keys.
    patches = tiles.unionByName(proxies).select("patch", "members")
    return targets, salted_join(
        pairs, patches, ["patch"], "inner", _READERS_PER_REPLICA
    ).drop("patch")


def _partition_into_tiles(
    locations: DataFrame, n_locations: int, root: _RootCell, layer_sql: str
) -> DataFrame:
    """Return one row per tile with its cell, ``members``, member count (``size``) and ``patch`` ID."""
    spark = locations.sparkSession
    tile_rows = TILE_ROWS.of(spark)
    leaf_side = literal(root.side / 2**root.depth)
    indices = [
        f"least(floor(({name} - {literal(origin)}) / {leaf_side}), {2**root.depth - 1}L) AS {index}"
        for name, origin, index in zip(
            XY, (root.corner.real, root.corner.imag), "ij", strict=True
        )
    ]
    # The Z-order key is too wide for a bigint, so split it into high and low halves.
    radix = 2 ** (_MAX_DEPTH // 2)
    sort_keys = ["layer", "z_high", "z_low", "member.x_val", "member.y_val"]
    z_ordered = (
        locations.selectExpr(
            "struct(x_val, y_val, clust_id, double(n) AS n) AS member",
            f"{layer_sql} AS layer",
            *indices,
        )
        .withColumn("z_high", F.expr(z_order(f"i DIV {radix}", f"j DIV {radix}")))
        .withColumn("z_low", F.expr(z_order(f"i % {radix}", f"j % {radix}")))
        .repartitionByRange(
            min(math.ceil(n_locations / (4 * tile_rows)), task_count(spark)), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .select("layer", "i", "j", "member")
    )

    def split_into_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, 32 * tile_rows):
            layers, i, j = (block[name].to_numpy() for name in ("layer", "i", "j"))
            for start, end, height in _iter_cell_runs(layers, i, j, tile_rows):
                cell = dict(
                    zip(
                        _CELL_KEYS,
                        (
                            [layers[start]],
                            [root.depth - height],
                            [i[start] >> height],
                            [j[start] >> height],
                        ),
                    )
                )
                members = pa.ListArray.from_arrays(
                    [0, end - start], block["member"][start:end].combine_chunks()
                )
                yield pa.record_batch({**cell, "members": members})

    schema = z_ordered.selectExpr(
        "layer", "i AS level", "i", "j", "array(member) AS members"
    ).schema
    tiles = z_ordered.mapInArrow(split_into_tiles, schema)
    return tiles.selectExpr(
        "*", "size(members) AS size", "monotonically_increasing_id() AS patch"
    )


def _iter_cell_runs(
    layers: np.ndarray, i: np.ndarray, j: np.ndarray, tile_rows: int
) -> Iterator[tuple[int, int, int]]:
    """Split Z-ordered rows into runs of at most ``tile_rows`` and yield ``(start, end, height)`` for each.

    ``height`` is the number of levels above the leaves at which one cell contains the whole run.
    """
    pending = list(
        pairwise(
            [0, *(1 + np.flatnonzero(layers[1:] != layers[:-1])).tolist(), len(layers)]
        )
    )
    while pending:
        start, end = pending.pop()
        height = int((i[start] ^ i[end - 1]) | (j[start] ^ j[end - 1])).bit_length()
        if end - start <= tile_rows or not height:
            for run_start in range(start, end, tile_rows):
                yield run_start, min(run_start + tile_rows, end), height
        else:
            changes_quadrant = np.diff(i[start:end] >> (height - 1)) | np.diff(
                j[start:end] >> (height - 1)
            )
            pending += pairwise(
                [start, *(start + 1 + np.flatnonzero(changes_quadrant)).tolist(), end]
            )


def _build_proxy_nodes(tiles: DataFrame, root: _RootCell) -> DataFrame:
    """Aggregate locations into weighted proxy nodes per label, for each tile's cell and its ancestors."""

    def compute_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tile = pa.Table.from_batches([batch[row : row + 1]])
                yield from _iter_ancestor_nodes(
                    flatten_members(tile),
                    *(tile[name][0].as_py() for name in _CELL_KEYS),
                    root,
                )

    schema = tiles.selectExpr(*_CELL_KEYS, "inline(members)").schema
    return (
        tiles.mapInArrow(compute_nodes, schema)
        .groupBy(*_CELL_KEYS, "clust_id", *XY)
        .agg(F.sum("n").alias("n"))
        .groupBy(*_CELL_KEYS, "clust_id")
        .agg(F.expr("collect_list(struct(x_val, y_val, clust_id, n)) AS members"))
        .selectExpr(
            *_CELL_KEYS,
            "members",
            "size(members) AS size",
            "-1 - monotonically_increasing_id() AS patch",
        )
    )


def _iter_ancestor_nodes(
    members: pa.Table, layer: int, level: int, i: int, j: int, root: _RootCell
) -> Iterator[pa.RecordBatch]:
    codes, labels = encode(members["clust_id"])
    # Skip levels 0 and 1: all their cells are adjacent, so no tile reads their proxy nodes.
    cells = np.array(
        [(level - shift, i >> shift, j >> shift) for shift in range(level - 1)],
        dtype=np.int64,
    ).reshape(-1, 3)
    for code, (points, weights) in enumerate(
        split_by_label(places(members), members["n"].to_numpy(), codes)
    ):
        nodes = np.empty((len(cells), len(NODES)), dtype=complex)
        proxy_weights = np.empty((len(cells), len(NODES)))
        for cell_idx, cell in enumerate(cells.tolist()):
            centre, half_side = root.square(*cell)
            points, weights = centre + half_side * NODES, node_weights(
                (points - centre) / half_side, weights
            )
            nodes[cell_idx], proxy_weights[cell_idx] = points, weights
        label = labels.take(np.full(nodes.size, code))
        columns = [
            *cells.repeat(len(NODES), axis=0).T,
            nodes.real.ravel(),
            nodes.imag.ravel(),
            label,
            proxy_weights.ravel(),
        ]
        yield pa.record_batch(
            [np.full(nodes.size, layer), *columns],
            names=[*_CELL_KEYS, *members.column_names],
        )


def _build_interaction_pairs(tiles: DataFrame, proxies: DataFrame) -> DataFrame:
    """Return ``(tile, patch, size)`` for every tile or proxy patch that a tile must read. Only IDs are joined here."""
    cells = tiles.selectExpr("layer", _ancestors_sql(0)).distinct()
    targets = tiles.selectExpr(
        "patch AS tile", "struct(level, i, j) AS own", *_CELL_KEYS
    )
    neighbors = [
        f"explode(sequence({index} - 1, {index} + 1)) AS {index}" for index in "ij"
    ]

    # A cell at least as large as the tile's own is near if it touches the tile's ancestor at the same level.
    near_and_larger = (
        targets.selectExpr("tile", "own", "layer", _ancestors_sql(0))
        .selectExpr("tile", "own", "layer", "level", *neighbors)
        .join(cells, _CELL_KEYS)
    )
    # A smaller cell can only be near if its ancestor at the tile's level touches the tile's cell.
    near_and_smaller = (
        targets.selectExpr("tile", "own", "layer", "level", *neighbors)
        .join(
            cells.where("level > 0").selectExpr(
                "layer", "struct(level, i, j) AS cell", _ancestors_sql(1)
            ),
            _CELL_KEYS,
        )
        .selectExpr("tile", "own", "layer", "cell.*")
        .where(_is_near_sql())
    )
    near = near_and_larger.unionByName(near_and_smaller)
    # The largest far-field cells are children of near-field cells.
    children = [
        f"explode(sequence(2 * {index}, 2 * {index} + 1)) AS {index}" for index in "ij"
    ]
    far = near.selectExpr(
        "tile", "own", "layer", "level + 1 AS level", *children
    ).where(f"NOT ({_is_near_sql()})")
    return (
        near.join(tiles, _CELL_KEYS)
        .unionByName(far.join(proxies, _CELL_KEYS))
        .select("tile", "patch", "size")
    )


def _ancestors_sql(min_levels_up: int) -> str:
    """Return SQL that explodes a row into its ancestor cells, starting ``min_levels_up`` levels above its own."""
    cell_sql = (
        "struct(level - up AS level, shiftright(i, up) AS i, shiftright(j, up) AS j)"
    )
    return f"inline(transform(sequence({min_levels_up}, int(level)), up -> {cell_sql}))"


def _is_near_sql() -> str:
    """Return a SQL predicate for whether the tile's ``own`` cell overlaps the 3x3 block around the row's cell."""

    def edge_sql(index: str, level: str) -> str:
        return f"shiftleft({index}, int({_MAX_DEPTH} - {level}))"

    return " AND ".join(
        f"{edge_sql(f'own.{index}', 'own.level')} < {edge_sql(f'{index} + 2', 'level')} AND "
        f"{edge_sql(f'own.{index} + 1', 'own.level')} > {edge_sql(f'{index} - 1', 'level')}"
        for index in "ij"
    )

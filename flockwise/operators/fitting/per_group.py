"""Per-group k-means for DataFrames with many groups and heavily skewed group sizes.

A group small enough for one task is fitted entirely within it, so millions of small groups cost a
single shuffle. Larger groups go through the distributed loop, all of them sharing each scan. Both paths
initialize a group from a fit of the same grid cells, and its result never depends on other groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.draws import DEFAULT_SEED
from flockwise.functions.geometry import CENTRE_XY, XY
from flockwise.functions.numeric import exprs, all_finite
from flockwise.kernels.batches import to_feature_matrix, first_row_per_group
from flockwise.kernels.lloyd import CONVERGED, EMPTY_CLUSTER, FitOptions
from flockwise.kernels.many_fits import GroupFits, PointGroups, fit_groups, seed_groups
from flockwise.kernels.silhouette import ring_silhouettes
from flockwise.operators.assign import assign_from_array
from flockwise.operators.centres import pack_centres
from flockwise.operators.fitting.large_groups import fit_large_groups, build_fit_schema
from flockwise.operators.fitting.quick_fit import DEFAULT_TOLERANCE
from flockwise.operators.groups import map_groups, split_by_size, spread
from flockwise.operators.scoring.estimates import score_large_groups
from flockwise.plans.joins import join_small_lookup, join_lookup
from flockwise.plans.storage import cached, materialize

_GRID_SIZE = 128


def kmeans_per_group(
    points: DataFrame, requested_ks: DataFrame, group_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``clust_id`` to every point by clustering each group independently until convergence.

    ``requested_ks`` has one row per group, with its ``k``. A group gets ``min(k, distinct locations)`` clusters.
    Its labels are null if it has no such row, or if its k is null or below 1.
    """
    options = FitOptions(on_empty="refill")
    requested_ks = requested_ks.where("k >= 1").selectExpr(group_col, "k AS _k")
    small_df, large_df = split_by_size(points.drop("clust_id"), group_col)

    def label_batch(batch: pa.Table, sizes: np.ndarray) -> Iterator[pa.Table]:
        groups = PointGroups.of(batch, sizes)
        labels = np.zeros(batch.num_rows, dtype=np.int32)
        for group_mask, fits in _fit_seeded(
            groups, _resolve_ks(batch, groups), options, seed
        ):
            labels[groups.per_point(group_mask)] = fits.slots + 1
        yield batch.append_column("clust_id", pa.array(labels, mask=labels == 0))

    schema = small_df.selectExpr("*", "0 AS clust_id").schema
    labelled = map_groups(
        spread(small_df, [group_col]).join(requested_ks, group_col, "left"),
        [group_col],
        XY,
        label_batch,
        schema,
    )
    if large_df is None:
        return labelled
    fits = _fit_large(
        large_df, requested_ks, group_col, "least(_k, n_locations)", options, seed
    )
    return labelled.unionByName(
        _assign_labels(large_df, pack_centres(fits, [group_col]), group_col)
    )


def choose_k_per_group(
    points: DataFrame,
    group_col: str,
    ks: Sequence[int],
    seed: int = DEFAULT_SEED,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Fit every group with each k that it has enough distinct locations for, and flag the best by silhouette score.

    Returns one row per group, ``k`` and cluster: the centre, its ``n``, the fit's estimated ``silhouette``
    and ``is_best``. Ties are broken by lowest k.
    """
    options = FitOptions(on_empty="refill", tolerance=tolerance)
    small_df, large_df = split_by_size(points.select(group_col, *XY), group_col)

    def fit_and_score(batch: pa.Table, sizes: np.ndarray) -> Iterator[pa.Table]:
        groups = PointGroups.of(batch, sizes)
        keys = first_row_per_group(batch.select([group_col]), sizes)
        n_locations = groups.n_locations()
        for k in ks:
            for group_mask, fits in _fit_seeded(
                groups, k * (n_locations >= k), options, seed
            ):
                scores = pa.array(
                    ring_silhouettes(groups.where(group_mask), fits.slots).repeat(k),
                    from_pandas=True,
                )
                yield _fits_to_arrow(keys.filter(group_mask), fits).append_column(
                    "silhouette", scores
                )

    fits = map_groups(
        small_df,
        [group_col],
        XY,
        fit_and_score,
        build_fit_schema(points, group_col).add("silhouette", "double"),
    )
    if large_df is not None:
        requested_ks = (
            large_df.select(group_col)
            .distinct()
            .withColumn("_k", F.explode(F.lit(list(ks))))
        )
        large_fits = _fit_large(
            large_df,
            requested_ks,
            group_col,
            "if(_k <= n_locations, _k, 0)",
            options,
            seed,
        )
        centres = pack_centres(
            large_fits.withColumnRenamed("k", "fit"), [group_col, "fit"]
        )
        scores = score_large_groups(
            _assign_labels(large_df, centres, group_col), group_col, "fit"
        )
        fits = fits.unionByName(
            large_fits.join(
                scores.selectExpr(group_col, "fit AS k", "silhouette"), [group_col, "k"]
            )
        )
    is_best = f"k = first(k) OVER (PARTITION BY {group_col} ORDER BY silhouette DESC, k) AS is_best"
    return fits.selectExpr(
        group_col, "k", "clust_id", *CENTRE_XY, "n", "silhouette", is_best
    )


def kmeans_until_empty(
    points: DataFrame, centres: DataFrame, group_col: str
) -> DataFrame:
    """Fit every group from its own ``centres``, stopping it as soon as one of its clusters is empty.

    Returns one row per group that has both points and centres: ``status`` (``converged`` or
    ``empty_cluster``), ``n_steps``, ``n_points`` and ``sse``. A centre without finite coordinates counts
    as an empty cluster from the start; such a group runs no iterations and has a null ``sse``.
    """
    is_complete = f"bool_and({all_finite(*CENTRE_XY)} IS TRUE) OVER (PARTITION BY {group_col}) AS is_complete"
    centres = centres.selectExpr(group_col, "clust_id", *CENTRE_XY, is_complete)
    small_df, large_df = split_by_size(points.select(group_col, *XY), group_col)
    fits = _fit_groups_from_starts(
        small_df,
        large_df,
        centres.where("is_complete"),
        group_col,
        FitOptions(on_empty="stop"),
    )
    status_expr = (
        f"if(bool_or(ended_empty), '{EMPTY_CLUSTER}', '{CONVERGED}') AS status"
    )
    fitted_groups = fits.groupBy(group_col).agg(
        *exprs(
            status_expr,
            "max(n_steps) AS n_steps",
            "sum(n) AS n_points",
            "sum(sse) AS sse",
        )
    )
    sizes = (
        (small_df if large_df is None else small_df.union(large_df))
        .groupBy(group_col)
        .count()
    )
    skipped_groups = sizes.join(
        centres.where("NOT is_complete"), group_col, "left_semi"
    )
    return fitted_groups.union(
        skipped_groups.selectExpr(group_col, f"'{EMPTY_CLUSTER}'", "0", "count", "NULL")
    )


def refit_per_group(points: DataFrame, centres: DataFrame, group_col: str) -> DataFrame:
    """Fit every group from its own ``centres`` to convergence, preserving ids and the centres of empty clusters.

    Returns one row per centre with finite coordinates in each group that has points: its final coordinates, its
    cluster's ``n`` and ``sse``, and the group's ``n_steps``.
    """
    slot_expr = (
        f"row_number() OVER (PARTITION BY {group_col} ORDER BY clust_id) AS slot"
    )
    initial_centres = materialize(
        centres.where(all_finite(*CENTRE_XY)).selectExpr(
            group_col, "clust_id", *CENTRE_XY, slot_expr
        )
    )
    fits = _fit_groups_from_starts(
        *split_by_size(points.select(group_col, *XY), group_col),
        initial_centres,
        group_col,
        FitOptions(),
    )
    with_original_ids = fits.withColumnRenamed("clust_id", "slot").join(
        initial_centres.select(group_col, "slot", "clust_id"), [group_col, "slot"]
    )
    return with_original_ids.select(
        group_col, "clust_id", *CENTRE_XY, "n", "sse", "n_steps"
    )


def _fit_groups_from_starts(
    small_df: DataFrame,
    large_df: DataFrame | None,
    initial_centres: DataFrame,
    group_col: str,
    options: FitOptions,
) -> DataFrame:
    """Fit the groups that have both points and ``initial_centres``. Centres are renumbered from 1 in id order."""

    def fit_batch(batch: pa.Table, sizes: np.ndarray) -> Iterator[pa.Table]:
        grouped_rows = PointGroups.of(batch, sizes)
        keys = first_row_per_group(batch.select([group_col]), sizes)
        is_centre = batch["clust_id"].is_valid().to_numpy()
        ks = grouped_rows.total(is_centre.astype(np.int64))
        for k in np.unique(ks[(ks > 0) & (ks < sizes)]):
            group_mask = (ks == k) & (ks < sizes)
            initial_coords = to_feature_matrix(
                batch.filter(grouped_rows.per_point(group_mask) & is_centre)
            ).reshape(-1, k, 2)
            groups = PointGroups.of(
                batch.filter(grouped_rows.per_point(group_mask) & ~is_centre),
                sizes[group_mask] - k,
            )
            yield _fits_to_arrow(
                keys.filter(group_mask), fit_groups(groups, initial_coords, options)
            )

    # Union a small group's centres with its points so they reach the same task; centre rows have a non-null clust_id.
    centre_rows = initial_centres.selectExpr(
        group_col, "clust_id", "clust_x_val AS x_val", "clust_y_val AS y_val"
    )
    points_and_centres = small_df.unionByName(centre_rows, allowMissingColumns=True)
    fits = map_groups(
        points_and_centres,
        [group_col],
        ["clust_id", *XY],
        fit_batch,
        build_fit_schema(small_df, group_col),
    )
    if large_df is not None:
        large_group_centres = initial_centres.join(
            large_df.select(group_col).distinct(), group_col, "left_semi"
        )
        centres_with_k = large_group_centres.selectExpr(
            "*", f"int(count(*) OVER (PARTITION BY {group_col})) AS k"
        )
        fits = fits.unionByName(
            fit_large_groups(large_df, centres_with_k, group_col, options)
        )
    return fits


def _assign_labels(
    points: DataFrame, packed_centres: DataFrame, group_col: str
) -> DataFrame:
    with_centres = join_lookup(
        points, packed_centres, [group_col], "left", size="size(centres)"
    )
    return assign_from_array(with_centres, "centres").drop("centres", "dist")


def _resolve_ks(batch: pa.Table, groups: PointGroups) -> np.ndarray:
    return np.minimum(
        batch["_k"].take(groups.starts).fill_null(0).to_numpy(), groups.n_locations()
    )


def _fit_seeded(
    groups: PointGroups, ks: np.ndarray, options: FitOptions, seed: int
) -> Iterator[tuple[np.ndarray, GroupFits]]:
    """Yield a group mask and those groups' fits for each distinct positive k. ``ks`` holds one k per group."""
    for k in np.unique(ks[ks > 0]):
        selected_groups = groups.where(ks == k)
        yield ks == k, fit_groups(
            selected_groups,
            _fit_initial(selected_groups.on_grid(_GRID_SIZE), k, options, seed).centres,
            options,
        )


def _fit_initial(
    cells: PointGroups, k: int, options: FitOptions, seed: int
) -> GroupFits:
    return fit_groups(cells, seed_groups(cells, k, seed), options)


def _fit_large(
    points: DataFrame,
    requested_ks: DataFrame,
    group_col: str,
    effective_k_expr: str,
    options: FitOptions,
    seed: int,
) -> DataFrame:
    """Run a distributed :func:`_fit_seeded`. ``effective_k_expr`` is SQL over ``n_locations`` and the requested ``_k``."""

    def initialize_centres(batch: pa.Table, sizes: np.ndarray) -> Iterator[pa.Table]:
        cells = PointGroups.of(batch, sizes)
        keys = first_row_per_group(batch, sizes)
        ks = keys["k"].to_numpy()
        for k in np.unique(ks[ks > 0]):
            yield _fits_to_arrow(
                keys.select([group_col]).filter(ks == k),
                _fit_initial(cells.where(ks == k), k, options, seed),
            )

    with cached(points, group_col, *XY) as df:
        cells = materialize(_aggregate_to_grid(df, group_col))
        # The cell count nearly always proves there are enough locations. Only the other groups need a distinct count.
        requested_ks = materialize(
            requested_ks.join(cells.groupBy(group_col).count(), group_col)
        )
        points_to_count = join_small_lookup(
            df,
            requested_ks.where("count < _k").select(group_col).distinct(),
            [group_col],
        )
        location_counts = (
            points_to_count.distinct()
            .groupBy(group_col)
            .agg(F.expr("count(*) AS n_locations"))
        )
        ks = requested_ks.join(location_counts, group_col, "left").withColumn(
            "n_locations", F.coalesce("n_locations", "count")
        )
        cells = join_small_lookup(
            cells,
            ks.selectExpr(group_col, f"int({effective_k_expr}) AS k"),
            [group_col],
        )
        return fit_large_groups(
            df,
            map_groups(
                cells,
                [group_col, "k"],
                XY,
                initialize_centres,
                build_fit_schema(df, group_col),
            ),
            group_col,
            options,
        )


def _aggregate_to_grid(points: DataFrame, group_col: str) -> DataFrame:
    """Aggregate points into the same grid cells that :meth:`PointGroups.on_grid` produces within a task."""
    bounds = (
        f"{agg_func}({name}) / 2 AS {name}_{agg_func}"
        for name in XY
        for agg_func in ("min", "max")
    )
    scaled_coords = (
        f"coalesce(try_divide({name} / 2 - {name}_min, {name}_max - {name}_min), 0)"
        for name in XY
    )
    return (
        join_small_lookup(
            points, points.groupBy(group_col).agg(*exprs(*bounds)), [group_col]
        )
        .groupBy(
            group_col,
            *exprs(
                *(
                    f"least(floor({coord} * {_GRID_SIZE}), {_GRID_SIZE - 1})"
                    for coord in scaled_coords
                )
            ),
        )
        .agg(*exprs("min(struct(x_val, y_val)) AS first", "count(*) AS n"))
        .select(group_col, "first.*", "n")
    )


def _fits_to_arrow(keys: pa.Table, fits: GroupFits) -> pa.Table:
    k = fits.n.shape[1]
    group_idx, cluster_idx = np.divmod(np.arange(fits.n.size), k)
    columns = {
        **{name: keys[name].take(group_idx) for name in keys.column_names},
        "k": np.full(len(cluster_idx), k),
        "clust_id": cluster_idx + 1,
        **dict(zip(CENTRE_XY, fits.centres.reshape(-1, 2).T, strict=True)),
        "n": fits.n.ravel().astype(np.int64),
        "sse": fits.sse.ravel(),
        "n_steps": fits.n_steps[group_idx],
        "ended_empty": fits.ended_empty[group_idx],
    }
    return pa.table(columns)

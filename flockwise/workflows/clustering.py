"""Cluster a source table into a new table, and score saved clusterings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockwise.functions.draws import DEFAULT_SEED
from flockwise.functions.geometry import XY
from flockwise.kernels.lloyd import CONVERGED, FitOptions, FitState
from flockwise.operators.centres import Centres, validate_k
from flockwise.operators.fitting.iterate import run_to_completion
from flockwise.operators.fitting.kmeans import Fit, cluster_labels
from flockwise.operators.nearest import replicate_per_run
from flockwise.operators.points import (
    Field,
    Source,
    as_labelled,
    complete_vectors,
    prepare_points,
    validate_primary_key,
    resolve_table,
)
from flockwise.operators.reduction import (
    MAX_AXES,
    PrincipalAxes,
    leading_axes,
    principal_axes,
)
from flockwise.operators.scoring.silhouette import silhouette_score
from flockwise.operators.spatial.density import density_clusters
from flockwise.plans.storage import cached, working_data
from flockwise.sources.catalog import (
    result_exists,
    read_result,
    save_clusters,
    save_table,
    qualify_table_name,
)
from flockwise.sources.generator import demo_boxes, generate_points
from flockwise.sources.models import load_progress, save_progress
from flockwise.sources.sheets import SheetImport, parse_sheets, read_exports


def cluster_table(
    source: Source,
    pk: Field,
    x: Field,
    y: Field,
    k: int,
    table: str,
    seed: int = DEFAULT_SEED,
) -> bool:
    """Cluster ``source`` by two numeric columns and write ``(pk_col, x_val, y_val, clust_id)`` to ``table``.

    K-means starts from random labels, runs until no centre moves and produces ``min(k, distinct locations)``
    clusters. Rows without two finite coordinates are dropped. ``table`` is a catalog name or a path. If it
    already exists, even from an earlier session, the call is a no-op.

    Returns:
        Whether the table was written.

    Raises:
        ValueError: if ``k`` is less than 1.
        BadKeyError: if the primary key contains nulls or duplicates.
    """
    source_df = resolve_table(source)
    if result_exists(source_df.sparkSession, table):
        return False
    validate_k(k)
    with working_data():
        return save_clusters(
            cluster_labels(prepare_points(source_df, pk, x, y), k, seed), table
        )


def cluster_vector_table(
    source: Source,
    pk: Field,
    vector_col: str,
    num_features: int,
    k: int,
    table: str,
    seed: int = DEFAULT_SEED,
) -> PrincipalAxes | None:
    """Reduce a feature vector column to two dimensions with PCA, then cluster it like :func:`cluster_table`.

    ``x_val`` and ``y_val`` are each vector's projection onto the two principal axes, so the result can be scored and
    charted like any other. Rows without exactly ``num_features`` finite features are dropped. Vectors may have any
    dimension: if the covariance matrix would be too large, the same two axes are computed over several scans.

    Returns:
        The principal axes, or ``None`` if the table already exists.
    """
    source_df = resolve_table(source)
    if result_exists(source_df.sparkSession, table):
        return None
    validate_k(k)
    validate_primary_key(source_df, pk)
    vectors = complete_vectors(source_df, vector_col, num_features)
    axes = (
        principal_axes(vectors, num_features)
        if num_features <= MAX_AXES
        else leading_axes(vectors, num_features)
    )
    with working_data():
        points = prepare_points(axes.project(vectors), pk, *XY, check_key=False)
        return axes if save_clusters(cluster_labels(points, k, seed), table) else None


def cluster_table_by_density(
    source: Source,
    pk: Field,
    x: Field,
    y: Field,
    table: str,
    radius: float,
    min_points: int,
    min_share: float = 0.0,
) -> bool:
    """Like :func:`cluster_table`, but using :func:`flockwise.density_clusters`. Noise is written with a null label."""
    source_df = resolve_table(source)
    if result_exists(source_df.sparkSession, table):
        return False
    with working_data():
        return save_clusters(
            density_clusters(
                prepare_points(source_df, pk, x, y), radius, min_points, min_share
            ),
            table,
        )


def score_table(
    source: Source,
    pk: Field = "pk_col",
    cluster: Field = "clust_id",
    x: Field = "x_val",
    y: Field = "y_val",
) -> DataFrame:
    """Return one row with the cluster count ``k`` and the exact mean ``silhouette`` of any labelled table."""
    return silhouette_score(as_labelled(source, pk, x, y, cluster))


def cluster_and_score(
    source: Source,
    pk: Field,
    x: Field,
    y: Field,
    k: int,
    table: str,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Run :func:`cluster_table` and return the saved rows and their score. An existing table is scored as is."""
    source_df = resolve_table(source)
    cluster_table(source_df, pk, x, y, k, table, seed)
    result_df = read_result(source_df.sparkSession, table)
    return result_df, score_table(result_df)


def cluster_table_resumably(
    points: DataFrame,
    centres: DataFrame,
    table: str,
    checkpoint_dir: str,
    stop_after: int | None = None,
) -> Fit:
    """Run k-means from ``centres`` and write the result to ``table``, resuming from any existing checkpoint.

    Progress is checkpointed after every scan, so a failed job never repeats a completed iteration, even if it fails
    while writing the table. ``stop_after`` limits the total number of iterations across all calls.
    """
    spark = points.sparkSession
    initial_centres = Centres.of(centres)
    options = FitOptions(max_iter=stop_after)
    state = load_progress(spark, checkpoint_dir, options) or FitState(
        initial_centres.coords, options
    )
    if not len(initial_centres):
        state.status = CONVERGED
    if stop_after is None or state.n_steps < stop_after:
        with cached(points, *XY) as cached_df:
            run_to_completion(
                replicate_per_run(cached_df, 1),
                {0: state},
                after_pass=lambda: save_progress(spark, state, checkpoint_dir),
            )
    fit = Fit(points, state, initial_centres.ids)
    if state.is_settled:
        save_clusters(fit.labelled, table)
    return fit


def install_demo(
    spark: SparkSession, namespace: str, scale: int = 1, seed: int = DEFAULT_SEED
) -> str:
    """Write the demo table of ``180 * scale`` points to ``namespace`` and return its name."""
    table = qualify_table_name(namespace, "demo_points")
    save_table(generate_points(demo_boxes(spark, scale), seed).drop("box_id"), table)
    return table


def import_sheets(lines: DataFrame, table: str, quarantine_table: str) -> SheetImport:
    """Parse export lines into the new points table ``table``, writing rejected lines to ``quarantine_table``."""
    parsed = parse_sheets(lines)
    save_table(parsed.rejected, quarantine_table)
    save_table(parsed.points, table)
    return parsed


def cluster_exports(
    spark: SparkSession,
    folder: str,
    k: int,
    namespace: str,
    seed: int = DEFAULT_SEED,
    origins: DataFrame | None = None,
) -> DataFrame:
    """Ingest and cluster a folder of spreadsheet exports, and return the saved result.

    Writes the tables ``points``, ``rejected_lines`` and ``clusters`` to ``namespace``. For ``origins``, see
    :func:`flockwise.read_exports`.
    """
    points_table, quarantine_table, clusters_table = (
        qualify_table_name(namespace, name)
        for name in ("points", "rejected_lines", "clusters")
    )
    with working_data():
        import_sheets(
            read_exports(spark, folder, origins), points_table, quarantine_table
        )
    cluster_table(points_table, "id", "x_val", "y_val", k, clusters_table, seed)
    return spark.table(clusters_table)

"""Input readers shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockwise.functions.geometry import XY
from flockwise.operators.points import usable
from flockwise.sources.dataset import read_table

PERSONAL_MEASURES = ("age", "height_cm", "weight_kg", "daily_steps")
N_TRAITS = 8
EMBEDDING_SIZE = 64


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of ``points`` with finite coordinates, aliasing the primary key to ``pk_col``."""
    return usable(read_table(spark, data_dir, "points")).selectExpr("id AS pk_col", *XY)


def labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all manually labelled points, including rows with a missing label or coordinates."""
    return read_table(spark, data_dir, "labelled_points").drop("segment")


def sightings(spark: SparkSession, data_dir: str, *extra_exprs: str) -> DataFrame:
    """Read the rows of ``positions`` with finite coordinates, removing duplicates delivered by the feed.

    Only the id, the coordinates and ``extra_exprs`` are included in the deduplication shuffle.
    """
    return (
        usable(read_table(spark, data_dir, "positions"))
        .selectExpr("position_id", *XY, *extra_exprs)
        .distinct()
    )


def read_zoned_sightings(
    spark: SparkSession, data_dir: str, *extra_exprs: str
) -> DataFrame:
    """Read sightings that have a device-reported zone, using the zone as ``clust_id``."""
    return sightings(spark, data_dir, "zone_no AS clust_id", *extra_exprs).where(
        "clust_id IS NOT NULL"
    )


def read_centre_set(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    """Read the rows of ``centres`` for the given set."""
    return (
        read_table(spark, data_dir, "centres")
        .where(F.col("set_name") == set_name)
        .drop("set_name")
    )


def read_legend_set(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    """Read the rows of ``legend_names`` for the given set."""
    return (
        read_table(spark, data_dir, "legend_names")
        .where(F.col("set_name") == set_name)
        .drop("set_name")
    )


def requests(
    spark: SparkSession, data_dir: str, job_type: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Read the ``job_requests`` of the given type and the source tables they may reference."""
    source_tables = {
        name: read_table(spark, data_dir, name)
        for name in ("points", "people", "labelled_points")
    }
    return (
        read_table(spark, data_dir, "job_requests").where(F.col("job") == job_type),
        source_tables,
    )

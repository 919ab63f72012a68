"""Jobs that produce points or validate a table before clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import flockwise as fw
from flockwise.functions.geometry import XY
from flockwise.jobs import inputs
from flockwise.sources.catalog import (
    create_unique_namespace,
    new_table_name,
    save_table,
    qualify_table_name,
)
from flockwise.sources.dataset import read_table

GENERATED_POINTS_SCHEMA = "id bigint, box_id bigint, x_val double, y_val double"


def generate_point_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the random points specified by ``boxes``, save them to a new table and read it back."""
    points = fw.generate_points(read_table(spark, data_dir, "boxes"))
    return save_table(
        points.to(StructType.fromDDL(GENERATED_POINTS_SCHEMA)),
        new_table_name(spark, "generated_points"),
    )


def sheet_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the spreadsheet exports into a point table, quarantine invalid lines and return each line's status."""
    namespace = create_unique_namespace(spark, "sheets")
    lines = read_table(spark, data_dir, "sheet_lines")
    return fw.import_sheets(
        lines,
        qualify_table_name(namespace, "points"),
        qualify_table_name(namespace, "rejected_lines"),
    ).outcomes


def prepare_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ``people`` to (age, body mass index) points, dropping rows with missing values or zero height."""
    body_mass_index = F.expr("try_divide(weight_kg, pow(double(height_cm) / 100, 2))")
    return fw.prepare_points(
        read_table(spark, data_dir, "people"), "person_id", "age", body_mass_index
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the null and duplicate values that prevent ``badge_code`` from being the primary key of ``people``."""
    return fw.key_violations(
        read_table(spark, data_dir, "people"),
        "badge_code",
        "person_id",
        "age",
        "height_cm",
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure in ``people``: null and non-finite counts, plus summary statistics of the valid values."""
    return fw.profile_columns(
        read_table(spark, data_dir, "people"), inputs.PERSONAL_MEASURES
    )


def embedding_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained variance per principal component of ``embeddings`` to assess a 2D projection's loss."""
    dim = inputs.EMBEDDING_SIZE
    axes = fw.principal_axes(
        fw.complete_vectors(
            read_table(spark, data_dir, "embeddings"), "embedding", dim
        ),
        dim,
    )
    return axes.as_table(spark).select("axis_no", "variance", "share")


def embedding_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project ``embeddings`` onto the top two principal components, using a plan that scales to any dimension.

    ``residual`` is the embedding's distance from that plane; a large value means the projection represents it poorly.
    """
    dim = inputs.EMBEDDING_SIZE
    vectors = fw.complete_vectors(
        read_table(spark, data_dir, "embeddings"), "embedding", dim
    )
    axes = fw.leading_axes(vectors, dim)
    return axes.project(vectors).select(
        "vec_id", *XY, axes.residual().alias("residual")
    )


def neighbor_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's distance to its fifth nearest neighbour, to detect outliers and choose a density radius."""
    return fw.neighbor_distance(inputs.points(spark, data_dir), 5)

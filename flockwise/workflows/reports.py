"""Score and chart a previously saved clustering, given only its table name or path."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flockwise.operators.charts import cluster_report, mark_drawn
from flockwise.operators.describing import name_clusters
from flockwise.operators.scoring.silhouette import silhouette_score
from flockwise.plans.storage import working_data
from flockwise.sources.catalog import read_result
from flockwise.sources.publishing import finish_publishing, publish


class Report(NamedTuple):
    """The silhouette ``score``, data for both ``charts``, and all ``points`` with ``legend`` and ``is_drawn``."""

    score: DataFrame
    charts: DataFrame
    points: DataFrame


def publish_report(
    spark: SparkSession,
    table: str,
    folder: str,
    legends: Mapping[int, str] | DataFrame,
    default: str = "Other",
) -> Report:
    """Score and chart the saved result ``table``, publish the report to a new ``folder``, and read it back.

    ``legends`` and ``default`` name the clusters as in :func:`flockwise.name_clusters`. The three datasets are
    published atomically, and intermediate data is cleaned up.

    Raises:
        FileExistsError: if ``folder`` already exists.
    """
    result_df = read_result(spark, table)

    def write_report(staging_path: str) -> None:
        with working_data():
            points = mark_drawn(name_clusters(result_df, legends, default))
            report = Report(
                silhouette_score(result_df),
                cluster_report(result_df, legends, default),
                points,
            )
            for name, df in report._asdict().items():
                df.write.parquet(f"{staging_path}/{name}")

    if not publish(spark, folder, write_report):
        raise FileExistsError(f"{folder} already exists")
    return read_report(spark, folder)


def read_report(spark: SparkSession, folder: str) -> Report:
    """Read a report written by :func:`publish_report`."""
    finish_publishing(spark, folder)
    return Report(*(spark.read.parquet(f"{folder}/{name}") for name in Report._fields))

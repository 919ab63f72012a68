"""Save and load fitted centres and checkpoints of in-progress fits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from flockwise.kernels.lloyd import RUNNING, FitOptions, FitState
from flockwise.plans.bounded import create_small_dataframe
from flockwise.sources.versions import list_versions, write_version

_ARRAY_FIELDS = ("centres", "previous", "sizes")
_PROGRESS_SCHEMA = "status string, centres array<array<double>>, previous array<array<double>>, sizes array<double>"


def save_model(centres: DataFrame, folder: str) -> int:
    """Save centres as the next version of the model in ``folder`` and return the version number."""
    next_number = (
        max(
            (version.number for version in list_versions(centres.sparkSession, folder)),
            default=0,
        )
        + 1
    )
    write_version(centres.hint("rebalance"), folder, next_number, "model")
    return next_number


def load_model(
    spark: SparkSession, folder: str, version: int | None = None
) -> DataFrame:
    """Load the centres of a model version, defaulting to the latest."""
    matches = [
        stored
        for stored in list_versions(spark, folder)
        if version in (None, stored.number)
    ]
    if not matches:
        raise FileNotFoundError(f"{folder} holds no such model")
    return spark.read.parquet(matches[-1].path)


def save_progress(spark: SparkSession, fit_state: FitState, folder: str) -> None:
    """Checkpoint the state needed to resume a fit. Labels are derived from the previous centres, so are not saved."""
    row = {name: getattr(fit_state, name).tolist() for name in _ARRAY_FIELDS}
    row["status"] = fit_state.status if fit_state.is_settled else RUNNING
    write_version(
        create_small_dataframe(spark, [row], _PROGRESS_SCHEMA),
        folder,
        fit_state.n_steps,
        "step",
    )


def load_progress(
    spark: SparkSession, folder: str, options: FitOptions
) -> FitState | None:
    """Load the latest fit checkpoint, or return ``None`` if there is none."""
    versions = list_versions(spark, folder)
    if not versions:
        return None
    (row,) = spark.read.schema(_PROGRESS_SCHEMA).parquet(versions[-1].path).collect()
    arrays = {name: np.array(row[name]) for name in _ARRAY_FIELDS}
    return FitState(
        **arrays, rules=options, n_steps=versions[-1].number, status=row.status
    )

"""Parametrize every job test over several data sets.

``sf0.01`` holds the sample tables. ``odd`` is a small set of dirty edge-case data that runs with tiny size limits
to exercise the large-table query plans. ``empty`` has centres but no data. Pass ``--tables`` to choose one of these,
another folder under ``TEST_DATA_DIR``, or any path.
"""

from __future__ import annotations

import os
import random
import re
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from flockwise.cli import JOBS
from tests.support.checks import CENTRE_XY, XY, xy
from tests.support.odd_tables import (
    make_centre_sets,
    job_requests,
    make_edge_case_tables,
    write_tables,
)
from tests.support.settings import lowered_limits

TINY_LIMITS = {
    "broadcast_rows": 48,
    "group_rows": 64,
    "tile_rows": 16,
    "large_table_rows": 48,
}


class Tables:
    """A folder of tables, read with pandas for expected values and with Spark for the job under test."""

    def __init__(self, folder: str, results: dict[Callable, Future]) -> None:
        self.folder, self._results = folder, results

    def result_of(self, job: Callable) -> pa.Table:
        return self._results[job].result()

    def run(self, job: Callable, *sort_cols: str) -> pd.DataFrame:
        return (
            self.result_of(job)
            .to_pandas()
            .sort_values(list(sort_cols))
            .reset_index(drop=True)
        )

    def read(self, name: str) -> pd.DataFrame:
        table = pd.read_parquet(f"{self.folder}/{name}.parquet")
        return table.sort_values(table.columns[0]).reset_index(drop=True)

    def usable(self, name: str, columns=XY) -> pd.DataFrame:
        table = self.read(name)
        return table[np.isfinite(xy(table, columns)).all(axis=1)].reset_index(drop=True)

    def points(self) -> pd.DataFrame:
        return self.usable("points").rename(columns={"id": "pk_col"})

    def sightings(self) -> pd.DataFrame:
        return (
            self.usable("positions")
            .drop_duplicates("position_id")
            .reset_index(drop=True)
        )

    def zoned(self) -> pd.DataFrame:
        return self.sightings().dropna(subset="zone_no").reset_index(drop=True)

    def centres(self, set_name: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and coordinates of the centres in a set, excluding those with non-finite coordinates."""
        centres = self.usable("centres", CENTRE_XY).sort_values("clust_id")
        centres = centres[centres["set_name"] == set_name]
        return centres["clust_id"].to_numpy(), xy(centres, CENTRE_XY)


def pytest_generate_tests(metafunc):
    if "data_set" in metafunc.fixturenames:
        names = metafunc.config.getoption("--tables") or ["sf0.01", "odd", "empty"]
        metafunc.parametrize("data_set", names, scope="session")


def pytest_collection_modifyitems(items):
    """Keep comparisons against the default limits only for ``odd``, the one data set that runs with lowered limits."""
    items[:] = [
        item
        for item in items
        if "with_default_limits" not in item.fixturenames
        or item.callspec.params["data_set"] == "odd"
    ]


@pytest.fixture(scope="session")
def folder(data_set, spark, tmp_path_factory) -> str:
    if data_set == "odd":
        return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())
    if data_set == "empty":
        static_tables = {
            "centres": make_centre_sets(random.Random(1)),
            "job_requests": job_requests(),
        }
        return write_tables(tmp_path_factory.mktemp("empty"), static_tables)
    return str(Path(os.environ["TEST_DATA_DIR"]) / data_set)


@pytest.fixture(scope="session")
def tables(request, data_set, folder, spark) -> Tables:
    return _run_selected_jobs(
        request, spark, folder, TINY_LIMITS if data_set == "odd" else {}
    )


@pytest.fixture(scope="session")
def with_default_limits(request, folder, spark) -> Tables:
    return _run_selected_jobs(request, spark, folder, {})


def _run_selected_jobs(request, spark, folder: str, limits: dict[str, int]) -> Tables:
    """Run the jobs named by the selected tests. Running them concurrently also checks that they share no state."""
    names = {
        name
        for item in request.session.items
        for name in re.findall(r"\w+", item.name.removeprefix("test_"))
    }
    with lowered_limits(spark, **limits), ThreadPoolExecutor(5) as pool:
        futures = {
            job: pool.submit(_run, job, spark, folder)
            for name, job in JOBS.items()
            if name in names
        }
    assert (
        spark._jsparkSession.sharedState().cacheManager().isEmpty()
    ), "a job left a cache behind"
    return Tables(folder, futures)


def _run(job: Callable, spark, folder: str) -> pa.Table:
    return job(spark, folder).toArrow()

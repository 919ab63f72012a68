"""Compare jobs that can be expressed in plain SQL against their DuckDB reference queries."""

from __future__ import annotations

from importlib import import_module

import pytest

from tests.support.checks import assert_same_table
from tests.support.sql import run_sql

MODULES = [
    "preparing",
    "clustering",
    "assigning",
    "scoring",
    "reporting",
    "maintaining",
    "streaming",
]

CASES = [
    pytest.param(
        getattr(import_module(f"flockwise.jobs.{module}"), name.lower()),
        sql,
        id=name.lower(),
    )
    for module in MODULES
    for name, sql in vars(import_module(f"flockwise.jobs.{module}_sql")).items()
    if name.isupper()
    and hasattr(import_module(f"flockwise.jobs.{module}"), name.lower())
]


@pytest.mark.parametrize(("job", "sql"), CASES)
def test_job_matches_reference_sql(tables, job, sql):
    assert_same_table(tables.result_of(job), run_sql(tables.folder, sql))

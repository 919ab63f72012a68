"""Check that size limits affect only the execution plan, never the results."""

from __future__ import annotations

import pytest

from flockwise.cli import JOBS
from tests.support.checks import assert_same_table


@pytest.mark.parametrize("name", JOBS)
def test_tiny_and_default_limits_produce_same_results(
    tables, with_default_limits, name
):
    assert_same_table(
        tables.result_of(JOBS[name]), with_default_limits.result_of(JOBS[name])
    )

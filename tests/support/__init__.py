"""Shared reference implementations, assertion helpers and synthetic test data."""

import pytest

pytest.register_assert_rewrite("tests.support.checks")

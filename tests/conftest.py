from __future__ import annotations

from contextlib import ExitStack

import pytest

from flockwise.session import local_session
from tests.support.settings import lowered_limits


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="run the job tests on this folder of tables instead",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    spark_conf = {
        # Allow two attempts per task to mimic task retries on a cluster.
        "spark.master": "local[8, 2]",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = local_session(memory="8g", settings=spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def limits(spark):
    """Lower the size limits for one test so that small inputs exercise the large-table query plans."""
    with ExitStack() as stack:
        yield lambda **row_limits: stack.enter_context(
            lowered_limits(spark, **row_limits)
        )

"""Context managers that temporarily override Spark session settings."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from flockwise.plans import limits


@contextmanager
def changed_settings(spark, settings: dict):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def lowered_limits(spark, **overrides: int):
    return changed_settings(
        spark,
        {getattr(limits, name.upper()).key: value for name, value in overrides.items()},
    )


@contextmanager
def counting_jobs(spark):
    """Yield a function that returns the number of Spark jobs this thread has started inside the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)

    def get_job_count() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group_id))

    try:
        yield get_job_count
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

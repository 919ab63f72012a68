"""Numbered Parquet versions in a directory. A version becomes visible only once its write has completed."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flockwise.plans.storage import hadoop_path


@dataclass(frozen=True, order=True)
class Version:
    number: int
    kind: str
    path: str


def write_version(
    df: DataFrame, folder: str, number: int, kind: str, **options: str
) -> Version:
    """Write a new version. Each attempt uses a unique path, so nothing is overwritten and failures are harmless."""
    fs, path = hadoop_path(
        df.sparkSession, f"{folder}/{number:010d}-{kind}-{uuid.uuid4().hex}"
    )
    version = Version(number, kind, fs.makeQualified(path).toString())
    df.write.options(**options).parquet(version.path)
    return version


def list_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the committed versions, oldest first."""
    fs, success_glob = hadoop_path(spark, f"{folder}/*/_SUCCESS")
    versions = []
    for marker in fs.globStatus(success_glob) or ():
        path = marker.getPath().getParent().toString()
        number, kind, _ = path.rpartition("/")[2].split("-")
        versions.append(Version(int(number), kind, path))
    return sorted(versions)

"""Append-only version history of cluster centres."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flockwise.functions.geometry import CENTRE_XY
from flockwise.sources.publishing import publish, published

_SNAPSHOTS_FOLDER = "_snapshots"


class ConcurrentUpdateError(RuntimeError):
    """Raised when another job has committed to the store since it was opened."""


class CentreStore:
    """Versioned centres for multiple groups. Each version is a complete set, effective from its ``valid_from``.

    Each append is committed atomically, so readers never see a partial version. An instance sees the store
    as of the time it was created, plus its own commits.
    """

    def __init__(self, spark: SparkSession, folder: str, group: str) -> None:
        self.spark = spark
        self.folder = folder
        self.group = group
        # List snapshots before commits, so the snapshot never includes a commit this instance has not seen.
        self._n_compacted = int(
            max(published(spark, f"{folder}/{_SNAPSHOTS_FOLDER}"), default=0)
        )
        self._additions = published(spark, folder)

    @property
    def n_additions(self) -> int:
        """The number of commits written by :meth:`add`."""
        return len(self._additions)

    def read(self) -> DataFrame:
        """Read all versions."""
        if not self._additions:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        snapshot = (
            [f"{_SNAPSHOTS_FOLDER}/{self._n_compacted:010d}"]
            if self._n_compacted
            else []
        )
        subdirs = snapshot + self._additions[self._n_compacted :]
        return self.spark.read.parquet(
            *(f"{self.folder}/{subdir}" for subdir in subdirs)
        )

    def add(self, versions: DataFrame) -> None:
        """Append new versions, keeping all existing ones. Nothing is committed if this raises.

        Raises:
            ConcurrentUpdateError: if another job has committed in the meantime.
            ValueError: if a group already has a version with the same ``valid_from``, since the two would merge.
        """
        commit_id = f"{self.n_additions:010d}"
        df = versions.select(self.group, "valid_from", "clust_id", *CENTRE_XY)

        def validate_and_write(folder: str) -> None:
            if (
                self._additions
                and not self.read()
                .join(df, [self.group, "valid_from"], "left_semi")
                .isEmpty()
            ):
                raise ValueError(f"{self.folder} already holds one of these versions")
            self._write(df, folder)

        if not publish(self.spark, f"{self.folder}/{commit_id}", validate_and_write):
            raise ConcurrentUpdateError(
                f"{self.folder} has changed; open it again and repeat the job"
            )
        self._additions.append(commit_id)

    def compact(self) -> None:
        """Compact all commits into one snapshot, so later reads open a few large files instead of many small ones.

        The original commits are retained, so this is safe with concurrent readers and writers.
        """
        if self.n_additions > max(self._n_compacted, 1):
            snapshot_path = f"{self.folder}/{_SNAPSHOTS_FOLDER}/{self.n_additions:010d}"
            publish(self.spark, snapshot_path, partial(self._write, self.read()))
            self._n_compacted = self.n_additions

    def _write(self, df: DataFrame, folder: str) -> None:
        df.hint("rebalance").sortWithinPartitions(self.group).write.mode(
            "append"
        ).parquet(folder)

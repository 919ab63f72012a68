"""Size thresholds for data held by a single task, an executor or the driver.

Limits only select the execution plan and never drop rows. Each can be configured per session, for
example with ``spark.conf.set("spark.flockwise.groupRows", 200_000)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class RowLimit:
    """A row count threshold read from the session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows in a lookup table, centre set or location set that is broadcast.
BROADCAST_ROWS = RowLimit("spark.flockwise.broadcastRows", 500_000)

# Maximum rows of one group processed by a single task. Larger groups are distributed across tasks.
GROUP_ROWS = RowLimit("spark.flockwise.groupRows", 65_536)

# Maximum points near cluster boundaries that a k-means pass may return, so later iterations can skip a scan.
CONTESTED_ROWS = RowLimit("spark.flockwise.contestedRows", 50_000)

# Row count above which scan cost outweighs job overhead, so a fit runs extra jobs to save scans.
LARGE_TABLE_ROWS = RowLimit("spark.flockwise.largeTableRows", 1_000_000)

# Maximum centres held on the driver when fitting large groups. Beyond this, they are stored in a table.
HELD_CENTRES = RowLimit("spark.flockwise.heldCentres", 4_096)

# Locations per tile of the exact silhouette, or per cell of a distance join.
TILE_ROWS = RowLimit("spark.flockwise.tileRows", 32_768)

# Maximum labels for which the silhouette compares every point with every cluster. Above this, most are pruned first.
FEW_LABELS = RowLimit("spark.flockwise.fewLabels", 32)


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, which AQE would otherwise coalesce by data size."""
    sc = spark.sparkContext
    # Spark's default shuffle partition count is meant for a cluster; in local mode it only adds overhead.
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    ):
        return sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS)))

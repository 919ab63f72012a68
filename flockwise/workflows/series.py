"""Publish one clustering per period, warm-started from the previous period to keep cluster ids stable."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockwise.functions.geometry import CENTRE_XY, XY
from flockwise.functions.numeric import all_finite
from flockwise.operators.fitting.centre_table import TableFit
from flockwise.operators.fitting.kmeans import Fit, kmeans_from
from flockwise.plans.bounded import create_small_dataframe
from flockwise.plans.storage import hadoop_path, materialize_parquet, working_data
from flockwise.sources.publishing import publish, published

log = logging.getLogger(__name__)

AuditCallback = Callable[[date, DataFrame], None]

_POINTS_SCHEMA = "pk_col bigint, x_val double, y_val double, clust_id int"
_CENTRES_SCHEMA = (
    "clust_id int, clust_x_val double, clust_y_val double, n bigint, sse double"
)


class ClusterSeries:
    """A folder with one clustering for each value of the date column ``period``.

    A period's labelled rows and centres are published together atomically and are immutable afterwards. A failed
    job exposes no partial output to readers and needs no cleanup by the caller.
    """

    def __init__(self, spark: SparkSession, folder: str, period: str) -> None:
        self.spark = spark
        self.folder = folder
        self.period = period

    def periods(self) -> list[date]:
        """Return the published periods in chronological order."""
        return [
            date.fromisoformat(name)
            for name in published(self.spark, f"{self.folder}/periods")
        ]

    def read(self) -> DataFrame:
        """Read the labelled points of all published periods, each with the ``run_no`` of the run that published it."""
        return self._read("points", _POINTS_SCHEMA, self.periods())

    def centres(self) -> DataFrame:
        """Read the final centres of all published periods."""
        return self._read("centres", _CENTRES_SCHEMA, self.periods())

    def catch_up(
        self,
        points: DataFrame,
        initial_centres: DataFrame,
        audit: AuditCallback | None = None,
    ) -> list[date]:
        """Backfill the unpublished periods of ``points`` in chronological order and return the newly published ones.

        Each period warm-starts k-means from the final centres of the preceding published period, or from
        ``initial_centres`` if there is none. Nothing is published without a valid centre. Rows of published periods
        are pruned at the scan where the source supports it, and rows with a null period are ignored.

        ``audit`` is called with each period's rows after they are written and before they are published
        (write-audit-publish). If it raises, the exception propagates and the next run resumes from that period.
        """
        run_no = self._enter_run()
        completed = self.periods()
        period_col = F.col(self.period)
        pending = points.select("pk_col", *XY, period_col).where(
            period_col.isNotNull() & ~period_col.isin(completed)
        )
        new_periods: list[date] = []
        with working_data():
            # Partition by period once to avoid a full scan for every period.
            pending = materialize_parquet(pending, self.period)
            for (day,) in sorted(pending.select(period_col).distinct().collect()):
                prior_days = sorted(
                    other for other in (*completed, *new_periods) if other < day
                )
                centres = (
                    self._read("centres", _CENTRES_SCHEMA, prior_days[-1:])
                    if prior_days
                    else initial_centres
                )
                if not prior_days and centres.where(all_finite(*CENTRE_XY)).isEmpty():
                    continue
                fit = kmeans_from(
                    pending.where(period_col == day).drop(self.period), centres
                )
                if publish(
                    self.spark,
                    self._path(day),
                    partial(self._write, fit, day, run_no, audit),
                ):
                    log.info("published %s after %d steps", day, fit.steps)
                    new_periods.append(day)
                else:
                    completed.append(day)
        return new_periods

    def _write(
        self,
        fit: Fit | TableFit,
        day: date,
        run_no: int,
        audit: AuditCallback | None,
        folder: str,
    ) -> None:
        metadata_cols = {self.period: F.lit(day), "run_no": F.lit(run_no)}
        labelled_df = fit.labelled.withColumns(metadata_cols)
        labelled_df.write.parquet(f"{folder}/points")
        if audit:
            audit(
                day,
                self.spark.read.schema(labelled_df.schema).parquet(f"{folder}/points"),
            )
        fit.centres.drop("weight").withColumns(metadata_cols).hint(
            "rebalance"
        ).write.parquet(f"{folder}/centres")

    def _read(self, subfolder: str, schema: str, periods: list[date]) -> DataFrame:
        if not periods:
            return create_small_dataframe(
                self.spark, [], f"{schema}, {self.period} date, run_no int"
            )
        return self.spark.read.parquet(
            *(f"{self._path(day)}/{subfolder}" for day in periods)
        )

    def _path(self, day: date) -> str:
        return f"{self.folder}/periods/{day.isoformat()}"

    def _enter_run(self) -> int:
        """Allocate the next run number. Every run consumes one, even if it publishes nothing."""
        fs, runs_path = hadoop_path(self.spark, f"{self.folder}/runs")
        candidates = count(len(published(self.spark, runs_path.toString())) + 1)
        return next(
            run_no
            for run_no in candidates
            if fs.createNewFile(runs_path.suffix(f"/{run_no:010d}"))
        )

"""Streaming cluster metrics. No watermark is set, so late-arriving rows are never dropped."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from flockwise.functions.geometry import CENTRE_XY, XY
from flockwise.functions.numeric import exprs, all_finite, literal
from flockwise.functions.utc import utc_day, utc_hour
from flockwise.operators.assign import assign_nearest
from flockwise.operators.centres import Centres
from flockwise.operators.points import usable
from flockwise.operators.versions import CentreHistory
from flockwise.plans.storage import materialize
from flockwise.sources.keyed_table import KeyedTable
from flockwise.streaming.base import (
    LiveTable,
    deduplicate_stream,
    foreach_batch,
    force_state_commit,
    upsert_updates,
)
from flockwise.streaming.keyed_state import track_latest_per_key


class HourlyCounts(LiveTable):
    """Aggregate on-time sightings (``n``, ``mean_dist``) and late ones (``n_late``) per UTC hour and cluster."""

    def __init__(
        self,
        centres: DataFrame,
        folder: str,
        late_after: timedelta = timedelta(hours=1),
    ) -> None:
        super().__init__(centres.sparkSession, folder)
        self._centres = centres
        self._late_after = late_after
        self._hours = KeyedTable(
            self.spark, f"{folder}/hours", ["hour_start", "clust_id"]
        )

    def read(self) -> DataFrame:
        return self._hours.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        is_late = f"unix_micros(loaded_at) - unix_micros(seen_at) > {self._late_after // timedelta(microseconds=1)}"
        agg_exprs = exprs(
            "count_if(NOT is_late) AS n",
            "avg(if(is_late, NULL, dist)) AS mean_dist",
            "count_if(is_late) AS n_late",
        )
        sightings = _deduplicate_positions(
            stream_df, f"{utc_hour('seen_at')} AS hour_start", f"{is_late} AS is_late"
        )
        hourly_stats = (
            assign_nearest(sightings, self._centres)
            .groupBy("hour_start", "clust_id")
            .agg(*agg_exprs)
        )
        return foreach_batch(hourly_stats, upsert_updates, self._hours).outputMode(
            "update"
        )


class DriftAlerts(LiveTable):
    """Alert per site and UTC day when sightings have a high mean distance to the site's centres at event time.

    Each micro-batch updates the aggregates of the affected days, and opens, updates or closes their alerts. The
    aggregates are stored by day, so unaffected days are never read, however late a sighting arrives.
    """

    def __init__(
        self,
        site_centres: DataFrame,
        folder: str,
        min_points: int = 5,
        max_mean_dist: float = 12.0,
    ) -> None:
        super().__init__(site_centres.sparkSession, folder)
        self._site_centres = site_centres
        self._min_points = min_points
        self._max_mean_dist = max_mean_dist
        self._days = KeyedTable(self.spark, f"{folder}/days", ["seen_day", "site_id"])
        self._alerts = KeyedTable(
            self.spark, f"{folder}/alerts", ["site_id", "seen_day"]
        )

    def read(self) -> DataFrame:
        return self._alerts.read().where("is_open").drop("is_open")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        process_batch = partial(self._add, CentreHistory(self._site_centres, "site_id"))
        return foreach_batch(
            _deduplicate_positions(stream_df, "site_id", "seen_at"),
            process_batch,
            self._days,
            self._alerts,
        )

    def _add(
        self,
        history: CentreHistory,
        daily_table: KeyedTable,
        alerts_table: KeyedTable,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        """Update daily aggregates and alerts. Joining per micro-batch lets skewed sites be counted and salted."""
        # The batch is read several times, but the upstream stateful operator must run once, even on a replay.
        sightings = materialize(batch_df)
        if daily_table.has_version(batch_id):
            return
        batch_stats = (
            history.assign(sightings, "seen_at")
            .groupBy(*exprs("site_id", f"{utc_day('seen_at')} AS seen_day"))
            .agg(*exprs("count(dist) AS n", "sum(dist) AS total_dist"))
            .where("n > 0")
        )
        sum_exprs = (
            f"{name} + coalesce(stored.{name}, 0) AS {name}"
            for name in ("n", "total_dist")
        )
        joined_df = daily_table.with_stored(batch_stats)
        updated_stats = materialize(
            joined_df.selectExpr(
                *alerts_table.keys,
                *sum_exprs,
                f"{self._is_alert('stored.')} AS was_open",
            )
        )
        evaluated_df = updated_stats.selectExpr(
            "*", "total_dist / n AS mean_dist", f"{self._is_alert('')} AS is_open"
        )
        # Write the aggregates last, so a replay after a failure between the writes computes the same alerts.
        alerts_table.upsert(
            evaluated_df.where("is_open OR was_open").drop("total_dist", "was_open"),
            batch_id,
        )
        daily_table.upsert(updated_stats.drop("was_open"), batch_id)

    def _is_alert(self, prefix: str) -> str:
        return f"({prefix}n >= {int(self._min_points)} AND {prefix}total_dist / {prefix}n > {literal(self._max_mean_dist)})"


class RunningCentroids(LiveTable):
    """Maintain the point count ``n`` and mean per fixed centre from a CDC feed of inserts, updates and deletes.

    Spark's state store holds the latest change per key. Each micro-batch looks up only its own keys and applies the
    delta to the totals. Totals are integer multiples of powers of two, so they are exact and retracting a point
    leaves no rounding error.
    """

    def __init__(self, centres: DataFrame, folder: str) -> None:
        super().__init__(centres.sparkSession, folder)
        self._centres = centres.where(all_finite(*CENTRE_XY))
        self._totals = KeyedTable(
            self.spark, f"{folder}/totals", ["clust_id", "axis", "unit"]
        )

    def read(self) -> DataFrame:
        totals = self._totals.read().selectExpr(
            "*", "sum(n) OVER (PARTITION BY clust_id, axis) AS size"
        )
        mean_exprs = (
            f"sum(if(axis = {i}, double(units) / size * unit, 0)) AS mean_{axis}"
            for i, axis in enumerate("xy")
        )
        cluster_stats = totals.groupBy("clust_id").agg(
            *exprs("max(size) AS n", *mean_exprs)
        )
        return (
            self._centres.select("clust_id")
            .join(cluster_stats, "clust_id", "left")
            .fillna(0, ["n"])
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        is_live = f"NOT is_delete AND {all_finite(*XY)} IS TRUE"
        coord_exprs = (f"if({is_live}, {name}, 0D) AS {name}" for name in XY)
        order_exprs = "unix_micros(changed_at) AS micros", "change_id"
        cdc_df = stream_df.selectExpr(
            "pk_col", *order_exprs, f"{is_live} AS is_live", *coord_exprs
        )
        changes = track_latest_per_key(cdc_df, "pk_col", ["micros", "change_id"])
        return foreach_batch(
            changes, partial(self._apply, Centres.of(self._centres)), self._totals
        )

    @staticmethod
    def _apply(
        centres: Centres, totals_table: KeyedTable, changes: DataFrame, batch_id: int
    ) -> None:
        # With no centres, the optimizer would prune the stateful operator, which must run to commit its state.
        points = (changes if len(centres) else materialize(changes)).where("is_live")
        terms = _to_exact_terms(assign_nearest(points, centres))
        if totals_table.latest_version() is not None:
            terms = terms.unionByName(totals_table.read())
        new_totals = terms.groupBy(*totals_table.keys).agg(
            *exprs("sum(n) AS n", "sum(units) AS units")
        )
        if not totals_table.replace(new_totals.where("n > 0"), batch_id):
            force_state_commit(changes)


def _to_exact_terms(points: DataFrame) -> DataFrame:
    """Encode each coordinate of the labelled points, times ``change``, as an integer multiple of a power of two."""
    exploded_df = points.selectExpr(
        "clust_id", "change", "posexplode(array(x_val, y_val)) AS (axis, v)"
    )
    # A double has 53 bits of precision, and its smallest positive value is 2**-1074.
    scaled_df = exploded_df.selectExpr(
        "*", "pow(2, greatest(floor(log2(abs(v))) - 54, -1074)) AS unit"
    )
    units_expr = "CAST(change * bigint(v / unit) AS decimal(38)) AS units"
    return scaled_df.selectExpr(
        "clust_id", "axis", "unit", "bigint(change) AS n", units_expr
    )


def _deduplicate_positions(stream_df: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_stream(
        usable(stream_df).selectExpr("position_id", *XY, *columns), "position_id"
    )

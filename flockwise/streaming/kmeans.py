"""Streaming k-means with one centre update per load day."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flockwise.functions.geometry import CENTRE_XY, XY
from flockwise.functions.utc import utc_day
from flockwise.kernels.batches import to_feature_matrix
from flockwise.kernels.cloud import WeightedPoints
from flockwise.operators.assign import assign_nearest
from flockwise.operators.centres import Centres, centroids
from flockwise.operators.fitting.fading import fit_periods_with_decay
from flockwise.operators.points import usable
from flockwise.plans.bounded import create_small_dataframe
from flockwise.plans.storage import cached, materialize
from flockwise.sources.keyed_table import (
    SEEKABLE_PARQUET_OPTIONS,
    KeyedTable,
    make_key_filter,
)
from flockwise.streaming.base import LiveTable, foreach_batch

_KEY_COLUMNS = ["position_id", "load_day"]
_ARCHIVE_SCHEMA = (
    "position_id bigint, x_val double, y_val double, batch_no bigint, load_day date"
)
_HISTORY_SCHEMA = "load_day date, clust_id int, n bigint, clust_x_val double, clust_y_val double, weight double"


class DailyCentres(LiveTable):
    """Track each centre's point count ``n``, updated coordinates and ``weight`` per UTC day of ``loaded_at``.

    For each day, all weights are multiplied by ``decay``, then every centre moves to the weighted mean of its
    previous coordinates and its new points.

    Points are assigned using the start-of-day centres, so a micro-batch updates the latest (open) day
    incrementally. Only a late, previously unseen row for an earlier day triggers a replay from that day onward.
    """

    def __init__(self, centres: DataFrame, folder: str, decay: float = 0.5) -> None:
        super().__init__(centres.sparkSession, folder)
        self._start = Centres.of(centres)
        self._decay = decay
        self._archive = f"{folder}/points"
        self._history = KeyedTable(
            self.spark, f"{folder}/centres", ["load_day", "clust_id"]
        )

    def read(self) -> DataFrame:
        return (
            create_small_dataframe(self.spark, [], _HISTORY_SCHEMA)
            if self._history.latest_version() is None
            else self._history.read()
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        points = usable(stream_df).selectExpr(
            "position_id", *XY, f"{utc_day('loaded_at')} AS load_day"
        )
        return foreach_batch(points, self._apply, self._history)

    def _apply(
        self, history_table: KeyedTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        if not len(self._start) or history_table.has_version(batch_id):
            return
        history_df = (
            create_small_dataframe(self.spark, [], _HISTORY_SCHEMA)
            if history_table.latest_version() is None
            else history_table.read()
        )
        open_day = history_df.agg(F.max("load_day")).first()[0]
        pending_df = self._unseen(materialize(batch_df.distinct()), open_day, batch_id)
        first_day = pending_df.agg(F.min("load_day")).first()[0]
        if first_day is None:
            return
        # A retried batch is appended again, so the archive is deduplicated on read.
        archive_df = pending_df.withColumn(
            "batch_no", F.lit(batch_id).cast("bigint")
        ).sortWithinPartitions(*_KEY_COLUMNS[::-1])
        archive_df.write.options(**SEEKABLE_PARQUET_OPTIONS).mode("append").partitionBy(
            "load_day"
        ).parquet(self._archive)

        state = self._state(history_df.where(F.col("load_day") < first_day))
        daily_states = []
        if first_day == open_day:
            state = self._topped_up(
                self._state(history_df),
                state.coords,
                pending_df.where(F.col("load_day") == open_day),
            )
            daily_states = [(open_day.isoformat(), state)]
            pending_df = pending_df.where(F.col("load_day") > open_day)
        elif open_day is not None and first_day < open_day:
            pending_df = (
                self._archived()
                .where(F.col("load_day") >= first_day)
                .drop("batch_no")
                .distinct()
            )
        # Casting the day to a string keeps it out of the generated code, so all days share one compiled scan.
        with cached(
            pending_df.sortWithinPartitions("load_day"), "string(load_day) AS day", *XY
        ) as cached_df:
            daily_states += fit_periods_with_decay(
                cached_df, "day", state.coords, state.weight, self._decay
            )
        history_table.upsert(
            create_small_dataframe(
                self.spark, self._rows_of(daily_states), _HISTORY_SCHEMA
            ).hint("rebalance"),
            batch_id,
        )

    def _unseen(
        self, points: DataFrame, open_day: date | None, batch_id: int
    ) -> DataFrame:
        """Drop points seen in earlier batches. Duplicates share a load day, so only ids of matching days are read."""
        if open_day is None:
            return points
        possible_duplicates = points.where(F.col("load_day") <= open_day)
        days = [
            day
            for (day,) in possible_duplicates.select("load_day").distinct().collect()
        ]
        processed_df = self._archived().where(
            F.col("load_day").isin(days) & (F.col("batch_no") < batch_id)
        )
        return materialize(
            points.join(
                make_key_filter(possible_duplicates, _KEY_COLUMNS)(
                    processed_df.select(*_KEY_COLUMNS)
                ),
                _KEY_COLUMNS,
                "left_anti",
            )
        )

    def _archived(self) -> DataFrame:
        return self.spark.read.schema(_ARCHIVE_SCHEMA).parquet(self._archive)

    def _state(self, history_df: DataFrame) -> WeightedPoints:
        """Return the centres, counts and weights for the latest day in ``history_df``."""
        latest = (
            history_df.orderBy(F.desc("load_day"), "clust_id")
            .limit(len(self._start))
            .toArrow()
        )
        zeros = np.zeros(len(self._start))
        if not latest.num_rows:
            return WeightedPoints(self._start.coords, zeros, zeros, zeros)
        return WeightedPoints(
            to_feature_matrix(latest, CENTRE_XY),
            latest["n"].to_numpy(),
            latest["weight"].to_numpy(),
            zeros,
        )

    def _topped_up(
        self, state: WeightedPoints, day_start_coords: np.ndarray, points: DataFrame
    ) -> WeightedPoints:
        indexed_centres = Centres(np.arange(len(state)), day_start_coords)
        batch_stats = centroids(assign_nearest(points, indexed_centres)).toArrow()
        n = np.zeros(len(state))
        means = state.coords.copy()
        updated_idx = batch_stats["clust_id"].to_numpy()
        n[updated_idx], means[updated_idx] = batch_stats[
            "n"
        ].to_numpy(), to_feature_matrix(batch_stats, CENTRE_XY)
        learning_rate = n / np.where(n > 0, state.weight + n, 1.0)
        new_coords = state.coords + learning_rate[:, None] * (means - state.coords)
        return WeightedPoints(new_coords, state.n + n, state.weight + n, state.scatter)

    def _rows_of(
        self, daily_states: list[tuple[str, WeightedPoints]]
    ) -> Iterator[dict]:
        for day, state in daily_states:
            for label, n, weight, coords in zip(
                self._start.ids, state.n, state.weight, state.coords, strict=True
            ):
                centre = dict(zip(CENTRE_XY, coords, strict=True))
                yield {
                    "load_day": date.fromisoformat(day),
                    "clust_id": label,
                    "n": int(n),
                    "weight": weight,
                    **centre,
                }

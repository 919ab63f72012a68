"""Assign a stream of sightings to fixed cluster centres.

A sighting has ``position_id``, coordinates, ``seen_at`` and ``loaded_at``. Rows with the same id are duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flockwise.functions.geometry import XY
from flockwise.operators.assign import assign_nearest, label_usable
from flockwise.operators.centres import Centres
from flockwise.operators.points import usable
from flockwise.sources.keyed_table import KeyedTable
from flockwise.streaming.base import (
    LiveTable,
    deduplicate_stream,
    foreach_batch,
    upsert_updates,
)
from flockwise.streaming.keyed_state import track_latest_per_key

_LABELLED_SCHEMA = (
    "position_id bigint, site_id bigint, seen_at timestamp, x_val double, y_val double, "
    "clust_id int, dist double, outcome string"
)


class LabelledSightings(LiveTable):
    """Deduplicate sightings and assign each to its nearest centre. Rows with invalid coordinates are quarantined."""

    def __init__(self, centres: DataFrame, folder: str) -> None:
        super().__init__(centres.sparkSession, folder)
        self._centres = centres
        self._path = f"{folder}/sightings"

    def read(self) -> DataFrame:
        return self._stored("labelled").drop(*XY)

    def set_aside(self) -> DataFrame:
        """Return the quarantined sightings that could not be labelled."""
        return self._stored("aside").drop("clust_id", "dist")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        sightings = deduplicate_stream(
            stream_df.select("position_id", "site_id", "seen_at", *XY), "position_id"
        )
        labelled_df = label_usable(sightings, Centres.of(self._centres))
        output_df = labelled_df.selectExpr(
            "*", "if(clust_id IS NULL, 'aside', 'labelled') AS outcome"
        )
        return (
            output_df.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", self._path)
        )

    def _stored(self, outcome: str) -> DataFrame:
        df = self.spark.read.schema(_LABELLED_SCHEMA).parquet(self._path)
        return df.where(F.col("outcome") == outcome).drop("outcome")


class LatestClusters(LiveTable):
    """Track the latest sighting, its cluster, and the previous sighting's cluster per ``person_id``.

    Spark's state store holds only the latest two sightings per person. A duplicate either matches one of them or is
    older than both, so no separate deduplication state is needed. Each micro-batch upserts only the changed people,
    without reading the target table.
    """

    def __init__(self, centres: DataFrame, folder: str) -> None:
        super().__init__(centres.sparkSession, folder)
        self._centres = centres
        self._people = KeyedTable(self.spark, f"{folder}/people", ["person_id"])

    def read(self) -> DataFrame:
        latest_exprs = (
            f"recent[0].{name} AS {name}"
            for name in ("position_id", "seen_at", "clust_id")
        )
        return self._people.read().selectExpr(
            "person_id", *latest_exprs, "get(recent, 1).clust_id AS prev_clust_id"
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        labelled_df = assign_nearest(
            usable(stream_df).where("person_id IS NOT NULL"), self._centres
        )
        sightings = labelled_df.selectExpr(
            "person_id", "unix_micros(seen_at) AS micros", "position_id", "clust_id"
        )
        changes = track_latest_per_key(
            sightings, "person_id", ["micros", "position_id"], keep=2
        )
        return foreach_batch(changes, self._store, self._people)

    @staticmethod
    def _store(people_table: KeyedTable, changes: DataFrame, batch_id: int) -> None:
        sighting_expr = (
            "struct(timestamp_micros(micros) AS seen_at, position_id, clust_id)"
        )
        recent_expr = F.expr(
            f"sort_array(collect_list({sighting_expr}), false) AS recent"
        )
        upsert_updates(
            people_table,
            changes.where("change >= 0").groupBy("person_id").agg(recent_expr),
            batch_id,
        )

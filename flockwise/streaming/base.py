"""Base class and helpers for streaming jobs: state and result storage, query startup and restart."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flockwise.kernels.batches import rebatch
from flockwise.plans.limits import SHUFFLE_PARTITIONS, task_count
from flockwise.plans.storage import working_data
from flockwise.sources.keyed_table import KeyedTable

# Duplicates can arrive arbitrarily late, so key state never expires. Keep it on disk in RocksDB, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the key count would cost an extra lookup per row.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_DEDUP_BATCH_ROWS = 262_144


class LiveTable(ABC):
    """A table maintained from a stream. Its contents are independent of row order, batch boundaries and restarts.

    All state is stored in ``folder``, so a new instance on the same folder resumes where the last one stopped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or restart the streaming query. ``trigger`` is forwarded to ``DataStreamWriter.trigger``."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # A query copies the session config at startup. Values set by the caller take precedence over these defaults.
        defaults = {**_STATE_SETTINGS, SHUFFLE_PARTITIONS: task_count(self.spark)}
        unset_keys = [key for key in defaults if self.spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, defaults[key])
            return (writer.trigger(**trigger) if trigger else writer).start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with working_data():
            self.start(stream_df, availableNow=True).awaitTermination()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate the stream by ``key``, keeping the first row no matter how late a duplicate arrives.

    Streaming ``dropDuplicates`` shuffles all rows for a key to one task, so each task deduplicates locally first.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _DEDUP_BATCH_ROWS):
            yield from batch.take(
                np.unique(batch[key].to_numpy(), return_index=True)[1]
            ).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def foreach_batch(
    stream_df: DataFrame, batch_fn: Callable[..., None], *tables: KeyedTable
) -> DataStreamWriter:
    """Call ``batch_fn(*tables, batch_df, batch_no)`` for each micro-batch, then release its temporary data."""
    single_writer_tables = [table.for_sole_writer() for table in tables]

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with working_data():
            batch_fn(*single_writer_tables, batch_df, batch_no)

    return stream_df.writeStream.foreachBatch(process_batch)


def upsert_updates(table: KeyedTable, updates: DataFrame, batch_no: int) -> None:
    """Upsert the rows changed by a stateful micro-batch. The write is idempotent if the batch is replayed."""
    if not table.upsert(updates, batch_no):
        force_state_commit(updates)


def force_state_commit(batch_df: DataFrame) -> None:
    """Run an already written stateful micro-batch through a no-op sink, since its state only commits on evaluation."""
    batch_df.write.format("noop").mode("append").save()
